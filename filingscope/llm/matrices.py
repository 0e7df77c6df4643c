"""Vector columns as numpy matrices, for code inside Arrow tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def matrix(column: pa.ChunkedArray, width: int, kind: type = np.float64) -> np.ndarray:
    """Vectors as rows of ``width``; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    rows = np.zeros((len(lists), width), kind)
    rows[np.repeat(np.arange(len(lists)), lengths), np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = lists.flatten().to_numpy()
    return rows
