"""Text columns as flat byte arrays, for numpy code inside Arrow tasks.

All helpers work on whole texts.  A batch is cut between rows only, so memory
follows the longest single text and not the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 500_000
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_powers: dict[str, np.ndarray] = {}


def row_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive runs of a batch's rows holding about ``limit`` bytes of text each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and each text's start with the end behind; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or offsets[0] == offsets[-1]:
        return np.empty(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


class RangeHash:
    """64-bit hashes of any byte ranges of an array, each in constant time.

    The hash is a polynomial in an odd multiplier modulo 2^64.  Dividing by the
    multiplier's power at the start makes equal strings equal wherever they lie.
    """

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if not _powers or len(_powers["up"]) < n:
            for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 1 << 64))):
                steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
                steps[0] = 1
                _powers[name] = np.multiply.accumulate(steps)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers["up"][: n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Mixed hash of each range [start, end)."""
        return mix((self.sums[end] - self.sums[start]) * _powers["down"][start])

    def all_of(self, length: int) -> np.ndarray:
        """Mixed hash of every range of ``length`` bytes, by start."""
        count = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:count]) * _powers["down"][:count])


def map_slices(df: DataFrame, column: str, schema: str, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], limit: int = SLICE_BYTES) -> DataFrame:
    """Apply ``function`` to runs of rows with about ``limit`` bytes of text, as an Arrow map without shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, column, limit):
                out = function(part)
                if out is not None:
                    yield out

    return df.mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.RecordBatch]:
    """Runs of whole groups from a stream sorted by ``key``, of about ``rows`` rows or one group each."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held)
            changes = np.flatnonzero(np.diff(table.column(key).to_numpy())) + 1
            if len(changes):
                yield from _cut(table.slice(0, changes[-1]), changes, rows)
                held = table.slice(changes[-1]).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield from _cut(table, np.append(np.flatnonzero(np.diff(table.column(key).to_numpy())) + 1, len(table)), rows)


def _cut(table: pa.Table, ends: np.ndarray, rows: int) -> Iterator[pa.RecordBatch]:
    """The table in parts that end at the last of ``ends`` within ``rows`` rows, or at the next one."""
    begin = 0
    while begin < len(table):
        last = max(np.searchsorted(ends, begin + rows, "right") - 1, np.searchsorted(ends, begin, "right"))
        yield from table.slice(begin, ends[last] - begin).combine_chunks().to_batches()
        begin = int(ends[last])
