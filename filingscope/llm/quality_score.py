"""Quality scores from text statistics: random Fourier features, ridge regression, isotonic calibration."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingscope.llm.components import saved
from filingscope.llm.quality_rules import FEATURES, statistic_columns, with_statistics

_WAVES, _WIDTH, _RIDGE, _BINS = 192, 2.0, 1e-3, 1_000
#: Statistics without an upper limit, taken as logarithms.
_COUNTS = ("n_words", "dup_lines")


def _rises(good: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Least-squares shares of good rows that never fall from bin to bin (pooled neighbours)."""
    blocks: list[list[float]] = []
    for g, n in zip(good, total):
        blocks.append([g, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.concatenate([np.full(int(k), g / n) for g, n, k in blocks])


def score_quality(documents: DataFrame, labels: DataFrame, learned: Column, seed: int = 0) -> DataFrame:
    """``doc_id, score`` of each document; a higher score means that ``quality`` 1 is likelier.

    Learns from the labels of rows where ``learned`` holds, a condition on
    doc_id.  Null texts count as empty and are scored.  Rows without a label are
    scored only.  Without labels every score is 0.5.  Repeated rows score alike.
    """
    names = list(FEATURES)
    columns = [(F.log1p(c) if n in _COUNTS else c).alias(n) for n, c in statistic_columns().items()]
    stats = saved(with_statistics(documents.select("doc_id", "text")).select("doc_id", *columns), "text-statistics")
    known = stats.where(learned).join(labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("quality")), "doc_id")
    moments = known.agg(F.count("*"), *(f(n) for n in names for f in (F.avg, F.stddev_pop))).first()
    if not moments[0]:
        return stats.select("doc_id", F.lit(0.5).alias("score"))
    centre, spread = np.array(moments[1::2]), np.maximum(np.array(moments[2::2]), 1e-6)
    random = np.random.default_rng(seed)
    waves, phase = random.normal(size=(len(names), _WAVES)) / _WIDTH, random.uniform(0, 2 * np.pi, _WAVES)

    def fourier(batch: pa.RecordBatch) -> np.ndarray:
        rows = np.column_stack([batch.column(n).to_numpy() for n in names])
        rows = ((rows - centre) / spread).clip(-8, 8)
        return np.column_stack([np.cos(rows @ waves + phase) * np.sqrt(2 / _WAVES), np.ones(len(rows))])

    def equations(batches):
        total = np.zeros((_WAVES + 1, _WAVES + 2))
        for batch in batches:
            waved = fourier(batch)
            total += waved.T @ np.column_stack([waved, batch.column("quality").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total.tolist())], ["row", "sums"])

    parts = known.mapInArrow(equations, "row long, sums array<double>").select("row", F.posexplode("sums").alias("column", "x"))
    summed = np.zeros((_WAVES + 1, _WAVES + 2))
    for row, column, value in parts.groupBy("row", "column").agg(F.sum("x")).collect():
        summed[row, column] = value
    weights = np.linalg.solve(summed[:, :-1] + _RIDGE * moments[0] / _WAVES * np.eye(_WAVES + 1), summed[:, -1])

    def bins(batch: pa.RecordBatch) -> np.ndarray:
        return ((fourier(batch) @ weights + 0.5) / 2 * _BINS).astype(int).clip(0, _BINS)

    def binned(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(bins(batch)), batch.column("quality")], ["bin", "quality"])

    counted = known.mapInArrow(binned, "bin long, quality double").groupBy("bin").agg(F.sum("quality"), F.count("*")).orderBy("bin").collect()
    used, good, total = (np.array(x, float) for x in zip(*counted))
    shares = np.interp(np.arange(_BINS + 1), used, _rises(good, total))

    def score(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shares[bins(batch)])], ["doc_id", "score"])

    return stats.mapInArrow(score, "doc_id long, score double")
