"""Hard negatives: rows of another label that score just below a positive.

The scores of an anchor's positives are upper limits.  They cut its scores into
disjoint slots, so each row counts in one slot only, however many positives'
windows hold it.  Tasks keep the best rows of each slot.  Merged from a
positive's own slot downwards, the slots yield the best rows of its window.

Anchors meet all rows in blocks: a task scores one block of anchors against
one block of rows and returns no more than the best of each slot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingscope.llm.components import saved
from filingscope.llm.matrices import matrix

#: Anchors and rows that a task scores against each other.
_ANCHORS, _ROWS = 16_384, 65_536
#: Scores held at once.
_SCORES = 2_000_000


def _firsts(anchor: np.ndarray, slot: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best of each anchor and slot: highest score first, then smaller id."""
    order = np.lexsort((ids, -score, slot, anchor))
    group = (np.diff(anchor[order], prepend=-1) != 0) | (np.diff(slot[order], prepend=-1) != 0)
    start = np.maximum.accumulate(np.where(group, np.arange(len(order)), 0))
    return order[np.arange(len(order)) - start < k]


def _best(rows: DataFrame, anchors: DataFrame, k: int, width: int, kind: type, same_label: bool, share: int) -> DataFrame:
    """``anchor_id, slot, vec_id, score``: each anchor's ``k`` best rows in each of its slots.

    Slots lie between an anchor's ``limits``, which descend; slot 0 is at or below
    the first.  Scores of less than ``share`` per cent of the last limit are of no use.
    """

    def score(these: pa.Table, asked: pa.Table) -> pa.Table:
        ids, labels, vectors = these.column("vec_id").to_numpy(), these.column("label").to_numpy(), matrix(these.column("vector"), width, kind)
        own, own_label, queries = asked.column("vec_id").to_numpy(), asked.column("label").to_numpy(), matrix(asked.column("vector"), width, kind)
        limits = asked.column("limits").to_pylist()
        found = []
        for begin in range(0, len(own), max(1, _SCORES // max(1, len(ids)))):
            part = slice(begin, begin + max(1, _SCORES // max(1, len(ids))))
            scores = (queries[part] @ vectors.T).astype(np.int64)
            usable = ((own_label[part, None] == labels) == same_label) & (own[part, None] != ids)
            if not same_label:
                highest, lowest = (np.array([x[i] for x in limits[part]])[:, None] for i in (0, -1))
                usable &= (scores <= highest) & (scores * 100 >= lowest * share)
            anchor, row = np.nonzero(usable)
            value = scores[anchor, row]
            slot = np.zeros(len(anchor), np.int64)
            if not same_label:
                for i in range(1, max(map(len, limits[part]))):
                    limit = np.array([x[i] if i < len(x) else np.iinfo(np.int64).min for x in limits[part]])
                    slot += value <= limit[anchor]
            best = _firsts(anchor, slot, value, ids[row], k)
            found.append((own[part][anchor[best]], slot[best], ids[row[best]], value[best]))
        return pa.table([np.concatenate([f[i] for f in found] or [np.empty(0, np.int64)]) for i in range(4)], ["anchor_id", "slot", "vec_id", "score"])

    row_blocks, anchor_blocks = (-(-df.count() // size) or 1 for df, size in ((rows, _ROWS), (anchors, _ANCHORS)))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in one block of its table, to meet all blocks of the other."""
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
        return df.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    these, asked = dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks), dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks)
    pairs = these.groupBy("row_block", "anchor_block").cogroup(asked.groupBy("row_block", "anchor_block"))
    found = pairs.applyInArrow(score, "anchor_id long, slot long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, share: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for each anchor's positives.

    Both tables have ``vec_id``, ``label`` and ``vector``, an array of whole
    numbers; a score is the inner product.  An anchor's positives are its
    ``positives`` best rows of the same label.  The negatives of each are the
    best rows of other labels that score no more than the positive and at least
    ``share`` per cent of it.  Ties go to the smaller id.

    Rows with a null id, label or vector take no part; of rows with one id, the
    least counts.  No row is a partner of its own id.  Missing components of
    shorter vectors count as 0.  A positive without negatives gives no row.
    Scores must fit 56 bits.  Other columns are ignored.
    """

    def usable(df: DataFrame) -> DataFrame:
        known = df.where("vec_id is not null and label is not null and vector is not null")
        least = known.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row"))
        return saved(least.select("vec_id", "row.*"), "labelled-vectors")

    rows, anchors = usable(rows), usable(anchors)
    largest = F.max(F.array_max(F.transform("vector", F.abs)))
    width, size = rows.union(anchors).agg(F.max(F.size("vector")), largest).first()
    width = width or 0
    kind = np.float64 if width * (size or 0) ** 2 < 1 << 53 else np.int64  # floats multiply faster and are exact up to there

    no_limits = F.array().cast("array<long>").alias("limits")
    same = saved(_best(rows, anchors.select("*", no_limits), positives, width, kind, True, share), "positives")
    limits = same.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_set("score"), asc=False).alias("limits"))
    other = _best(rows, anchors.join(limits, "vec_id"), negatives, width, kind, False, share)

    slots = other.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("slot", (-F.col("score")).alias("order"), "vec_id"))).alias("slots"))
    within = F.filter("slots", lambda x: (-x["order"] <= F.col("score")) & (-x["order"] * 100 >= F.col("score") * share))
    found = same.join(slots, "anchor_id").select("anchor_id", F.col("vec_id").alias("positive_id"), "score", F.posexplode(F.slice(within, 1, negatives)).alias("place", "x"))
    return found.select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("x.vec_id").alias("negative_id"), F.col("score").alias("positive_score"), (-F.col("x.order")).alias("negative_score")
    )
