"""Exact global positions, hash-ordered splits and top-k, without single-task windows.

A window with no partition key sorts the whole table in one task.  The helpers
here instead count rows per coarse bucket (a small aggregate), turn the counts
into offsets with a window over the buckets only, and rank rows inside their own
bucket, so the heavy work stays spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_position(df: DataFrame, name: str, bucket: Column, order: Sequence[str]) -> DataFrame:
    """Add ``name``: the 0-based position of each row in the order ``(bucket, *order)``.

    ``bucket`` must be a sortable column whose values split the rows into many
    groups (for example a date); rows are ranked within their bucket and shifted
    by the number of rows in all earlier buckets.
    """
    with_b = df.withColumn("_bucket", bucket)
    counts = with_b.groupBy("_bucket").count()
    offsets = counts.select(
        "_bucket",
        (F.sum("count").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    within = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc() for c in order])
    ranked = with_b.withColumn("_rn", F.row_number().over(within))
    joined = ranked.join(offsets, on="_bucket", how="inner")
    return joined.withColumn(name, (F.col("_offset") + F.col("_rn") - 1).cast("bigint")).drop("_bucket", "_offset", "_rn")


def hash_split(
    df: DataFrame, id_col: Column, seed: int = 42, test_fraction: float = 0.25, prefix_chars: int = 3
) -> DataFrame:
    """Seeded, shuffled, unstratified split that ignores partitioning and row order.

    Rows are ordered by the hex MD5 of ``"<seed>:<id>"`` (ties by id); the first
    ``ceil(test_fraction * n)`` rows form the test side.  The order key's first
    ``prefix_chars`` hex digits bucket the rows; only the bucket holding the cut is
    ranked row by row.
    """
    keyed = df.withColumn("_id", id_col).withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col("_id"))))
    keyed = keyed.withColumn("_b", F.substring("_h", 1, prefix_chars))
    counts = keyed.groupBy("_b").count()
    total = F.sum("count").over(Window.partitionBy(F.lit(1)))
    running = F.sum("count").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    bounds = counts.select(
        "_b",
        F.coalesce(running, F.lit(0)).alias("_before"),
        F.ceil(total * F.lit(test_fraction)).alias("_n_test"),
    )
    within = Window.partitionBy("_b").orderBy("_h", "_id")
    ranked = keyed.join(bounds, on="_b", how="inner").withColumn("_pos", F.col("_before") + F.row_number().over(within))
    split = F.when(F.col("_pos") <= F.col("_n_test"), F.lit("test")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("_id", "_h", "_b", "_before", "_n_test", "_pos")


def top_k(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: Column | int, rank_name: str = "rank", max_k: int | None = None
) -> DataFrame:
    """First ``k`` rows per group of ``by`` in ``order``, numbered from 1 without gaps.

    The filter on a literal bound lets Spark insert a group limit before the
    shuffle, so each task forwards at most that many rows per group instead of
    the whole frequency table.  ``k`` may also be a column (a limit per group);
    then ``max_k`` gives the literal bound applied first.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(w))
    if isinstance(k, Column):
        if max_k is not None:
            ranked = ranked.where(F.col(rank_name) <= F.lit(max_k))
        ranked = ranked.where(F.col(rank_name) <= k)
    else:
        ranked = ranked.where(F.col(rank_name) <= F.lit(k))
    return ranked.withColumn(rank_name, F.col(rank_name).cast("int"))
