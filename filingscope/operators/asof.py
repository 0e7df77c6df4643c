"""As-of joins of event dates to a daily series.

Spark has no public as-of join.  The approach here keeps every window bounded by
the calendar rather than by the number of events:

1. reduce the events to their distinct ``(by, day)`` probe keys (pre-aggregated
   map side, so a ticker with a huge number of filings adds at most one probe
   per calendar day);
2. union the probes with the series, partition by ``by`` and take the last
   non-null series struct over a running frame: ascending days for the latest
   point strictly before, descending days for the earliest strictly after.
   Probes sort before series rows on the same day, which makes both strict;
3. equi-join the events back to the probe results on ``(by, day)`` -- a
   fine-grained key, so skewed event counts spread across tasks and adaptive
   skew-join handling can split any remaining hot key.

A series row carries its payload as a struct, so a NULL value on the matched day
stays NULL instead of falling through to another day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def neighbours(
    probes: DataFrame,
    series: DataFrame,
    by: str,
    probe_day: str,
    series_day: str,
    values: Sequence[str],
) -> DataFrame:
    """For each distinct ``(by, probe_day)``: the nearest series rows on either side.

    Returns ``by``, ``day``, ``before`` and ``after`` where ``before`` is the struct
    ``(day, values...)`` of the latest series row strictly before the day and
    ``after`` that of the earliest strictly after; NULL when there is none.
    """
    point = F.struct(F.col(series_day).alias("day"), *[F.col(v) for v in values])
    points = series.where(F.col(by).isNotNull() & F.col(series_day).isNotNull()).select(
        by, F.col(series_day).alias("day"), F.lit(1).alias("_kind"), point.alias("_point")
    )
    point_type = points.schema["_point"].dataType
    keys = (
        probes.select(F.col(by).alias(by), F.col(probe_day).alias("day"))
        .where(F.col(by).isNotNull() & F.col("day").isNotNull())
        .distinct()
        .select(by, "day", F.lit(0).alias("_kind"), F.lit(None).cast(point_type).alias("_point"))
    )
    rows = keys.unionByName(points)
    running = Window.unboundedPreceding, Window.currentRow
    w_before = Window.partitionBy(by).orderBy(F.col("day").asc(), F.col("_kind").asc()).rowsBetween(*running)
    w_after = Window.partitionBy(by).orderBy(F.col("day").desc(), F.col("_kind").asc()).rowsBetween(*running)
    return (
        rows.select(
            by,
            "day",
            "_kind",
            F.last("_point", ignorenulls=True).over(w_before).alias("before"),
            F.last("_point", ignorenulls=True).over(w_after).alias("after"),
        )
        .where(F.col("_kind") == 0)
        .drop("_kind")
    )


def asof_backward(events: DataFrame, series: DataFrame, by: str, on: str, series_day: str, values: Sequence[str]) -> DataFrame:
    """Left as-of join: each event gets the latest series row strictly before ``on``."""
    nb = neighbours(events, series, by, on, series_day, values).select(
        by, F.col("day").alias(on), F.col("before").alias("_match")
    )
    joined = events.join(nb, on=[by, on], how="left")
    return joined.select(
        *events.columns,
        F.col("_match.day").alias(f"{series_day}_before"),
        *[F.col(f"_match.{v}").alias(v) for v in values],
    )


def asof_forward(
    events: DataFrame, series: DataFrame, by: str, on: str, series_day: str, values: Sequence[str], offset_days: int = 0
) -> DataFrame:
    """Left as-of join: each event gets the earliest series row strictly after ``on + offset_days``."""
    shifted = events.withColumn("_probe_day", F.date_add(F.col(on), offset_days))
    nb = neighbours(shifted, series, by, "_probe_day", series_day, values).select(
        by, F.col("day").alias("_probe_day"), F.col("after").alias("_match")
    )
    joined = shifted.join(nb, on=[by, "_probe_day"], how="left")
    return joined.select(
        *events.columns,
        F.col("_match.day").alias(f"{series_day}_after"),
        *[F.col(f"_match.{v}").alias(v) for v in values],
    )
