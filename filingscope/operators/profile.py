"""Descriptive statistics of a numeric column per group, computed as aggregates.

Exact quartiles use Spark's ``percentile`` aggregate, whose buffer is a map of
distinct values to counts: its size is bounded by the number of distinct
values (token counts here), not by the number of rows, and it is merged
map-side like any other partial aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARTILES = [0.25, 0.5, 0.75]


def form_and_class_groups(df: DataFrame, form: str, klass: str, value: str) -> DataFrame:
    """Rows tagged for two grouping levels: per form (class NULL) and per form and class."""
    per_form = df.select(F.col(form), F.lit(None).cast("int").alias(klass), F.col(value), F.lit(0).alias("_level"))
    per_class = df.select(F.col(form), F.col(klass).cast("int").alias(klass), F.col(value), F.lit(1).alias("_level"))
    return per_form.unionByName(per_class)


def describe_numeric(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Count, mean, sample standard deviation, min, interpolated quartiles and max per group."""
    v = F.col(value).cast("double")
    q = F.percentile(v, F.array(*[F.lit(p) for p in QUARTILES]))
    agg = df.groupBy(*by).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        q.alias("_q"),
        F.max(v).alias("max"),
    )
    return agg.select(
        *by, "n", "mean", "std", "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
        "max",
    )


def describe_dates(df: DataFrame, by: Sequence[str], date_col: str) -> DataFrame:
    """Count, mean, min, quartiles and max of dates as UTC-midnight instants, to the second."""
    secs = (F.unix_date(F.col(date_col)).cast("double") * 86400.0).alias("_s")
    stats = describe_numeric(df.select(*by, secs), by, "_s")

    def instant(c: str) -> Column:
        return F.timestamp_seconds(F.floor(F.col(c) + F.lit(0.5))).alias(c)

    return stats.select(*by, "n", instant("mean"), instant("min"), instant("q25"), instant("q50"), instant("q75"), instant("max"))


def histogram(df: DataFrame, by: str, value: str, bins: Mapping[str, int]) -> DataFrame:
    """Equal-width histogram per group with a group-specific bin count; empty bins listed.

    The range runs from the group's minimum to its maximum (widened by 0.5 each
    way when they are equal).  A value on an inner edge belongs to the bin that
    starts there; the last bin also holds the maximum.
    """
    rows = df.where(F.col(by).isin(list(bins))).select(by, F.col(value).cast("double").alias("_v"))
    bin_count = F.create_map(*[x for k, n in bins.items() for x in (F.lit(k), F.lit(n))])
    ranges = rows.groupBy(by).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    ranges = ranges.select(
        by,
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"),
        F.element_at(bin_count, F.col(by)).alias("_bins"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_bins"))
    # One row per group: bounded by the number of groups, so broadcasting is safe.
    located = rows.join(F.broadcast(ranges), on=by)
    raw = F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("int")

    def edge(i: Column) -> Column:
        return F.col("_lo") + i.cast("double") * F.col("_w")

    adj = F.when(F.col("_v") < edge(raw), raw - 1).when(F.col("_v") >= edge(raw + 1), raw + 1).otherwise(raw)
    idx = F.least(F.greatest(adj, F.lit(0)), F.col("_bins") - 1)
    counts = located.groupBy(by, idx.alias("bin")).agg(F.count("*").alias("n"))
    grid = ranges.select(by, "_lo", "_hi", "_w", "_bins", F.explode(F.sequence(F.lit(0), F.col("_bins") - 1)).alias("bin"))
    out = grid.join(counts, on=[by, "bin"], how="left")
    return out.select(
        by,
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin")).alias("lower"),
        F.when(F.col("bin") == F.col("_bins") - 1, F.col("_hi")).otherwise(edge(F.col("bin") + 1)).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def box_stats(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Quartiles, IQR, whiskers at the furthest values within 1.5 IQR, and outlier counts.

    Outliers are exactly the values outside the 1.5 IQR fences, so whiskers and
    outliers come from one aggregate after joining each value to its group's
    fences.  ``by`` may hold NULL group values; groups are matched null-safely.
    """
    v = F.col(value).cast("double")
    q = df.groupBy(*by).agg(F.count(v).alias("n"), F.percentile(v, F.array(*[F.lit(p) for p in QUARTILES])).alias("_q"))
    q = q.select(*by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = q.select(
        *[F.col(c).alias(f"_g_{c}") for c in by],
        (F.col("q1") - 1.5 * F.col("iqr")).alias("_lo_f"),
        (F.col("q3") + 1.5 * F.col("iqr")).alias("_hi_f"),
    )
    # One row per group, bounded by the grouping columns' domain: safe to broadcast.
    tagged = df.select(*by, v.alias("_v")).join(F.broadcast(fences), on=_null_safe(by, "_g_"))
    whiskers = tagged.groupBy(*by).agg(
        F.min(F.when(F.col("_v") >= F.col("_lo_f"), F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= F.col("_hi_f"), F.col("_v"))).alias("whisker_high"),
        F.count_if((F.col("_v") < F.col("_lo_f")) | (F.col("_v") > F.col("_hi_f"))).cast("bigint").alias("n_outliers"),
    )
    w = whiskers.select(*[F.col(c).alias(f"_w_{c}") for c in by], "whisker_low", "whisker_high", "n_outliers")
    res = q.join(w, on=_null_safe(by, "_w_", left=q))
    return res.select(*by, "n", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "n_outliers")


def _null_safe(by: Sequence[str], prefix: str, left: DataFrame | None = None) -> Column:
    cond = None
    for c in by:
        lc = left[c] if left is not None else F.col(c)
        e = lc.eqNullSafe(F.col(f"{prefix}{c}"))
        cond = e if cond is None else cond & e
    return cond


def approx_quantiles(df: DataFrame, by: str, value: str, probabilities: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """One-pass approximate quantiles per group (rank error at most ``1 / accuracy`` of n)."""
    agg = df.groupBy(by).agg(
        F.count(value).alias("n"),
        F.percentile_approx(F.col(value), F.array(*[F.lit(float(p)) for p in probabilities]), accuracy).alias("_v"),
    )
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return agg.select(by, F.explode(F.arrays_zip(ps.alias("p"), F.col("_v").alias("value"))).alias("_z"), "n").select(
        by, F.col("_z.p").alias("p"), "n", F.col("_z.value").alias("value")
    )


def unpivot_counts(df: DataFrame, by: Sequence[str], columns: Sequence[str], name: str = "label", value: str = "value") -> DataFrame:
    """Frequencies of each value of each column in ``columns`` per group."""
    long = df.unpivot(list(by), list(columns), name, value)
    return long.groupBy(*by, name, value).agg(F.count("*").alias("n"))
