"""Rank-based significance tests as distributed aggregates.

Both tests need global ranks.  Instead of sorting each group in one task, rows
are first counted per distinct value (a partial aggregate), ranks come from a
running sum over the distinct values of a group, and everything else is an
ordinary aggregate.  Only the final per-group statistic passes through a small
Python helper (the normal tail probability), one row per group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Inverse standard normal CDF: rational approximations of Wichura (1988),
# algorithm AS 241 (PPND16).  Coefficients in published order.
_PPND_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3, 1.3731693765509461125e4,
           4.5921953931549871457e4, 6.7265770927008700853e4, 3.3430575583588128105e4, 2.5090809287301226727e3]
_PPND_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
           2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4, 5.2264952788528545610e3]
_PPND_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0, 3.64784832476320460504e0,
           1.27045825245236838258e0, 2.41780725177450611770e-1, 2.27238449892691845833e-2, 7.74545014278341407640e-4]
_PPND_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
           1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4, 1.05075007164441684324e-9]
_PPND_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0, 2.96560571828504891230e-1,
           2.65321895265761230930e-2, 1.24266094738807843860e-3, 2.71155556874348757815e-5, 2.01033439929228813265e-7]
_PPND_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
           7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7, 2.04426310338993978564e-15]

# Shapiro-Wilk constants of Royston (1995), algorithm AS R94: polynomial
# corrections of the two extreme weights, and the mean and log standard
# deviation of the normalising transform for small and large samples.
_SW_C1 = [0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056]
_SW_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
_SW_C3 = [0.5440, -0.39978, 0.025054, -6.714e-4]
_SW_C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
_SW_C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
_SW_C6 = [-0.4803, -0.082676, 0.0030302]
_SW_G = [-2.273, 0.459]


def _poly(coefs: Sequence[float], x: Column) -> Column:
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p: Column) -> Column:
    """Inverse of the standard normal CDF for 0 < p < 1, as a column expression."""
    q = p - 0.5
    r_c = F.lit(0.180625) - q * q
    central = q * _poly(_PPND_A, r_c) / _poly(_PPND_B, r_c)
    r = F.sqrt(-F.log(F.when(q < 0, p).otherwise(1 - p)))
    near = _poly(_PPND_C, r - 1.6) / _poly(_PPND_D, r - 1.6)
    far = _poly(_PPND_E, r - 5.0) / _poly(_PPND_F, r - 5.0)
    tail = F.when(r <= 5.0, near).otherwise(far)
    return F.when(F.abs(q) <= 0.425, central).otherwise(F.when(q < 0, -tail).otherwise(tail))


@F.pandas_udf(T.DoubleType())
def normal_upper_tail(z: pd.Series) -> pd.Series:
    """P(Z > z) for a standard normal Z (one call per group statistic)."""
    return z.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else 0.5 * math.erfc(v / math.sqrt(2.0)))


def _value_counts(df: DataFrame, by: Sequence[str], value: str, klass: str | None = None) -> DataFrame:
    aggs = [F.count("*").alias("_t")]
    if klass is not None:
        aggs += [F.count_if(F.col(klass) == 0).alias("_c0"), F.count_if(F.col(klass) == 1).alias("_c1")]
    rows = df.where(F.col(value).isNotNull())
    if klass is not None:
        rows = rows.where(F.col(klass).isin(0, 1))
    return rows.groupBy(*by, F.col(value).cast("double").alias("_v")).agg(*aggs)


def shapiro_wilk(df: DataFrame, by: Sequence[str], value: str, max_calibrated: int = 5000) -> DataFrame:
    """Shapiro-Wilk W and p-value per group (Royston's AS R94).

    Ranks come from value counts; each distinct value expands to its rank range
    so the normal scores of all ranks are summed in parallel.  Groups under 3
    values give NULL; a constant group gives W = 1 and p = 1.  ``calibrated`` is
    false when n exceeds ``max_calibrated``.
    """
    counts = _value_counts(df, by, value)
    w_val = Window.partitionBy(*by).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = counts.select(*by, "_v", "_t", F.sum("_t").over(w_val).alias("_end"), F.sum("_t").over(Window.partitionBy(*by)).alias("n"))
    # Spread the distinct values over all tasks before expanding them into one
    # row per rank, so a large group's ranks are not generated by one task.
    ranged = ranged.repartition(ranged.sparkSession.sparkContext.defaultParallelism)
    ranks = ranged.select(*by, "_v", "n", F.explode(F.sequence(F.col("_end") - F.col("_t") + 1, F.col("_end"))).alias("i"))
    n = F.col("n").cast("double")
    # Normal scores once per rank, in their own projection, so the aggregate
    # below refers to a plain column instead of repeating the approximation.
    ranks = ranks.withColumn("_m", normal_quantile((F.col("i").cast("double") - 0.375) / (n + 0.25)))
    m = F.col("_m")
    extreme = (F.col("i") <= 2) | (F.col("i") >= F.col("n") - 1)
    sums = ranks.groupBy(*by).agg(
        F.first("n").alias("n"),
        F.sum(m * m).alias("summ2"),
        F.coalesce(F.sum(F.when(~extreme, m * F.col("_v"))), F.lit(0.0)).alias("s_mid"),
        F.coalesce(F.sum(F.when((F.col("i") == 2) | (F.col("i") == F.col("n") - 1), m * F.col("_v"))), F.lit(0.0)).alias("s_second"),
        F.sum(F.col("_v")).alias("s_x"),
        F.sum(F.col("_v") * F.col("_v")).alias("s_xx"),
        F.max(F.when(F.col("i") == 1, F.col("_v"))).alias("x1"),
        F.max(F.when(F.col("i") == 2, F.col("_v"))).alias("x2"),
        F.max(F.when(F.col("i") == F.col("n") - 1, F.col("_v"))).alias("xn1"),
        F.max(F.when(F.col("i") == F.col("n"), F.col("_v"))).alias("xn"),
    )
    # Each step is its own projection so that every intermediate (normal scores,
    # weights, W) is computed once and referenced by name afterwards.
    nn = F.col("n").cast("double")
    step = sums.withColumns({
        "_rsn": 1.0 / F.sqrt(nn),
        "_m1": normal_quantile(F.lit(0.625) / (nn + 0.25)),
        "_m2": normal_quantile(F.lit(1.625) / (nn + 0.25)),
        "_ssumm2": F.sqrt(F.col("summ2")),
        "_ssq": F.col("s_xx") - F.try_divide(F.col("s_x") * F.col("s_x"), nn),
    })
    step = step.withColumns({
        "_a1": _poly(_SW_C1, F.col("_rsn")) - F.try_divide(F.col("_m1"), F.col("_ssumm2")),
        "_a2": _poly(_SW_C2, F.col("_rsn")) - F.try_divide(F.col("_m2"), F.col("_ssumm2")),
    })
    m1, m2, a1, a2 = F.col("_m1"), F.col("_m2"), F.col("_a1"), F.col("_a2")
    step = step.withColumns({
        "_fac_big": F.sqrt(F.try_divide(F.col("summ2") - 2 * m1 * m1 - 2 * m2 * m2, 1 - 2 * a1 * a1 - 2 * a2 * a2)),
        "_fac_small": F.sqrt(F.try_divide(F.col("summ2") - 2 * m1 * m1, 1 - 2 * a1 * a1)),
    })
    # Weighted sum sum(a_i x_(i)); weights are antisymmetric, lower half negative.
    spread_x = F.col("xn") - F.col("x1")
    num_big = a1 * spread_x + a2 * (F.col("xn1") - F.col("x2")) + F.try_divide(F.col("s_mid"), F.col("_fac_big"))
    num_small = a1 * spread_x + F.try_divide(F.col("s_mid") + F.col("s_second"), F.col("_fac_small"))
    num3 = F.sqrt(F.lit(0.5)) * spread_x
    step = step.withColumn("_num", F.when(F.col("n") == 3, num3).when(F.col("n") <= 5, num_small).otherwise(num_big))
    w_raw = F.least(F.lit(1.0), F.try_divide(F.col("_num") * F.col("_num"), F.col("_ssq")))
    w = F.when(F.col("n") < 3, F.lit(None).cast("double")).when(F.col("xn") == F.col("x1"), F.lit(1.0)).otherwise(w_raw)
    out = step.select(*by, "n", w.alias("w"))
    # p-value: normalising transform of ln(1 - W).
    out = out.withColumns({"_y": F.log(1 - F.col("w")), "_lnn": F.log(F.col("n").cast("double")), "_nd": F.col("n").cast("double")})
    y, lnn, nd = F.col("_y"), F.col("_lnn"), F.col("_nd")
    out = out.withColumn("_gamma", _poly(_SW_G, nd))
    small_z = F.try_divide(-F.log(F.col("_gamma") - y) - _poly(_SW_C3, nd), F.exp(_poly(_SW_C4, nd)))
    large_z = F.try_divide(y - _poly(_SW_C5, lnn), F.exp(_poly(_SW_C6, lnn)))
    z = F.when(F.col("n") <= 11, small_z).otherwise(large_z)
    out = out.withColumn("_z", F.when((F.col("n") > 3) & (F.col("w") < 1.0), z))
    out = out.withColumn("_tail", normal_upper_tail(F.col("_z")))
    p3 = F.greatest(F.lit(0.0), F.lit(6.0 / math.pi) * (F.asin(F.sqrt(F.col("w"))) - F.lit(math.pi / 3.0)))
    p = (
        F.when(F.col("n") < 3, F.lit(None).cast("double"))
        .when(F.col("w") >= 1.0, F.lit(1.0))
        .when(F.col("n") == 3, p3)
        .when((F.col("n") <= 11) & (y >= F.col("_gamma")), F.lit(0.0))
        .otherwise(F.col("_tail"))
    )
    return out.select(
        *by, F.col("n").cast("bigint").alias("n"), "w", p.alias("p_value"),
        (F.col("n") <= max_calibrated).alias("calibrated"),
    )


def mann_whitney(df: DataFrame, by: Sequence[str], value: str, klass: str) -> DataFrame:
    """Mann-Whitney U of class 0 against class 1 with tie and continuity correction.

    Midranks come from a running sum of counts over distinct values; U, the
    tie-corrected standard deviation, z and the two-sided p-value (capped at 1)
    follow from one aggregate.  A class of size 0 gives NULL u and p.
    """
    counts = _value_counts(df, by, value, klass)
    w_val = Window.partitionBy(*by).orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("_before", F.coalesce(F.sum("_t").over(w_val), F.lit(0)))
    midrank = F.col("_before").cast("double") + (F.col("_t").cast("double") + 1.0) / 2.0
    t = F.col("_t").cast("double")
    agg = ranked.groupBy(*by).agg(
        F.sum("_c0").alias("n0"),
        F.sum("_c1").alias("n1"),
        F.sum(F.col("_c0").cast("double") * midrank).alias("r0"),
        F.sum(t * t * t - t).alias("ties"),
    )
    n0, n1 = F.col("n0").cast("double"), F.col("n1").cast("double")
    n = n0 + n1
    u = F.col("r0") - n0 * (n0 + 1) / 2.0
    var = n0 * n1 / 12.0 * ((n + 1) - F.try_divide(F.col("ties"), n * (n - 1)))
    sd = F.sqrt(var)
    z = F.when(sd > 0, F.try_divide(F.abs(u - n0 * n1 / 2.0) - 0.5, sd))
    both = (F.col("n0") > 0) & (F.col("n1") > 0)
    out = agg.select(
        *by,
        F.col("n0").cast("bigint").alias("n0"),
        F.col("n1").cast("bigint").alias("n1"),
        F.when(both, u).alias("u"),
        F.when(both, z).alias("z"),
        both.alias("_both"),
        (sd > 0).alias("_spread"),
    )
    p = F.when(~F.col("_both"), F.lit(None).cast("double")).when(~F.col("_spread"), F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), 2.0 * normal_upper_tail(F.col("z")))
    )
    return out.select(*by, "n0", "n1", "u", "z", p.alias("p_value"))
