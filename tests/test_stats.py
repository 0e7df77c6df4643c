import math
import random
import statistics

from pyspark.sql import functions as F

from filingscope.operators import profile, stats


def _poly(c, x):
    return sum(ci * x**i for i, ci in enumerate(c))


def shapiro_row_by_row(values):
    """Row-by-row Shapiro-Wilk (Royston 1995) over a sorted sample, for comparison."""
    x = sorted(values)
    n = len(x)
    nd = statistics.NormalDist()
    if n == 3:
        a = [-math.sqrt(0.5), 0.0, math.sqrt(0.5)]
    else:
        m = [nd.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
        summ2 = sum(v * v for v in m)
        ssumm2 = math.sqrt(summ2)
        rsn = 1 / math.sqrt(n)
        a1 = _poly([0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056], rsn) - m[0] / ssumm2
        a = [0.0] * n
        if n > 5:
            a2 = -m[1] / ssumm2 + _poly([0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633], rsn)
            fac = math.sqrt((summ2 - 2 * m[0] ** 2 - 2 * m[1] ** 2) / (1 - 2 * a1 ** 2 - 2 * a2 ** 2))
            a[1], a[-2] = -a2, a2
            lo = 2
        else:
            fac = math.sqrt((summ2 - 2 * m[0] ** 2) / (1 - 2 * a1 ** 2))
            lo = 1
        a[0], a[-1] = -a1, a1
        for i in range(lo, n - lo):
            a[i] = m[i] / fac
    mean = sum(x) / n
    w = sum(ai * xi for ai, xi in zip(a, x)) ** 2 / sum((v - mean) ** 2 for v in x)
    w = min(w, 1.0)
    if n == 3:
        p = max(0.0, 6 / math.pi * (math.asin(math.sqrt(w)) - math.pi / 3))
        return w, p
    y = math.log(1 - w)
    if n <= 11:
        g = -2.273 + 0.459 * n
        y = -math.log(g - y)
        mu = _poly([0.5440, -0.39978, 0.025054, -6.714e-4], n)
        s = math.exp(_poly([1.3822, -0.77857, 0.062767, -0.0020322], n))
    else:
        ln = math.log(n)
        mu = _poly([-1.5861, -0.31082, -0.083751, 0.0038915], ln)
        s = math.exp(_poly([-0.4803, -0.082676, 0.0030302], ln))
    return w, 0.5 * math.erfc(((y - mu) / s) / math.sqrt(2))


def test_normal_quantile_matches_python(spark):
    ps = [1e-12, 1e-6, 0.001, 0.02425, 0.1, 0.3, 0.5, 0.7, 0.9, 0.97575, 0.999, 1 - 1e-9]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r["q"] for r in df.select(stats.normal_quantile(F.col("p")).alias("q")).collect()]
    nd = statistics.NormalDist()
    for p, q in zip(ps, got):
        assert abs(q - nd.inv_cdf(p)) < 1e-9 * max(1.0, abs(q))


def test_shapiro_wilk_against_row_by_row(spark):
    rng = random.Random(3)
    groups = {"tiny": [1, 2, 3], "four": [1, 5, 2, 8], "five": [3, 3, 4, 9, 1], "ties": [rng.randint(1, 6) for _ in range(40)],
              "skew": [int(rng.expovariate(0.01)) for _ in range(300)], "normal": [round(rng.gauss(100, 15)) for _ in range(500)],
              "two": [1, 2], "flat": [7, 7, 7, 7]}
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r["g"]: r for r in stats.shapiro_wilk(df, ["g"], "v").collect()}
    for g, vs in groups.items():
        r = got[g]
        assert r["n"] == len(vs)
        if g == "two":
            assert r["w"] is None and r["p_value"] is None
            continue
        if g == "flat":
            assert (r["w"], r["p_value"]) == (1.0, 1.0)
            continue
        w, p = shapiro_row_by_row(vs)
        assert abs(r["w"] - w) < 1e-9, g
        assert abs(r["p_value"] - p) < 1e-7, g
    assert got["tiny"]["w"] == 1.0
    assert got["skew"]["p_value"] < 0.001 < got["normal"]["p_value"]


def test_mann_whitney_example_and_formula(spark):
    rows = [("f", 1, 0), ("f", 2, 0), ("f", 2, 0), ("f", 2, 1), ("f", 3, 1), ("f", 4, 1), ("g", 5, 0)]
    df = spark.createDataFrame(rows, "g string, v int, c int")
    got = {r["g"]: r for r in stats.mann_whitney(df, ["g"], "v", "c").collect()}
    f = got["f"]
    assert f["u"] == 1.0 and (f["n0"], f["n1"]) == (3, 3)
    n0 = n1 = 3
    n = 6
    ties = 3**3 - 3
    sd = math.sqrt(n0 * n1 / 12 * (n + 1 - ties / (n * (n - 1))))
    z = (abs(1 - n0 * n1 / 2) - 0.5) / sd
    assert abs(f["z"] - z) < 1e-12
    assert abs(f["p_value"] - min(1.0, math.erfc(z / math.sqrt(2)))) < 1e-12
    assert got["g"]["u"] is None and got["g"]["p_value"] is None


def test_describe_example(spark):
    df = spark.createDataFrame([("a", v) for v in [1, 2, 4, 10]] + [("b", 5)], "g string, v int")
    got = {r["g"]: r for r in profile.describe_numeric(df, ["g"], "v").collect()}
    a = got["a"]
    assert (a["q25"], a["q50"], a["q75"]) == (1.75, 3.0, 5.5)
    assert abs(a["std"] - 4.0311) < 1e-4 and a["n"] == 4
    assert got["b"]["std"] is None


def test_histogram_example_and_constant(spark):
    df = spark.createDataFrame([("10-Q", 0), ("10-Q", 5), ("10-Q", 10), ("10-K", 7), ("10-K", 7)], "f string, v int")
    got = {(r["f"], r["bin"]): r for r in profile.histogram(df, "f", "v", {"10-Q": 2, "10-K": 3}).collect()}
    assert [got[("10-Q", i)]["n"] for i in range(2)] == [1, 2]
    assert [got[("10-K", i)]["n"] for i in range(3)] == [0, 2, 0]
    assert got[("10-K", 0)]["lower"] == 6.5 and got[("10-K", 2)]["upper"] == 7.5


def test_box_stats(spark):
    vals = [1, 2, 3, 4, 5, 6, 7, 8, 100]
    df = spark.createDataFrame([("a", v) for v in vals], "g string, v int")
    r = profile.box_stats(df, ["g"], "v").first()
    assert (r["q1"], r["median"], r["q3"], r["iqr"]) == (3.0, 5.0, 7.0, 4.0)
    assert (r["whisker_low"], r["whisker_high"], r["n_outliers"]) == (1.0, 8.0, 1)


def test_approx_quantiles_rank_error(spark):
    vals = list(range(1, 1001))
    df = spark.createDataFrame([("a", v) for v in vals], "g string, v int")
    for r in profile.approx_quantiles(df, "g", "v", [0.01, 0.5, 0.99]).collect():
        target = math.ceil(r["p"] * 1000)
        assert abs(r["value"] - target) <= 10 and r["n"] == 1000


def test_describe_dates_midday_quartiles_and_rounding(spark):
    import datetime as dt

    days = [dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 1, 4), dt.date(2020, 1, 5)]
    df = spark.createDataFrame([("10-K", d) for d in days], "report_type string, publication_date date")
    r = profile.describe_dates(df, ["report_type"], "publication_date").first()
    utc = dt.timezone.utc

    def as_utc(ts):
        return ts.replace(tzinfo=utc) if ts.tzinfo is None else ts.astimezone(utc)

    start = dt.datetime(2020, 1, 1, tzinfo=utc)
    assert r["n"] == 4
    assert as_utc(r["min"]) == start and as_utc(r["max"]) == start + dt.timedelta(days=4)
    # Quartile positions 0.75, 1.5, 2.25 between the ordered days.
    assert as_utc(r["q25"]) == start + dt.timedelta(hours=18)
    assert as_utc(r["q50"]) == start + dt.timedelta(days=2)
    assert as_utc(r["q75"]) == start + dt.timedelta(days=3, hours=6)
    assert as_utc(r["mean"]) == start + dt.timedelta(days=2)
