import datetime as dt
import random

from pyspark.sql import functions as F

from filingscope.functions.labels import CLOSE_NAMES, LABEL_NAMES, REPORT_KEY
from filingscope.operators.asof import asof_backward, asof_forward
from filingscope.plans import panel

D = dt.date


def quotes_aaa(spark):
    rows = [("AAA", D(2024, 1, 4), 100.0), ("AAA", D(2024, 1, 5), 150.0), ("AAA", D(2024, 1, 8), 101.0),
            ("AAA", D(2024, 1, 9), 99.0), ("AAA", D(2024, 1, 16), 100.2)]
    return spark.createDataFrame(rows, "ticker string, quote_date date, close double")


def reports(spark, dates, ticker="AAA"):
    rows = [(ticker, "10-Q", d, d - dt.timedelta(days=40)) for d in dates]
    return spark.createDataFrame(rows, "ticker string, report_type string, publication_date date, report_date date")


def test_worked_example(spark):
    r = reports(spark, [D(2024, 1, 5), D(2024, 1, 6), D(2024, 1, 4)])
    closes = panel.panel_closes(r, quotes_aaa(spark))
    lab = panel.add_labels(closes)
    got = {row["publication_date"]: row for row in lab.collect()}
    fri = got[D(2024, 1, 5)]
    assert [fri[c] for c in CLOSE_NAMES] == [100.0, 101.0, 99.0, 100.2, None]
    assert [fri[c] for c in LABEL_NAMES] == [1, 0, 1, 0, 1, -1, 0, 0]
    sat = got[D(2024, 1, 6)]
    assert [sat[c] for c in CLOSE_NAMES] == [150.0, 101.0, 100.2, None, None]
    assert [sat[c] for c in LABEL_NAMES] == [0, 0, 0, 0, -1, -1, 0, 0]
    first = got[D(2024, 1, 4)]
    assert first["close_day_before"] is None and first["close_day_after_1"] == 150.0
    assert panel.labelled_panel(closes).count() == 2


def test_null_close_on_matched_day_stays_null(spark):
    q = spark.createDataFrame([("B", D(2024, 1, 2), 10.0), ("B", D(2024, 1, 3), None), ("B", D(2024, 1, 5), 12.0)],
                              "ticker string, quote_date date, close double")
    r = reports(spark, [D(2024, 1, 4)], "B")
    row = panel.panel_closes(r, q).first()
    assert row["close_day_before"] is None
    assert row["close_day_after_1"] == 12.0


def test_missing_ticker_gives_nulls(spark):
    row = panel.panel_closes(reports(spark, [D(2024, 1, 5)], "ZZZ"), quotes_aaa(spark)).first()
    assert all(row[c] is None for c in CLOSE_NAMES)


def test_asof_matches_brute_force(spark):
    rng = random.Random(7)
    quotes, events = [], []
    for t in ["A", "B", "C"]:
        days = sorted(rng.sample(range(0, 400), 120))
        quotes += [(t, D(2020, 1, 1) + dt.timedelta(days=d), float(rng.randint(1, 100))) for d in days]
        events += [(t, D(2020, 1, 1) + dt.timedelta(days=rng.randint(-20, 420))) for _ in range(60)]
    events.append(("D", D(2020, 5, 1)))
    q = spark.createDataFrame(quotes, "ticker string, quote_date date, close double")
    e = spark.createDataFrame(events, "ticker string, publication_date date").dropDuplicates()
    back = {(r["ticker"], r["publication_date"]): (r["quote_date_before"], r["close"]) for r in asof_backward(e, q, "ticker", "publication_date", "quote_date", ["close"]).collect()}
    fwd = {(r["ticker"], r["publication_date"]): (r["quote_date_after"], r["close"]) for r in asof_forward(e, q, "ticker", "publication_date", "quote_date", ["close"], 3).collect()}
    for (t, p) in set((t, p) for t, p in events):
        before = [(d, c) for tt, d, c in quotes if tt == t and d < p]
        after = [(d, c) for tt, d, c in quotes if tt == t and d > p + dt.timedelta(days=3)]
        assert back[(t, p)] == (max(before) if before else (None, None))
        assert fwd[(t, p)] == (min(after) if after else (None, None))


def test_labels_rounding_zero_and_nan(spark):
    from filingscope.functions.labels import deadband_label, direction_label

    rows = [(100.5, 100.0), (99.5, 100.0), (1.0, 0.0), (float("nan"), 100.0), (120.0, float("nan")), (None, 5.0), (5.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = df.select(direction_label(F.col("a"), F.col("b")).alias("d"), deadband_label(F.col("a"), F.col("b")).alias("p")).collect()
    assert [(r["d"], r["p"]) for r in got] == [(1, 0), (0, -1), (0, 0), (0, 0), (0, 0), (0, 0), (0, 0)]


def test_order_by_publication_positions(spark):
    rows = [("T%d" % (i % 3), "10-Q", D(2020, 1, 1) + dt.timedelta(days=i % 5), D(2019, 12, 1), float(i)) for i in range(30)]
    df = spark.createDataFrame(rows, "ticker string, report_type string, publication_date date, report_date date, close_day_before double")
    df = df.dropDuplicates(REPORT_KEY)
    for c in CLOSE_NAMES[1:]:
        df = df.withColumn(c, F.lit(None).cast("double"))
    out = panel.order_by_publication(df).collect()
    expected = sorted(out, key=lambda r: (r["publication_date"], r["ticker"], r["report_type"], r["report_date"]))
    assert [r["row_index"] for r in expected] == list(range(len(out)))
