import datetime as dt

from pyspark.sql import functions as F

from filingscope.operators.keyed import first_per_key, insert_if_absent
from filingscope.plans import ingest

D = dt.date
TS = dt.datetime


def test_insert_if_absent_never_updates(spark):
    target = spark.createDataFrame([("A", D(2024, 1, 2), 10.0)], "ticker string, quote_date date, close double")
    batch = spark.createDataFrame(
        [("A", D(2024, 1, 2), 11.0, 1), ("A", D(2024, 1, 3), 12.0, 2), ("A", D(2024, 1, 3), 13.0, 1), (None, D(2024, 1, 3), 1.0, 1)],
        "ticker string, quote_date date, close double, at int",
    )
    new = insert_if_absent(target, batch, ["ticker", "quote_date"], [F.col("at")])
    rows = sorted((r["ticker"] or "", r["quote_date"], r["close"]) for r in new.collect())
    assert rows == [("", D(2024, 1, 3), 1.0), ("A", D(2024, 1, 3), 13.0)]
    stored = target.unionByName(new.where(F.col("ticker").isNotNull()).select(*target.columns))
    again = insert_if_absent(stored, batch.where(F.col("ticker").isNotNull()), ["ticker", "quote_date"], [F.col("at")])
    assert again.count() == 0


def test_first_per_key_ties_break_on_order(spark):
    df = spark.createDataFrame([("k", 2, "b"), ("k", 1, "z"), ("k", 1, "a")], "k string, o int, v string")
    row = first_per_key(df, ["k"], [F.col("o")]).first()
    assert (row["o"], row["v"]) == (1, "a")


def test_merge_quotes_prefers_bars_then_earliest_fetch(spark):
    bars = spark.createDataFrame(
        [("A", D(2024, 1, 2), 1.0, 1.0, 1.0, 10.0, 5, TS(2024, 2, 1)), ("A", D(2024, 1, 2), 1.0, 1.0, 1.0, 11.0, 5, TS(2024, 3, 1)),
         ("A", D(2024, 1, 3), 1.0, 1.0, 1.0, float("nan"), 5, TS(2024, 2, 1))],
        "ticker string, quote_date date, open double, high double, low double, close double, volume bigint, loaded_at timestamp",
    )
    payload = spark.createDataFrame(
        [("A", TS(2024, 1, 1), D(2024, 1, 2), 1.0, 1.0, 1.0, 99.0, 5), ("A", TS(2024, 1, 5), D(2024, 1, 4), 1.0, 1.0, 1.0, 20.0, 5),
         ("A", TS(2024, 1, 5), D(2024, 1, 4), 1.0, 1.0, 1.0, 21.0, 5), ("A", TS(2024, 1, 5), D(2024, 1, 4), 1.0, 1.0, 1.0, None, 5),
         ("A", TS(2024, 1, 9), D(2024, 1, 5), 1.0, 1.0, 1.0, None, 5), ("A", TS(2024, 1, 7), D(2024, 1, 5), 1.0, 1.0, 1.0, None, 6)],
        "ticker string, fetched_at timestamp, quote_date date, open double, high double, low double, close double, volume bigint",
    )
    got = {r["quote_date"]: r for r in ingest.merge_quotes(bars, payload).collect()}
    assert got[D(2024, 1, 2)]["close"] == 10.0
    assert got[D(2024, 1, 3)]["close"] is None
    assert got[D(2024, 1, 4)]["close"] == 21.0
    assert got[D(2024, 1, 5)]["volume"] == 6


def test_match_filings_with_unusual_ciks(spark):
    lookup = spark.createDataFrame(
        [("0009100001", "QB"), ("000000None", "NN"), ("00012-4567", "DASH"), ("12345678901", "LONG")], "cik string, ticker string"
    )
    files = spark.createDataFrame(
        [("a/x_0009100001-08-1.txt", "x_0009100001-08-1.txt"), ("a/y_000000None.txt", "y_000000None.txt"),
         ("a/z_00012-4567_0009100001.txt", "z_00012-4567_0009100001.txt"), ("a/w_9100001.txt", "w_9100001.txt"),
         ("a/v_12345678901.txt", "v_12345678901.txt"), ("a/u_1234567890.txt", "u_1234567890.txt")],
        "path string, file_name string",
    )
    got = sorted((r["path"], r["ticker"]) for r in ingest.match_filings(files, lookup).collect())
    assert got == [("a/v_12345678901.txt", "LONG"), ("a/x_0009100001-08-1.txt", "QB"), ("a/y_000000None.txt", "NN"),
                   ("a/z_00012-4567_0009100001.txt", "DASH"), ("a/z_00012-4567_0009100001.txt", "QB")]
