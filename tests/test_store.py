import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from filingscope.operators.keyed import insert_if_absent
from filingscope.plans import runs
from filingscope.plans.ingest import KeyedStore

ROWS = "ticker string, close double, at int"


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_second_load_adds_nothing(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), ["ticker"])
    batch = spark.createDataFrame([("A", 1.0, 2), ("A", 2.0, 1), ("B", 3.0, 1)], ROWS)
    for _ in range(2):
        store.append(insert_if_absent(store.current(batch.schema), batch, ["ticker"], [F.col("at")]))
    rows = [("A", 2.0, 1), ("B", 3.0, 1)]
    assert _rows(store.current(batch.schema)) == rows
    changed = spark.createDataFrame([("A", 9.0, 0)], ROWS)
    store.append(store.absent(changed))
    assert _rows(store.current(batch.schema)) == rows


def test_a_load_stopped_halfway_is_completed_by_the_next(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), ["ticker"])
    first, second = (spark.createDataFrame([row], ROWS) for row in (("A", 1.0, 1), ("B", 2.0, 2)))
    reject = spark.createDataFrame([("C",)], "ticker string")
    store.append(first)
    broken = second.withColumn("close", F.raise_error(F.lit("stopped")).cast("double"))
    with pytest.raises(Exception, match="stopped"):
        store.append(broken, reject)
    assert _rows(store.current(first.schema)) == [("A", 1.0, 1)]
    assert _rows(store.rejects(reject.schema)) == []
    for _ in range(2):
        store.append(store.absent(second), reject)
    assert _rows(store.current(first.schema)) == [("A", 1.0, 1), ("B", 2.0, 2)]
    assert _rows(store.rejects(reject.schema)) == [("C",)]


LOADS = """
import sys
from pyspark.sql import SparkSession
from filingscope.plans import runs
spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[2]).config(
    "spark.sql.session.timeZone", "UTC").config("spark.sql.shuffle.partitions", "4").getOrCreate()
for job in ("ingest_companies", "ingest_quotes", "quote_insert_if_absent", "ingest_filings"):
    print("rows", job, [getattr(runs, job)(spark, sys.argv[1]).count() for _ in range(2)])
"""


def test_tables_last_between_sessions(data_dir, tmp_path):
    """Two sessions load twice each; only the first load adds rows, and all see the same tables."""
    command = [sys.executable, "-c", LOADS, f"{data_dir}/sf0.001", str(tmp_path)]
    seen = []
    for _ in range(2):
        done = subprocess.run(command, capture_output=True, text=True, timeout=600, check=True)
        seen.append([line for line in done.stdout.splitlines() if line.startswith("rows")])
    assert seen[0] == seen[1] and len(seen[0]) == 4
    assert all(first == second for first, second in (eval(line.split(maxsplit=2)[2]) for line in seen[0]))


def test_payload_quotes_join_the_quotes_table(spark, tmp_path):
    """Made-up prices: a stored day keeps its bar, a new day is added, and a day without a date is added once."""
    body = '{"Time Series (Daily)": {"2024-01-02": {"4. close": "9"}, "2024-01-03": {"4. close": "8"}, "someday": {"4. close": "7"}}}'
    spark.sql("select 'A' ticker, date'2024-01-02' quote_date, 1d open, 1d high, 1d low, 1d close, 1L volume, timestamp'2024-01-02 20:00:00' loaded_at").write.parquet(f"{tmp_path}/quote_bars.parquet")
    payload = spark.createDataFrame([("A", 200, body)], "ticker string, http_status int, body string").withColumn("fetched_at", F.lit("2024-01-04").cast("timestamp"))
    payload.write.parquet(f"{tmp_path}/quote_payloads.parquet")
    for _ in range(2):
        added = runs.quote_insert_if_absent(spark, str(tmp_path))
        assert sorted((str(r.quote_date), r.close) for r in added.collect()) == [("2024-01-03", 8.0), ("None", 7.0)]
    assert sorted((str(r.quote_date), r.close) for r in runs.ingest_quotes(spark, str(tmp_path)).collect()) == [("2024-01-02", 1.0), ("2024-01-03", 8.0)]
