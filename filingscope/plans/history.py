"""Landed data loaded year by year into lasting tables, with a log of what each year brought."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingscope.functions.labels import REPORT_KEY
from filingscope.plans import ingest
from filingscope.plans.runs import COMPANY_SCHEMA, QUOTE_SCHEMA, REPORT_SCHEMA
from filingscope.session import table_folder, work_folder
from filingscope.sources.filings import read_filings
from filingscope.sources.payloads import parse_quotes, rejected_quote_payloads
from filingscope.tables import LandedTables

# What the lasting tables hold besides the columns of their rows.
LOAD_COLUMNS = [T.StructField("load_year", T.IntegerType()), T.StructField("loaded_on", T.DateType())]


def _within(at: str, year: int | None) -> Column:
    """Rows of a UTC calendar year as a time range, which Parquet scans can skip by; no year: rows without a time."""
    if year is None:
        return F.col(at).isNull()
    start, end = (dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc) for y in (year, year + 1))
    return (F.col(at) >= F.lit(start)) & (F.col(at) < F.lit(end))


def _dealt_by_year(rows: DataFrame, purpose: str) -> Callable[[int | None], DataFrame]:
    """Write ``rows`` once with a folder for each ``load_year``, and read single years from there."""
    path = work_folder(rows.sparkSession, purpose)
    rows.hint("rebalance", F.col("load_year")).write.partitionBy("load_year").parquet(path)
    dealt = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return lambda year: dealt.where(F.col("load_year").eqNullSafe(F.lit(year).cast("int"))).drop("load_year")


def _load(
    store: ingest.KeyedStore,
    schema: T.StructType,
    landed: list[tuple[DataFrame, str]],
    batch: Callable[[int | None, DataFrame], tuple[DataFrame, DataFrame]],
    run_date: dt.date,
) -> DataFrame:
    """Append each year's new rows in order of time; return the whole table.

    ``batch(year, stored)`` gives the rows to add and the rejected ones.
    """
    schema = T.StructType(schema.fields + LOAD_COLUMNS)
    years = {row[0] for rows, at in landed for row in rows.select(F.year(at)).distinct().collect()}
    for year in sorted(years, key=lambda y: (y is not None, y)):
        new, rejects = batch(year, store.current(schema))
        stamp = {"load_year": F.lit(year).cast("int"), "loaded_on": F.lit(run_date)}
        store.append(new.withColumns(stamp).select(*schema.names), rejects)
    return store.current(schema)


def _entries(table: str, year: Column, rows: DataFrame, added: Column | int = 0, known: Column | int = 0, rejected: Column | int = 0) -> DataFrame:
    """What each row adds to the counts of its table and year."""
    counts = {"n_added": added, "n_known": known, "n_rejected": rejected}
    values = [(v if isinstance(v, Column) else F.lit(v)).cast("long").alias(name) for name, v in counts.items()]
    return rows.select(F.lit(table).alias("table_name"), year.cast("int").alias("load_year"), *values)


def load_history(spark: SparkSession, source: str, folder: str | None = None, run_date: dt.date | None = None) -> DataFrame:
    """Rows added, already known and rejected per table and year of landing.

    Companies, quotes and reports are kept in ``folder`` (by default one that
    belongs to ``source``) and stamped with ``run_date`` (by default today).  A
    stored row never changes, and loading the same data again adds nothing and
    returns the same log.  Companies are loaded first, as filings are matched to them.

    Quotes and reports are compared with each other and with the stored ones once,
    for all years; a year's run then only reads what it adds.
    """
    tables = LandedTables(spark, source)
    folder = folder or table_folder(spark, source, "history")
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()

    fetched = tables.company_payloads()
    companies = _load(
        ingest.KeyedStore(spark, f"{folder}/companies", ["ticker"]),
        COMPANY_SCHEMA,
        [(fetched, "fetched_at")],
        lambda year, stored: ingest.ingest_companies(fetched.where(_within("fetched_at", year)), stored),
        run_date,
    )

    bars, series = tables.quote_bars(), tables.quote_payloads()

    quote_store = ingest.KeyedStore(spark, f"{folder}/quotes", ingest.QUOTE_KEY)
    new_quotes = _dealt_by_year(quote_store.absent(ingest.merge_quotes(bars, parse_quotes(series), yearly=True)), "history-quotes")

    def quote_batch(year: int | None, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
        return new_quotes(year), rejected_quote_payloads(series.where(_within("fetched_at", year)))

    quotes = _load(quote_store, QUOTE_SCHEMA, [(bars, "loaded_at"), (series, "fetched_at")], quote_batch, run_date)

    filings = read_filings(tables.filing_files())
    checked = work_folder(spark, "history-candidates")
    ingest.validate_reports(filings, ingest.cik_lookup(companies, tables.study_universe())).write.parquet(checked)
    candidates = spark.read.parquet(checked)

    report_store = ingest.KeyedStore(spark, f"{folder}/reports", REPORT_KEY)
    winners = report_store.absent(ingest.winning_files(candidates)).select(*REPORT_KEY, "path", F.year("modified_at").alias("load_year"))
    new_reports = _dealt_by_year(winners.join(filings.select("path", F.col("content").alias("full_content")), "path"), "history-reports")

    def report_batch(year: int | None, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
        rejected = candidates.where(_within("modified_at", year) & ~F.col("valid"))
        return new_reports(year), rejected.select("path", "ticker", *REPORT_KEY[1:], "reasons")

    reports = _load(report_store, REPORT_SCHEMA, [(candidates, "modified_at")], report_batch, run_date)

    valid = F.col("valid")
    log = _entries("companies", F.year("fetched_at"), ingest.checked_companies(fetched), known=valid, rejected=~valid)
    log = log.union(_entries("quotes", F.year("loaded_at"), bars, known=1))
    log = log.union(_entries("quotes", F.year("fetched_at"), parse_quotes(series), known=1))
    log = log.union(_entries("quotes", F.year("fetched_at"), rejected_quote_payloads(series), rejected=1))
    log = log.union(_entries("reports", F.year("modified_at"), candidates, known=valid, rejected=~valid))
    for name, table in (("companies", companies), ("quotes", quotes), ("reports", reports)):
        log = log.union(_entries(name, F.col("load_year"), table, added=1, known=-1))
    return log.groupBy("table_name", "load_year").agg(*(F.sum(c).alias(c) for c in ("n_added", "n_known", "n_rejected")))
