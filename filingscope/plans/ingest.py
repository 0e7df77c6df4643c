"""Ingest jobs: landed payloads and files into the companies, quotes and reports tables.

Each job returns the rows it would add to its keyed table; ``KeyedStore`` applies
them with insert-if-absent semantics so reruns and restarts add nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingscope.functions.filings import cik_windows, header_fields, parse_compact_date
from filingscope.operators.keyed import first_per_key, insert_if_absent, max_length_rule, not_null_rule, validate_rows
from filingscope.sources.filings import read_filings
from filingscope.sources.payloads import COMPANY_COLUMNS, QUOTE_COLUMNS, parse_companies, parse_quotes

# Length limits of the companies table, in characters (description is unbounded).
COMPANY_LIMITS: dict[str, int] = {
    "ticker": 30,
    "asset_type": 50,
    "name": 50,
    "cik": 20,
    "exchange": 50,
    "currency": 10,
    "country": 50,
    "sector": 200,
    "industry": 200,
    "address": 200,
    "fiscal_year_end": 20,
}

# Length limits of the reports table key columns.
REPORT_LIMITS: dict[str, int] = {"report_type": 10, "ticker": 20}

REPORT_KEY = ["ticker", "report_type", "publication_date", "report_date"]
QUOTE_KEY = ["ticker", "quote_date"]
QUOTE_VALUES = ["open", "high", "low", "close", "volume"]


# ---------------------------------------------------------------- companies


def company_rules() -> list:
    """Every kept field must be present and within its length limit."""
    return [not_null_rule(c) for c in COMPANY_COLUMNS] + [max_length_rule(c, n) for c, n in COMPANY_LIMITS.items()]


def checked_companies(payloads: DataFrame) -> DataFrame:
    """Every decoded company payload with the rules that it breaks."""
    return validate_rows(parse_companies(payloads, keep=("body",)), company_rules())


def ingest_companies(payloads: DataFrame, existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Companies to insert and rejected payloads.

    Candidates are status-200 payloads holding ``Symbol``; a candidate with a
    missing field or a value over its length limit is rejected with reasons.
    Among valid candidates of a ticker the earliest ``fetched_at`` wins, ties by
    the smallest body.  Tickers already in ``existing`` are never updated.
    """
    checked = checked_companies(payloads)
    valid = checked.where("valid").select(*COMPANY_COLUMNS, "fetched_at", "body")
    rejects = checked.where(~F.col("valid")).select("ticker", "fetched_at", "reasons")
    target = existing.select("ticker") if existing is not None else valid.select("ticker").limit(0)
    new_rows = insert_if_absent(target, valid, ["ticker"], [F.col("fetched_at"), F.col("body")])
    return new_rows.select(*COMPANY_COLUMNS), rejects


# ---------------------------------------------------------------- quotes


def clean_bars(bars: DataFrame) -> DataFrame:
    """Landed bars with NaN prices turned into NULL."""
    fixed = {c: F.when(~F.isnan(c), F.col(c)) for c in ["open", "high", "low", "close"]}
    return bars.withColumns(fixed)


def quote_order(source_rank, at) -> list:
    """Preference order of competing quotes for one key (smallest wins).

    Landed bars (rank 0) beat payload rows (rank 1); then the earliest load or
    fetch; then the greater close, NULL closes last.
    """
    return [source_rank, at, F.col("close").isNull(), -F.col("close")]


def merge_quotes(bars: DataFrame, payload_rows: DataFrame, yearly: bool = False) -> DataFrame:
    """One quote per ``(ticker, quote_date)`` from landed bars and parsed payload rows.

    A key present in the bars takes the bar with the earliest ``loaded_at``;
    otherwise the payload row with the earliest ``fetched_at``, ties by the
    greater close, NULL closes last.  With ``yearly``, only rows that landed in
    the key's first year compete, and ``load_year`` tells that year.
    """
    b = clean_bars(bars).select(*QUOTE_COLUMNS, F.lit(0).alias("_src"), F.col("loaded_at").alias("_at"))
    p = payload_rows.select(*QUOTE_COLUMNS, F.lit(1).alias("_src"), F.col("fetched_at").alias("_at"))
    both = b.unionByName(p).where(F.col("ticker").isNotNull() & F.col("quote_date").isNotNull())
    year = [F.year("_at").alias("load_year")] if yearly else []
    picked = first_per_key(both, QUOTE_KEY, [*year, *quote_order(F.col("_src"), F.col("_at"))])
    return picked.select(*QUOTE_COLUMNS, *year)


def stored_quotes(bars: DataFrame) -> DataFrame:
    """Landed bars reduced to one row per key: the earliest load, NaN as NULL."""
    b = clean_bars(bars).select(*QUOTE_COLUMNS, F.lit(0).alias("_src"), F.col("loaded_at").alias("_at"))
    return first_per_key(b, QUOTE_KEY, quote_order(F.col("_src"), F.col("_at"))).select(*QUOTE_COLUMNS)


def quotes_to_append(stored: DataFrame, payload_rows: DataFrame) -> DataFrame:
    """Payload quotes whose key is not stored yet; first row of the batch wins."""
    batch = payload_rows.select(*QUOTE_COLUMNS, "fetched_at")
    new_rows = insert_if_absent(stored, batch, QUOTE_KEY, [F.col("fetched_at"), F.col("close").isNull(), -F.col("close")])
    return new_rows.select(*QUOTE_COLUMNS)


def ingest_quotes(bars: DataFrame, payloads: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Quotes to insert: the merge of bars and payloads minus keys already stored."""
    merged = merge_quotes(bars, parse_quotes(payloads))
    if existing is None:
        return merged
    return merged.join(existing.select(*QUOTE_KEY), on=QUOTE_KEY, how="left_anti")


# ---------------------------------------------------------------- filings


def cik_lookup(companies: DataFrame, universe: DataFrame) -> DataFrame:
    """One ticker per CIK among universe companies: the greatest ticker in string order."""
    listed = universe.select("ticker").distinct()
    kept = companies.join(listed, on="ticker", how="left_semi")
    return kept.groupBy("cik").agg(F.max("ticker").alias("ticker"))


def match_filings(filings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Pairs of filing and company whose padded CIK occurs in the file name.

    The name is exploded into its distinct 10-character windows and equi-joined
    with the CIKs (on their first ten characters), then confirmed with a substring
    test, so a CIK longer than ten characters still matches exactly.  The lookup
    side is small in practice; adaptive execution broadcasts it when its measured
    size allows and falls back to a sort-merge join otherwise.  A file's windows
    and the CIKs are both distinct, so each pair is found once.
    """
    keyed = lookup.where(F.length("cik") >= 10).withColumn("_w", F.substring("cik", 1, 10))
    windows = filings.select("path", "file_name", F.explode(cik_windows(F.col("file_name"))).alias("_w"))
    # Parts every file name shares ("edgar_data", "_10-Q_") would be join keys held
    # by every file.  A window can only equal a CIK prefix if each of its
    # characters occurs in some CIK, so windows with any other character are
    # dropped before the shuffle.  The character set is tiny (bounded by the
    # alphabet), so collecting it is safe.
    chars = sorted(
        r[0] for r in keyed.select(F.explode(F.split(F.col("_w"), "")).alias("c")).distinct().collect()
    )
    if chars:
        allowed = "".join("\\" + c if not c.isalnum() else c for c in chars)
        windows = windows.where(F.col("_w").rlike(f"^[{allowed}]{{10}}$"))
    else:
        windows = windows.limit(0)
    matched = windows.join(keyed, on="_w", how="inner").where(F.instr(F.col("file_name"), F.col("cik")) > 0)
    return matched.select("path", "file_name", "cik", "ticker")


def parse_filing_header(filings: DataFrame) -> DataFrame:
    """Form type, filing date text and period text from each file's header lines."""
    extra = [c for c in ("modified_at",) if c in filings.columns]
    return filings.select("path", *extra, header_fields(F.col("content")).alias("header")).select("path", *extra, "header.*")


def parse_header_dates(headers: DataFrame) -> DataFrame:
    """Publication and period dates from the header texts; malformed values are NULL."""
    return headers.withColumn("publication_date", parse_compact_date(F.col("filed_text"))).withColumn(
        "report_date", parse_compact_date(F.col("period_text"))
    )


def report_rules() -> list:
    return [
        not_null_rule("ticker"),
        not_null_rule("report_type"),
        not_null_rule("publication_date"),
        not_null_rule("report_date"),
        max_length_rule("report_type", REPORT_LIMITS["report_type"]),
        max_length_rule("ticker", REPORT_LIMITS["ticker"]),
    ]


def validate_reports(filings: DataFrame, lookup: DataFrame) -> DataFrame:
    """One candidate per (file, matched company) with its header values and failed rules.

    Works on narrow columns only: the header is parsed map-side and the file text
    is not carried through the match join.
    """
    headers = parse_header_dates(parse_filing_header(filings))
    matches = match_filings(filings.select("path", "file_name"), lookup)
    candidates = matches.join(headers, on="path", how="inner")
    return validate_rows(candidates, report_rules())


def winning_files(candidates: DataFrame) -> DataFrame:
    """Per report key, the valid candidate whose file is earliest modified, then smallest path."""
    valid = candidates.where("valid").select(*REPORT_KEY, "path", "modified_at")
    return first_per_key(valid, REPORT_KEY, [F.col("modified_at"), F.col("path")])


def ingest_filings(
    files: DataFrame, companies: DataFrame, universe: DataFrame, existing: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Reports to insert and rejected candidates.

    The header parse, CIK match, validation and deduplication all run on narrow
    rows; the winning files' text is attached by one join on ``path`` at the end,
    so each filing's text crosses the network at most once.
    """
    filings = read_filings(files)
    lookup = cik_lookup(companies, universe)
    candidates = validate_reports(filings, lookup)
    rejects = candidates.where(~F.col("valid")).select("path", "ticker", *REPORT_KEY[1:], "reasons")
    winners = winning_files(candidates)
    if existing is not None:
        winners = winners.join(existing.select(*REPORT_KEY), on=REPORT_KEY, how="left_anti")
    reports = winners.join(filings.select("path", "content"), on="path", how="inner")
    return reports.select(*REPORT_KEY, F.col("content").alias("full_content")), rejects


def report_index(files: DataFrame, companies: DataFrame, universe: DataFrame) -> DataFrame:
    """Narrow reports index: report key plus the path of its winning file."""
    filings = read_filings(files)
    candidates = validate_reports(filings, cik_lookup(companies, universe))
    return winning_files(candidates).select(*REPORT_KEY, "path")


# ---------------------------------------------------------------- keyed store


class KeyedStore:
    """A Parquet table with a unique key that grows by batches and never changes a stored row.

    A batch is a folder of rejected rows and one of accepted rows, written in this
    order.  Spark marks a finished folder with a ``_SUCCESS`` file, and that of the
    accepted rows commits the batch: until then readers see none of it.  A load
    that was stopped halfway is therefore repeated as a whole by the next one.
    """

    def __init__(self, spark, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)

    def _committed(self) -> list[str]:
        """Names of the finished batches."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/table/*/_SUCCESS")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return [status.getPath().getParent().getName() for status in found or []]

    def _read(self, part: str, schema) -> DataFrame:
        folders = [f"{self.root}/{part}/{batch}" for batch in self._committed()]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def current(self, schema) -> DataFrame:
        """The stored rows."""
        return self._read("table", schema)

    def rejects(self, schema) -> DataFrame:
        """The rejected rows of all batches."""
        return self._read("rejects", schema)

    def is_loaded(self) -> bool:
        """Whether any batch has been stored."""
        return bool(self._committed())

    def absent(self, rows: DataFrame) -> DataFrame:
        """The rows whose key is not stored yet."""
        return rows.join(self.current(rows.schema).select(*self.keys), self.keys, "left_anti")

    def append(self, rows: DataFrame, rejects: DataFrame | None = None) -> None:
        """Store a batch.  It may be computed from the table itself.  Rejects stored earlier are not repeated."""
        batch = f"batch={uuid.uuid4().hex}"
        if rejects is None:
            rejects = rows.limit(0)
        else:
            rejects = rejects.exceptAll(self.rejects(rejects.schema))
        rejects.write.parquet(f"{self.root}/rejects/{batch}")
        rows.write.parquet(f"{self.root}/table/{batch}")
