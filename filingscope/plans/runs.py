"""Runnable jobs: each function takes a session and the folder of landed tables.

Every job reads the landed tables (``<folder>/<table>.parquet``), builds its
result with the library's operators and returns a DataFrame.  Jobs whose
purpose is to write something (datasets per form, CSV snapshots, streaming
ingest) write under a fresh folder in the session's shared checkpoint root and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingscope.functions.filings import header_fields, parse_compact_date
from filingscope.functions.labels import CLOSE_NAMES, LABEL_NAMES, REPORT_KEY, deadband_label, direction_label, HORIZONS
from filingscope.functions.text import (
    alphabetic_tokens as alphabetic_only,
    decode_tokens,
    encode_tokens,
    extract_section,
    flatten_lines as flatten,
    normalize_text as normalize,
    remove_words,
    slice_text as cut,
    split_whitespace,
    word_count,
)
from filingscope.operators import features as feat
from filingscope.operators import profile, stats, terms
from filingscope.operators.embeddings import embed_text, mean_pool_letters
from filingscope.operators.keyed import union_batches as stack_batches
from filingscope.operators.models import classification_report as report_metrics
from filingscope.operators.models import fit_logistic, fit_logistic_penalising_intercept, margins
from filingscope.operators.ranking import hash_split, top_k
from filingscope.operators.words import stop_free_tokens
from filingscope.plans import experiments as exps
from filingscope.plans import ingest as ing
from filingscope.plans import panel as pnl
from filingscope.plans.study import MODEL_FORMS, Study
from filingscope.session import table_folder, work_folder
from filingscope.sources import csv as csvio
from filingscope.sources.payloads import COMPANY_COLUMNS, QUOTE_COLUMNS, company_ciks
from filingscope.sources.payloads import parse_companies as decode_companies
from filingscope.sources.payloads import parse_quotes as decode_quotes
from filingscope.sources.payloads import rejected_quote_payloads
from filingscope.streaming import filings as filing_stream
from filingscope.streaming import quotes as quote_stream
from filingscope.streaming.common import file_source

# Token-count thresholds above which a report counts as long, per form.
LONG_THRESHOLDS = {"10-Q": 50000, "10-K": 110000}
# Histogram bins per form.
HISTOGRAM_BINS = {"10-Q": 35, "10-K": 20}
# Top-term list sizes per form.
TOP_TERMS_K = {"10-Q": 500, "10-K": 400}
# Probabilities of the one-pass length quantiles.
QUANTILE_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
# Word-count columns of the three extracted sections.
SECTION_WORD_COLUMNS = [("mda", "mda_words"), ("market_risk", "market_risk_words"), ("risk_factors", "risk_factors_words")]
# Ranges of n-gram sizes produced for the model text slices.
NGRAM_RANGES = [(1, 1), (2, 2), (3, 3), (1, 2), (1, 3)]

COMPANY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in COMPANY_COLUMNS])
QUOTE_SCHEMA = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("quote_date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in ["open", "high", "low", "close"]]
    + [T.StructField("volume", T.LongType())]
)
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("report_type", T.StringType()),
        T.StructField("publication_date", T.DateType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("full_content", T.StringType()),
    ]
)


# ====================================================================== ingest


def parse_companies(spark: SparkSession, source: str) -> DataFrame:
    """Company overview payloads decoded into the twelve kept fields (no validation)."""
    return decode_companies(Study.open(spark, source).tables.company_payloads())


def pad_cik(spark: SparkSession, source: str) -> DataFrame:
    """Raw and zero-padded CIK of every decoded company payload."""
    return company_ciks(Study.open(spark, source).tables.company_payloads())


def ingest_companies(spark: SparkSession, source: str) -> DataFrame:
    """The companies table loaded from overview payloads, with its rejects written aside."""
    s = Study.open(spark, source)
    store = ing.KeyedStore(spark, table_folder(spark, source, "companies"), ["ticker"])
    _, rejects = ing.ingest_companies(s.tables.company_payloads())
    store.append(store.absent(s.companies), rejects)
    return store.current(COMPANY_SCHEMA)


def parse_quotes(spark: SparkSession, source: str) -> DataFrame:
    """Daily-price payloads unnested to one row per ticker and day."""
    return decode_quotes(Study.open(spark, source).tables.quote_payloads())


def _quotes_table(spark: SparkSession, source: str) -> ing.KeyedStore:
    return ing.KeyedStore(spark, table_folder(spark, source, "quotes"), ing.QUOTE_KEY)


def ingest_quotes(spark: SparkSession, source: str) -> DataFrame:
    """The quotes table: landed bars merged with payload quotes, unique on ticker and date."""
    s = Study.open(spark, source)
    store = _quotes_table(spark, source)
    store.append(store.absent(s.quotes), rejected_quote_payloads(s.tables.quote_payloads()))
    return store.current(QUOTE_SCHEMA).where("ticker is not null and quote_date is not null")


def quote_insert_if_absent(spark: SparkSession, source: str) -> DataFrame:
    """Payload quotes appended to the quotes table beside the landed bars: new keys only, first fetch wins.

    Returns the table's rows that no bar brought, whichever run appended them.
    """
    s = Study.open(spark, source)
    store, bars = _quotes_table(spark, source), ing.stored_quotes(s.tables.quote_bars())
    store.append(store.absent(bars))
    stored = store.current(QUOTE_SCHEMA)
    new = ing.quotes_to_append(stored, s.payload_quotes)
    # rows without a whole key never conflict, so those of an earlier run are known by all of their columns
    keyless = "ticker is null or quote_date is null"
    store.append(new.where(f"not ({keyless})").union(new.where(keyless).exceptAll(stored.where(keyless))))
    return store.current(QUOTE_SCHEMA).join(bars.select(*ing.QUOTE_KEY), ing.QUOTE_KEY, "left_anti")


def union_batches(spark: SparkSession, source: str) -> DataFrame:
    """Landed bars and parsed payload quotes stacked by column name."""
    s = Study.open(spark, source)
    bars = s.tables.quote_bars()
    parsed = s.payload_quotes
    return stack_batches(bars, parsed).select(*QUOTE_COLUMNS, "loaded_at", "fetched_at")


def filter_universe(spark: SparkSession, source: str) -> DataFrame:
    """Quotes of the study universe's tickers only."""
    s = Study.open(spark, source)
    listed = s.tables.study_universe().select("ticker").distinct()
    return s.quotes.join(listed, on="ticker", how="left_semi")


def read_filings(spark: SparkSession, source: str) -> DataFrame:
    """Text files of the filings tree with their names and newline-normalised text."""
    return Study.open(spark, source).filings.select("path", "file_name", "content")


def cik_lookup(spark: SparkSession, source: str) -> DataFrame:
    """One ticker per CIK of the universe's companies."""
    return Study.open(spark, source).cik_lookup


def match_filings(spark: SparkSession, source: str) -> DataFrame:
    """Filing files attached to every universe company whose padded CIK is in the name."""
    s = Study.open(spark, source)
    return ing.match_filings(s.filings.select("path", "file_name"), s.cik_lookup)


def parse_filing_header(spark: SparkSession, source: str) -> DataFrame:
    """Form type, filing date text and period text of every filing file."""
    return ing.parse_filing_header(Study.open(spark, source).filings).select("path", "report_type", "filed_text", "period_text")


def parse_header_dates(spark: SparkSession, source: str) -> DataFrame:
    """Publication and period dates from the header texts, malformed values NULL."""
    headers = ing.parse_filing_header(Study.open(spark, source).filings)
    return ing.parse_header_dates(headers).select("path", "publication_date", "report_date")


def validate_reports(spark: SparkSession, source: str) -> DataFrame:
    """Every (file, company) candidate with its header values and failed rules."""
    c = Study.open(spark, source).candidates
    return c.select("path", "ticker", "report_type", "publication_date", "report_date", "reasons", "valid")


def ingest_filings(spark: SparkSession, source: str) -> DataFrame:
    """The reports table loaded from filing files of universe companies."""
    s = Study.open(spark, source)
    store = ing.KeyedStore(spark, table_folder(spark, source, "reports"), REPORT_KEY)
    rejects = s.candidates.where(~F.col("valid")).select("path", "ticker", *REPORT_KEY[1:], "reasons")
    store.append(store.absent(s.reports), rejects)
    return store.current(REPORT_SCHEMA)


def filing_stream_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Filing files ingested as a stream, then a restart."""
    s = Study.open(spark, source)
    work = work_folder(spark, "filing-stream")
    folder, pattern = file_source(spark, s.tables.path("filing_files"))
    for _ in range(2):
        # The second start is a restart: the checkpoint says every file was seen, so it adds nothing.
        q = filing_stream.start_filing_stream(spark, folder, s.companies, s.tables.study_universe(), work, pattern=pattern)
        q.awaitTermination()
    return filing_stream.reports_from_log(spark, work)


def quote_stream_merge(spark: SparkSession, source: str) -> DataFrame:
    """Daily-price payloads merged into the quotes table as a stream."""
    s = Study.open(spark, source)
    work = work_folder(spark, "quote-stream")
    folder, pattern = file_source(spark, s.tables.path("quote_payloads"))
    for _ in range(2):
        # The second start is a restart over the same checkpoint and adds nothing.
        q = quote_stream.start_quote_stream(spark, folder, work, pattern=pattern)
        q.awaitTermination()
    return quote_stream.quotes_from_log(spark, s.tables.quote_bars(), work)


# ====================================================================== panel


def price_panel(spark: SparkSession, source: str) -> DataFrame:
    """Every report with its text and the closes before and after publication."""
    return Study.open(spark, source).price_panel


def close_before_publication(spark: SparkSession, source: str) -> DataFrame:
    """Per report, the latest quote strictly before publication."""
    s = Study.open(spark, source)
    return pnl.close_before_publication(s.report_index, s.quotes)


def close_after_publication(spark: SparkSession, source: str) -> DataFrame:
    """Per report and horizon offset, the earliest quote strictly after publication plus the offset."""
    s = Study.open(spark, source)
    return pnl.close_after_publication(s.report_index, s.quotes)


def direction_labels(spark: SparkSession, source: str) -> DataFrame:
    """Up/not-up labels per horizon for every report."""
    c = Study.open(spark, source).closes
    return c.select(*REPORT_KEY, *[direction_label(F.col(f"close_day_after_{h}"), F.col("close_day_before")).alias(f"target_{h}") for h in HORIZONS])


def deadband_labels(spark: SparkSession, source: str) -> DataFrame:
    """Up/flat/down labels per horizon with a half-percent dead band, for every report."""
    c = Study.open(spark, source).closes
    return c.select(*REPORT_KEY, *[deadband_label(F.col(f"close_day_after_{h}"), F.col("close_day_before")).alias(f"target_{h}_p") for h in HORIZONS])


def labelled_panel(spark: SparkSession, source: str) -> DataFrame:
    """Priced reports with five closes and eight labels."""
    return Study.open(spark, source).labelled_panel


def drop_unpriced(spark: SparkSession, source: str) -> DataFrame:
    """Reports that have a close before publication."""
    return pnl.drop_unpriced(Study.open(spark, source).closes).select(*REPORT_KEY, *CLOSE_NAMES)


def order_by_publication(spark: SparkSession, source: str) -> DataFrame:
    """Priced reports with their 0-based position in publication order."""
    return pnl.order_by_publication(pnl.drop_unpriced(Study.open(spark, source).closes))


def label_agreement(spark: SparkSession, source: str) -> DataFrame:
    """How the up/not-up and dead-band labels of each horizon cross-tabulate, per form.

    One row per (report_type, horizon, target, target_p) that occurs among the
    priced reports, with its count: shows how many "not up" reports the dead
    band calls flat rather than down, and how many small rises it calls flat.
    """
    lp = Study.open(spark, source).labelled_panel
    per_h = [
        F.struct(F.lit(h).alias("horizon"), F.col(f"target_{h}").alias("target"), F.col(f"target_{h}_p").alias("target_p"))
        for h in HORIZONS
    ]
    pairs = lp.select("report_type", F.explode(F.array(*per_h)).alias("_p"))
    return pairs.groupBy("report_type", F.col("_p.horizon").alias("horizon"), F.col("_p.target").alias("target"),
                         F.col("_p.target_p").alias("target_p")).agg(F.count("*").alias("n"))


# ====================================================================== datasets


def full_text_dataset(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Labelled flattened full text of priced 10-Q and 10-K reports, written per form, also to ``folder`` if given."""
    return _exported(Study.open(spark, source).full_text_dataset, folder)


def mda_dataset(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Labelled management discussion sections of priced 10-Q and 10-K reports, written per form, also to ``folder`` if given."""
    return _exported(Study.open(spark, source).mda_dataset, folder)


def _exported(dataset: DataFrame, folder: str | None) -> DataFrame:
    return csvio.write_by_form(dataset, folder, MODEL_FORMS).select(*dataset.columns) if folder else dataset


def token_dataset(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Labelled cleaned token lists of every priced report, written with tokens as a list, also to ``folder`` if given."""
    dataset = Study.open(spark, source).token_dataset
    if folder:
        dataset.write.parquet(folder)
    return dataset


def write_by_form(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Write the labelled panel as one output per model form and count what each holds."""
    back = csvio.write_by_form(Study.open(spark, source).labelled_panel, folder or work_folder(spark, "panel-by-form"), MODEL_FORMS)
    counts = back.groupBy("report_type").agg(F.count("*").alias("n_rows"))
    forms = spark.createDataFrame([(f,) for f in MODEL_FORMS], "report_type string")
    return forms.join(counts, on="report_type", how="left").select("report_type", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))


def _snapshot(rows: DataFrame, name: str, schema: T.StructType, folder: str | None, run_date: dt.date | None) -> DataFrame:
    """Write a CSV snapshot named by the run date (default: today) into ``folder`` (default: a new one) and read it back."""
    spark = rows.sparkSession
    path = csvio.write_snapshot_csv(rows, folder or work_folder(spark, "snapshots"), name, run_date or dt.datetime.now(dt.timezone.utc).date())
    return csvio.read_snapshot_csv(spark, path, schema)


def write_snapshot_csv(spark: SparkSession, source: str, folder: str | None = None, run_date: dt.date | None = None) -> DataFrame:
    """Companies exported as a dated CSV snapshot and read back."""
    return _snapshot(Study.open(spark, source).companies, "companies", COMPANY_SCHEMA, folder, run_date)


def quotes_snapshot_csv(spark: SparkSession, source: str, folder: str | None = None, run_date: dt.date | None = None) -> DataFrame:
    """Quotes exported as a dated CSV snapshot and read back."""
    return _snapshot(Study.open(spark, source).quotes, "candles", QUOTE_SCHEMA, folder, run_date)


def reports_snapshot_csv(spark: SparkSession, source: str, folder: str | None = None, run_date: dt.date | None = None) -> DataFrame:
    """Reports, whole text included, exported as a dated CSV snapshot and read back."""
    return _snapshot(Study.open(spark, source).reports, "reports", REPORT_SCHEMA, folder, run_date)


def read_dataset_csv(spark: SparkSession, source: str) -> DataFrame:
    """The MDA dataset written as an indexed CSV (publication-order position) and read back."""
    s = Study.open(spark, source)
    positions = pnl.order_by_publication(s.closes).select(*REPORT_KEY, "row_index")  # numbered before any report is dropped
    rows = s.mda_dataset.join(positions, on=REPORT_KEY, how="inner")
    path = csvio.write_indexed_csv(rows.select("row_index", *s.mda_dataset.columns), work_folder(spark, "dataset-csv"), "row_index")
    fields = [T.StructField("row_index", T.LongType())] + [f for f in s.mda_dataset.schema.fields]
    return csvio.read_dataset_csv(spark, path, T.StructType(fields))


def token_list_roundtrip(spark: SparkSession, source: str) -> DataFrame:
    """Token lists encoded as JSON text and decoded back."""
    t = Study.open(spark, source).token_dataset
    enc = t.select(*REPORT_KEY, encode_tokens(F.col("tokens")).alias("tokens_text"))
    return enc.withColumn("tokens", decode_tokens(F.col("tokens_text")))


# ====================================================================== text


def flatten_lines(spark: SparkSession, source: str) -> DataFrame:
    """Each filing file's text as a single line."""
    return Study.open(spark, source).filings.select("path", flatten(F.col("content")).alias("flat"))


def _section(spark: SparkSession, source: str, section: str, name: str) -> DataFrame:
    def spans(c):
        text, n = extract_section(flatten(c), section)
        return F.struct(text.alias("t"), n.alias("n"))

    r = Study.open(spark, source).report_columns({"_s": spans})
    return r.select(*REPORT_KEY, F.col("_s.t").alias(name), F.col("_s.n").alias("n_spans"))


def extract_mda(spark: SparkSession, source: str) -> DataFrame:
    """Management discussion and analysis section of each report."""
    return _section(spark, source, "mda", "MDA")


def extract_market_risk(spark: SparkSession, source: str) -> DataFrame:
    """Market risk disclosure section of each report."""
    return _section(spark, source, "market_risk", "market_risk")


def extract_risk_factors(spark: SparkSession, source: str) -> DataFrame:
    """Risk factors section of each report."""
    return _section(spark, source, "risk_factors", "risk_factors")


def section_word_counts(spark: SparkSession, source: str) -> DataFrame:
    """Word counts of the three extracted sections of each report."""
    def counts(c):
        flat = flatten(c)
        return F.struct(*[word_count(extract_section(flat, section)[0]).alias(name) for section, name in SECTION_WORD_COLUMNS])

    r = Study.open(spark, source).report_columns({"_c": counts})
    return r.select(*REPORT_KEY, *[F.col(f"_c.{name}").alias(name) for _, name in SECTION_WORD_COLUMNS])


def normalize_text(spark: SparkSession, source: str) -> DataFrame:
    """Each report lower-cased with runs outside a-z, 0-9 and hyphen turned into one space."""
    return Study.open(spark, source).report_columns({"normalized": normalize})


def tokenize_reports(spark: SparkSession, source: str) -> DataFrame:
    """Each report's normalised text split at white space."""
    return Study.open(spark, source).report_columns({"tokens": lambda c: split_whitespace(normalize(c))})


def remove_stop_words(spark: SparkSession, source: str) -> DataFrame:
    """Each report's normalised tokens without stop words."""
    s = Study.open(spark, source)
    words = s.stop_words_only
    return s.report_columns({"tokens": lambda c: stop_free_tokens(c, words)})


def lemmatize_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Noun lemma of every distinct stop-word-free token of the corpus."""
    s = Study.open(spark, source)
    words = s.stop_words_only
    tokens = s.report_columns({"_t": lambda c: stop_free_tokens(c, words)})
    distinct = tokens.select(F.explode("_t").alias("token")).distinct()
    return distinct.join(s.words.dictionary.withColumnRenamed("form", "token"), "token", "left").select("token", F.coalesce("lemma", "token").alias("lemma"))


def token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Number of cleaned tokens per priced report."""
    return Study.open(spark, source).token_dataset.select(*REPORT_KEY, "full_content_length")


def alphabetic_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Each report's all-letter tokens."""
    t = Study.open(spark, source).token_dataset
    return t.select(*REPORT_KEY, alphabetic_only(F.col("tokens")).alias("tokens"))


def slice_text(spark: SparkSession, source: str) -> DataFrame:
    """The experiments' character windows of each 10-K management discussion."""
    m = Study.open(spark, source).mda_dataset.where(F.col("report_type") == "10-K")
    windows = F.array(*[F.struct(F.lit(a).alias("window_start"), F.lit(b).alias("window_stop")) for a, b in exps.MODEL_WINDOWS])
    rows = m.select(*REPORT_KEY, "MDA", F.explode(F.array_distinct(windows)).alias("_w"))
    out = rows.select(*REPORT_KEY, F.col("_w.window_start").alias("window_start"), F.col("_w.window_stop").alias("window_stop"), "MDA")
    sliced = out.withColumn("slice", F.col("MDA").substr(F.col("window_start") + 1, F.col("window_stop") - F.col("window_start")))
    return sliced.drop("MDA")


def nonempty_slices(spark: SparkSession, source: str) -> DataFrame:
    """Window slices holding at least one character."""
    s = slice_text(spark, source)
    return s.where(F.col("slice").isNotNull() & (F.length("slice") > 0))


def ngram_terms(spark: SparkSession, source: str) -> DataFrame:
    """Word n-grams of the first model window's slices for each n-gram range."""
    s = Study.open(spark, source)
    start, stop = exps.EXPERIMENTS["count_unigram"].window
    slices = nonempty_slices(spark, source).where((F.col("window_start") == start) & (F.col("window_stop") == stop))
    ranges = F.array(*[F.struct(F.lit(a).alias("n_lo"), F.lit(b).alias("n_hi")) for a, b in NGRAM_RANGES])
    rows = slices.select(*REPORT_KEY, "slice", F.explode(ranges).alias("_r")).select(*REPORT_KEY, "slice", "_r.n_lo", "_r.n_hi")
    stop_words = s.stop_words_only.stop_words
    cases = None
    for lo, hi in NGRAM_RANGES:
        expr = feat.ngram_terms(F.col("slice"), lo, hi, stop_words)
        cond = (F.col("n_lo") == lo) & (F.col("n_hi") == hi)
        cases = F.when(cond, expr) if cases is None else cases.when(cond, expr)
    return rows.select(*REPORT_KEY, "n_lo", "n_hi", cases.alias("terms"))


# ====================================================================== profiling


def _model_form_tokens(s: Study) -> DataFrame:
    return s.token_dataset.where(F.col("report_type").isin(MODEL_FORMS))


def is_long() -> Column:
    """Whether a report of the token dataset is longer than the limit of its form."""
    return reduce(or_, [(F.col("report_type") == form) & (F.col("full_content_length") > n) for form, n in LONG_THRESHOLDS.items()])


def long_documents_of(tokens: DataFrame) -> DataFrame:
    return tokens.where(is_long())


def long_documents(spark: SparkSession, source: str) -> DataFrame:
    """Unusually long reports: over 50,000 cleaned tokens (10-Q) or 110,000 (10-K)."""
    t = Study.open(spark, source).token_dataset
    return long_documents_of(t).select(*REPORT_KEY, "full_content_length", *LABEL_NAMES)


def rise_counts_by_form(spark: SparkSession, source: str) -> DataFrame:
    """Per form and three-day direction: how many priced filings, and how long they are."""
    t = Study.open(spark, source).token_dataset
    return t.groupBy("report_type", "target_3").agg(
        F.count("*").alias("n_reports"),
        F.avg("full_content_length").alias("mean_length"),
        F.min("full_content_length").cast("int").alias("min_length"),
        F.max("full_content_length").cast("int").alias("max_length"),
    )


def describe_lengths(spark: SparkSession, source: str) -> DataFrame:
    """Length statistics per form and per form and three-day direction."""
    t = _model_form_tokens(Study.open(spark, source))
    g = profile.form_and_class_groups(t, "report_type", "target_3", "full_content_length")
    return profile.describe_numeric(g, ["report_type", "target_3"], "full_content_length")


def describe_long_report_dates(spark: SparkSession, source: str) -> DataFrame:
    """Count, mean, extremes and quartiles of the long reports' publication dates per form."""
    longs = long_documents_of(Study.open(spark, source).token_dataset)
    return profile.describe_dates(longs, ["report_type"], "publication_date")


def length_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Equal-width length histogram: 35 bins for 10-Q, 20 for 10-K."""
    t = Study.open(spark, source).token_dataset
    return profile.histogram(t, "report_type", "full_content_length", HISTOGRAM_BINS)


def length_box_stats(spark: SparkSession, source: str) -> DataFrame:
    """Box-plot figures of length per form and per form and direction."""
    t = _model_form_tokens(Study.open(spark, source))
    g = profile.form_and_class_groups(t, "report_type", "target_3", "full_content_length")
    return profile.box_stats(g, ["report_type", "target_3"], "full_content_length")


def long_report_share(spark: SparkSession, source: str) -> DataFrame:
    """Percentage of each form's reports that are long."""
    t = _model_form_tokens(Study.open(spark, source))
    counts = t.groupBy("report_type").agg(F.count("*").alias("n_reports"), F.count_if(is_long()).alias("n_long"))
    forms = spark.createDataFrame([(f,) for f in MODEL_FORMS], "report_type string")
    out = forms.join(counts, on="report_type", how="left").fillna(0, subset=["n_reports", "n_long"])
    share = F.when(F.col("n_reports") > 0, 100.0 * F.col("n_long") / F.col("n_reports"))
    return out.select("report_type", F.col("n_reports").cast("bigint"), F.col("n_long").cast("bigint"), share.alias("share_percent"))


def label_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Frequencies of each label value among each form's long reports."""
    longs = long_documents_of(Study.open(spark, source).token_dataset)
    return profile.unpivot_counts(longs.select("report_type", *LABEL_NAMES), ["report_type"], LABEL_NAMES).select(
        "report_type", "label", F.col("value").cast("int"), F.col("n").cast("bigint")
    )


def top_long_report_values(spark: SparkSession, source: str) -> DataFrame:
    """Most frequent period dates (long 10-Ks) and tickers (long 10-Qs and 10-Ks)."""
    longs = long_documents_of(Study.open(spark, source).token_dataset)
    dates = longs.where(F.col("report_type") == "10-K").select(
        "report_type", F.lit("report_date").alias("field"), F.date_format("report_date", "yyyy-MM-dd").alias("value")
    )
    tickers = longs.where(F.col("report_type").isin(MODEL_FORMS)).select("report_type", F.lit("ticker").alias("field"), F.col("ticker").alias("value"))
    counts = dates.unionByName(tickers).where(F.col("value").isNotNull()).groupBy("report_type", "field", "value").agg(F.count("*").alias("n"))
    return top_k(counts, ["report_type", "field"], [F.col("n").desc(), F.col("value").asc()], 10).select("report_type", "field", "rank", "value", "n")


def length_normality_test(spark: SparkSession, source: str) -> DataFrame:
    """Shapiro-Wilk test of length per form and three-day direction."""
    t = _model_form_tokens(Study.open(spark, source))
    return stats.shapiro_wilk(t, ["report_type", "target_3"], "full_content_length")


def length_rank_test(spark: SparkSession, source: str) -> DataFrame:
    """Mann-Whitney test of length between falling and rising reports, per form."""
    t = _model_form_tokens(Study.open(spark, source))
    found = stats.mann_whitney(t, ["report_type"], "full_content_length", "target_3")
    forms = spark.createDataFrame([(f,) for f in MODEL_FORMS], "report_type string")
    return forms.join(found, on="report_type", how="left").fillna(0, ["n0", "n1"])


def approx_length_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """One-pass approximate length percentiles per form."""
    t = _model_form_tokens(Study.open(spark, source))
    q = profile.approx_quantiles(t, "report_type", "full_content_length", QUANTILE_PROBABILITIES, accuracy=10000)
    return q.select("report_type", "p", "n", F.col("value").cast("int"))


def section_lengths_by_label(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned length of each report section per form and three-day direction.

    For priced 10-Q and 10-K reports, each of the three sections (management
    discussion, market risk, risk factors) is cleaned like the corpus (lower
    case, split, stop words removed) and its tokens counted.  Per form, class
    and section: reports, reports that have the section, and the mean, minimum
    and maximum token count among those -- to compare section length with the
    later price move.
    """
    s = Study.open(spark, source)
    words = s.stop_words_only

    def counts(c):
        flat = flatten(c)
        return F.struct(*[
            F.when(sec.isNotNull(), F.size(stop_free_tokens(sec, words))).alias(name)
            for name, sec in [(n, extract_section(flat, n)[0]) for n in ("mda", "market_risk", "risk_factors")]
        ])

    rows = s.labelled_columns({"_c": counts}, MODEL_FORMS)
    per = rows.select(
        "report_type", "target_3",
        F.explode(F.array(*[F.struct(F.lit(n).alias("section"), F.col(f"_c.{n}").alias("tokens")) for n in ("mda", "market_risk", "risk_factors")])).alias("_s"),
    )
    return per.groupBy("report_type", "target_3", F.col("_s.section").alias("section")).agg(
        F.count("*").alias("n_reports"),
        F.count("_s.tokens").alias("n_with_section"),
        F.avg("_s.tokens").alias("mean_tokens"),
        F.min("_s.tokens").cast("int").alias("min_tokens"),
        F.max("_s.tokens").cast("int").alias("max_tokens"),
    )


# ====================================================================== terms


def _class_tokens(s: Study, letters_only: bool) -> DataFrame:
    t = s.token_dataset.where(F.col("report_type").isin(MODEL_FORMS) & F.col("target_3").isin(0, 1))
    tokens = alphabetic_only(F.col("tokens")) if letters_only else F.col("tokens")
    return t.select("report_type", "target_3", tokens.alias("tokens"))


def term_frequencies(spark: SparkSession, source: str) -> DataFrame:
    """Occurrences of each all-letter term per form and direction class."""
    return terms.term_frequencies(_class_tokens(Study.open(spark, source), True), ["report_type", "target_3"])


def top_terms(spark: SparkSession, source: str) -> DataFrame:
    """Top 500 (10-Q) or 400 (10-K) all-letter terms per form and direction class."""
    freqs = term_frequencies(spark, source)
    return terms.top_terms(freqs, ["report_type", "target_3"], TOP_TERMS_K)


def distinctive_terms(spark: SparkSession, source: str) -> DataFrame:
    """Top terms of one direction class absent from the other class's top list."""
    return terms.distinctive_terms(top_terms(spark, source))


def exact_bigram_frequencies(spark: SparkSession, source: str) -> DataFrame:
    """Exact occurrences of every bigram per form and direction class."""
    return terms.bigram_frequencies(_class_tokens(Study.open(spark, source), False), ["report_type", "target_3"])


def hashed_bigram_frequencies(spark: SparkSession, source: str) -> DataFrame:
    """Bigram totals per hash bucket (2^20 buckets) and class."""
    return terms.hashed_bigram_frequencies(_class_tokens(Study.open(spark, source), False), ["report_type", "target_3"])


def top_bigrams(spark: SparkSession, source: str) -> DataFrame:
    """The twenty most frequent bigrams per form and direction class."""
    freqs = exact_bigram_frequencies(spark, source)
    ranked = top_k(freqs, ["report_type", "target_3"], [F.col("n").desc(), F.col("bigram").asc()], 20)
    return ranked.select("report_type", "target_3", "rank", "bigram", "n")


def approx_distinct_bigrams(spark: SparkSession, source: str) -> DataFrame:
    """Pair counts and estimated distinct bigrams per form and direction class."""
    return terms.approx_distinct_bigrams(_class_tokens(Study.open(spark, source), False), ["report_type", "target_3"])


def filter_cohort(spark: SparkSession, source: str, form: str = "10-K", label: str = "target_3", value: int = 1) -> DataFrame:
    """Reports of one form and one label value (default: 10-Ks followed by a three-day rise)."""
    t = Study.open(spark, source).token_dataset
    return t.where((F.col("report_type") == form) & (F.col(label) == value)).select(*REPORT_KEY, "full_content_length", "tokens")


# ====================================================================== models


def _complete_mda(s: Study) -> DataFrame:
    return exps.drop_incomplete(s.mda_dataset)


def drop_incomplete(spark: SparkSession, source: str) -> DataFrame:
    """MDA dataset rows without any missing value."""
    return _complete_mda(Study.open(spark, source))


def train_test_split(spark: SparkSession, source: str) -> DataFrame:
    """Seeded quarter hold-out of the complete 10-K MDA rows."""
    rows = _complete_mda(Study.open(spark, source)).where(F.col("report_type") == "10-K")
    return exps.split_rows(rows).select(*REPORT_KEY, "split")


def _base_rows(s: Study, experiment: str = "count_unigram") -> DataFrame:
    exp = exps.EXPERIMENTS[experiment]
    return exps.split_rows(exps.windowed(_complete_mda(s), exp.window))


def _long_counts(s: Study, experiment: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    exp = exps.EXPERIMENTS[experiment]
    rows = _base_rows(s, experiment)
    docs = rows.withColumn("terms", feat.ngram_terms(F.col("slice"), exp.ngrams[0], exp.ngrams[1], s.stop_words_only.stop_words))
    counts = feat.document_term_counts(docs, [*REPORT_KEY, "split"])
    vocab = feat.fit_vocabulary(counts.where(F.col("split") == "train"))
    return rows, counts, vocab


def count_vectorize(spark: SparkSession, source: str) -> DataFrame:
    """Document-term counts over the training vocabulary (terms in at least five training documents)."""
    _, counts, vocab = _long_counts(Study.open(spark, source), "count_unigram")
    return feat.count_vectorize(counts, vocab).select(*REPORT_KEY, "split", "term", "count")


def tfidf_vectorize(spark: SparkSession, source: str) -> DataFrame:
    """Unit-length smoothed TF-IDF weights fitted on the training documents."""
    rows, counts, vocab = _long_counts(Study.open(spark, source), "tfidf_unigram")
    n_train = rows.where(F.col("split") == "train").count()
    kept = feat.count_vectorize(counts, vocab)
    return feat.tfidf_weights(kept, vocab, n_train, [*REPORT_KEY, "split"]).select(*REPORT_KEY, "split", "term", "weight")


def _l2_model(s: Study):
    exp = exps.EXPERIMENTS["count_unigram"]
    rows = _base_rows(s, "count_unigram")
    data, vocabulary = exps.sparse_features(rows, exp, s.stop_words_only.stop_words)
    data = data.withColumn("label", F.col("target_3").cast("double")).cache()
    model = fit_logistic(data.where(F.col("split") == "train"), "features", "label", C=1.0, max_iter=1000)
    return data, model, vocabulary


def fit_logistic_l2(spark: SparkSession, source: str) -> DataFrame:
    """L2 logistic coefficients per vocabulary term, and the intercept, for the unigram counts."""
    _, model, vocabulary = _l2_model(Study.open(spark, source))
    coefs = model.coefficients.toArray().tolist()
    rows = [(t, float(c)) for t, c in zip(vocabulary, coefs)] + [(None, float(model.intercept))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def predict_direction(spark: SparkSession, source: str) -> DataFrame:
    """Margin and predicted three-day direction of every base row from the L2 model."""
    s = Study.open(spark, source)
    data, model, _ = _l2_model(s)
    return margins(model, data).select(*REPORT_KEY, "split", "margin", F.col("prediction").cast("int"))


def classification_report(spark: SparkSession, source: str) -> DataFrame:
    """Precision, recall, F1 and support of the L2 model's predictions, per split."""
    s = Study.open(spark, source)
    data, model, _ = _l2_model(s)
    return report_metrics(margins(model, data), label="target_3", prediction="prediction", split="split")


def mean_pool(spark: SparkSession, source: str) -> DataFrame:
    """Mean of per-token letter-count vectors for each priced report."""
    t = Study.open(spark, source).token_dataset
    return t.select(*REPORT_KEY, mean_pool_letters(F.col("tokens")).alias("embedding"))


def fit_logistic_l1(spark: SparkSession, source: str) -> DataFrame:
    """L1 logistic (C = 3, intercept penalised) on pooled letter vectors of 10-K reports."""
    t = Study.open(spark, source).token_dataset.where(F.col("report_type") == "10-K")
    pooled = t.select(*REPORT_KEY, "target_1", mean_pool_letters(F.col("tokens")).alias("embedding"))
    train = exps.split_rows(pooled).where((F.col("split") == "train") & F.col("embedding").isNotNull())
    model = fit_logistic_penalising_intercept(train, "embedding", "target_1", C=3.0)
    w = model.coefficients.toArray().tolist()
    rows = [(i, float(c)) for i, c in enumerate(w[:-1])] + [(None, float(w[-1]))]
    return spark.createDataFrame(rows, "feature int, coefficient double")


def _encoder_weights(spark: SparkSession, source: str) -> DataFrame:
    """Stored vectors of the frozen text encoders, by model and piece."""
    return spark.read.parquet(f"{source}/encoder_pieces.parquet")


def embed_text_job(spark: SparkSession, source: str) -> DataFrame:
    """Pooled encoder vectors of every non-empty 10-K model text slice, in batches of 80."""
    slices = nonempty_slices(spark, source)
    factory = exps.encoder_factory(_encoder_weights(spark, source), exps.EXPERIMENTS["encoder_embedding"])
    out = embed_text(slices, "slice", factory, batch_size=80)
    return out.select(*REPORT_KEY, "window_start", "window_stop", "embedding")


def _experiment(spark: SparkSession, source: str, name: str) -> DataFrame:
    s = Study.open(spark, source)
    return exps.run_experiment(_complete_mda(s), exps.EXPERIMENTS[name], s.stop_words_only.stop_words, _encoder_weights(spark, source))


def count_unigram_experiment(spark: SparkSession, source: str) -> DataFrame:
    """Three-day direction of 10-Ks from unigram counts of MDA characters 22500-24500."""
    return _experiment(spark, source, "count_unigram")


def count_bigram_experiment(spark: SparkSession, source: str) -> DataFrame:
    """Three-day direction of 10-Ks from bigram counts of MDA characters 45500-48500."""
    return _experiment(spark, source, "count_bigram")


def count_trigram_experiment(spark: SparkSession, source: str) -> DataFrame:
    """Three-day direction of 10-Ks from trigram counts of MDA characters 56500-59500."""
    return _experiment(spark, source, "count_trigram")


def tfidf_unigram_experiment(spark: SparkSession, source: str) -> DataFrame:
    """Three-day direction of 10-Ks from unigram TF-IDF of MDA characters 500-3500."""
    return _experiment(spark, source, "tfidf_unigram")


def tfidf_bigram_experiment(spark: SparkSession, source: str) -> DataFrame:
    """Three-day direction of 10-Ks from 1-2-gram TF-IDF of MDA characters 60500-66500."""
    return _experiment(spark, source, "tfidf_bigram")


def tfidf_trigram_experiment(spark: SparkSession, source: str) -> DataFrame:
    """Three-day direction of 10-Ks from 1-3-gram TF-IDF of MDA characters 500-4500."""
    return _experiment(spark, source, "tfidf_trigram")


def encoder_embedding_experiment(spark: SparkSession, source: str) -> DataFrame:
    """Ten-day direction of 10-Ks from pooled encoder vectors of MDA characters 42080-47080 (L2)."""
    return _experiment(spark, source, "encoder_embedding")


def decoder_embedding_experiment(spark: SparkSession, source: str) -> DataFrame:
    """One-day direction of 10-Ks from pooled decoder vectors of MDA characters 7500-10500 (L1, C = 3)."""
    return _experiment(spark, source, "decoder_embedding")


def finance_encoder_embedding_experiment(spark: SparkSession, source: str) -> DataFrame:
    """Ten-day direction of 10-Ks from pooled finance-encoder vectors of MDA characters 46000-51000 (L2)."""
    return _experiment(spark, source, "finance_encoder_embedding")
