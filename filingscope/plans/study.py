"""A study: the landed tables of one folder and the datasets derived from them.

``Study`` builds each stage lazily and memoises the DataFrame (not the data), so
one job can ask for the panel, the token dataset and the word tables without
rebuilding their plans.  The narrow report index (report key and winning file
path) goes through matching, deduplication, the as-of join and labelling.  The
text of the reports is stored once, bucketed by report key, and all text jobs
read it from there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingscope.functions.labels import CLOSE_NAMES, LABEL_NAMES, REPORT_KEY
from filingscope.functions.text import extract_section, flatten_lines
from filingscope.operators.words import WordTables, replace_words, stop_free_tokens
from filingscope.plans import ingest, panel
from filingscope.sources.filings import read_filings
from filingscope.sources.payloads import parse_quotes
from filingscope.session import work_folder
from filingscope.tables import LANDED_COLUMNS, LandedTables

MODEL_FORMS = ["10-Q", "10-K"]

_OPEN_STUDIES: dict[tuple, "Study"] = {}


def _signature(spark: SparkSession, folder: str) -> tuple:
    """Paths, sizes and modification times of the landed tables of ``folder``."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    out = []
    for name in sorted(LANDED_COLUMNS):
        path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        if not fs.exists(path):
            out.append((name, None))
            continue
        files = fs.listFiles(path, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append((st.getPath().getName(), st.getLen(), st.getModificationTime()))
        out.append((name, tuple(sorted(entries))))
    return tuple(out)


class Study:
    def __init__(self, spark: SparkSession, folder: str, materialize: bool = True):
        self.spark = spark
        self.tables = LandedTables(spark, folder)
        self.materialize = materialize

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Study":
        """The study of ``folder`` shared by all jobs of this session.

        Like the ingested tables of a warehouse, the shared stages are built once
        and then read by every analysis.  The study is keyed by the landed files'
        sizes and modification times, so changed inputs get a fresh study.
        """
        key = (spark.sparkContext.applicationId, folder.rstrip("/"), _signature(spark, folder))
        study = _OPEN_STUDIES.get(key)
        if study is None:
            study = cls(spark, folder)
            _OPEN_STUDIES[key] = study
        return study

    def _stage(self, df: DataFrame, by: str | None = None) -> DataFrame:
        """Write a shared stage as a Parquet table in the checkpoint folder and read it back.

        Used for the stages every job builds on (companies, quotes, the report
        index, the closes and the labelled datasets): later plans scan the table
        instead of re-deriving the stage once per use, which keeps plans small
        and avoids recomputing the ingest steps.  Parquet keeps column pruning
        (a job reading report lengths never decodes the token lists), and the
        files live in the shared checkpoint folder, so a lost executor does not
        lose them.  Each value of the column ``by`` gets an output folder of its own.
        """
        if not self.materialize:
            return df
        path = work_folder(self.spark, "stages")
        df.write.partitionBy(*[by] if by else []).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    # ------------------------------------------------------------ ingest
    @cached_property
    def companies(self) -> DataFrame:
        rows, _ = ingest.ingest_companies(self.tables.company_payloads())
        return self._stage(rows)

    @cached_property
    def payload_quotes(self) -> DataFrame:
        return parse_quotes(self.tables.quote_payloads())

    @cached_property
    def quotes(self) -> DataFrame:
        return self._stage(ingest.merge_quotes(self.tables.quote_bars(), self.payload_quotes))

    @cached_property
    def filings(self) -> DataFrame:
        return read_filings(self.tables.filing_files())

    @cached_property
    def cik_lookup(self) -> DataFrame:
        return ingest.cik_lookup(self.companies, self.tables.study_universe())

    @cached_property
    def candidates(self) -> DataFrame:
        """Every pair of file and company with its failed rules; valid and rejected ones are stored apart."""
        return self._stage(ingest.validate_reports(self.filings, self.cik_lookup), by="valid")

    @cached_property
    def report_index(self) -> DataFrame:
        """Report key and the path of the file that won it (narrow)."""
        return self._stage(ingest.winning_files(self.candidates).select(*REPORT_KEY, "path"))

    @cached_property
    def reports(self) -> DataFrame:
        """The reports table: key plus the winning file's newline-normalised text, stored once.

        It is bucketed by report key, so a join with other columns of the reports
        shuffles only those.
        """
        texts = self.filings.select("path", F.col("content").alias("full_content"))
        rows = self.report_index.join(texts, "path").select(*REPORT_KEY, "full_content")
        if not self.materialize:
            return rows
        name, buckets = f"filing_reports_{uuid.uuid4().hex}", int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        placed = rows.repartition(buckets, *REPORT_KEY).write.bucketBy(buckets, *REPORT_KEY)
        placed.option("path", work_folder(self.spark, "reports")).saveAsTable(name)
        return self.spark.table(name)

    def report_columns(self, columns: dict[str, Callable[[Column], Column]], forms: list[str] | None = None) -> DataFrame:
        """Report key plus columns computed from each report's text, where the text lies."""
        rows = self.reports if forms is None else self.reports.where(F.col("report_type").isin(forms))
        return rows.select(*REPORT_KEY, *[fn(F.col("full_content")).alias(name) for name, fn in columns.items()])

    # ------------------------------------------------------------ panel
    @cached_property
    def closes(self) -> DataFrame:
        """Every report's key with its five closes (no text)."""
        return self._stage(panel.panel_closes(self.report_index, self.quotes))

    @cached_property
    def price_panel(self) -> DataFrame:
        return self.reports.join(self.closes, REPORT_KEY, "left").select(*REPORT_KEY, "full_content", *CLOSE_NAMES)

    @cached_property
    def labelled_panel(self) -> DataFrame:
        return panel.labelled_panel(self.closes)

    # ------------------------------------------------------------ datasets
    def labelled_columns(self, columns: dict[str, Callable[[Column], Column]], forms: list[str] | None = None) -> DataFrame:
        """The labelled panel with columns computed from each report's text."""
        rows = self.report_columns(columns, forms).join(self.labelled_panel, REPORT_KEY)
        return rows.select(*REPORT_KEY, *CLOSE_NAMES, *LABEL_NAMES, *columns)

    @cached_property
    def full_text_dataset(self) -> DataFrame:
        rows = self.labelled_columns({"full_content": flatten_lines}, MODEL_FORMS)
        return self._stage(rows.select(*REPORT_KEY, "full_content", *CLOSE_NAMES, *LABEL_NAMES), by="report_type")

    @cached_property
    def mda_dataset(self) -> DataFrame:
        return self._stage(self.labelled_columns({"MDA": lambda c: extract_section(flatten_lines(c), "mda")[0]}, MODEL_FORMS), by="report_type")

    @cached_property
    def words(self) -> WordTables:
        t = self.tables
        return WordTables.load(t.stop_words(), t.noun_lemmas(), t.noun_exceptions())

    @cached_property
    def stop_words_only(self) -> WordTables:
        return WordTables.load(self.tables.stop_words())

    @cached_property
    def token_dataset(self) -> DataFrame:
        rows = self.labelled_columns({"tokens": lambda c: stop_free_tokens(c, self.words)})
        rows = replace_words(rows, "tokens", self.words.dictionary)
        return self._stage(rows.withColumn("full_content_length", F.size("tokens")))
