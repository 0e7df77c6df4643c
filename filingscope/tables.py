"""Input tables as landed by the loaders, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns each landed table must provide; reads select exactly these so that
# Parquet scans prune everything else.
LANDED_COLUMNS: dict[str, list[str]] = {
    "company_payloads": ["ticker", "fetched_at", "http_status", "body"],
    "quote_payloads": ["ticker", "fetched_at", "http_status", "body"],
    "quote_bars": ["ticker", "quote_date", "open", "high", "low", "close", "volume", "loaded_at"],
    "filing_files": ["path", "modified_at", "content"],
    "study_universe": ["ticker", "list_name"],
    "stop_words": ["word"],
    "noun_lemmas": ["lemma"],
    "noun_exceptions": ["form", "lemma"],
}


class LandedTables:
    """Reads the landed tables of one folder (``<folder>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        cols = LANDED_COLUMNS.get(name)
        return df.select(*cols) if cols else df

    def company_payloads(self) -> DataFrame:
        return self.read("company_payloads")

    def quote_payloads(self) -> DataFrame:
        return self.read("quote_payloads")

    def quote_bars(self) -> DataFrame:
        return self.read("quote_bars")

    def filing_files(self) -> DataFrame:
        return self.read("filing_files")

    def study_universe(self) -> DataFrame:
        return self.read("study_universe")

    def stop_words(self) -> DataFrame:
        return self.read("stop_words")

    def noun_lemmas(self) -> DataFrame:
        return self.read("noun_lemmas")

    def noun_exceptions(self) -> DataFrame:
        return self.read("noun_exceptions")
