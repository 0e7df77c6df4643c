"""Streaming ingest of filing files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingscope.plans import ingest
from filingscope.sources.filings import read_filings
from filingscope.streaming.common import batch_logger, read_log

FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)


def start_filing_stream(
    spark: SparkSession, source: str, companies: DataFrame, universe: DataFrame, work: str, files_per_batch: int | None = None, pattern: str = "*",
    available_now: bool = True,
):
    """Start the stream over landed file tables under ``source``.

    Each micro-batch is matched and validated against the static company lookup;
    valid candidates (with their text) and rejects go to the batch log.
    """
    lookup = ingest.cik_lookup(companies, universe).cache()

    def parse(batch: DataFrame) -> dict[str, DataFrame]:
        filings = read_filings(batch)
        checked = ingest.validate_reports(filings, lookup)
        valid = checked.where("valid").select(*ingest.REPORT_KEY, "path", "modified_at")
        texts = filings.select("path", F.col("content").alias("full_content"))
        rejects = checked.where(~F.col("valid")).select("path", "ticker", *ingest.REPORT_KEY[1:], "reasons")
        return {"candidates": valid.join(texts, on="path"), "rejects": rejects}

    reader = spark.readStream.schema(FILE_SCHEMA).option("pathGlobFilter", pattern)
    stream = (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source)
    writer = stream.writeStream.foreachBatch(batch_logger(f"{work}/log", parse)).option(
        "checkpointLocation", f"{work}/checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("report_type", T.StringType()),
        T.StructField("publication_date", T.DateType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("full_content", T.StringType()),
    ]
)


def reports_from_log(spark: SparkSession, work: str) -> DataFrame:
    """The reports table: per key, the earliest-modified landed file, then the smallest path."""
    cands = read_log(spark, f"{work}/log", "candidates", CANDIDATE_SCHEMA)
    winners = ingest.first_per_key(cands.select(*ingest.REPORT_KEY, "path", "modified_at"), ingest.REPORT_KEY,
                                   [F.col("modified_at"), F.col("path")])
    # a file's text is logged once for each company that it matches
    texts = cands.select("path", "full_content").join(winners.select("path"), "path", "left_semi").dropDuplicates(["path"])
    return winners.join(texts, on="path").select(*ingest.REPORT_KEY, "full_content")
