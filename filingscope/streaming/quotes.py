"""Streaming merge of daily-price payloads into the quotes table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from filingscope.plans import ingest
from filingscope.sources.payloads import parse_quotes, rejected_quote_payloads
from filingscope.streaming.common import batch_logger, read_log

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("quote_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)


def start_quote_stream(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None, pattern: str = "*", available_now: bool = True):
    """Start the stream: each micro-batch of payloads is parsed into the log; rejects kept with reasons."""

    def parse(batch: DataFrame) -> dict[str, DataFrame]:
        return {"quotes": parse_quotes(batch), "rejects": rejected_quote_payloads(batch)}

    reader = spark.readStream.schema(PAYLOAD_SCHEMA).option("pathGlobFilter", pattern)
    stream = (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source)
    writer = stream.writeStream.foreachBatch(batch_logger(f"{work}/log", parse)).option("checkpointLocation", f"{work}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def quotes_from_log(spark: SparkSession, history: DataFrame, work: str) -> DataFrame:
    """The quotes table: stored history first, else the earliest-fetched logged payload row."""
    parsed = read_log(spark, f"{work}/log", "quotes", PARSED_SCHEMA)
    return ingest.merge_quotes(history, parsed)
