"""Filing text files: from a landed table of files, or straight from a folder tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingscope.functions.filings import file_name
from filingscope.functions.text import normalize_newlines


def read_filings(files: DataFrame, suffix: str = ".txt") -> DataFrame:
    """Text files of a landed file table with their name and newline-normalised text.

    Keeps files whose last path segment ends in ``suffix`` (case-sensitive), in any
    folder and including empty or hidden-looking names.  ``modified_at`` is kept
    when present for the deduplication rule of the ingest job.
    """
    named = files.withColumn("file_name", file_name(F.col("path")))
    kept = named.where(F.col("file_name").endswith(suffix))
    extra = ["modified_at"] if "modified_at" in files.columns else []
    return kept.select("path", "file_name", normalize_newlines(F.col("content")).alias("content"), *extra)


def read_filing_tree(spark: SparkSession, root: str, suffix: str = ".txt") -> DataFrame:
    """Scan a folder tree of filing files into ``(path, modified_at, content)`` rows.

    Uses the whole-file text source with recursive lookup; paths are made
    relative to ``root``.  Note that Spark's file sources skip names starting
    with ``_`` or ``.``.
    """
    # The options go through text()'s keywords: it resets any option it has a keyword for.
    raw = (
        spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter=f"*{suffix}")
        .select(
            F.col("_metadata.file_path").alias("full_path"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.col("value").alias("content"),
        )
    )
    prefix = root.rstrip("/") + "/"
    # File paths come percent-encoded; a literal "+" must not decode to a space.
    rel = F.url_decode(F.regexp_replace(F.regexp_replace("full_path", "^(file:)?/*", "/"), "[+]", "%2B"))
    rel = F.when(rel.startswith(prefix), F.substring(rel, len(prefix) + 1, 1 << 30)).otherwise(rel)
    return raw.select(rel.alias("path"), "modified_at", "content")
