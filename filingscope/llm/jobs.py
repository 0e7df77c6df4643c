"""One function per job: reads a folder of Parquet tables and returns the operator's full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingscope.llm import hashed_neighbours, language_id, main_text, mixing, packing, quality_rules, quality_score, repeated_passages, shingle_join, vector_search


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 per cent of their four-word shingles."""
    return shingle_join.similar_documents(_table(spark, folder, "documents"), words=4, percent=85)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document when every string of 200 bytes that occurs again is cut out."""
    found = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated at random so that small sources get a larger share, in random order."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document's tokens in training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed_documents(_table(spark, folder, "documents"), tokenizer)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the learned quality rules keep it."""
    judged = quality_rules.judge_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    stats = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(f"stats.{c}" for c in stats), "base_failed", "kept")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from three quarters of those with a known one."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = language_id.identify_languages(documents, ~held_out, vocabulary)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from the labels of four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = quality_score.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    found = main_text.extract_main_text(_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches by inner product of every fiftieth embedding among all others."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("vector"))
    return vector_search.largest_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About twenty nearest embeddings, by inner product, of every twentieth one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return hashed_neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)
