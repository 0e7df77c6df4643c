"""From raw documents to packed training sequences.

Poor documents go first, so that later stages compare fewer texts.  Then near
copies are reduced to one document each, passages repeated across the rest are
cut out, the sources are mixed, and the result is packed into sequences.

Each stage takes the session, its predecessor's documents and the folder of
the other tables.  Its result is written and read again before the next stage,
so a lost executor repeats one stage at most.

Null and blank texts are rejected by the first stage.  Repeated rows count as
near copies, of which the row with the smallest doc_id stays.  Columns that a
stage does not use pass through all but the last one unchanged, whatever their
names.  An empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from filingscope.llm.components import saved
from filingscope.llm.mixing import mixed_documents
from filingscope.llm.packing import packed_documents
from filingscope.llm.quality_rules import good_documents
from filingscope.llm.repeated_passages import without_repeated_passages
from filingscope.llm.shingle_join import one_of_each


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the rules learned from the quality labels keep."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts share 80 per cent of their five-word shingles."""
    return one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings of 200 bytes that occur more than once."""
    return without_repeated_passages(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out at random so that small sources get a larger share."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All tokens with their places in sequences of 4096."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed training sequences of ``documents``, through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
