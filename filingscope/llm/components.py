"""Connected components, saved intermediate tables and membership filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingscope.session import work_folder


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, which cuts its lineage."""
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_ASIDE = "_set_aside"


def set_aside(documents: DataFrame, *used: str) -> DataFrame:
    """The columns ``used`` and one that holds all others, so that their names cannot clash with working columns."""
    others = [F.col(f"`{c}`") for c in documents.columns if c not in used]
    return documents.select(*used, F.struct(*others).alias(_ASIDE)) if others else documents.select(*used)


def put_back(rows: DataFrame, documents: DataFrame, *used: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with the columns of ``documents`` in their order: those ``used`` as they are now, the others as set aside.

    Columns named in ``extra`` follow, in place of a document's own of that name.
    """
    own = [F.col(c) if c in used else F.col(f"{_ASIDE}.`{c}`").alias(c) for c in documents.columns if c not in extra]
    return rows.select(*own, *extra)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node of ``links`` (columns ``a``, ``b``); component is the smallest node.

    Alternates two star steps: each node first hands its larger neighbours to the
    smallest node it knows, then its smaller ones.  Links never outnumber
    those given, so one huge component costs no more than many small ones.
    Self links keep a lone node; an empty table gives an empty table.
    """
    lone = links.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    by_a = Window.partitionBy("a")
    edges, before = links.where("a <> b").select("a", "b"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = (
            both.withColumn("m", F.least("a", F.min("b").over(by_a))).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        )
        smallest = large.withColumn("m", F.min("b").over(by_a))
        small = smallest.select("a", F.col("m").alias("b")).union(smallest.where("b <> m").select("b", "m")).distinct()
        edges = saved(small, "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots).union(lone).groupBy("node").agg(F.min("component").alias("component"))


def maybe_in(ids: DataFrame, column: str, most_words: int = 1 << 18) -> Column:
    """False only where ``column`` is surely not among ``ids``, a table of that one long column.

    A bit table of 16 bits for each id, ``64 * most_words`` bits at most, is sent
    to all tasks.  Beyond a few million ids it lets more rows pass, never fewer.
    Filter with it before a join that would shuffle wide rows.
    """
    words = max(1, min(most_words, ids.count() // 4))
    bit = F.pmod(F.xxhash64(column), F.lit(words * 64))
    word = F.floor(bit / 64)
    set_bits = ids.select(word.alias("id"), F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int")).alias("bits")).groupBy("id").agg(F.bit_or("bits").alias("bits"))
    dense = ids.sparkSession.range(words).join(set_bits, "id", "left").select("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    table = dense.agg(F.sort_array(F.collect_list(F.struct("id", "bits"))).alias("all")).select(F.col("all.bits").alias("all"))
    return F.getbit(F.get(table.scalar(), word.cast("int")), (bit % 64).cast("int")) == 1
