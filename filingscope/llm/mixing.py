"""Mixing of sources to target weights by Poisson replication, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingscope.llm.components import put_back, set_aside

#: Sources up to which the table of rates is sent to all tasks.
_FEW_SOURCES = 10_000


def _cumulative_poisson(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... until the rest is below double precision."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 30).cast("int")
    start = F.struct((-mean).alias("log"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("all"))

    def extend(acc: Column, k: Column) -> Column:
        log = acc["log"] + F.ln(mean) - F.ln(k.cast("double"))
        total = acc["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(acc["all"], F.array(total)).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), last), start, extend, lambda acc: acc["all"])


def source_rates(documents: DataFrame, weights: dict[str | None, float] | None = None, exponent: float = 0.7) -> DataFrame:
    """``origin, rate``: how often a document of each source shall occur on average.

    The mix has as many documents as the input, shared out by ``weights``.
    Without weights a source's share follows its size to the power ``exponent``,
    which raises small sources.  Sources without a weight get none.
    """
    sizes = documents.groupBy(F.col("source").alias("origin")).agg(F.count("*").cast("double").alias("n"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("n", F.lit(exponent)))
    else:
        given = documents.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, weight double")
        sizes = sizes.join(F.broadcast(given), F.col("origin").eqNullSafe(F.col("name"))).where("weight > 0").drop("name")
    total = sizes.agg(F.sum("n").alias("all_n"), F.sum("weight").alias("all_weight"))
    wanted = documents.agg(F.count("*").alias("size"))
    return sizes.join(F.broadcast(total)).join(F.broadcast(wanted)).select("origin", (F.col("weight") / F.col("all_weight") * F.col("size") / F.col("n")).alias("rate"))


def _copies(documents: DataFrame, weights: dict[str | None, float] | None, exponent: float, seed: int) -> DataFrame:
    """Every copy of every document in random order, other columns set aside."""
    rates = source_rates(documents, weights, exponent).withColumn("chances", _cumulative_poisson(F.col("rate"))).select("origin", "chances")
    few = rates.limit(_FEW_SOURCES + 1).count() <= _FEW_SOURCES
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", "source", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    narrow = set_aside(documents, "doc_id", "source")
    joined = narrow.join(F.broadcast(rates) if few else rates, F.col("source").eqNullSafe(F.col("origin")))
    times = F.size(F.filter("chances", lambda chance: chance < draw))
    copies = joined.withColumn("times", times).where("times > 0").select(*narrow.columns, F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
    return copies.withColumn("place", F.xxhash64("copy", "doc_id", F.lit(seed))).repartition("place").sortWithinPartitions("place").drop("place")


def mix_sources(documents: DataFrame, weights: dict[str | None, float] | None = None, exponent: float = 0.7, seed: int = 0) -> DataFrame:
    """``mixed_documents`` with the column ``copy``, which counts from 1 and replaces one of that name."""
    return put_back(_copies(documents, weights, exponent, seed), documents, "doc_id", "source", extra=("copy",))


def mixed_documents(documents: DataFrame, weights: dict[str | None, float] | None = None, exponent: float = 0.7, seed: int = 0) -> DataFrame:
    """The documents, each repeated a Poisson number of times, in random order.

    The number inverts the Poisson distribution with the source's rate at a
    hash of doc_id, source and ``seed``, so a rerun gives the same mix.  A null
    source is a source of its own.  Repeated rows get equal numbers.  Texts play
    no part.  An empty table gives an empty table.
    """
    return put_back(_copies(documents, weights, exponent, seed), documents, "doc_id", "source")
