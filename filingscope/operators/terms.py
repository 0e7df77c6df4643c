"""Term and bigram statistics of token lists per class.

Counting explodes token lists into rows and aggregates them with map-side
partial aggregation, so a class's frequency table is built in parallel and only
distinct (class, term) pairs cross the network.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingscope.functions.text import adjacent_pairs
from filingscope.operators.ranking import top_k

HASH_BUCKETS = 1 << 20


def term_frequencies(df: DataFrame, by: Sequence[str], tokens: str = "tokens") -> DataFrame:
    """Total occurrences (not document counts) of each term per class."""
    terms = df.select(*by, F.explode(tokens).alias("term"))
    return terms.groupBy(*by, "term").agg(F.count("*").alias("n"))


def bigram_rows(df: DataFrame, by: Sequence[str], tokens: str = "tokens") -> DataFrame:
    """One row per adjacent token pair within a list (pairs never span two lists)."""
    return df.select(*by, F.explode(adjacent_pairs(F.col(tokens))).alias("bigram"))


def bigram_frequencies(df: DataFrame, by: Sequence[str], tokens: str = "tokens") -> DataFrame:
    """Exact total occurrences of every readable bigram per class."""
    return bigram_rows(df, by, tokens).groupBy(*by, "bigram").agg(F.count("*").alias("n"))


def bigram_bucket(bigram: Column, buckets: int = HASH_BUCKETS) -> Column:
    """A fixed 64-bit hash of the bigram text folded into ``[0, buckets)``."""
    return F.pmod(F.xxhash64(bigram), F.lit(buckets)).cast("int")


def hashed_bigram_frequencies(df: DataFrame, by: Sequence[str], tokens: str = "tokens", buckets: int = HASH_BUCKETS) -> DataFrame:
    """Unsigned bigram totals per hash bucket and class (buckets bound the table size)."""
    rows = bigram_rows(df, by, tokens)
    return rows.groupBy(*by, bigram_bucket(F.col("bigram"), buckets).alias("bucket")).agg(F.count("*").alias("n"))


def approx_distinct_bigrams(df: DataFrame, by: Sequence[str], tokens: str = "tokens", rsd: float = 0.01) -> DataFrame:
    """Exact pair count and a HyperLogLog++ estimate of distinct bigrams per class."""
    rows = bigram_rows(df, by, tokens)
    return rows.groupBy(*by).agg(
        F.count("*").alias("n_pairs"), F.approx_count_distinct("bigram", rsd).alias("distinct_bigrams")
    )


def top_terms(freqs: DataFrame, by: Sequence[str], k: Mapping[str, int] | int, form: str = "report_type", term: str = "term") -> DataFrame:
    """The ``k`` most frequent terms per class (count descending, then term), ranked from 1."""
    if isinstance(k, Mapping):
        limit = F.element_at(F.create_map(*[x for f, n in k.items() for x in (F.lit(f), F.lit(n))]), F.col(form))
        ranked = top_k(freqs, by, [F.col("n").desc(), F.col(term).asc()], limit, max_k=max(k.values()))
    else:
        ranked = top_k(freqs, by, [F.col("n").desc(), F.col(term).asc()], k)
    return ranked.select(*by, "rank", term, "n")


def distinctive_terms(tops: DataFrame, form: str = "report_type", klass: str = "target_3", term: str = "term") -> DataFrame:
    """Terms in one class's top list but not in the other class's top list of the same form."""
    other = tops.select(F.col(form).alias("_f"), F.col(klass).alias("_c"), F.col(term).alias("_t"))
    cond = (F.col(form) == F.col("_f")) & (F.col(term) == F.col("_t")) & (F.col(klass) != F.col("_c"))
    return tops.join(other, on=cond, how="left_anti").select(form, klass, term, "n")
