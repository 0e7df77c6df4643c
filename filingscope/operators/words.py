"""Word tables (stop words, noun lexicon, irregular forms) applied to token lists.

These tables hold a language's words, so their size does not follow the corpus.
Stop words become a hashed set literal (``INSET``).  The noun tables become a
dictionary of the forms that differ from their lemma.  Token lists are cleaned
and lemmatised where they lie, without a join or shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingscope.functions.text import normalize_text, remove_words

# Noun suffix rewrites tried for a token that is not an irregular form, as
# (suffix, replacement): plural endings back to the singular.
NOUN_SUFFIX_RULES: list[tuple[str, str]] = [
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
]


def lemma_dictionary(lemmas: DataFrame, exceptions: DataFrame) -> DataFrame:
    """``form, lemma`` of every word form that is not its own noun lemma.

    The lemma is the shortest candidate in the lexicon, ties by string order.
    Candidates are the form itself plus its listed irregular lemmas, or, for a
    regular form, the suffix rewrites that apply.  The rules are run backwards
    from the lexicon, which yields all forms that they could ever change.
    """
    nouns = lemmas.where("lemma is not null").select("lemma").distinct()
    irregular = exceptions.where("form is not null and lemma is not null").select("form", "lemma")
    stem = F.col("lemma")
    plurals = [
        F.when(stem.endswith(ending), F.concat(stem.substr(F.lit(1), F.length(stem) - len(ending)), F.lit(suffix))) for suffix, ending in NOUN_SUFFIX_RULES
    ]
    regular = nouns.select(F.explode(F.array(*plurals)).alias("form"), "lemma").where("form is not null")
    regular = regular.join(irregular.select("form"), "form", "left_anti")
    found = regular.union(irregular.join(nouns, "lemma", "left_semi").select("form", "lemma")).union(nouns.select(F.col("lemma").alias("form"), "lemma"))
    best = found.groupBy("form").agg(F.min(F.struct(F.length("lemma").alias("n"), "lemma")).alias("best"))
    return best.select("form", F.col("best.lemma").alias("lemma")).where("form <> lemma")


def replace_words(rows: DataFrame, column: str, dictionary: DataFrame) -> DataFrame:
    """``rows`` with each word of the list ``column`` replaced by its ``lemma`` in ``dictionary``, if it has one.

    The dictionary is dealt into slots by a hash of the form, so that a word is
    looked up by position.
    """
    count = max(1, dictionary.count())

    def slot(word: Column) -> Column:
        return F.pmod(F.crc32(word), F.lit(count)).cast("int")

    filled = dictionary.groupBy(slot(F.col("form")).alias("slot")).agg(F.collect_list(F.struct("form", "lemma")).alias("entries"))
    every = rows.sparkSession.range(count).select(F.col("id").cast("int").alias("slot")).join(filled, "slot", "left")
    slots = every.agg(F.array_sort(F.collect_list(F.struct("slot", "entries"))).alias("slots")).select("slots.entries")

    def replaced(word: Column) -> Column:
        entries = F.get(F.col("_slots"), slot(word))
        return F.coalesce(F.get(F.filter(entries, lambda e: e["form"] == word), F.lit(0))["lemma"], word)

    return rows.withColumn("_slots", slots.scalar()).withColumn(column, F.transform(column, replaced)).drop("_slots")


@dataclass(frozen=True)
class WordTables:
    stop_words: tuple[str, ...] = ()
    dictionary: DataFrame | None = None

    @staticmethod
    def load(stop_words: DataFrame, lemmas: DataFrame | None = None, exceptions: DataFrame | None = None) -> "WordTables":
        words = tuple(sorted(r[0] for r in stop_words.where("word is not null").select("word").distinct().collect()))
        return WordTables(words, None if lemmas is None else lemma_dictionary(lemmas, exceptions))


def stop_free_tokens(text: Column, words: WordTables) -> Column:
    """Normalised text split into tokens with stop words removed (order and repeats kept)."""
    tokens = F.filter(F.split(normalize_text(text), " "), lambda x: x != "")
    return remove_words(tokens, words.stop_words)
