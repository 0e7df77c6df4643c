from pyspark.sql import functions as F

from filingscope.operators.words import NOUN_SUFFIX_RULES, WordTables, lemma_dictionary, replace_words, stop_free_tokens

NOUNS = ["company", "datum", "box", "boxe", "man", "wife", "bus", "glass", "fly"]
IRREGULAR = [("data", "datum"), ("men", "man"), ("axes", "ax"), ("axes", "axis")]


def tables(spark):
    stop = spark.createDataFrame([("the",), ("and",), ("don't",), (None,)], "word string")
    lex = spark.createDataFrame([(w,) for w in [*NOUNS, None]], "lemma string")
    return WordTables.load(stop, lex, spark.createDataFrame(IRREGULAR, "form string, lemma string"))


def test_lemmas(spark):
    words = ["companies", "zzzs", "data", "boxes", "men", "wives", "buses", "glasses", "flies", "company", "s"]
    df = spark.createDataFrame([(words,)], "t array<string>")
    got = replace_words(df, "t", tables(spark).dictionary).first()["t"]
    assert got == ["company", "zzzs", "datum", "box", "man", "wives", "bus", "glass", "fly", "company", "s"]


def test_cleaning_keeps_order_and_repeats(spark):
    w = tables(spark)
    df = spark.createDataFrame([("The companies and the Companies; don't boxes",), ("",), (None,)], "s string")
    rows = replace_words(df.select(stop_free_tokens(F.col("s"), w).alias("t")), "t", w.dictionary)
    assert [r["t"] for r in rows.collect()] == [["company", "company", "don", "t", "box"], [], None]


def _lemma(token, nouns, irregular):
    """The rules read forwards, from the token to its candidates."""
    listed = [lemma for form, lemma in irregular if form == token]
    rewritten = [token[: len(token) - len(s)] + r for s, r in NOUN_SUFFIX_RULES if token.endswith(s)]
    known = [c for c in [token, *(listed or rewritten)] if c in nouns]
    return min(known, key=lambda c: (len(c), c)) if known else token


def test_dictionary_holds_every_form_that_the_rules_change(spark):
    nouns = {"men", "man", "woman", "as", "ass", "a", "axe", "ax", "axis", "wolf", "wolve", "quiz", "church", "churche", "dish", "story", "storie", "stories", "s", "es"}
    irregular = [("axes", "axe"), ("axes", "axis"), ("women", "woman"), ("wolves", "lupus"), ("as", "a")]
    forms = nouns | {n + s for n in nouns for s in ("s", "es", "ves", "zes", "ies", "men", "")} | {"wolves", "quizzes", "stories", "storys", "women", "ies", "men", "churches", "dishes", "x"}
    found = lemma_dictionary(spark.createDataFrame([(n,) for n in nouns], "lemma string"), spark.createDataFrame(irregular, "form string, lemma string"))
    found = dict(map(tuple, found.collect()))
    assert {f: found.get(f, f) for f in forms} == {f: _lemma(f, nouns, irregular) for f in forms}


def test_no_dictionary_entries(spark):
    empty = spark.createDataFrame([], "form string, lemma string")
    df = spark.createDataFrame([(["cats"],)], "t array<string>")
    assert replace_words(df, "t", empty).first()["t"] == ["cats"]
