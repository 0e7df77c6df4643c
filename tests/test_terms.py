from collections import Counter

from pyspark.sql import functions as F

from filingscope.operators import terms


def test_bigrams_and_hash_laws(spark):
    docs = [("a", ["x", "y", "x", "y"]), ("a", ["y"]), ("a", []), ("b", ["x", "y", "z"])]
    df = spark.createDataFrame(docs, "c string, tokens array<string>")
    exact = {(r["c"], r["bigram"]): r["n"] for r in terms.bigram_frequencies(df, ["c"]).collect()}
    brute = Counter()
    for c, toks in docs:
        for a, b in zip(toks, toks[1:]):
            brute[(c, f"{a} {b}")] += 1
    assert exact == dict(brute)
    hashed = terms.hashed_bigram_frequencies(df, ["c"]).collect()
    assert sum(r["n"] for r in hashed if r["c"] == "a") == 3
    assert all(0 <= r["bucket"] < (1 << 20) for r in hashed)
    approx = {r["c"]: r for r in terms.approx_distinct_bigrams(df, ["c"]).collect()}
    assert approx["a"]["n_pairs"] == 3 and approx["a"]["distinct_bigrams"] == 2


def test_top_and_distinctive_terms(spark):
    freqs = spark.createDataFrame(
        [("10-K", 0, "aa", 5), ("10-K", 0, "bb", 4), ("10-K", 0, "cc", 1), ("10-K", 1, "aa", 2), ("10-K", 1, "dd", 9), ("10-K", 1, "bb", 1)],
        "report_type string, target_3 int, term string, n bigint",
    )
    tops = terms.top_terms(freqs, ["report_type", "target_3"], {"10-K": 2})
    got = sorted((r["target_3"], r["rank"], r["term"]) for r in tops.collect())
    assert got == [(0, 1, "aa"), (0, 2, "bb"), (1, 1, "dd"), (1, 2, "aa")]
    dist = sorted((r["target_3"], r["term"], r["n"]) for r in terms.distinctive_terms(tops).collect())
    assert dist == [(0, "bb", 4), (1, "dd", 9)]


def test_term_frequencies_counts_repeats(spark):
    df = spark.createDataFrame([("a", ["x", "x", "y"]), ("a", ["x"])], "c string, tokens array<string>")
    got = {r["term"]: r["n"] for r in terms.term_frequencies(df, ["c"]).collect()}
    assert got == {"x": 3, "y": 1}
