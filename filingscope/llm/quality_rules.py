"""Learned decision lists over text statistics, with built-in functions only.

Rules are grown one after another (sequential covering).  Each is a conjunction
of threshold tests that rejects documents; tests are added while they sharpen
it on one part of the labelled rows and taken back where they don't hold on the
other.  The list becomes one conditional expression, so filtering is one scan.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingscope.llm.components import put_back, saved, set_aside

SPACE = "[\\x20\\x09-\\x0D]+"
#: Words of a window that is looked for again in the same text.
_WINDOW = 8
FEATURES = ("n_words", "word_length", "symbol_percent", "dup_lines", "repeat_percent", "distinct_percent")
_MOST_RULES, _MOST_TESTS = 6, 3


class Test(NamedTuple):
    """``feature > threshold`` or, with ``above`` false, ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.feature) > self.threshold if self.above else F.col(self.feature) <= self.threshold


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, also where inner functions use it for each element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(windows: Column) -> Column:
    """Words in those windows (by start) whose hash occurs more than once."""

    def covered(pairs: Column) -> Column:
        again = F.filter(pairs, lambda x, i: F.coalesce(F.get(pairs, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(pairs, i + 1)["h"] == x["h"], F.lit(False)))
        starts = F.sort_array(F.transform(again, lambda x: x["i"]))
        zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        add = lambda acc, i: F.struct((i + _WINDOW).alias("end"), (acc["n"] + i + _WINDOW - F.greatest(i, acc["end"])).alias("n"))
        return F.aggregate(starts, zero, add, lambda acc: acc["n"])

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(_let(pairs, covered))

    return _let(windows, count)


def with_statistics(documents: DataFrame) -> DataFrame:
    """The documents with a struct ``stats`` of word, symbol and repetition counts of the whole text.

    Words are runs without ASCII white space.  A null text has none.
    """
    text = F.coalesce("text", F.lit(""))

    def counts(words: Column) -> Column:
        n = F.size(words)
        windows = F.when(n >= _WINDOW, F.transform(F.sequence(F.lit(1), F.greatest(n - _WINDOW + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, _WINDOW))))
        return F.struct(
            n.cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.size(F.array_distinct(words)).cast("long").alias("n_distinct"),
            F.when(n >= _WINDOW, _repeated_words(windows)).otherwise(0).cast("long").alias("n_repeat_words"),
        )

    def repeated(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    words = _let(F.array_remove(F.split(text, SPACE), ""), counts)
    found = documents.withColumn("stats", words).withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
    found = found.withColumn("n_dup_lines", _let(lines, repeated).cast("long"))
    return found.withColumn("stats", F.struct("stats.*", "n_symbols", "n_dup_lines")).select(*(documents[c] for c in documents.columns if c != "stats"), "stats")


def statistic_columns() -> dict[str, Column]:
    """Rates and counts from ``stats`` under the names in ``FEATURES``."""
    words, chars = (F.greatest(F.col(f"stats.{c}"), F.lit(1)) for c in ("n_words", "word_chars"))
    columns = (F.col("stats.n_words"), chars / words, 100 * F.col("stats.n_symbols") / chars, F.col("stats.n_dup_lines"), 100 * F.col("stats.n_repeat_words") / words, 100 * F.col("stats.n_distinct") / words)
    return {name: column.cast("double") for name, column in zip(FEATURES, columns)}


def base_failed() -> Column:
    """Too few words for prose, or over 30 per cent of them in repeated windows."""
    return (F.col("stats.n_words") < 20) | (100 * F.col("stats.n_repeat_words") > 30 * F.col("stats.n_words"))


def _all(tests: list[Test]) -> Column:
    condition = F.lit(True)
    for test in tests:
        condition &= test.column()
    return condition


def learn_rules(labelled: DataFrame, precision: float = 0.95) -> list[list[Test]]:
    """Ordered rules that reject rows with ``bad`` true, from the columns named in ``FEATURES``.

    A rule is kept while at least ``precision`` of the rows that it rejects are
    bad in the part held back for pruning (column ``held``).  Without bad or
    without good rows there are no rules.
    """
    cuts = {}
    spread = labelled.groupBy("bad").agg(*(F.percentile_approx(c, [i / 24 for i in range(25)], 1000).alias(c) for c in FEATURES)).collect()
    if len(spread) < 2:
        return []
    for name in FEATURES:
        cuts[name] = sorted({value for row in spread for value in row[name]})

    def step(name: str) -> Column:
        below = F.filter(F.array(*map(F.lit, cuts[name])), lambda cut: cut < F.col(name))
        return F.struct(F.lit(name).alias("feature"), F.size(below).alias("step"))

    steps = F.array(*map(step, FEATURES))
    rows, rules = saved(labelled.withColumn("steps", steps), "rule-statistics"), []
    while len(rules) < _MOST_RULES:
        tests: list[Test] = []
        while len(tests) < _MOST_TESTS:
            counted = rows.where(~F.col("held") & _all(tests)).select("bad", F.explode("steps").alias("x")).groupBy("x.feature", "x.step").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
            found = _sharpest(counted.collect(), cuts)
            if not found:
                break
            tests.append(found)
        if not tests:
            break
        sums = [f(_all(tests[:k]) & (F.col("bad") == bad)).alias(f"{name}{k}") for k in range(1, len(tests) + 1) for f, bad, name in ((F.count_if, True, "bad"), (F.count_if, False, "good"))]
        held = rows.where("held").agg(*sums).first()
        worth = lambda k: (held[f"bad{k}"] - held[f"good{k}"]) / max(1, held[f"bad{k}"] + held[f"good{k}"])
        best = max(range(1, len(tests) + 1), key=lambda k: (worth(k), -k))
        if not held[f"bad{best}"] or held[f"bad{best}"] < precision * (held[f"bad{best}"] + held[f"good{best}"]):
            break
        rules.append(tests[:best])
        rows = rows.where(~_all(rules[-1]))
    return rules


def _sharpest(counted: list, cuts: dict[str, list[float]]) -> Test | None:
    """The test with the greatest information gain on counts by feature and step between its cuts."""
    best, found = 0.0, None
    for name in FEATURES:
        steps = {row["step"]: (row["bad"], row["good"]) for row in counted if row["feature"] == name}
        bad, good = (sum(x[i] for x in steps.values()) for i in (0, 1))
        if not bad or not good:
            return None
        low_bad = low_good = 0
        for step, cut in enumerate(cuts[name]):
            low_bad, low_good = low_bad + steps.get(step, (0, 0))[0], low_good + steps.get(step, (0, 0))[1]
            for above, p, n in ((False, low_bad, low_good), (True, bad - low_bad, good - low_good)):
                gain = p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good))) if p else 0.0
                if gain > best * (1 + 1e-9):
                    best, found = gain, Test(name, above, cut)
    return found


def fitted_rules(documents: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> list[list[Test]]:
    """Rules learned from ``labels.quality``; 0 marks documents to reject.

    Learns from about ``most_labels`` labelled documents, chosen by a hash of
    doc_id; all of them if there are fewer.  Rows without a label are ignored.
    """
    labels = labels.where("quality is not null and doc_id is not null").select("doc_id", (F.col("quality") == 0).alias("bad"))
    share = most_labels / max(1, labels.count())
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    known = with_statistics(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    held = F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(3)) == 0
    return learn_rules(saved(known.where(~base_failed()).select("bad", held.alias("held"), *(c.alias(n) for n, c in statistic_columns().items())), "rule-sample"))


def verdict(rules: list[list[Test]]) -> Column:
    """False for documents that the base test or a rule rejects, in order; needs ``stats`` and the features."""
    kept = F.when(base_failed(), False)
    for rule in rules:
        kept = kept.when(_all(rule), False)
    return kept.otherwise(True)


def judge_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with ``stats``, ``base_failed`` and ``kept``.

    Null, empty and very short texts fail the base test.  Repeated rows are
    judged alike.  Without labels only the base test rejects.  Columns of the
    result names and of the features are replaced.
    """
    documents = documents.drop("stats", "base_failed", "kept", *FEATURES)
    judged = with_statistics(documents).withColumns(statistic_columns())
    return judged.select(*documents.columns, "stats", base_failed().alias("base_failed"), verdict(fitted_rules(documents, labels)).alias("kept"))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the base test and the learned rules keep, unchanged."""
    judged = judge_documents(set_aside(documents, "doc_id", "text"), labels)
    return put_back(judged.where("kept"), documents, "doc_id", "text")
