"""Emerging risks against plain Python, and the outlook and the text experiments on longer made-up sections."""

import datetime as dt
import math
import os
import random

import numpy as np
import pytest

from filingscope.functions.labels import CLOSE_NAMES, LABEL_NAMES, REPORT_KEY
from filingscope.plans import experiments as exps
from filingscope.plans import findings, outlook, runs
from filingscope.plans.study import Study


def test_emerging_risks(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    s = Study.open(spark, source)
    stop, nouns = set(s.stop_words_only.stop_words), {r.lemma for r in s.tables.noun_lemmas().collect()}
    lemma = {r.token: r.lemma for r in runs.lemmatize_tokens(spark, source).collect()}
    text = {tuple(r[:4]): r.risk_factors for r in runs.extract_risk_factors(spark, source).collect()}
    named, sections = {}, {}
    for r in text:
        if text[r] is None:
            continue
        clean = "".join(c if c in "abcdefghijklmnopqrstuvwxyz0123456789-" else " " for c in text[r].lower()).split()
        words = [lemma.get(w, w) for w in clean if w not in stop]
        sections.setdefault(r[2].year, set()).add(r[0])
        for a, b in zip(words, words[1:]):
            if a in nouns and b in nouns:
                named.setdefault(f"{a} {b}", {}).setdefault(r[2].year, set()).add(r[0])
    expected = {}
    for phrase, years in named.items():
        for year, tickers in years.items():
            new = [t for t in tickers if not any(t in years[y] for y in years if y < year) and any(t in sections[y] for y in sections if y < year)]
            if new:
                last = max(y for y in sections if y < year)
                expected[year, phrase] = (len(new), len(tickers), len(tickers) / len(sections[year]), len(years.get(last, ())) / len(sections[last]), min(years))
    risks = outlook.emerging_risks(spark, source)
    assert not any("/reports/" in file for file in risks.inputFiles())  # texts are not read again for each figure
    found = {(r.year, r.phrase): tuple(r[2:]) for r in risks.collect()}
    assert found == expected and found


@pytest.fixture(scope="module")
def sections(spark, data_dir, tmp_path_factory):
    """A study whose 10-K sections are made up: long enough for every window, with words that go with a rise."""
    pick, rows = random.Random(3), []
    for i in range(60):
        rise = i % 2
        words = [pick.choice(["growth", "record", "gain"] if rise and pick.random() < 0.2 else ["margin", "cost", "sales", "risk", "tax", "debt"]) for _ in range(13_000)]
        closes = [100.0, *[101.0 + i if rise else 99.0 - i / 10] * 4]
        rows.append((f"T{i % 12}", "10-K", dt.date(2010 + i // 12, 3, 1 + i % 12), dt.date(2009 + i // 12, 12, 31), *closes, *[rise] * 4, *[1 if rise else -1] * 4, " ".join(words)))
    source = str(tmp_path_factory.mktemp("sections"))
    for name in ("stop_words", "encoder_pieces"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    fields = [f"{k} {'date' if 'date' in k else 'string'}" for k in REPORT_KEY] + [f"{c} double" for c in CLOSE_NAMES] + [f"{c} int" for c in LABEL_NAMES] + ["MDA string"]
    Study.open(spark, source).__dict__["mda_dataset"] = spark.createDataFrame(rows, ", ".join(fields)).repartition(4).cache()
    return source, rows


def test_every_experiment_learns_from_long_sections(spark, sections):
    source, _ = sections
    summary = {r.experiment: r for r in findings.experiment_summary(spark, source).collect()}
    assert len(summary) == 9 and all((r.n_train, r.n_test) == (45, 15) for r in summary.values())
    for name in ("count_unigram", "tfidf_unigram", "tfidf_bigram", "encoder_embedding"):
        assert summary[f"{name}_experiment"].test_accuracy >= 0.9, name
    report = {(r.split, r.row_name): r for r in runs.count_unigram_experiment(spark, source).collect()}
    assert report["test", "accuracy"].f1 == summary["count_unigram_experiment"].test_accuracy
    assert report["test", "macro avg"].f1 == summary["count_unigram_experiment"].test_macro_f1


def test_backtest_trains_on_earlier_years_only(spark, sections):
    found = {r.test_year: r for r in findings.walk_forward_backtest(spark, sections[0]).collect()}
    assert {y: (r.n_train, r.n_test) for y, r in found.items()} == {2010 + k: (12 * k, 12) for k in range(5)}
    assert found[2010].accuracy is None and found[2014].accuracy >= 0.9
    assert found[2014].mean_return_up > 0 > found[2014].mean_return_down


def test_outlook_scores_the_latest_filings_with_the_stored_model(spark, sections, tmp_path):
    source, rows = sections
    found = {r.ticker: r for r in outlook.latest_filing_outlook(spark, source, str(tmp_path)).collect()}
    assert set(found) == {f"T{i}" for i in range(12)} and {r.n_train for r in found.values()} == {48}
    assert os.path.isdir(f"{tmp_path}/model")

    # the same model in numpy, by gradient descent
    def terms(text):
        return text[500:3500].lower().split()

    train, latest = rows[:48], rows[48:]
    docs = [[w for w in terms(r[-1]) if len(w) > 1] for r in train]
    df = {w: sum(w in d for d in docs) for d in docs for w in d}
    words = sorted(w for w in df if df[w] >= 5)

    def weights(row):
        own = [w for w in terms(row[-1]) if len(w) > 1]
        raw = np.array([own.count(w) * (math.log(49 / (1 + df[w])) + 1) for w in words])
        return raw / np.linalg.norm(raw)

    x, y = np.array([[*weights(r), 1.0] for r in train]), np.array([2 * r[10] - 1 for r in train])
    w = np.zeros(x.shape[1])
    penalty = np.append(np.ones(len(words)), 0)
    for _ in range(20_000):
        w -= 0.05 * (penalty * w - x.T @ (y / (1 + np.exp(y * (x @ w)))))
    for r in latest:
        assert found[r[0]].publication_date == r[2]
        assert abs(found[r[0]].chance_of_rise - 1 / (1 + math.exp(-np.append(weights(r), 1) @ w))) < 1e-3
