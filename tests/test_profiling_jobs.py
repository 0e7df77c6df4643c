"""Profiling and feature jobs against pandas/numpy computations over the same token dataset."""

import math
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from filingscope.plans import runs
from filingscope.plans.study import Study
from test_stats import shapiro_row_by_row

FORMS = ["10-Q", "10-K"]


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def tokens(spark, folder):
    rows = Study(spark, folder).token_dataset.collect()
    return pd.DataFrame([r.asDict() for r in rows])


def groups(df):
    """Per form (class None) and per form and class, as the profiling jobs group."""
    out = {}
    for f in FORMS:
        sub = df[df.report_type == f]
        if len(sub):
            out[(f, None)] = sub.full_content_length.to_numpy()
        for c, g in sub.groupby("target_3"):
            out[(f, int(c))] = g.full_content_length.to_numpy()
    return out


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(b))


def test_describe_and_box(spark, folder, tokens):
    want = groups(tokens)
    got = {(r["report_type"], r["target_3"]): r for r in runs.describe_lengths(spark, folder).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        r = got[k]
        q = np.quantile(v, [0.25, 0.5, 0.75])
        assert r["n"] == len(v) and close(r["mean"], v.mean()) and close(r["q25"], q[0]) and close(r["q75"], q[2])
        assert close(r["std"], v.std(ddof=1) if len(v) > 1 else None)
    box = {(r["report_type"], r["target_3"]): r for r in runs.length_box_stats(spark, folder).collect()}
    for k, v in want.items():
        q1, q3 = np.quantile(v, [0.25, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = box[k]
        assert r["whisker_low"] == v[v >= lo].min() and r["whisker_high"] == v[v <= hi].max()
        assert r["n_outliers"] == int(((v < lo) | (v > hi)).sum())


def test_histogram(spark, folder, tokens):
    got = {(r["report_type"], r["bin"]): r["n"] for r in runs.length_histogram(spark, folder).collect()}
    for f, bins in [("10-Q", 35), ("10-K", 20)]:
        v = tokens[tokens.report_type == f].full_content_length.to_numpy()
        if not len(v):
            continue
        lo, hi = v.min(), v.max()
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        counts, _ = np.histogram(v, bins=bins, range=(lo, hi))
        assert [got[(f, i)] for i in range(bins)] == counts.tolist()


def test_long_reports_and_labels(spark, folder, tokens):
    limits = {"10-Q": 50000, "10-K": 110000}
    longs = tokens[tokens.apply(lambda r: r.report_type in limits and r.full_content_length > limits[r.report_type], axis=1)]
    assert runs.long_documents(spark, folder).count() == len(longs)
    share = {r["report_type"]: r for r in runs.long_report_share(spark, folder).collect()}
    for f in FORMS:
        n = int((tokens.report_type == f).sum())
        assert share[f]["n_reports"] == n and share[f]["n_long"] == int((longs.report_type == f).sum())
    dist = {(r["report_type"], r["label"], r["value"]): r["n"] for r in runs.label_distribution(spark, folder).collect()}
    want = Counter()
    for _, r in longs.iterrows():
        for lab in ["target_1", "target_3", "target_10", "target_30", "target_1_p", "target_3_p", "target_10_p", "target_30_p"]:
            want[(r.report_type, lab, int(r[lab]))] += 1
    assert dist == dict(want)


def test_rank_and_normality_tests(spark, folder, tokens):
    mw = {r["report_type"]: r for r in runs.length_rank_test(spark, folder).collect()}
    for f in FORMS:
        sub = tokens[tokens.report_type == f]
        x0 = sub[sub.target_3 == 0].full_content_length.to_numpy()
        x1 = sub[sub.target_3 == 1].full_content_length.to_numpy()
        allv = np.concatenate([x0, x1])
        ranks = pd.Series(allv).rank(method="average").to_numpy()
        u = ranks[: len(x0)].sum() - len(x0) * (len(x0) + 1) / 2
        assert close(mw[f]["u"], u)
    sw = {(r["report_type"], r["target_3"]): r for r in runs.length_normality_test(spark, folder).collect()}
    for (f, c), v in groups(tokens).items():
        if c is None or len(v) < 3:
            continue
        w, p = shapiro_row_by_row(list(v))
        assert close(sw[(f, c)]["w"], w, 1e-9) and close(sw[(f, c)]["p_value"], p, 1e-7)


def test_terms_and_bigrams(spark, folder, tokens):
    sub = tokens[tokens.report_type.isin(FORMS) & tokens.target_3.isin([0, 1])]
    want_terms, want_bigrams = Counter(), Counter()
    for _, r in sub.iterrows():
        toks = list(r.tokens)
        for t in toks:
            if t.isalpha() and t.isascii():
                want_terms[(r.report_type, int(r.target_3), t)] += 1
        for a, b in zip(toks, toks[1:]):
            want_bigrams[(r.report_type, int(r.target_3), f"{a} {b}")] += 1
    got_terms = {(r["report_type"], r["target_3"], r["term"]): r["n"] for r in runs.term_frequencies(spark, folder).collect()}
    assert got_terms == dict(want_terms)
    got_bigrams = {(r["report_type"], r["target_3"], r["bigram"]): r["n"] for r in runs.exact_bigram_frequencies(spark, folder).collect()}
    assert got_bigrams == dict(want_bigrams)
    top = runs.top_bigrams(spark, folder).collect()
    for r in top:
        cls = sorted(((-n, b) for (f, c, b), n in want_bigrams.items() if (f, c) == (r["report_type"], r["target_3"])))
        assert cls[r["rank"] - 1] == (-r["n"], r["bigram"])
    approx = runs.approx_distinct_bigrams(spark, folder).collect()
    for r in approx:
        exact = sum(1 for (f, c, _b) in want_bigrams if (f, c) == (r["report_type"], r["target_3"]))
        assert abs(r["distinct_bigrams"] - exact) <= 0.05 * exact


def test_tfidf_long_form(spark, folder):
    rows = runs.tfidf_vectorize(spark, folder).collect()
    by_doc = {}
    for r in rows:
        by_doc.setdefault((r["ticker"], r["publication_date"], r["report_date"]), []).append(r["weight"])
    for weights in by_doc.values():
        assert abs(math.sqrt(sum(w * w for w in weights)) - 1.0) < 1e-9


def test_approx_quantiles_rank_bound(spark, folder, tokens):
    for r in runs.approx_length_quantiles(spark, folder).collect():
        v = np.sort(tokens[tokens.report_type == r["report_type"]].full_content_length.to_numpy())
        n = len(v)
        assert r["n"] == n
        target = math.ceil(r["p"] * n)
        ranks = [i + 1 for i, x in enumerate(v) if x == r["value"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
