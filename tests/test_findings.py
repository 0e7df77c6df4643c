"""Findings against plain Python over the same quotes, closes and texts."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from filingscope.plans import findings
from filingscope.plans.study import Study


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def study(spark, folder):
    return Study.open(spark, folder)


@pytest.fixture(scope="module")
def closes(study):
    """Days and closes of each ticker's quotes above 0, in order."""
    out = defaultdict(list)
    for q in study.quotes.where("close > 0").orderBy("quote_date").collect():
        out[q.ticker].append((q.quote_date, q.close))
    return out


@pytest.fixture(scope="module")
def priced(study):
    return study.closes.where("close_day_before is not null").collect()


def test_event_study(spark, folder, closes, priced):
    returns = {t: [None] + [b[1] / a[1] - 1 for a, b in zip(x, x[1:])] for t, x in closes.items()}
    by_day = defaultdict(list)
    for t, x in closes.items():
        for (day, _), r in zip(x, returns[t]):
            if r is not None:
                by_day[day].append(r)
    found = defaultdict(list)
    for r in priced:
        start = next((i for i, (day, _) in enumerate(closes[r.ticker]) if day >= r.publication_date), None)
        for k in range(-10, 31) if start is not None else ():
            if 0 < start + k < len(closes[r.ticker]):
                found[r.report_type, k].append(returns[r.ticker][start + k] - np.mean(by_day[closes[r.ticker][start + k][0]]))
    rows = findings.event_study(spark, folder).collect()
    assert {(r.report_type, r.day_offset): r.n_reports for r in rows} == {k: len(v) for k, v in found.items()}
    for r in rows:
        x = np.array(found[r.report_type, r.day_offset])
        assert math.isclose(r.mean_abnormal_return, x.mean(), abs_tol=1e-12)
        assert (r.t_value is None) == (x.min() == x.max())
        assert r.t_value is None or math.isclose(r.t_value, x.mean() / (x.std(ddof=1) / len(x) ** 0.5), rel_tol=1e-6, abs_tol=1e-9)
        so_far = sum(np.mean(found[r.report_type, k]) for k in range(-10, r.day_offset + 1) if (r.report_type, k) in found)
        assert math.isclose(r.cumulative_return, so_far, abs_tol=1e-12)


def test_suspected_splits(spark, folder, study, closes, priced):
    quotes = defaultdict(list)
    for q in study.quotes.orderBy("quote_date").collect():
        quotes[q.ticker].append((q.quote_date, q.close))
    expected = set()
    for t, x in closes.items():
        for (_, before), (day, close) in zip(x, x[1:]):
            q = max(before / close, close / before)
            k = math.floor(q + 0.5)
            if k < 2 or not 0.95 <= q / k <= 1.05:
                continue
            factor, reached, false = k if before > close else 1 / k, 0, 0
            for r in (r for r in priced if r.ticker == t):
                old = max(d for d, _ in quotes[t] if d < r.publication_date)
                for horizon, offset in ((1, 0), (3, 3), (10, 10), (30, 30)):
                    later = next(((d, c) for d, c in quotes[t] if d > r.publication_date + dt.timedelta(offset)), None)
                    if later and old < day <= later[0]:
                        reached += horizon == 30
                        if later[1] is not None:
                            false += (later[1] * factor / r.close_day_before > 1) != (later[1] / r.close_day_before > 1)
            expected.add((t, day, float(factor), reached, false))
    assert {tuple(r) for r in findings.suspected_splits(spark, folder).collect()} == expected


def test_filing_text_changes(spark, folder, study):
    stop = {r.word for r in study.tables.stop_words().collect()}
    rows = study.mda_dataset.where("MDA is not null").collect()
    clean = lambda text: Counter(w for w in "".join(c if c.isascii() and (c.isalnum() or c == "-") else " " for c in text.lower()).split() if w not in stop)
    expected = {}
    for r in rows:
        earlier = [x for x in rows if (x.ticker, x.report_type) == (r.ticker, r.report_type) and x.publication_date < r.publication_date]
        if earlier:
            old = max(earlier, key=lambda x: (x.publication_date, x.report_date))
            a, b = clean(r.MDA), clean(old.MDA)
            norm = math.sqrt(sum(n * n for n in a.values()) * sum(n * n for n in b.values()))
            similarity = sum(n * b[w] for w, n in a.items()) / norm if norm else None
            expected[tuple(r[:4])] = (old.publication_date, old.report_date, similarity and round(similarity, 9), len(a.keys() - b.keys()), len(b.keys() - a.keys()))
    found = findings.filing_text_changes(spark, folder).collect()
    assert {tuple(r[:4]): (r[4], r[5], r.similarity and round(r.similarity, 9), r.n_new_words, r.n_dropped_words) for r in found} == expected


def test_term_rise_association(spark, folder):
    rows = findings.term_rise_association(spark, folder).collect()
    assert rows and all(r.n_rise + r.n_fall >= 5 for r in rows)
    for form in {r.report_type for r in rows}:
        p = np.array([r.p_value for r in rows if r.report_type == form])
        q = np.array([r.q_value for r in rows if r.report_type == form])
        assert np.allclose(p, [math.erfc(math.sqrt(r.chi2 / 2)) for r in rows if r.report_type == form])
        level = np.array([x * len(p) / (p <= x).sum() for x in p])
        assert np.allclose(q, [level[p >= x].min() for x in p])


def test_universe_coverage(spark, folder, study):
    found = {r.ticker: r for r in findings.universe_coverage(spark, folder).collect()}
    assert found.keys() == {r.ticker for r in study.tables.study_universe().collect()}
    days = defaultdict(set)
    for q in study.quotes.collect():
        days[q.ticker].add(q.quote_date)
    every = set().union(*days.values())
    for t, r in found.items():
        own = days[t]
        assert (r.n_quotes, r.first_quote) == (len(own), min(own, default=None))
        assert r.n_missing_days == (len([d for d in every if min(own) <= d <= max(own)]) - len(own) if own else 0)
