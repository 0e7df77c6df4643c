"""Whole jobs on the smallest landed tables, checked against brute-force Python."""

import hashlib
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from filingscope.functions.labels import REPORT_KEY
from filingscope.operators.words import NOUN_SUFFIX_RULES
from filingscope.plans import ingest, runs
from filingscope.plans.study import Study


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_dir, request):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def key(r):
    return (r["ticker"], r["report_type"], r["publication_date"], r["report_date"])


def test_flagship_counts_add_up(spark, folder):
    s = Study(spark, folder)
    counts = runs.rise_counts_by_form(spark, folder).collect()
    assert sum(r["n_reports"] for r in counts) == s.token_dataset.count() == s.labelled_panel.count()
    assert all(r["min_length"] <= r["mean_length"] <= r["max_length"] for r in counts)


def test_price_panel_has_every_report_once(spark, folder):
    s = Study(spark, folder)
    panel = s.price_panel
    assert panel.count() == s.reports.count() == panel.select(*REPORT_KEY).distinct().count()


def test_ingest_rerun_adds_nothing(spark, folder):
    s = Study(spark, folder)
    first, _ = ingest.ingest_filings(s.tables.filing_files(), s.companies, s.tables.study_universe())
    first = first.checkpoint()
    again, _ = ingest.ingest_filings(s.tables.filing_files(), s.companies, s.tables.study_universe(), existing=first)
    assert again.count() == 0
    q = ingest.ingest_quotes(s.tables.quote_bars(), s.tables.quote_payloads()).checkpoint()
    assert ingest.ingest_quotes(s.tables.quote_bars(), s.tables.quote_payloads(), existing=q).count() == 0


def test_streams_end_equal_to_batch(spark, folder):
    batch = sorted(tuple(r) for r in runs.ingest_filings(spark, folder).collect())
    stream = sorted(tuple(r) for r in runs.filing_stream_ingest(spark, folder).collect())
    assert batch == stream
    bq = sorted(tuple(r) for r in runs.ingest_quotes(spark, folder).collect())
    sq = sorted(tuple(r) for r in runs.quote_stream_merge(spark, folder).collect())
    assert bq == sq


def py_tokens(text, stop, lexicon, exceptions):
    words = [w for w in re.sub(r"[^a-z0-9-]+", " ", text.lower()).split(" ") if w]
    out = []
    for w in words:
        if w in stop:
            continue
        if w in exceptions:
            cands = [w] + sorted(exceptions[w])
        else:
            cands = [w] + [w[: len(w) - len(s)] + r for s, r in NOUN_SUFFIX_RULES if w.endswith(s)]
        known = sorted((len(c), c) for c in cands if c in lexicon)
        out.append(known[0][1] if known else w)
    return out


def test_token_dataset_matches_python(spark, folder):
    s = Study(spark, folder)
    stop = {r[0] for r in s.tables.stop_words().collect()}
    lexicon = {r[0] for r in s.tables.noun_lemmas().collect()}
    exceptions = {}
    for form, lemma in s.tables.noun_exceptions().collect():
        exceptions.setdefault(form, set()).add(lemma)
    texts = {key(r): r["full_content"] for r in s.reports.collect()}
    got = {key(r): r for r in s.token_dataset.collect()}
    assert got
    for k, row in got.items():
        expected = py_tokens(texts[k], stop, lexicon, exceptions)
        assert row["tokens"] == expected, k
        assert row["full_content_length"] == len(expected)


SECTION_RE = {
    "MDA": r"ITEM.{0,20}MANAGEMENT.{0,10}DISCUSSION.{0,10}ANALYSIS.{0,10}OF.{0,10}FINANCIAL(.*?)ITEM.{0,3}\d.{0,4}QUANTITATIVE",
    "market_risk": r"ITEM.{0,20}QUANTITATIVE.{0,10}AND.{0,10}QUALITATIVE.{0,10}DISCLOSURES.{0,10}ABOUT(.*?)ITEM.{0,3}\d.{0,4}CONTROLS",
    "risk_factors": r"ITEM.{0,20}RISK.{0,10}FACTORS.{0,10}(.*?)ITEM.{0,3}\d.{0,4}UNREGISTERED",
}


def test_sections_match_python_regex(spark, folder):
    texts = {key(r): r["full_content"] for r in Study(spark, folder).reports.collect()}
    for name, job in [("MDA", runs.extract_mda), ("market_risk", runs.extract_market_risk), ("risk_factors", runs.extract_risk_factors)]:
        got = {key(r): (r[name], r["n_spans"]) for r in job(spark, folder).collect()}
        for k, text in texts.items():
            flat = text.replace("\n", " ").strip()
            spans = re.findall(SECTION_RE[name], flat, flags=re.IGNORECASE)
            assert got[k] == ((" ".join(spans) if spans else None), len(spans)), (name, k)


def test_headers_match_python(spark, folder):
    s = Study(spark, folder)
    texts = {r["path"]: r["content"] for r in s.filings.collect()}
    markers = [("report_type", "CONFORMED SUBMISSION TYPE:"), ("filed_text", "FILED AS OF DATE:"), ("period_text", "CONFORMED PERIOD OF REPORT:")]
    for r in runs.parse_filing_header(spark, folder).collect():
        want = {}
        for line in texts[r["path"]].splitlines():
            for field, marker in markers:
                if marker in line:
                    want[field] = line.split(":")[1].strip()
                    break
        assert {f: r[f] for f, _ in markers} == {f: want.get(f) for f, _ in markers}, r["path"]


def test_split_matches_md5_order(spark, folder):
    rows = runs.train_test_split(spark, folder).collect()
    ids = {f"{r['ticker']}|{r['report_type']}|{r['publication_date']:%Y-%m-%d}|{r['report_date']:%Y-%m-%d}": r["split"] for r in rows}
    order = sorted(ids, key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    n_test = math.ceil(0.25 * len(order))
    assert [ids[i] for i in order] == ["test"] * n_test + ["train"] * (len(order) - n_test)


def test_lemmatize_tokens_consistent_with_token_dataset(spark, folder):
    lemmas = {r["token"]: r["lemma"] for r in runs.lemmatize_tokens(spark, folder).collect()}
    assert lemmas.get("companies", "company") == "company"
    stop_free = runs.remove_stop_words(spark, folder).select(F.explode("tokens").alias("t")).distinct().count()
    assert stop_free == len(lemmas)


def test_label_agreement_matches_counts(spark, folder):
    from collections import Counter

    rows = Study.open(spark, folder).labelled_panel.collect()
    want = Counter()
    for r in rows:
        for h in (1, 3, 10, 30):
            want[(r["report_type"], h, r[f"target_{h}"], r[f"target_{h}_p"])] += 1
    got = {(r["report_type"], r["horizon"], r["target"], r["target_p"]): r["n"] for r in runs.label_agreement(spark, folder).collect()}
    assert got == dict(want)


def test_section_lengths_by_label_matches_python(spark, folder):
    from collections import defaultdict

    s = Study.open(spark, folder)
    stop = {r[0] for r in s.tables.stop_words().collect()}
    texts = {key(r): r["full_content"] for r in s.reports.collect()}
    acc = defaultdict(list)
    for r in s.labelled_panel.where(F.col("report_type").isin("10-Q", "10-K")).collect():
        flat = texts[key(r)].replace("\n", " ").strip()
        for name, pattern in [("mda", SECTION_RE["MDA"]), ("market_risk", SECTION_RE["market_risk"]), ("risk_factors", SECTION_RE["risk_factors"])]:
            spans = re.findall(pattern, flat, flags=re.IGNORECASE)
            n = None
            if spans:
                words = [w for w in re.sub(r"[^a-z0-9-]+", " ", " ".join(spans).lower()).split(" ") if w]
                n = len([w for w in words if w not in stop])
            acc[(r["report_type"], r["target_3"], name)].append(n)
    got = {(r["report_type"], r["target_3"], r["section"]): r for r in runs.section_lengths_by_label(spark, folder).collect()}
    assert set(got) == set(acc)
    for k, vals in acc.items():
        present = [v for v in vals if v is not None]
        r = got[k]
        assert (r["n_reports"], r["n_with_section"]) == (len(vals), len(present))
        if present:
            assert abs(r["mean_tokens"] - sum(present) / len(present)) < 1e-9
            assert (r["min_tokens"], r["max_tokens"]) == (min(present), max(present))
