"""Contradicted quotes and the yearly panel, against plain restatements over the landed tables."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from filingscope.functions.labels import CLOSE_NAMES, HORIZONS, LABEL_NAMES
from filingscope.plans import runs
from filingscope.plans.study import Study
from filingscope.plans.upkeep import panel_refresh, quote_revisions


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_quote_revisions(spark, data_dir, name):
    source = os.path.join(data_dir, name)
    if not os.path.isdir(source):
        pytest.skip(f"no {name} tables")
    s, landed = Study.open(spark, source), {}
    bars = s.tables.quote_bars().select("ticker", "quote_date", "loaded_at", "close").collect()
    for ticker, day, at, close in bars + s.payload_quotes.select("ticker", "quote_date", "fetched_at", "close").collect():
        if close is not None and not math.isnan(close):
            landed.setdefault((ticker, day), set()).add((at, close))
    stored = {(q.ticker, q.quote_date): q.close for q in s.quotes.collect()}
    revised = {k: max(v)[1] for k, v in landed.items() if k in stored and max(v)[1] != stored[k]}

    days = {}
    for ticker, day in stored:
        days.setdefault(ticker, []).append(day)
    days = {t: sorted(d) for t, d in days.items()}
    counts = dict.fromkeys(revised, 0)
    for ticker, _, published, _ in s.report_index.select("ticker", "report_type", "publication_date", "report_date").collect():
        known = days.get(ticker, [])
        before = max((d for d in known if d < published), default=None)
        for offset in HORIZONS.values():
            after = min((d for d in known if d > published + dt.timedelta(offset)), default=None)
            if before and after:

                def label(changed):
                    a, b = (revised[ticker, d] if d == changed else stored[ticker, d] for d in (after, before))
                    return bool(a is not None and b and a / b > 1)

                for d in (before, after):
                    if (ticker, d) in revised:
                        counts[ticker, d] += label(d) != label(None)
    found = {(r.ticker, r.quote_date): (r.stored_close, r.latest_close, r.n_closes, r.n_labels) for r in quote_revisions(spark, source).collect()}
    assert found == {k: (stored[k], v, len({c for _, c in landed[k]}), counts[k]) for k, v in revised.items()}
    assert found


def test_panel_after_each_year(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    log = sorted(map(tuple, panel_refresh(spark, source, f"{tmp_path}/panel", dt.date(2024, 5, 6)).collect()))

    def panel(year):
        return {tuple(r[:4]): r for r in spark.read.parquet(f"{tmp_path}/panel/{year}/table/*").collect()}

    before = {}
    for year, n, added, removed, repriced, relabelled in log:
        now = panel(year)
        both = now.keys() & before.keys()
        changed = [sum([now[k][c] for c in names] != [before[k][c] for c in names] for k in both) for names in (CLOSE_NAMES, LABEL_NAMES)]
        assert (n, added, removed, repriced, relabelled) == (len(now), len(now.keys() - before.keys()), len(before.keys() - now.keys()), *changed)
        before = now
    assert any(r[4] for r in log) and {r.refreshed_on for r in before.values()} == {dt.date(2024, 5, 6)}

    # a year's panel is the one computed from what had landed by then
    year = next(r[0] for r in log if r[1] > 20)
    for table, at in (("company_payloads", None), ("study_universe", None), ("quote_bars", "loaded_at"), ("quote_payloads", "fetched_at"), ("filing_files", "modified_at")):
        rows = spark.read.parquet(f"{source}/{table}.parquet")
        (rows.where(F.year(at) <= year) if at else rows).write.parquet(f"{tmp_path}/landed/{table}.parquet")
    expected = sorted(map(tuple, runs.labelled_panel(spark, f"{tmp_path}/landed").collect()))
    assert sorted(tuple(r)[:17] for r in panel(year).values()) == expected

    files = sorted(os.listdir(f"{tmp_path}/panel/{year}/table"))
    assert sorted(map(tuple, panel_refresh(spark, source, f"{tmp_path}/panel", dt.date(2025, 1, 1)).collect())) == log
    assert sorted(os.listdir(f"{tmp_path}/panel/{year}/table")) == files
