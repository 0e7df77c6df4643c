"""Year-by-year loads against the tables loaded at once, and a repeated load."""

import datetime as dt
import os

from filingscope.plans import ingest, runs
from filingscope.plans.history import load_history
from filingscope.plans.study import Study


def test_load_history(spark, data_dir, tmp_path, monkeypatch):
    source = os.path.join(data_dir, "sf0.001")
    merges = []
    monkeypatch.setattr(ingest, "merge_quotes", lambda *a, merge=ingest.merge_quotes, **b: merges.append(a) or merge(*a, **b))
    log = sorted(map(tuple, load_history(spark, source, str(tmp_path), dt.date(2024, 5, 6)).collect()))
    assert len(merges) == 1  # not once a year
    monkeypatch.undo()
    stored = {t: spark.read.parquet(f"{tmp_path}/{t}/table") for t in ("companies", "quotes", "reports")}
    sizes = {t: rows.count() for t, rows in stored.items()}
    study = Study.open(spark, source)
    assert sizes == {"companies": study.companies.count(), "quotes": study.quotes.count(), "reports": study.report_index.count()}
    assert {t: sum(r[2] for r in log if r[0] == t) for t in sizes} == sizes
    assert {r[0] for r in stored["reports"].select("loaded_on").distinct().collect()} == {dt.date(2024, 5, 6)}

    candidates = runs.validate_reports(spark, source)
    assert sum(r[2] + r[3] for r in log if r[0] == "reports") == candidates.where("valid").count()
    assert sum(r[4] for r in log if r[0] == "reports") == candidates.where("not valid").count()

    first = {}
    bars = study.tables.quote_bars().selectExpr("ticker", "quote_date", "year(loaded_at) as y")
    days = study.payload_quotes.selectExpr("ticker", "quote_date", "year(fetched_at) as y")
    rows = bars.union(days).collect()
    for ticker, day, year in rows:
        first[ticker, day] = min(year, first.get((ticker, day), year))
    for _, year, added, known, _ in (r for r in log if r[0] == "quotes"):
        assert added == sum(y == year for y in first.values())
        assert added + known == sum(r.y == year for r in rows)

    again = sorted(map(tuple, load_history(spark, source, str(tmp_path), dt.date(2025, 5, 6)).collect()))
    assert again == log
    for t, size in sizes.items():
        assert spark.read.parquet(f"{tmp_path}/{t}/table").count() == size
    rejects = spark.read.parquet(f"{tmp_path}/reports/rejects")
    assert rejects.count() == sum(r[4] for r in log if r[0] == "reports")
