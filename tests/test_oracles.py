"""Spark jobs against their SQL restatements run in DuckDB over the same landed tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from filingscope.plans import expected_sql as R
from filingscope.plans import runs

TABLES = ["company_payloads", "quote_payloads", "quote_bars", "filing_files", "study_universe"]

CASES = [
    ("parse_quotes", runs.parse_quotes, R.PAYLOAD_QUOTE_ROWS_SQL),
    ("ingest_quotes", runs.ingest_quotes, R.MERGED_QUOTES_SQL),
    ("filter_universe", runs.filter_universe, R.UNIVERSE_QUOTES_SQL),
    ("union_batches", runs.union_batches, R.STACKED_QUOTE_BATCHES_SQL),
    ("quote_insert_if_absent", runs.quote_insert_if_absent, R.QUOTES_TO_APPEND_SQL),
    ("parse_companies", runs.parse_companies, R.COMPANY_PAYLOAD_ROWS_SQL),
    ("ingest_companies", runs.ingest_companies, R.COMPANIES_SQL),
    ("cik_lookup", runs.cik_lookup, R.CIK_TO_TICKER_SQL),
    ("ingest_filings", runs.ingest_filings, R.REPORTS_SQL),
    ("price_panel", runs.price_panel, R.PRICE_PANEL_SQL),
    ("labelled_panel", runs.labelled_panel, R.LABELLED_PANEL_SQL),
    ("drop_unpriced", runs.drop_unpriced, R.PRICED_REPORTS_SQL),
    ("direction_labels", runs.direction_labels, R.DIRECTION_LABELS_SQL),
    ("deadband_labels", runs.deadband_labels, R.DEADBAND_LABELS_SQL),
    ("label_agreement", runs.label_agreement, R.LABEL_AGREEMENT_SQL),
]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_key(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def folders(data_dir):
    out = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, data_dir, name, job, sql):
    for folder in folders(data_dir):
        con = duckdb.connect()
        con.sql("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        expected = con.sql(sql)
        cols = expected.columns
        want = rows_key(expected.fetchall())
        got_df = job(spark, folder)
        assert got_df.columns == cols, (name, got_df.columns, cols)
        got = rows_key([tuple(r) for r in got_df.collect()])
        assert len(got) == len(want), (name, folder)
        assert got == want, (name, folder)
