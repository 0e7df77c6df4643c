"""The penalised intercept, stored piece encoders and n-gram cost."""

import datetime as dt
import time

import numpy as np
from pyspark.sql import functions as F

from filingscope.functions.text import word_ngrams
from filingscope.operators import models
from filingscope.operators.models import fit_logistic_penalising_intercept
from filingscope.plans import runs
from filingscope.plans.experiments import Experiment, run_experiment


def _proximal_minimum(x, y, c):
    """Minimiser of |w|_1 + c * sum ln(1 + exp(-y w.x)), by proximal gradient steps."""
    w, step = np.zeros(x.shape[1]), 1 / (0.25 * c * np.linalg.norm(x, 2) ** 2)
    for _ in range(100_000):
        gradient = -c * (x.T @ (y / (1 + np.exp(y * (x @ w)))))
        w = w - step * gradient
        w = np.sign(w) * np.maximum(np.abs(w) - step, 0)
    return w


def test_intercept_is_penalised_like_a_weight(spark):
    random = np.random.default_rng(3)
    x = random.normal(size=(60, 4))
    label = (x[:, 0] + random.normal(size=60) + 0.8 > 0).astype(int)
    rows = spark.createDataFrame([(row.tolist(), int(y)) for row, y in zip(x, label)], "v array<double>, y int")
    model = fit_logistic_penalising_intercept(rows, "v", "y", C=3.0)
    expected = _proximal_minimum(np.column_stack([x, np.ones(60)]), 2 * label - 1, 3.0)
    assert abs(expected[-1]) > 0.05
    np.testing.assert_allclose(model.coefficients.toArray(), expected, atol=2e-4)


def test_passes_over_the_rows_do_not_grow_with_the_table(spark, monkeypatch):
    passes, loss = [], models._loss
    monkeypatch.setattr(models, "_loss", lambda *given: passes.append(1) or loss(*given))
    random = np.random.default_rng(5)
    x = 0.3 + 0.01 * random.normal(size=(5000, 4))
    label = (x[:, 0] - x[:, 1] + 0.02 * random.normal(size=5000) > 0).astype(int)
    rows = spark.createDataFrame([(row.tolist(), int(y)) for row, y in zip(x, label)], "v array<double>, y int")
    w = fit_logistic_penalising_intercept(rows, "v", "y", C=3.0).coefficients.toArray()
    x, y = np.column_stack([x, np.ones(5000)]), 2 * label - 1
    slope = -3.0 * (x.T @ (y / (1 + np.exp(y * (x @ w)))))
    np.testing.assert_allclose(slope[w != 0], -np.sign(w[w != 0]), atol=1e-5)
    assert (np.abs(slope[w == 0]) <= 1 + 1e-5).all() and len(passes) < 30


def test_an_experiment_leaves_nothing_cached(spark):
    texts = [("TK", "10-K", dt.date(2020, 1, 1) + dt.timedelta(i), dt.date(2019, 12, 31), "profit rose again" if i % 3 else "loss grew again", int(i % 3 > 0)) for i in range(40)]
    rows = spark.createDataFrame(texts, "ticker string, report_type string, publication_date date, report_date date, MDA string, target_3 int")
    before = set(spark.sparkContext._jsc.getPersistentRDDs())
    report = run_experiment(rows, Experiment((0, 50), "target_3", "count"), [])
    assert {r.f1 for r in report.where("row_name = 'accuracy'").collect()} == {1.0}
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= before


def test_ngrams_take_time_in_proportion_to_the_text(spark):
    def seconds(n):
        words = F.split(F.lower(F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: F.concat(F.lit("W"), i.cast("string"))))), " ")
        start = time.time()
        assert spark.range(40, numPartitions=1).select(F.size(word_ngrams(words, 1, 2)).alias("n")).agg(F.sum("n")).first()[0] == 40 * (2 * n - 1)
        return time.time() - start

    seconds(100)
    assert seconds(16_000) < 8 * max(seconds(4_000), 0.2)


def test_a_repeated_load_adds_no_rows(spark, data_dir):
    for job in (runs.ingest_companies, runs.ingest_quotes, runs.quote_insert_if_absent, runs.ingest_filings):
        folder = f"{data_dir}/sf0.001"
        assert job(spark, folder).count() == job(spark, folder).count()
