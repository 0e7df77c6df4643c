import numpy as np
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import types as T
from pyspark.sql import functions as F

from filingscope.operators.features import document_term_counts, fit_vocabulary, tfidf_weights
from filingscope.operators.models import classification_report, fit_logistic


def test_classification_report_never_predicted_class(spark):
    df = spark.createDataFrame([("test", 0, 0), ("test", 1, 0), ("test", 1, 0), ("test", 0, 0)], "split string, label int, prediction int")
    got = {r["row_name"]: r for r in classification_report(df).collect()}
    assert got["1"]["precision"] == 0.0 and got["1"]["recall"] == 0.0 and got["1"]["f1"] == 0.0
    assert got["0"]["precision"] == 0.5 and got["0"]["recall"] == 1.0
    assert got["accuracy"]["f1"] == 0.5 and got["accuracy"]["precision"] is None and got["accuracy"]["support"] == 4
    assert abs(got["macro avg"]["f1"] - (2 / 3) / 2) < 1e-12
    assert abs(got["weighted avg"]["precision"] - 0.25) < 1e-12


def test_l2_logistic_is_the_penalised_minimiser(spark):
    rng = np.random.default_rng(0)
    X = rng.poisson(1.5, size=(60, 4)).astype(float)
    y = (X[:, 0] - X[:, 1] + rng.normal(0, 1, 60) > 0).astype(float)
    schema = T.StructType([T.StructField("features", VectorUDT()), T.StructField("label", T.DoubleType())])
    df = spark.createDataFrame([(Vectors.dense(x), float(t)) for x, t in zip(X, y)], schema)
    model = fit_logistic(df, "features", "label", C=1.0, max_iter=1000)
    w, b = model.coefficients.toArray(), model.intercept
    s = 2 * y - 1
    margin = X @ w + b
    g = -s / (1 + np.exp(s * margin))
    grad_w = w + X.T @ g
    grad_b = g.sum()
    assert np.max(np.abs(grad_w)) < 1e-4 and abs(grad_b) < 1e-4


def test_tfidf_term_in_every_document_has_idf_one(spark):
    docs = spark.createDataFrame([("d1", ["a", "a", "b"]), ("d2", ["a"]), ("d3", ["a", "c"])], "doc string, terms array<string>")
    counts = document_term_counts(docs, ["doc"])
    vocab = fit_vocabulary(counts, min_df=1)
    w = {(r["doc"], r["term"]): r["weight"] for r in tfidf_weights(counts, vocab, 3, ["doc"]).collect()}
    assert w[("d2", "a")] == 1.0
    idf_b = np.log(4 / 2) + 1
    norm = np.sqrt((2 * 1.0) ** 2 + idf_b**2)
    assert abs(w[("d1", "a")] - 2 / norm) < 1e-12
