"""Logistic direction models and their evaluation."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fit_logistic(
    train: DataFrame,
    features: str,
    label: str,
    C: float = 1.0,
    penalty: str = "l2",
    max_iter: int = 1000,
    fit_intercept: bool = True,
    tol: float = 1e-10,
) -> LogisticRegressionModel:
    """Binary logistic regression minimising ``penalty(w) + C * sum(log loss)`` on raw features.

    MLlib minimises ``mean(log loss) + regParam * penalty``; dividing the target
    objective by ``C * n`` gives ``regParam = 1 / (C * n)``.  Standardisation is
    off so the penalty applies to the raw coefficients, and the intercept is not
    penalised (see ``fit_logistic_penalising_intercept``).

    Every iteration is a pass over the training rows, so they are dealt into
    partitions of the session's advisory size first: many for a large table, and
    one for a small table, where starting tasks would take most of the time.
    """
    n = train.count()
    lr = LogisticRegression(
        featuresCol=features,
        labelCol=label,
        regParam=1.0 / (C * max(n, 1)),
        elasticNetParam=1.0 if penalty == "l1" else 0.0,
        standardization=False,
        fitIntercept=fit_intercept,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    return lr.fit(train.select(features, label).hint("rebalance"))


@dataclass(frozen=True)
class DenseLogisticModel:
    """Weights of a logistic model over a vector column ``features`` of few dimensions."""

    coefficients: DenseVector

    def transform(self, df: DataFrame) -> DataFrame:
        """Rows with ``rawPrediction``, as MLlib's models give it."""
        weights = F.array(*map(F.lit, self.coefficients.toArray().tolist()))
        margin = F.aggregate(F.zip_with(vector_to_array("features"), weights, lambda x, w: x * w), F.lit(0.0), lambda total, x: total + x)
        return df.withColumn("rawPrediction", array_to_vector(F.array(-margin, margin)))


def _loss(rows: DataFrame, w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Sum over ``rows`` of ln(1 + exp(-y w.x)), with its first and second derivatives by ``w``."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(w) + 2, len(w)))
        for batch in batches:
            x, y = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(w)), batch.column("y").to_numpy(zero_copy_only=False)
            margin = y * (x @ w)
            miss = np.exp(-np.logaddexp(0, margin))
            total[0, 0] += np.logaddexp(0, -margin).sum()
            total[1] -= x.T @ (y * miss)
            total[2:] += x.T @ (x * (miss * (1 - miss))[:, None])
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["sums"])

    parts = rows.mapInArrow(add_up, "sums array<double>").collect()  # one row for each partition
    total = np.sum([part.sums for part in parts], axis=0).reshape(-1, len(w))
    return float(total[0, 0]), total[1], total[2:]


def _l1_minimum(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """The ``u`` that minimises slope.u + u.curve.u / 2 + |u|_1.

    Weights are set one after another until their signs are right; the equations for these signs then give the exact values.
    """
    u = np.zeros(len(slope))
    for _ in range(10_000):
        for j in np.flatnonzero(np.diag(curve) > 0):
            best = u[j] - (slope[j] + curve[j] @ u) / curve[j, j]
            u[j] = np.sign(best) * max(abs(best) - 1 / curve[j, j], 0)
        on, exact = np.flatnonzero(u), np.zeros(len(u))
        exact[on] = np.linalg.lstsq(curve[np.ix_(on, on)], -slope[on] - np.sign(u[on]), rcond=None)[0]
        if (np.sign(exact) == np.sign(u)).all() and (np.abs(slope + curve @ exact)[u == 0] <= 1 + 1e-9).all():
            return exact
    return u


def fit_logistic_penalising_intercept(train: DataFrame, features: str, label: str, C: float = 1.0, penalty: str = "l1", max_iter: int = 3000) -> DenseLogisticModel:
    """Logistic regression whose intercept is penalised as the weight of a constant feature 1.

    ``features`` is an array column of few dimensions; the model's last
    coefficient is the intercept.  Newton's method needs about ten passes over
    the rows, however many there are.  Methods that use the first derivative
    alone take more passes the larger the table, as the penalty then weighs less.
    """
    sign = F.when(F.col(label) == 1, 1.0).when(F.col(label) == 0, -1.0)
    rows = train.select(F.concat(features, F.array(F.lit(1.0))).alias("x"), sign.alias("y")).hint("rebalance").cache()
    size = rows.agg(F.max(F.size("x"))).first()[0]
    if size is None:
        raise ValueError("there are no training rows")

    def measured(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, slope, curve = _loss(rows, w)
        return C * loss + (np.abs(w).sum() if penalty == "l1" else w @ w / 2), C * slope, C * curve

    w = np.zeros(size)
    value, slope, curve = measured(w)
    if not np.isfinite(value):
        raise ValueError("features must be numbers and labels 0 or 1")
    for _ in range(max_iter):
        if penalty == "l1":
            step = _l1_minimum(slope - curve @ w, curve) - w
        else:
            step = np.linalg.solve(curve + np.eye(size), -slope - w)
        while np.abs(step).max() > 1e-9 * (1 + np.abs(w).max()):
            found = measured(w + step)
            if found[0] <= value:
                break
            step = step / 2
        else:
            break
        w, (value, slope, curve) = w + step, found
    rows.unpersist()
    return DenseLogisticModel(DenseVector(w))


def margins(model: LogisticRegressionModel | DenseLogisticModel, df: DataFrame) -> DataFrame:
    """Rows with ``margin`` (w.x + b) and ``prediction`` (1 when the margin is positive)."""
    scored = model.transform(df)
    margin = F.get(vector_to_array(F.col("rawPrediction")), 1)
    return scored.withColumn("margin", margin).withColumn("prediction", (F.col("margin") > 0).cast("int"))


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction", split: str = "split") -> DataFrame:
    """Per-class precision, recall, F1 and support plus accuracy, macro and weighted means.

    One block per ``split``; classes are the values occurring as label or
    prediction; any 0/0 is 0.
    """
    rows = df.select(F.col(split).alias("split"), F.col(label).cast("int").alias("_y"), F.col(prediction).cast("int").alias("_p"))
    actual = rows.groupBy("split", F.col("_y").alias("_c")).agg(
        F.count("*").alias("support"), F.count_if(F.col("_y") == F.col("_p")).alias("tp")
    )
    predicted = rows.groupBy("split", F.col("_p").alias("_c")).agg(F.count("*").alias("predicted"))
    per = actual.join(predicted, on=["split", "_c"], how="full").fillna(0, subset=["support", "tp", "predicted"])
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    per = per.withColumn("precision", precision.cast("double")).withColumn("recall", recall.cast("double"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0, 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    per = per.withColumn("f1", f1.cast("double"))
    classes = per.select("split", F.col("_c").cast("string").alias("row_name"), "precision", "recall", "f1", F.col("support").cast("bigint"))
    totals = per.groupBy("split").agg(
        F.sum("support").alias("_n"),
        F.sum("tp").alias("_tp"),
        F.avg("precision").alias("_mp"),
        F.avg("recall").alias("_mr"),
        F.avg("f1").alias("_mf"),
        F.sum(F.col("precision") * F.col("support")).alias("_wp"),
        F.sum(F.col("recall") * F.col("support")).alias("_wr"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"),
    )
    null_d = F.lit(None).cast(T.DoubleType())
    acc = totals.select("split", F.lit("accuracy").alias("row_name"), null_d.alias("precision"), null_d.alias("recall"),
                        (F.col("_tp") / F.col("_n")).alias("f1"), F.col("_n").cast("bigint").alias("support"))
    macro = totals.select("split", F.lit("macro avg").alias("row_name"), F.col("_mp").alias("precision"), F.col("_mr").alias("recall"),
                          F.col("_mf").alias("f1"), F.col("_n").cast("bigint").alias("support"))
    weighted = totals.select("split", F.lit("weighted avg").alias("row_name"), (F.col("_wp") / F.col("_n")).alias("precision"),
                             (F.col("_wr") / F.col("_n")).alias("recall"), (F.col("_wf") / F.col("_n")).alias("f1"),
                             F.col("_n").cast("bigint").alias("support"))
    return classes.unionByName(acc).unionByName(macro).unionByName(weighted)
