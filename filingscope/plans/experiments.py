"""Direction experiments: window the 10-K management discussion, featurise, fit, report.

Every experiment follows the same steps -- rows without missing values, a
character window of the section, a seeded hash split, features fitted on the
training rows only, a logistic model, and a classification report for the
training and the test rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingscope.functions.labels import REPORT_KEY
from filingscope.functions.text import slice_text
from filingscope.operators import features as feat
from filingscope.operators.embeddings import PieceEncoder, embed_text
from filingscope.operators.models import classification_report, fit_logistic, fit_logistic_penalising_intercept, margins
from filingscope.operators.ranking import hash_split


@dataclass(frozen=True)
class Experiment:
    window: tuple[int, int]
    label: str
    features: str  # "count", "tfidf" or "embedding"
    ngrams: tuple[int, int] = (1, 1)
    penalty: str = "l2"
    C: float = 1.0
    max_iter: int = 1000
    intercept_penalised: bool = False
    encoder: str = ""
    max_pieces: int | None = None


# The nine configurations: window of MDA characters, label, features, model.
EXPERIMENTS: dict[str, Experiment] = {
    "count_unigram": Experiment((22500, 24500), "target_3", "count", (1, 1)),
    "count_bigram": Experiment((45500, 48500), "target_3", "count", (2, 2)),
    "count_trigram": Experiment((56500, 59500), "target_3", "count", (3, 3)),
    "tfidf_unigram": Experiment((500, 3500), "target_3", "tfidf", (1, 1)),
    "tfidf_bigram": Experiment((60500, 66500), "target_3", "tfidf", (1, 2)),
    "tfidf_trigram": Experiment((500, 4500), "target_3", "tfidf", (1, 3)),
    "encoder_embedding": Experiment((42080, 47080), "target_10", "embedding", encoder="general"),
    "decoder_embedding": Experiment((7500, 10500), "target_1", "embedding", penalty="l1", C=3.0, max_iter=3000,
                                    intercept_penalised=True, encoder="decoder"),
    "finance_encoder_embedding": Experiment((46000, 51000), "target_10", "embedding", max_iter=3000,
                                            encoder="finance", max_pieces=512),
}

# Character windows of the 10-K management discussion used by the experiments.
MODEL_WINDOWS = [e.window for e in EXPERIMENTS.values()]


def report_id() -> F.Column:
    """Stable row id: ticker, form, publication date and period joined by ``|``."""
    return F.concat_ws(
        "|", F.col("ticker"), F.col("report_type"),
        F.date_format("publication_date", "yyyy-MM-dd"), F.date_format("report_date", "yyyy-MM-dd"),
    )


def drop_incomplete(mda: DataFrame) -> DataFrame:
    """Rows with no missing value: an empty MDA or a NaN close counts as missing."""
    cond = F.lit(True)
    for name, dtype in mda.dtypes:
        c = F.col(name)
        ok = c.isNotNull()
        if dtype in ("double", "float"):
            ok = ok & ~F.isnan(c)
        if name == "MDA":
            ok = ok & (F.length(c) > 0)
        cond = cond & ok
    return mda.where(cond)


def windowed(mda_complete: DataFrame, window: tuple[int, int], keep_empty: bool = False) -> DataFrame:
    """10-K rows with the MDA cut to a character window, in place of the whole text."""
    rows = mda_complete.where(F.col("report_type") == "10-K")
    sliced = rows.withColumn("slice", slice_text(F.col("MDA"), *window)).drop("MDA")
    return sliced if keep_empty else sliced.where(F.col("slice").isNotNull() & (F.length("slice") > 0))


def split_rows(rows: DataFrame) -> DataFrame:
    """Seeded quarter hold-out over the given rows (independent of partitioning)."""
    return hash_split(rows, report_id(), seed=42, test_fraction=0.25)


def sparse_features(rows: DataFrame, exp: Experiment, stop_words) -> tuple[DataFrame, list[str]]:
    """Count or TF-IDF vectors fitted on the training rows only, and the vocabulary.

    The vocabulary size is counted exactly first, so MLlib keeps every term with
    enough training documents.  Without any such term the features are empty.
    Only the vectors stay cached, as the term lists are many times larger.
    """
    docs = rows.withColumn("terms", feat.ngram_terms(F.col("slice"), exp.ngrams[0], exp.ngrams[1], stop_words)).cache()
    train = docs.where(F.col("split") == "train")
    vocab_size = feat.fit_vocabulary(feat.document_term_counts(train, REPORT_KEY)).count()
    if vocab_size == 0:
        # No term has enough support: one all-zero feature leaves an intercept-only model.
        return _vectors_only(docs, docs.withColumn("features", array_to_vector(F.array(F.lit(0.0))))), []
    counts_col = "counts" if exp.features == "tfidf" else "features"
    cv = feat.fit_count_vectorizer(train, "terms", vocab_size, output=counts_col)
    out = cv.transform(docs)
    if exp.features == "tfidf":
        for stage in feat.tfidf_stages(cv.transform(train), counts_col="counts", output="features"):
            out = stage.transform(out)
    return _vectors_only(docs, out), list(cv.vocabulary)


def _vectors_only(docs: DataFrame, featured: DataFrame) -> DataFrame:
    """``featured`` cached without texts and steps between, in place of the cached ``docs``."""
    out = featured.select(*[c for c in docs.columns if c not in ("slice", "terms")], "features").cache()
    out.count()
    docs.unpersist()
    return out


def encoder_factory(weights: DataFrame, exp: Experiment) -> partial:
    """Builder of the experiment's encoder from the stored weights, a table of fixed size."""
    rows = weights.where(F.col("model") == exp.encoder).select("piece", "vector").orderBy("piece").collect()
    return partial(PieceEncoder, {piece: list(vector) for piece, vector in rows}, exp.max_pieces)


def dense_features(rows: DataFrame, exp: Experiment, weights: DataFrame) -> DataFrame:
    """Mean-pooled encoder vectors, with a constant 1 appended when the intercept is penalised."""
    emb = embed_text(rows, "slice", encoder_factory(weights, exp), batch_size=80)
    vec = F.col("embedding")
    if exp.intercept_penalised:
        vec = F.concat(vec, F.array(F.lit(1.0)))
    return emb.withColumn("features", array_to_vector(vec))


def empty_report(spark) -> DataFrame:
    return spark.createDataFrame([], "split string, row_name string, precision double, recall double, f1 double, support bigint")


def run_experiment(mda_complete: DataFrame, exp: Experiment, stop_words, weights: DataFrame | None = None) -> DataFrame:
    """Train on the training rows, then report on train and test predictions.

    With no training row there is nothing to fit and the report is empty.
    """
    return run_on_slices(windowed(mda_complete, exp.window, keep_empty=exp.features == "embedding"), exp, stop_words, weights)


def run_on_slices(slices: DataFrame, exp: Experiment, stop_words, weights: DataFrame | None = None) -> DataFrame:
    """``run_experiment`` over rows that are already cut to the window."""
    rows = split_rows(slices)
    if exp.features == "embedding":
        vectors = dense_features(rows, exp, weights).drop("slice").cache()
    else:
        vectors, _ = sparse_features(rows, exp, stop_words)
    data = vectors.withColumn("label", F.col(exp.label).cast("double"))
    train = data.where(F.col("split") == "train")
    if train.isEmpty():
        return empty_report(slices.sparkSession)
    if exp.intercept_penalised:
        model = fit_logistic_penalising_intercept(train, "embedding", "label", exp.C, exp.penalty, exp.max_iter)
    else:
        model = fit_logistic(train, "features", "label", C=exp.C, penalty=exp.penalty, max_iter=exp.max_iter)
    report = classification_report(margins(model, data), label=exp.label, prediction="prediction", split="split")
    report = slices.sparkSession.createDataFrame(report.collect(), report.schema)  # ten rows at most
    vectors.unpersist()
    return report
