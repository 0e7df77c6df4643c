"""Text features for the direction models: n-gram terms, counts and TF-IDF.

Two forms of the same features:

* long form -- one row per (document, vocabulary term) -- built with joins and
  aggregates, for inspection and export;
* vectors -- MLlib ``CountVectorizer`` / ``IDF`` / ``Normalizer`` stages -- for
  fitting models.  The vocabulary size is computed exactly first, so no term is
  cut by a size cap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, ElementwiseProduct, IDF, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingscope.functions.text import model_words, remove_words, word_ngrams

MIN_DF = 5


def ngram_terms(text: Column, n_lo: int, n_hi: int, stop_words: Sequence[str]) -> Column:
    """Lower-cased words of two or more word characters, stop words removed, then n-grams."""
    return word_ngrams(remove_words(model_words(text), stop_words), n_lo, n_hi)


def document_term_counts(docs: DataFrame, id_cols: Sequence[str], terms: str = "terms") -> DataFrame:
    """Long form: one row per document and distinct term, with its count in the document."""
    exploded = docs.select(*id_cols, F.explode(terms).alias("term"))
    return exploded.groupBy(*id_cols, "term").agg(F.count("*").cast("int").alias("count"))


def fit_vocabulary(train_counts: DataFrame, min_df: int = MIN_DF) -> DataFrame:
    """Terms found in at least ``min_df`` training documents, with their document frequency."""
    return train_counts.groupBy("term").agg(F.count("*").alias("df")).where(F.col("df") >= min_df)


def count_vectorize(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Counts restricted to the vocabulary; terms outside it are ignored."""
    return counts.join(vocabulary.select("term"), on="term", how="left_semi")


def tfidf_weights(counts: DataFrame, vocabulary: DataFrame, n_train: Column | int, id_cols: Sequence[str]) -> DataFrame:
    """Count times smoothed idf ``ln((1+n)/(1+df)) + 1``, scaled to unit length per document."""
    n = F.lit(n_train) if isinstance(n_train, int) else n_train
    idf = vocabulary.select("term", (F.log((1 + n) / (1 + F.col("df"))) + 1).alias("idf"))
    raw = counts.join(idf, on="term", how="inner").withColumn("_w", F.col("count") * F.col("idf"))
    norm = raw.groupBy(*id_cols).agg(F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("_norm"))
    return raw.join(norm, on=list(id_cols)).select(*id_cols, "term", (F.col("_w") / F.col("_norm")).alias("weight"))


def fit_count_vectorizer(train: DataFrame, terms: str, vocab_size: int, min_df: int = MIN_DF, output: str = "features") -> CountVectorizerModel:
    """MLlib count vectorizer over the training documents, keeping every term with enough support."""
    cv = CountVectorizer(inputCol=terms, outputCol=output, minDF=float(min_df), vocabSize=max(int(vocab_size), 1))
    return cv.fit(train)


def tfidf_stages(train_counts: DataFrame, counts_col: str = "counts", output: str = "features"):
    """Fitted transformers turning count vectors into unit-length TF-IDF vectors.

    MLlib's IDF is ``ln((m+1)/(df+1))``; the smoothed variant used here adds one,
    applied as an element-wise product before L2 normalisation.
    """
    idf_model = IDF(inputCol=counts_col, outputCol="_idf_raw", minDocFreq=0).fit(train_counts)
    plus_one = Vectors.dense([v + 1.0 for v in idf_model.idf.toArray()])
    scale = ElementwiseProduct(scalingVec=plus_one, inputCol=counts_col, outputCol="_tfidf")
    norm = Normalizer(inputCol="_tfidf", outputCol=output, p=2.0)
    return [scale, norm]
