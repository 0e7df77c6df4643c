"""What the texts say ahead: risks that companies newly name, and the chance of a rise after their latest 10-K."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingscope.functions.labels import REPORT_KEY
from filingscope.functions.text import adjacent_pairs, extract_section, flatten_lines
from filingscope.llm.components import saved
from filingscope.operators import features as feat
from filingscope.operators.models import fit_logistic, margins
from filingscope.operators.words import replace_words, stop_free_tokens
from filingscope.plans import experiments as exps
from filingscope.plans.study import Study
from filingscope.session import work_folder


def emerging_risks(spark: SparkSession, source: str) -> DataFrame:
    """Noun pairs that companies name in a risk factor section for the first time, per year, and how far each has spread.

    A company counts as new to a phrase only if an earlier section of it did not
    have the phrase.  Sections are cut from the filings once, and so are their phrases.
    """
    s = Study.open(spark, source)
    sections = s.report_columns({"words": lambda c: stop_free_tokens(extract_section(flatten_lines(c), "risk_factors")[0], s.words)})
    sections = saved(sections.where("words is not null").select("ticker", F.year("publication_date").alias("year"), "words"), "risk-sections")
    companies = sections.select("ticker", "year").distinct()
    first_sections = companies.groupBy("ticker").agg(F.min("year").alias("first_section"))
    sizes = companies.groupBy("year").agg(F.count("*").alias("size"))
    # one row per calendar year, so a single sorted partition holds it
    sizes = sizes.withColumn("next_year", F.lead("year").over(Window.orderBy("year")))

    pairs = replace_words(sections, "words", s.words.dictionary).select("ticker", "year", F.explode(F.array_distinct(adjacent_pairs(F.col("words")))).alias("phrase"))
    nouns = s.tables.noun_lemmas().select("lemma").distinct()
    for i in (0, 1):
        pairs = pairs.join(nouns, F.split("phrase", " ")[i] == F.col("lemma"), "left_semi")
    named = saved(pairs.distinct(), "named-risks")

    first_named = named.groupBy("ticker", "phrase").agg(F.min("year").alias("year")).join(first_sections, "ticker")
    new = first_named.where(F.col("year") > F.col("first_section")).groupBy("year", "phrase").agg(F.count("*").alias("n_new"))
    spread = named.groupBy("year", "phrase").agg(F.count("*").alias("n_companies")).join(sizes, "year").withColumn("share", F.col("n_companies") / F.col("size"))
    earlier = spread.select(F.col("next_year").alias("year"), "phrase", F.col("share").alias("previous_share"))
    first = named.groupBy("phrase").agg(F.min("year").alias("first_year"))
    out = new.join(spread, ["year", "phrase"]).join(earlier, ["year", "phrase"], "left").join(first, "phrase").fillna(0.0, ["previous_share"])
    return out.select("year", "phrase", "n_new", "n_companies", "share", "previous_share", "first_year")


def latest_filing_outlook(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Chance of a price rise within three days of each company's latest 10-K, from a model of all earlier ones.

    The fitted vocabulary, weights and model are stored in ``folder`` (by default
    a new one) and read back for scoring.  Where all training filings have one
    direction, that is the forecast; without any there is none.
    """
    s, exp = Study.open(spark, source), exps.EXPERIMENTS["tfidf_unigram"]
    filings = exps.windowed(s.mda_dataset, exp.window)
    filings = filings.withColumn("terms", feat.ngram_terms(F.col("slice"), *exp.ngrams, s.stop_words_only.stop_words))
    latest = filings.groupBy("ticker", "report_type").agg(F.max(F.struct("publication_date", "report_date")).alias("latest")).select("ticker", "report_type", "latest.*")
    scored = filings.join(latest, REPORT_KEY, "left_semi")
    earlier = exps.windowed(exps.drop_incomplete(s.mda_dataset), exp.window).select(*REPORT_KEY).join(latest, REPORT_KEY, "left_anti")
    train = filings.join(earlier, REPORT_KEY, "left_semi").select(*REPORT_KEY, "terms", F.col(exp.label).cast("double").alias("label")).cache()

    n_train, rises = train.agg(F.count("*"), F.sum("label")).first()
    vocabulary = feat.fit_vocabulary(feat.document_term_counts(train, REPORT_KEY)).count()
    if n_train and 0 < rises < n_train and vocabulary:
        counter = feat.fit_count_vectorizer(train, "terms", vocabulary, output="counts")
        weights = feat.tfidf_stages(counter.transform(train))
        vectors = PipelineModel([counter, *weights]).transform(train)
        model = fit_logistic(vectors, "features", "label", C=exp.C, max_iter=exp.max_iter)
        path = f"{folder or work_folder(spark, 'outlook')}/model"
        PipelineModel([counter, *weights, model]).save(path)
        *stages, stored = PipelineModel.load(path).stages
        scored = margins(stored, PipelineModel(stages).transform(scored)).withColumn("chance", 1 / (1 + F.exp(-F.col("margin"))))
    else:  # without terms to tell filings apart, the model is the share of rises
        scored = scored.withColumn("chance", F.lit(rises / n_train if n_train else None).cast("double"))
    return scored.select("ticker", "publication_date", "report_date", F.lit(n_train).cast("long").alias("n_train"), F.col("chance").alias("chance_of_rise"))
