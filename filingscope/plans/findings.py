"""Findings over the loaded data: coverage, price reactions, text changes and model comparisons.

Closes depend on a report's ticker and publication date alone, so price questions
first count the reports of each such pair.  That bounds the work by the calendar,
however many reports a ticker has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingscope.functions.labels import HORIZONS, REPORT_KEY, direction_label
from filingscope.functions.text import alphabetic_tokens, slice_text
from filingscope.operators.asof import neighbours
from filingscope.operators.models import fit_logistic, margins
from filingscope.operators.stats import normal_upper_tail
from filingscope.operators.words import stop_free_tokens
from filingscope.plans import experiments as exps
from filingscope.plans.panel import drop_unpriced
from filingscope.plans.study import MODEL_FORMS, Study
from filingscope.session import work_folder

# Trading days around a filing that the event study covers.
EVENT_DAYS = (-10, 30)
# Least number of a form's reports that must hold a term for it to be tested.
MIN_TERM_REPORTS = 5
# Days before a test year within which reports are not trained on, as their outcome is not known yet.
OUTCOME_DAYS = 14


def universe_coverage(spark: SparkSession, source: str) -> DataFrame:
    """What arrived for every ticker under study: company, quotes, reports, and the gaps in them."""
    s = Study.open(spark, source)
    listed = s.tables.study_universe().select("ticker").distinct()
    companies = s.companies.select("ticker", F.lit(True).alias("has_company")).distinct()

    # one row per calendar day, so a single sorted partition holds it
    calendar = s.quotes.select("quote_date").distinct().withColumn("place", F.row_number().over(Window.orderBy("quote_date")))
    quotes = s.quotes.groupBy("ticker").agg(
        F.count("*").alias("n_quotes"),
        F.min("quote_date").alias("first_quote"),
        F.max("quote_date").alias("last_quote"),
        F.count_if(F.col("close").isNull()).alias("n_null_closes"),
    )
    for end in ("first", "last"):
        quotes = quotes.join(calendar.select(F.col("quote_date").alias(f"{end}_quote"), F.col("place").alias(f"{end}_place")), f"{end}_quote")
    quotes = quotes.withColumn("n_missing_days", F.col("last_place") - F.col("first_place") + 1 - F.col("n_quotes"))

    form = F.col("report_type")
    reports = s.closes.groupBy("ticker").agg(
        F.count_if(form == "10-Q").alias("n_10q"),
        F.count_if(form == "10-K").alias("n_10k"),
        F.count_if(~form.isin(MODEL_FORMS)).alias("n_other"),
        F.count_if(F.col("close_day_before").isNull()).alias("n_unpriced"),
    )
    periods = s.closes.where(form.isin(MODEL_FORMS)).select("ticker", "report_date").distinct()
    gap = F.datediff("report_date", F.lag("report_date").over(Window.partitionBy("ticker").orderBy("report_date")))
    gaps = periods.withColumn("gap", gap).groupBy("ticker").agg(F.max("gap").alias("longest_gap_days"))

    out = listed
    for part in (companies, quotes, reports, gaps):
        out = out.join(part, "ticker", "left")
    counts = ["n_null_closes", "n_missing_days", "n_10q", "n_10k", "n_other", "n_unpriced"]
    out = out.fillna(False, ["has_company"]).fillna(0, ["n_quotes", *counts])
    return out.select("ticker", "has_company", "n_quotes", "first_quote", "last_quote", *counts, "longest_gap_days")


def report_days(reports: DataFrame, quotes: DataFrame) -> DataFrame:
    """Publication days of each ticker: number of reports ``n``, and the quotes ``before`` and ``after_<horizon>``."""
    days = reports.groupBy("ticker", "publication_date").agg(F.count("*").alias("n"))
    offsets = F.array(*[F.lit(o) for o in sorted(set(HORIZONS.values()))])
    probes = days.withColumn("offset", F.explode(offsets)).withColumn("probe_day", F.date_add("publication_date", F.col("offset")))
    near = neighbours(probes, quotes, "ticker", "probe_day", "quote_date", ["close"]).withColumnRenamed("day", "probe_day")
    after = [F.max(F.when(F.col("offset") == o, F.col("after"))).alias(f"after_{h}") for h, o in HORIZONS.items()]
    before = F.max(F.when(F.col("offset") == 0, F.col("before"))).alias("before")
    return probes.join(near, ["ticker", "probe_day"]).groupBy("ticker", "publication_date", "n").agg(before, *after)


def suspected_splits(spark: SparkSession, source: str) -> DataFrame:
    """Price jumps by about a whole factor, with the reports and direction labels that they reach."""
    s = Study.open(spark, source)
    previous = F.lag("close").over(Window.partitionBy("ticker").orderBy("quote_date"))
    used = s.quotes.where((F.col("close") > 0) & ~F.isnan("close")).withColumn("previous", previous)
    jump = F.greatest(F.col("previous") / F.col("close"), F.col("close") / F.col("previous"))
    whole = F.floor(jump + 0.5)
    splits = used.withColumn("k", whole).where((F.col("k") >= 2) & (jump / F.col("k")).between(0.95, 1.05))
    factor = F.when(F.col("previous") > F.col("close"), F.col("k").cast("double")).otherwise(1 / F.col("k"))
    splits = splits.select("ticker", F.col("quote_date").alias("split_date"), factor.alias("factor"))

    def between(horizon: int):
        return (F.col("before.day") < F.col("split_date")) & (F.col("split_date") <= F.col(f"after_{horizon}.day"))

    def falsified(horizon: int):
        after, before = F.col(f"after_{horizon}.close"), F.col("before.close")
        changed = direction_label(after * F.col("factor"), before) != direction_label(after, before)
        return F.when(between(horizon) & changed, F.col("n")).otherwise(0)

    reached = splits.join(report_days(drop_unpriced(s.closes), s.quotes), "ticker").groupBy("ticker", "split_date").agg(
        F.sum(F.when(between(30), F.col("n")).otherwise(0)).alias("n_reports"),
        F.sum(sum(falsified(h) for h in HORIZONS)).alias("n_false_labels"),
    )
    return splits.join(reached, ["ticker", "split_date"], "left").fillna(0, ["n_reports", "n_false_labels"])


def event_study(spark: SparkSession, source: str) -> DataFrame:
    """Mean return net of the market on each trading day around a filing, per form."""
    s = Study.open(spark, source)
    by_day = Window.partitionBy("ticker").orderBy("quote_date")
    used = s.quotes.where((F.col("close") > 0) & ~F.isnan("close"))
    change = F.col("close") / F.lag("close").over(by_day) - 1
    series = used.select("ticker", "quote_date", F.row_number().over(by_day).alias("place"), change.alias("change"))
    market = series.groupBy("quote_date").agg(F.avg("change").alias("market"))
    abnormal = series.join(market, "quote_date").select("ticker", "place", (F.col("change") - F.col("market")).alias("x")).where("x is not null")

    # the first quote after the eve of publication is that of day 0
    reports = drop_unpriced(s.closes).groupBy("report_type", "ticker", F.date_sub("publication_date", 1).alias("eve")).agg(F.count("*").alias("n"))
    first = neighbours(reports, series, "ticker", "eve", "quote_date", ["place"]).select("ticker", F.col("day").alias("eve"), F.col("after.place").alias("start"))
    days = reports.join(first, ["ticker", "eve"]).withColumn("day_offset", F.explode(F.sequence(*[F.lit(d) for d in EVENT_DAYS])))
    found = days.withColumn("place", F.col("start") + F.col("day_offset")).join(abnormal, ["ticker", "place"])

    total, squares = F.sum(F.col("n") * F.col("x")), F.sum(F.col("n") * F.col("x") * F.col("x"))
    out = found.groupBy("report_type", "day_offset").agg(
        F.sum("n").alias("n_reports"), (total / F.sum("n")).alias("mean_abnormal_return"), squares.alias("squares"), (F.min("x") < F.max("x")).alias("varies")
    )
    n, mean = F.col("n_reports"), F.col("mean_abnormal_return")
    deviation = F.sqrt((F.col("squares") - n * mean * mean) / (n - 1))
    so_far = Window.partitionBy("report_type").orderBy("day_offset")
    return out.select(
        "report_type", "day_offset", "n_reports", "mean_abnormal_return",
        F.when(F.col("varies"), mean / (deviation / F.sqrt(n))).alias("t_value"),
        F.sum("mean_abnormal_return").over(so_far).alias("cumulative_return"),
    )


def filing_text_changes(spark: SparkSession, source: str) -> DataFrame:
    """How much each management discussion differs from the previous one of its form, and the return after it.

    Only word counts cross the network, once for the report itself and once for its successors.
    """
    s = Study.open(spark, source)
    words = s.stop_words_only
    rows = s.mda_dataset.where(F.col("MDA").isNotNull())
    latest = rows.groupBy("ticker", "report_type", "publication_date").agg(F.max("report_date").alias("report_date"))
    earlier = F.lag(F.struct("publication_date", "report_date")).over(Window.partitionBy("ticker", "report_type").orderBy("publication_date"))
    previous = latest.select("ticker", "report_type", "publication_date", earlier.alias("previous")).where("previous is not null")
    change = F.try_divide("close_day_after_30", "close_day_before") - 1
    pairs = rows.select(*REPORT_KEY, change.alias("return_30")).join(previous, ["ticker", "report_type", "publication_date"])

    counts = rows.select(*REPORT_KEY, F.explode(stop_free_tokens(F.col("MDA"), words)).alias("word")).groupBy(*REPORT_KEY, "word").agg(F.count("*").alias("n"))
    target = F.struct("publication_date", "report_date").alias("target")
    own = pairs.select(*REPORT_KEY, target, F.lit(1).alias("is_own"))
    before = pairs.select("ticker", "report_type", "previous.*", target, F.lit(0).alias("is_own"))
    used = own.unionByName(before).join(counts, REPORT_KEY)
    new, old = F.sum(F.col("n") * F.col("is_own")).cast("double"), F.sum(F.col("n") * (1 - F.col("is_own"))).cast("double")
    compared = used.groupBy("ticker", "report_type", "target", "word").agg(new.alias("new"), old.alias("old")).groupBy("ticker", "report_type", "target").agg(
        F.try_divide(F.sum(F.col("new") * F.col("old")), F.sqrt(F.sum(F.col("new") * F.col("new")) * F.sum(F.col("old") * F.col("old")))).alias("similarity"),
        F.count_if(F.col("old") == 0).alias("n_new_words"),
        F.count_if(F.col("new") == 0).alias("n_dropped_words"),
    )
    out = pairs.join(compared.select("ticker", "report_type", "target.*", "similarity", "n_new_words", "n_dropped_words"), REPORT_KEY, "left")
    return out.fillna(0, ["n_new_words", "n_dropped_words"]).select(
        *REPORT_KEY, F.col("previous.publication_date").alias("previous_publication_date"), F.col("previous.report_date").alias("previous_report_date"),
        "similarity", "n_new_words", "n_dropped_words", "return_30",
    )


def term_rise_association(spark: SparkSession, source: str) -> DataFrame:
    """Chi-squared test of every common term against the three-day direction, corrected for the number of terms.

    Ranks are taken over distinct values of the statistic, which are far fewer than terms.
    """
    t = Study.open(spark, source).token_dataset.where(F.col("report_type").isin(MODEL_FORMS))
    rise, fall = F.count_if(F.col("target_3") == 1), F.count_if(F.col("target_3") == 0)
    totals = t.groupBy("report_type").agg(rise.alias("rises"), fall.alias("falls"))
    held = t.select("report_type", "target_3", F.explode(F.array_distinct(alphabetic_tokens(F.col("tokens")))).alias("term"))
    held = held.groupBy("report_type", "term").agg(rise.alias("n_rise"), fall.alias("n_fall")).where(F.col("n_rise") + F.col("n_fall") >= MIN_TERM_REPORTS)

    a, b, rises, falls = (F.col(c).cast("double") for c in ("n_rise", "n_fall", "rises", "falls"))
    n, apart = rises + falls, a * (falls - b) - b * (rises - a)
    chi2 = F.coalesce(F.try_divide(n * apart * apart, (a + b) * (n - a - b) * rises * falls), F.lit(0.0))
    tested = held.join(totals, "report_type").select("report_type", "term", "n_rise", "n_fall", chi2.alias("chi2"))

    form = Window.partitionBy("report_type")
    values = tested.groupBy("report_type", "chi2").agg(F.count("*").alias("terms"))
    values = values.withColumn("p_value", 2 * normal_upper_tail(F.sqrt("chi2")))
    values = values.withColumn("rank", F.sum("terms").over(form.orderBy(F.desc("chi2")))).withColumn("m", F.sum("terms").over(form))
    q_value = F.min(F.col("p_value") * F.col("m") / F.col("rank")).over(form.orderBy("chi2"))
    values = values.select("report_type", "chi2", "p_value", q_value.alias("q_value"))
    return tested.join(values, ["report_type", "chi2"]).select("report_type", "term", "n_rise", "n_fall", "chi2", "p_value", "q_value")


def experiment_summary(spark: SparkSession, source: str) -> DataFrame:
    """Accuracy and macro F1 of all text experiments side by side.

    The windows of all experiments are cut out of the section texts in one pass.
    """
    s = Study.open(spark, source)
    complete, weights = exps.drop_incomplete(s.mda_dataset), spark.read.parquet(f"{source}/encoder_pieces.parquet")
    rows, windows = complete.where(F.col("report_type") == "10-K"), work_folder(spark, "experiment-windows")
    cut = rows.select(*[c for c in rows.columns if c != "MDA"], *[slice_text(F.col("MDA"), *exp.window).alias(name) for name, exp in exps.EXPERIMENTS.items()])
    cut.write.parquet(windows)
    cut, folder = spark.read.schema(cut.schema).parquet(windows), work_folder(spark, "experiment-reports")
    schema = "experiment string, split string, row_name string, f1 double, support bigint"
    for name, exp in exps.EXPERIMENTS.items():
        label = F.lit(f"{name}_experiment").alias("experiment")
        slices = cut.withColumn("slice", F.col(name)).drop(*exps.EXPERIMENTS)
        if exp.features != "embedding":
            slices = slices.where(F.length("slice") > 0)
        sizes = exps.split_rows(slices).groupBy("split").agg(F.count("*").alias("support")).select(label, "split", F.lit("rows").alias("row_name"), F.lit(None).cast("double").alias("f1"), "support")
        report = exps.run_on_slices(slices, exp, s.stop_words_only.stop_words, weights)
        sizes.union(report.select(label, "split", "row_name", "f1", "support")).write.mode("append").parquet(folder)

    def figure(split: str, row: str, column: str):
        return F.max(F.when((F.col("split") == split) & (F.col("row_name") == row), F.col(column)))

    names = spark.createDataFrame([(f"{name}_experiment",) for name in exps.EXPERIMENTS], "experiment string")
    return names.join(spark.read.schema(schema).parquet(folder), "experiment", "left").groupBy("experiment").agg(
        *[F.coalesce(figure(x, "rows", "support"), F.lit(0)).alias(f"n_{x}") for x in ("train", "test")],
        *[figure(x, "accuracy", "f1").alias(f"{x}_accuracy") for x in ("train", "test")],
        *[figure(x, "macro avg", "f1").alias(f"{x}_macro_f1") for x in ("train", "test")],
    )


def walk_forward_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Each year's 10-K filings predicted from earlier ones only, and the returns that followed.

    Vocabulary, weights and model are fitted anew for each year, so no filing informs an earlier year.
    """
    s = Study.open(spark, source)
    exp = exps.EXPERIMENTS["tfidf_unigram"]
    rows = exps.windowed(exps.drop_incomplete(s.mda_dataset), exp.window)
    change = F.try_divide("close_day_after_3", "close_day_before") - 1
    folder, schema = work_folder(spark, "walk-forward"), "test_year int, n_train bigint, n_test bigint, accuracy double, mean_return_up double, mean_return_down double, mean_return_all double"
    years = [r[0] for r in rows.select(F.year("publication_date")).distinct().collect()]
    for year in sorted(years):
        known_by = dt.date(year, 1, 1) - dt.timedelta(days=OUTCOME_DAYS)
        split = F.when(F.year("publication_date") == year, "test").when(F.col("publication_date") <= F.lit(known_by), "train")
        scored = rows.withColumn("split", split).where("split is not null")
        if scored.where("split = 'train'").select("target_3").distinct().count() == 2:
            data, _ = exps.sparse_features(scored, exp, s.stop_words_only.stop_words)
            data = data.withColumn("label", F.col("target_3").cast("double"))
            scored = margins(fit_logistic(data.where("split = 'train'"), "features", "label", C=exp.C, max_iter=exp.max_iter), data)
        else:
            scored = scored.withColumn("prediction", F.lit(None).cast("int"))
        test, predicted = F.col("split") == "test", F.col("prediction")
        scored.agg(
            F.lit(year).alias("test_year"),
            F.count_if(~test).alias("n_train"),
            F.count_if(test).alias("n_test"),
            F.avg(F.when(test, (predicted == F.col("target_3")).cast("double"))).alias("accuracy"),
            F.avg(F.when(test & (predicted == 1), change)).alias("mean_return_up"),
            F.avg(F.when(test & (predicted == 0), change)).alias("mean_return_down"),
            F.avg(F.when(test, change)).alias("mean_return_all"),
        ).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder) if years else spark.createDataFrame([], schema)
