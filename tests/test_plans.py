"""Physical-plan properties the jobs rely on at scale."""

from pyspark.sql import functions as F

from filingscope.operators import terms
from filingscope.operators.words import WordTables, replace_words, stop_free_tokens


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_token_cleaning_uses_hashed_sets_and_no_shuffle(spark):
    words = WordTables(tuple(f"s{i}" for i in range(50)), spark.createDataFrame([("data", "datum")], "form string, lemma string"))
    df = spark.createDataFrame([("Some text w1s",)], "text string").select(stop_free_tokens(F.col("text"), words).alias("t"))
    assert "INSET" in plan_text(df)
    assert "Exchange" not in plan_text(df)
    # the dictionary is a subquery of its own; the rows themselves stay where they are
    rows = [line for line in plan_text(replace_words(df, "t", words.dictionary)).splitlines() if ":" not in line.partition("+-")[0]]
    assert not any("Exchange" in line for line in rows)


def test_top_terms_limits_groups_before_the_shuffle(spark):
    freqs = spark.range(1000).selectExpr(
        "case when id % 2 = 0 then '10-Q' else '10-K' end as report_type",
        "cast(id % 2 as int) as target_3", "cast(id as string) as term", "id % 97 as n",
    )
    plan = plan_text(terms.top_terms(freqs, ["report_type", "target_3"], {"10-Q": 500, "10-K": 400}))
    head, _, tail = plan.partition("Exchange")
    assert "WindowGroupLimit" in tail and "Partial" in tail
