from pyspark.sql import functions as F

from filingscope.functions.filings import cik_windows, header_fields, pad_cik, parse_compact_date
from filingscope.functions.text import (
    extract_section,
    flatten_lines,
    normalize_newlines,
    normalize_text,
    split_whitespace,
    word_count,
    word_ngrams,
    model_words,
    remove_words,
    slice_text,
)


def one(spark, value, expr, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_normalize_and_tokenize(spark):
    text = "Long-term debt's up 5.2% - café"
    tokens = one(spark, text, split_whitespace(normalize_text(F.col("s"))))
    assert tokens == ["long-term", "debt", "s", "up", "5", "2", "-", "caf"]


def test_tokenize_empty_and_null(spark):
    assert one(spark, "", split_whitespace(normalize_text(F.col("s")))) == []
    assert one(spark, "   ", split_whitespace(F.col("s"))) == []
    assert one(spark, None, split_whitespace(normalize_text(F.col("s")))) is None


def test_flatten_keeps_inner_runs(spark):
    assert one(spark, "\n  a\n\nb  c 　\n", flatten_lines(F.col("s"))) == "a  b  c"
    assert one(spark, "", flatten_lines(F.col("s"))) == ""
    assert one(spark, None, flatten_lines(F.col("s"))) is None


def test_newline_normalisation(spark):
    assert one(spark, "a\r\nb\rc\n", normalize_newlines(F.col("s"))) == "a\nb\nc\n"


def test_section_both_spans_and_start_only(spark):
    text = (
        "Item 7. Management's Discussion and Analysis of Financial Condition 12 "
        "Item 7A. Quantitative x "
        "ITEM 7. MANAGEMENT’S DISCUSSION AND ANALYSIS OF FINANCIAL CONDITION body text "
        "Item 7A. Quantitative and Qualitative"
    )
    mda, n = extract_section(F.col("s"), "mda")
    row = spark.createDataFrame([(text,)], "s string").select(mda.alias("m"), n.alias("n")).first()
    assert row["n"] == 2
    assert row["m"] == " Condition 12 " + " " + " CONDITION body text "
    start_only = "Item 7. Management Discussion and Analysis of Financial Condition and more"
    row = spark.createDataFrame([(start_only,)], "s string").select(mda.alias("m"), n.alias("n")).first()
    assert row["m"] is None and row["n"] == 0


def test_risk_factor_greedy_gap(spark):
    text = "Item 1A. Risk Factors apply to the business. Demand may fall. Item 2. Unregistered Sales"
    rf, _ = extract_section(F.col("s"), "risk_factors")
    # The greedy gap after FACTORS takes ten characters before the capture starts.
    assert one(spark, text, rf) == "the business. Demand may fall. "


def test_word_count(spark):
    assert one(spark, " a  b\tc d ", word_count(F.col("s"))) == 4
    assert one(spark, None, word_count(F.col("s"))) is None


def test_header_last_line_wins_and_priority(spark):
    content = (
        "CONFORMED SUBMISSION TYPE:\t10-K\n"
        "CONFORMED PERIOD OF REPORT:\t20071231\n"
        "FILED AS OF DATE:\t\t20080304\n"
        "text FILED AS OF DATE: 20090101 : extra\n"
        "CONFORMED SUBMISSION TYPE: 10-Q FILED AS OF DATE: 20990101\n"
    )
    h = one(spark, content, header_fields(F.col("s")))
    assert h["report_type"] == "10-Q FILED AS OF DATE"
    assert h["filed_text"] == "20090101"
    assert h["period_text"] == "20071231"
    empty = one(spark, "no header here", header_fields(F.col("s")))
    assert empty["report_type"] is None and empty["filed_text"] is None


def test_compact_dates(spark):
    df = spark.createDataFrame([("20240229",), ("20241301",), ("20230229",), ("2024021",), ("20240101 ",), (None,)], "s string")
    got = [r["d"] for r in df.select(parse_compact_date(F.col("s")).alias("d")).collect()]
    assert [str(d) if d else None for d in got] == ["2024-02-29", None, None, None, None, None]


def test_pad_cik(spark):
    df = spark.createDataFrame([("42",), ("12345678901",), ("None",), (None,), ("0000000042",)], "s string")
    assert [r["c"] for r in df.select(pad_cik(F.col("s")).alias("c")).collect()] == [
        "0000000042", "12345678901", "000000None", None, "0000000042"
    ]


def test_cik_windows(spark):
    assert one(spark, "short", cik_windows(F.col("s"))) == []
    got = one(spark, "x0009100001y", cik_windows(F.col("s")))
    assert "0009100001" in got and len(got) == 3


def test_model_words_and_ngrams(spark):
    expr = word_ngrams(remove_words(model_words(F.col("s")), ["and"]), 2, 2)
    assert one(spark, "Cash and equivalents", expr) == ["cash equivalents"]
    assert one(spark, "one", word_ngrams(model_words(F.col("s")), 2, 2)) == []
    mixed = word_ngrams(model_words(F.col("s")), 1, 3)
    assert one(spark, "a bb cc dd", mixed) == ["bb", "cc", "dd", "bb cc", "cc dd", "bb cc dd"]


def test_slice_code_points(spark):
    assert one(spark, "a😀bcd", slice_text(F.col("s"), 1, 3)) == "😀b"
    assert one(spark, "abc", slice_text(F.col("s"), 5, 9)) == ""
    assert one(spark, None, slice_text(F.col("s"), 0, 2)) is None


def test_token_text_roundtrip(spark):
    from filingscope.functions.text import decode_tokens, encode_tokens

    # Made-up tokens with a quote and a hyphen for the round trip.
    toks = ["a", 'q"t', "long-term", "-"]
    assert one(spark, toks, decode_tokens(encode_tokens(F.col("s"))), "s array<string>") == toks
