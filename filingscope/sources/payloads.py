"""Decoding of vendor payloads landed as text: company overviews and daily prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingscope.functions.filings import pad_cik

# Company overview fields kept, as (payload field, column name).
COMPANY_FIELDS: list[tuple[str, str]] = [
    ("Symbol", "ticker"),
    ("AssetType", "asset_type"),
    ("Name", "name"),
    ("Description", "description"),
    ("CIK", "cik"),
    ("Exchange", "exchange"),
    ("Currency", "currency"),
    ("Country", "country"),
    ("Sector", "sector"),
    ("Industry", "industry"),
    ("Address", "address"),
    ("FiscalYearEnd", "fiscal_year_end"),
]
COMPANY_COLUMNS = [c for _, c in COMPANY_FIELDS]

_COMPANY_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f, _ in COMPANY_FIELDS])

SERIES_KEY = "Time Series (Daily)"
# Daily bar fields of the price payload, as (payload field, column name, type).
QUOTE_FIELDS: list[tuple[str, str, str]] = [
    ("1. open", "open", "double"),
    ("2. high", "high", "double"),
    ("3. low", "low", "double"),
    ("4. close", "close", "double"),
    ("5. volume", "volume", "bigint"),
]
QUOTE_COLUMNS = ["ticker", "quote_date", "open", "high", "low", "close", "volume"]

_QUOTE_SCHEMA = T.StructType(
    [T.StructField(SERIES_KEY, T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType())))]
)

_DECIMAL = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def decimal_value(text, type_name: str):
    """A decimal number written as text, cast to ``type_name``; other text is NULL.

    ``NaN``, ``Infinity``, ``None`` and ``-`` are not decimal numbers and give NULL.
    """
    trimmed = F.trim(text)
    as_double = F.when(trimmed.rlike(_DECIMAL), trimmed.try_cast("double"))
    if type_name == "double":
        return as_double
    # Whole numbers written with a fraction part (``1200.0``) still count.
    return F.when(as_double == F.floor(as_double), as_double.try_cast(type_name))


def parse_companies(payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per successful overview payload holding ``Symbol``; no validation here.

    Keeps the twelve overview fields as text exactly as given (JSON escapes
    decoded), pads the CIK to ten characters and copies ``fetched_at`` plus any
    payload columns named in ``keep``.
    """
    parsed = payloads.where(F.col("http_status") == 200).select(
        F.from_json("body", _COMPANY_SCHEMA).alias("j"), "fetched_at", *keep
    )
    return parsed.where(F.col("j.Symbol").isNotNull()).select(
        *[
            (pad_cik(F.col(f"j.{field}")) if column == "cik" else F.col(f"j.{field}")).alias(column)
            for field, column in COMPANY_FIELDS
        ],
        "fetched_at",
        *keep,
    )


def company_ciks(payloads: DataFrame) -> DataFrame:
    """Raw and padded CIK per parsed company payload (one row per payload, repeats kept)."""
    parsed = payloads.where(F.col("http_status") == 200).select(
        "ticker", "fetched_at", F.from_json("body", _COMPANY_SCHEMA).alias("j")
    )
    return parsed.where(F.col("j.Symbol").isNotNull()).select(
        F.col("j.Symbol").alias("ticker"),
        "fetched_at",
        F.col("j.CIK").alias("raw_cik"),
        pad_cik(F.col("j.CIK")).alias("cik"),
    )


def decode_quote_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with their decoded daily series (NULL when the body has none)."""
    return payloads.select(
        "ticker", "fetched_at", "http_status", "body",
        F.from_json("body", _QUOTE_SCHEMA)[SERIES_KEY].alias("series"),
    )


def parse_quotes(payloads: DataFrame) -> DataFrame:
    """One row per day entry of every payload that holds a daily series.

    Payloads without the series give no rows and do not affect the others.  The
    ticker is the requested ticker; values that are not decimal numbers are NULL.
    """
    decoded = decode_quote_payloads(payloads).where(F.col("series").isNotNull())
    days = decoded.select("ticker", "fetched_at", F.explode("series").alias("day", "bar"))
    return days.select(
        "ticker",
        "fetched_at",
        F.when(F.col("day").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("day", "yyyy-MM-dd")).alias(
            "quote_date"
        ),
        *[decimal_value(F.col("bar")[field], type_name).alias(column) for field, column, type_name in QUOTE_FIELDS],
    )


def rejected_quote_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads that hold no daily series, with the reason and the vendor's message."""
    decoded = decode_quote_payloads(payloads).where(F.col("series").isNull())
    info = F.from_json("body", "struct<`Error Message`:string,Note:string,Information:string>")
    return decoded.select(
        "ticker",
        "fetched_at",
        "http_status",
        F.lit("no_daily_series").alias("reason"),
        F.coalesce(info["Error Message"], info["Note"], info["Information"]).alias("message"),
    )
