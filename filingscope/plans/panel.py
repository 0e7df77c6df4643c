"""The price panel: every report aligned with closes before and after publication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingscope.functions.labels import CLOSE_NAMES, HORIZONS, LABEL_NAMES, REPORT_KEY, label_columns
from filingscope.operators.asof import neighbours


def horizon_probes(reports: DataFrame) -> DataFrame:
    """One narrow row per report and distinct horizon offset, with the probe day."""
    offsets = sorted(set(HORIZONS.values()))
    return reports.select(
        *REPORT_KEY, F.explode(F.array(*[F.lit(o) for o in offsets])).alias("offset_days")
    ).withColumn("probe_day", F.date_add("publication_date", F.col("offset_days")))


def probe_matches(reports: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per report and offset: the nearest quotes before and after ``publication_date + offset``.

    Only the narrow report key takes part; the text never enters the as-of shuffle.
    """
    probes = horizon_probes(reports.select(*REPORT_KEY))
    nb = neighbours(probes, quotes, "ticker", "probe_day", "quote_date", ["close"])
    return probes.join(nb.withColumnRenamed("day", "probe_day"), on=["ticker", "probe_day"], how="left")


def close_before_publication(reports: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per report, the latest quote strictly before publication (date and close)."""
    m = probe_matches(reports, quotes).where(F.col("offset_days") == 0)
    return m.select(
        *REPORT_KEY, F.col("before.day").alias("before_date"), F.col("before.close").alias("close_day_before")
    )


def close_after_publication(reports: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per report and horizon offset, the earliest quote strictly after publication plus the offset."""
    m = probe_matches(reports, quotes)
    return m.select(
        *REPORT_KEY,
        F.col("offset_days").cast("int").alias("offset_days"),
        F.col("after.day").alias("after_date"),
        F.col("after.close").alias("close_after"),
    )


def panel_closes(reports: DataFrame, quotes: DataFrame) -> DataFrame:
    """Report key plus the five closes, one row per report (narrow, no text)."""
    m = probe_matches(reports, quotes)
    aggs = [F.max(F.when(F.col("offset_days") == 0, F.col("before.close"))).alias("close_day_before")]
    for h, off in HORIZONS.items():
        aggs.append(F.max(F.when(F.col("offset_days") == off, F.col("after.close"))).alias(f"close_day_after_{h}"))
    return m.groupBy(*REPORT_KEY).agg(*aggs)


def price_panel(reports: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every report once, with its text and the five closes; nothing dropped."""
    closes = panel_closes(reports, quotes)
    return reports.join(closes, on=REPORT_KEY, how="left").select(*REPORT_KEY, "full_content", *CLOSE_NAMES)


def drop_unpriced(panel: DataFrame) -> DataFrame:
    """Reports with a close before publication; missing later closes stay."""
    return panel.where(F.col("close_day_before").isNotNull())


def add_labels(panel: DataFrame) -> DataFrame:
    """The eight direction labels, ``target_h`` and ``target_h_p`` for h in 1, 3, 10, 30."""
    return panel.withColumns(label_columns())


def labelled_panel(closes: DataFrame) -> DataFrame:
    """Priced reports with the five closes and eight labels (text left out)."""
    return add_labels(drop_unpriced(closes)).select(*REPORT_KEY, *CLOSE_NAMES, *LABEL_NAMES)


def order_by_publication(priced: DataFrame) -> DataFrame:
    """Priced rows with their 0-based position in publication order (then ticker, form, period)."""
    from filingscope.operators.ranking import global_position

    return global_position(
        priced, "row_index", bucket=F.col("publication_date"), order=["ticker", "report_type", "report_date"]
    ).select("row_index", *REPORT_KEY, *CLOSE_NAMES)
