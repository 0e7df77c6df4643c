"""Jobs that follow the stored data over time: contradicted quotes, and the panel after each year's load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingscope.functions.labels import CLOSE_NAMES, HORIZONS, LABEL_NAMES, REPORT_KEY, direction_label
from filingscope.plans import ingest
from filingscope.plans.findings import report_days
from filingscope.plans.panel import labelled_panel, panel_closes
from filingscope.plans.study import Study
from filingscope.session import table_folder

REFRESH_LOG = "load_year int, n_reports long, n_added long, n_removed long, n_repriced long, n_relabelled long"


def quote_revisions(spark: SparkSession, source: str) -> DataFrame:
    """Stored closes that a later load or vendor reply contradicts, and how many direction labels rest on each.

    A label rests on a close if it would change with the latest landed value in
    its place.  The quotes table stays as it is.
    """
    s = Study.open(spark, source)
    bars = s.tables.quote_bars().select("ticker", "quote_date", "close", F.col("loaded_at").alias("at"))
    landed = bars.union(s.payload_quotes.select("ticker", "quote_date", "close", F.col("fetched_at").alias("at")))
    landed = landed.where("close is not null and not isnan(close)").groupBy(*ingest.QUOTE_KEY, "close").agg(F.max("at").alias("at"))
    latest = landed.groupBy(*ingest.QUOTE_KEY).agg(F.max(F.struct("at", "close")).alias("latest"), F.count("*").alias("n_closes"))
    stored = s.quotes.select(*ingest.QUOTE_KEY, F.col("close").alias("stored_close"))
    revised = latest.join(stored, ingest.QUOTE_KEY).select(*ingest.QUOTE_KEY, "stored_close", F.col("latest.close").alias("latest_close"), "n_closes")
    revised = revised.where(~F.col("stored_close").eqNullSafe(F.col("latest_close")))

    # every label rests on two quotes; each is listed with the close on the other side
    sides = [
        F.struct(F.col(f"{own}.day").alias("quote_date"), F.col(f"{other}.close").alias("other_close"), F.lit(own == "before").alias("is_before"))
        for h in HORIZONS
        for own, other in (("before", f"after_{h}"), (f"after_{h}", "before"))
    ]
    used = report_days(s.closes, s.quotes).select("ticker", "n", F.explode(F.array(*sides)).alias("side")).select("ticker", "n", "side.*")

    def label(close: str):
        return F.when(F.col("is_before"), direction_label(F.col("other_close"), F.col(close))).otherwise(direction_label(F.col(close), F.col("other_close")))

    changed = used.join(revised, ingest.QUOTE_KEY).where(label("stored_close") != label("latest_close"))
    counts = changed.groupBy(*ingest.QUOTE_KEY).agg(F.sum("n").alias("n_labels"))
    return revised.join(counts, ingest.QUOTE_KEY, "left").fillna(0, ["n_labels"])


def panel_refresh(spark: SparkSession, source: str, folder: str | None = None, run_date: dt.date | None = None) -> DataFrame:
    """What each year's load changed in the labelled panel: reports added, removed, repriced and relabelled.

    The panel after each year is kept in ``folder`` (by default one that belongs
    to ``source``), stamped with ``run_date`` (by default today).  A year that is
    there is not run again, so a repeated call changes nothing, and a call that
    was stopped goes on where it ended.
    """
    s = Study.open(spark, source)
    folder = folder or table_folder(spark, source, "panel-history")
    stamp = F.lit(run_date or dt.datetime.now(dt.timezone.utc).date()).alias("refreshed_on")
    bars, payloads, candidates = s.tables.quote_bars(), s.payload_quotes, s.candidates
    landed = [(bars, "loaded_at"), (s.tables.quote_payloads(), "fetched_at"), (s.tables.filing_files(), "modified_at")]
    years = sorted({r[0] for rows, at in landed for r in rows.select(F.year(at)).distinct().collect() if r[0] is not None})
    if not years:
        return spark.createDataFrame([], REFRESH_LOG)
    for year in years:
        store = ingest.KeyedStore(spark, f"{folder}/{year}", REPORT_KEY)
        if store.is_loaded():
            continue
        end = F.lit(dt.datetime(year + 1, 1, 1, tzinfo=dt.timezone.utc))
        quotes = ingest.merge_quotes(bars.where(F.col("loaded_at") < end), payloads.where(F.col("fetched_at") < end))
        reports = ingest.winning_files(candidates.where(F.col("modified_at") < end))
        store.append(labelled_panel(panel_closes(reports, quotes)).select("*", F.lit(year).alias("load_year"), stamp))

    schema = labelled_panel(s.closes).schema.add("load_year", "integer")
    panels = None
    for year in years:
        panel = ingest.KeyedStore(spark, f"{folder}/{year}", REPORT_KEY).current(schema)
        panels = panel if panels is None else panels.union(panel)

    # a report's row after one run, next to that after the run before
    order = F.create_map(*[F.lit(x) for i, year in enumerate(years) for x in (year, i)])
    panels = panels.withColumn("run", order[F.col("load_year")])
    runs = Window.partitionBy(*REPORT_KEY).orderBy("run")
    closes, labels = F.struct(*CLOSE_NAMES), F.struct(*LABEL_NAMES)
    before = F.lag(F.struct("run", closes.alias("closes"), labels.alias("labels"))).over(runs)
    rows = panels.withColumn("before", before).withColumn("next", F.lead("run").over(runs))
    follows = F.coalesce(F.col("before.run") == F.col("run") - 1, F.lit(False))
    seen = rows.groupBy("run").agg(
        F.count("*").alias("n_reports"),
        F.count_if(~follows).alias("n_added"),
        F.count_if(follows & ~F.col("before.closes").eqNullSafe(closes)).alias("n_repriced"),
        F.count_if(follows & ~F.col("before.labels").eqNullSafe(labels)).alias("n_relabelled"),
    )
    gone = rows.where(F.coalesce(F.col("next") > F.col("run") + 1, F.col("run") < len(years) - 1)).groupBy((F.col("run") + 1).alias("run")).agg(F.count("*").alias("n_removed"))
    log = spark.createDataFrame(list(enumerate(years)), "run int, load_year int").join(seen, "run", "left").join(gone, "run", "left")
    names = ["n_reports", "n_added", "n_removed", "n_repriced", "n_relabelled"]
    return log.fillna(0, names).select("load_year", *names)
