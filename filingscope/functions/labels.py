"""Direction labels from a close before publication and a close after it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Horizon name -> calendar-day offset added to the publication date before the
# forward as-of match.  The one-day horizon uses offset 0: the first quote
# strictly after the publication day.
HORIZONS: dict[int, int] = {1: 0, 3: 3, 10: 10, 30: 30}

DEADBAND = 0.005


def _finite(col: Column) -> Column:
    """NaN becomes NULL so that it can never compare as greater than a number."""
    return F.when(~F.isnan(col), col)


def price_ratio(after: Column, before: Column) -> Column:
    """``after / before`` in doubles; NULL for a missing or NaN side or a zero base."""
    return F.try_divide(_finite(after).cast("double"), _finite(before).cast("double"))


def direction_label(after: Column, before: Column) -> Column:
    """1 when the price ratio is above 1, else 0 (flat, missing and zero base give 0)."""
    return F.when(price_ratio(after, before) > 1, 1).otherwise(0).cast("int")


def deadband_label(after: Column, before: Column, band: float = DEADBAND) -> Column:
    """1 above ``+band``, -1 below ``-band`` (on ratio minus one), else 0; missing gives 0."""
    r = price_ratio(after, before) - F.lit(1.0)
    return F.when(r > band, 1).when(r < -band, -1).otherwise(0).cast("int")


def label_columns(before: str = "close_day_before") -> dict[str, Column]:
    """The eight label columns keyed by name: ``target_h`` and ``target_h_p`` per horizon."""
    cols: dict[str, Column] = {}
    for h in HORIZONS:
        cols[f"target_{h}"] = direction_label(F.col(f"close_day_after_{h}"), F.col(before))
    for h in HORIZONS:
        cols[f"target_{h}_p"] = deadband_label(F.col(f"close_day_after_{h}"), F.col(before))
    return cols


LABEL_NAMES = [f"target_{h}" for h in HORIZONS] + [f"target_{h}_p" for h in HORIZONS]
CLOSE_NAMES = ["close_day_before"] + [f"close_day_after_{h}" for h in HORIZONS]
REPORT_KEY = ["ticker", "report_type", "publication_date", "report_date"]
