"""Keyed-table operations: first row per key, insert-if-absent appends, row validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is smallest.

    Implemented as a hash aggregate of ``min(struct(order..., row))``, which Spark
    pre-aggregates on the map side, so repeated loads of a hot key collapse before
    the shuffle instead of piling up in one sort partition.  Remaining ties are
    broken by the row's own values, which keeps the result deterministic.
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*order_fields, *[F.col(c) for c in values])
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in values]).select(*df.columns)


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows of ``batch`` to append to ``target`` so that no stored key is ever updated.

    Within the batch the first row per key by ``order`` wins.  Rows with a NULL key
    column never conflict and pass through as they are: each gets a group of
    its own, and an equi-join never matches a NULL key, so one pass over the
    batch handles both kinds.  Appending the result and running again with the
    same batch yields nothing.
    """
    keys = list(keys)
    has_null_key = None
    for k in keys:
        cond = F.col(k).isNull()
        has_null_key = cond if has_null_key is None else (has_null_key | cond)
    solo = batch.withColumn("_solo", F.when(has_null_key, F.monotonically_increasing_id()))
    candidates = first_per_key(solo, keys + ["_solo"], order)
    new_rows = candidates.join(target.select(*keys), on=keys, how="left_anti")
    return new_rows.select(*batch.columns)


def validate_rows(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``reasons`` (names of failed rules, in rule order) and ``valid``.

    Each rule is ``(name, failed)`` where ``failed`` is a boolean Column that is
    true when the row breaks the rule.
    """
    flags = [F.when(failed, F.lit(name)) for name, failed in rules]
    reasons = F.filter(F.array(*flags), lambda r: r.isNotNull())
    return df.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def not_null_rule(column: str) -> tuple[str, Column]:
    return (f"{column}_null", F.col(column).isNull())


def max_length_rule(column: str, limit: int) -> tuple[str, Column]:
    return (f"{column}_too_long", F.length(F.col(column)) > limit)


def conform(df: DataFrame, mapping: dict[str, Column | str], drop: list[str] | None = None) -> DataFrame:
    """Select and rename into a target shape: ``mapping`` maps output names to columns."""
    cols = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()]
    out = df.select(*cols)
    return out.drop(*(drop or []))


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; a column one side lacks is NULL there."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
