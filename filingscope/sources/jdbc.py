"""Relational tables over JDBC: parallel range reads and insert-if-absent appends."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingscope.operators.keyed import insert_if_absent


def read_jdbc(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int = 1,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load a table (or a parenthesised query with an alias) split into ranges of a column.

    With ``partition_column`` each of ``num_partitions`` tasks reads one range of
    the column between the bounds (the outer ranges are open, so rows outside
    the bounds are still read exactly once).  Numeric, date and timestamp
    columns are supported.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def column_types(limits: Mapping[str, int], text_columns: Sequence[str]) -> str:
    """``createTableColumnTypes`` text: VARCHAR(n) for limited columns; others keep the database's own type."""
    return ", ".join(f"{c} VARCHAR({limits[c]})" for c in text_columns if c in limits)


def write_jdbc_if_absent(
    batch: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    order: Sequence[Column],
    column_types_ddl: str | None = None,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10000,
    table_exists: bool = True,
) -> DataFrame:
    """Append only rows whose key is not in ``table`` yet.

    A failed read raises its error.  Pass ``table_exists=False`` for the first
    load, which creates the table.

    Existing keys are read back (key columns only), the new rows are computed
    with ``insert_if_absent`` and checkpointed, then appended in JDBC batches.
    Returns the appended rows.
    """
    spark = batch.sparkSession
    if table_exists:
        existing = read_jdbc(spark, url, table, properties=properties).select(*keys)
    else:
        existing = batch.select(*keys).limit(0)
    new_rows = insert_if_absent(existing, batch, keys, order).checkpoint(eager=True)
    writer = new_rows.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    if column_types_ddl:
        writer = writer.option("createTableColumnTypes", column_types_ddl)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("append").save()
    return new_rows


def key_filter(keys: Sequence[str]) -> Column:
    """Rows with every key column present (NULL keys never conflict)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond
