"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def batch_logger(log_root: str, parse: Callable[[DataFrame], dict[str, DataFrame]]):
    """A ``foreachBatch`` function writing each parsed output under ``<log_root>/<name>/batch=<id>``.

    Re-running a batch id overwrites its folders, which makes replays idempotent.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        for name, out in parse(batch).items():
            out.write.mode("overwrite").parquet(f"{log_root}/{name}/batch={batch_id}")

    return handle


def read_log(spark, log_root: str, name: str, schema) -> DataFrame:
    """All batches of one log output (empty with ``schema`` when nothing has landed)."""
    path = f"{log_root}/{name}"
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).drop("batch")


def file_source(spark, path: str) -> tuple[str, str]:
    """Folder and file-name filter that make a streaming file source read ``path``.

    A table stored as a folder of part files is read as is; a table stored as a
    single file is read from its parent folder with a filter on its name.
    """
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path, "*.parquet"
    parent, _, name = path.rstrip("/").rpartition("/")
    return parent, name
