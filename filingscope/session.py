"""Session helpers: a local session for development and shared work folders.

Jobs that must write intermediate tables or exports use a folder under the
cluster's shared checkpoint directory (``spark.checkpoint.dir``).  On a cluster
that setting must name shared storage; only a local-mode session without the
setting gets a private temporary folder, which keeps tests self-contained.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "filingscope") -> SparkSession:
    """A local-mode session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, the same in every session.

    Spark itself writes checkpoints to a new folder below it each time.  When the
    setting is absent, the folder given to ``setCheckpointDir`` is used.  With
    neither, a local session gets a private temporary folder; on a cluster that
    is an error, because machine-local folders are not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not (sc.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running filingscope jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="filingscope-checkpoint-"))
    return sc.getCheckpointDir().rstrip("/").rpartition("/")[0]


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/filingscope/{purpose}/{uuid.uuid4().hex}"


def table_folder(spark: SparkSession, source: str, name: str) -> str:
    """Lasting folder of a keyed table loaded from the landed folder ``source``.

    Each landed folder has its own tables beside the run folders, so a repeated
    load in the same checkpoint folder finds the rows of earlier ones.
    """
    landed = uuid.uuid5(uuid.NAMESPACE_URL, source.rstrip("/")).hex
    return f"{checkpoint_root(spark)}/filingscope/tables/{landed}/{name}"
