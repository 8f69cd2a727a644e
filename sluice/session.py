"""Session settings and the shared job folder.

Jobs that checkpoint a stream, save a model or write a sink need a folder that
every executor can reach.  That folder is the one the cluster names in
``spark.checkpoint.dir``; each job run takes a fresh sub-folder of it, so runs
never resume one another's state by accident.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "sluice") -> SparkSession:
    """A session tuned for these jobs: AQE on, UTC, Arrow transfer, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    A session on one machine may do without the setting and gets a new
    temporary folder; on a cluster, executors could not read such a folder,
    so there a missing setting is an error."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base and re.match(r"local($|\[)", spark.sparkContext.master):
        base = tempfile.mkdtemp(prefix="sluice-checkpoints-")
        spark.sparkContext.setCheckpointDir(base)
    if not base:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach"
        )
    return base.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/sluice-jobs/{job}-{uuid.uuid4().hex[:16]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared job folder and read it back.

    Later passes then read a finished table instead of computing it again,
    lost executors cost nothing, and the planner knows the table's size."""
    path = job_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable with the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark) + "/sluice-rdd-checkpoints")
