"""Streaming aggregations whose final result counts every row.

The aggregation runs in *update* mode: Spark keeps the running counts of
every group in its checkpointed state store and, each micro-batch, emits
only the groups that changed.  Those updates are appended to a table, one
folder per batch (overwritten if the batch is replayed), and the current
result is the latest update of each group.  No watermark is set, so no late
row is ever dropped; the state grows with the number of groups (runs x
minutes, topics x minutes, scenarios), not with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.streaming.runner import run_stream


class AppendUpdates:
    """``foreachBatch`` handler writing a batch's changed groups to ``path/batch=<id>``."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")


def run_updating(aggregated: DataFrame, folder: str, trigger: str = "5 seconds", available_now: bool = True):
    """Run an aggregated stream in update mode, appending changed groups under ``folder/updates``."""
    handler = AppendUpdates(f"{folder}/updates")
    return run_stream(aggregated, handler, f"{folder}/checkpoint", trigger=trigger, available_now=available_now, output_mode="update")


def current_result(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """The latest update of every group written by :func:`run_updating`."""
    updates = spark.read.parquet(f"{folder}/updates")
    values = [c for c in updates.columns if c not in keys and c != "batch"]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, "_v.*")


def run_closing(aggregated: DataFrame, path: str, checkpoint: str, trigger: str = "5 seconds", available_now: bool = True):
    """Run a watermarked aggregation in *append* mode: each group is written
    once, when the watermark passes the end of its window, so downstream
    consumers (an alert sink) see final windows as they close.  Rows later
    than the watermark are not counted here; the update-mode table keeps the
    exact counts."""
    return run_stream(aggregated, AppendUpdates(path), checkpoint, trigger=trigger, available_now=available_now, output_mode="append")


#: Batch id of what a sink gets after its stream has ended.
LAST_BATCH = (1 << 31) - 1


def complete_sink(rows: DataFrame, path: str) -> None:
    """Add to the sink at ``path`` those of ``rows`` that its stream has not written."""
    written = rows.sparkSession.read.schema(rows.schema).option("recursiveFileLookup", "true").parquet(path)
    AppendUpdates(path)(rows.join(written, rows.columns, "left_anti"), LAST_BATCH)
