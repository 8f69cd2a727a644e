"""Landing the input topic into a table of decoded readings.

Every message becomes one row with its source position, its decoded fields
and a status (ok, partial or broken); the payload text is kept for rows
that are not ok.  Broken messages are also written to a quarantine table.
Each micro-batch writes its own folder of both tables in overwrite mode,
so a stream stopped at any point resumes from its checkpoint without loss
or duplicates.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import codec
from sluice.schema import MESSAGE_KEY
from sluice.streaming.runner import run_stream


def landed_rows(messages: DataFrame) -> DataFrame:
    """Decoded rows with status and raw text, one per message."""
    decoded = codec.decode_messages(messages, keep=[*MESSAGE_KEY, "timestamp", "value"], status="status")
    return decoded.withColumn("raw", F.when(F.col("status") != codec.OK, codec.payload_text())).drop("value")


class LandAndQuarantine:
    """``foreachBatch`` handler writing the landed table and the quarantine table."""

    def __init__(self, table_path: str, quarantine_path: str):
        self.table_path = table_path
        self.quarantine_path = quarantine_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = landed_rows(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows.write.mode("overwrite").parquet(f"{self.table_path}/batch={batch_id}")
            rows.where(F.col("status") == F.lit(codec.BROKEN)).write.mode("overwrite").parquet(
                f"{self.quarantine_path}/batch={batch_id}"
            )
        finally:
            rows.unpersist()


def land_stream(messages: DataFrame, table_path: str, quarantine_path: str, checkpoint: str, trigger: str = "5 seconds", available_now: bool = True):
    return run_stream(messages, LandAndQuarantine(table_path, quarantine_path), checkpoint, trigger=trigger, available_now=available_now)
