"""Publishing each message exactly once to topics that only grow.

What such a topic holds can't be taken back, so a job that crashed must not
publish anything again.  Every message carries the source position that it
came from.  Messages go out in numbered batches, and a ledger records a batch
once it is out.  A batch that the ledger lacks may be out in part; what the
topics hold of it already is left out when it is published again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SOURCE = ["source_topic", "source_partition", "source_offset"]
SOURCE_SCHEMA = "source_topic string, source_partition int, source_offset long"


def append_messages(messages: DataFrame, sink: dict) -> None:
    """Add rows (topic, value, source position) to a broker's topics, with the position as header, or to files."""
    if sink.get("kind", "files") == "kafka":
        header = F.struct(F.lit("source").alias("key"), F.to_json(F.struct(*SOURCE)).cast("binary").alias("value"))
        rows = messages.select("topic", "value", F.array(header).alias("headers"))
        rows.write.format("kafka").option("kafka.bootstrap.servers", sink["servers"]).options(**sink.get("options", {})).save()
    else:
        messages.select("topic", "value", *SOURCE).write.mode("append").parquet(sink["path"])


def published_messages(spark: SparkSession, sink: dict, topics: list[str]) -> DataFrame:
    """The rows that :func:`append_messages` has put into ``topics``; files must have had a first write."""
    if sink.get("kind", "files") == "kafka":
        reader = spark.read.format("kafka").option("kafka.bootstrap.servers", sink["servers"]).options(**sink.get("options", {}))
        rows = reader.option("subscribe", ",".join(topics)).option("includeHeaders", "true").load()
        header = F.get(F.filter("headers", lambda h: h.key == "source"), 0).value.cast("string")
        source = F.from_json(header, SOURCE_SCHEMA).alias("source")
        return rows.select("topic", F.col("value").cast("string").alias("value"), source).select("topic", "value", "source.*")
    return spark.read.schema(f"topic string, value string, {SOURCE_SCHEMA}").parquet(sink["path"]).where(F.col("topic").isin(topics))


def publish_once(
    messages: DataFrame, sink: dict, ledger: str, topics: list[str], batches: int, before_record: Callable[[int], None] | None = None
) -> None:
    """Publish ``messages`` (topic, value, source position, each position once) unless they are out already.

    ``messages`` must be a finished table, so that a second start sees the same
    rows, and the folder ``ledger`` and ``batches`` must stay the same too.
    ``before_record`` is called between publishing a batch and recording it."""
    spark = messages.sparkSession
    spark.range(1).write.mode("ignore").parquet(f"{ledger}/batch=-1")
    done = {r.batch for r in spark.read.parquet(ledger).select("batch").distinct().collect()}
    append_messages(messages.limit(0), sink)
    for batch in sorted(set(range(batches)) - done):
        rows = messages.where(F.pmod(F.xxhash64(*SOURCE), F.lit(batches)) == batch)
        append_messages(rows.join(published_messages(spark, sink, topics), SOURCE, "left_anti"), sink)
        if before_record:
            before_record(batch)
        spark.range(1).write.parquet(f"{ledger}/batch={batch}")
