"""Dropping replayed payloads from a stream.

A message is a repeat when another message of the same topic with the same
payload bytes is earlier in (timestamp, partition, offset) order and at most
an hour before it.  Cut broker time into hours: of the copies that share an
hour, all but the first are repeats, and whether the first is one depends
only on the last copy before that hour.  So a running minimum and maximum for
each payload and hour decide every message, in whatever order messages and
micro-batches arrive.  Copies are combined before they are shuffled; a
payload that is sent all the time costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HORIZON = 3600


def payload_hours(messages: DataFrame, horizon: int = HORIZON, lateness: str | None = None) -> DataFrame:
    """For each topic, payload and ``horizon`` seconds of broker time: the first message and the last time.

    As a stream, these are updates of running state.  State is kept for good, so
    that a copy counts however late it arrives; with ``lateness`` (such as
    "2 hours") older state is let go and messages later than that are not counted."""
    if lateness:
        messages = messages.withWatermark("timestamp", lateness)
    return (
        messages.where(F.col("value").isNotNull())
        .groupBy("topic", F.sha2("value", 256).alias("payload"), F.window("timestamp", f"{horizon} seconds").alias("hour"))
        .agg(F.min(F.struct("timestamp", "partition", "offset")).alias("first"), F.max("timestamp").alias("last"))
    )


def first_arrivals(hours: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """The messages that are no repeats (topic, partition, offset, timestamp), from :func:`payload_hours`."""
    before = F.lag("last").over(Window.partitionBy("topic", "payload").orderBy("hour"))
    since = F.unix_micros("first.timestamp") - F.unix_micros(before)
    new = hours.withColumn("new", before.isNull() | (since > horizon * 1_000_000)).where("new")
    return new.select("topic", "first.partition", "first.offset", "first.timestamp")
