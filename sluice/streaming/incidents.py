"""Joining a run's anomaly outputs into incidents.

An incident goes on until its run has been quiet for ``quiet`` seconds.  Outputs
within one window of that length always belong together, so the stream keeps
only a summary of each window, and the summaries are joined when read.  That
counts every output, however late it arrives or in what order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.outputs import known
from sluice.schema import ANOMALY_SINK

QUIET = 10


def anomaly_spans(outputs: DataFrame, quiet: int = QUIET) -> DataFrame:
    """Summary of the anomaly outputs of each run and window of ``quiet`` seconds; works on streams."""
    # With an option given, the optimizer keeps this one parse instead of one per field.
    reading = F.from_json("value", "label double, Treat_ScenarioID double", {"mode": "PERMISSIVE"})
    rows = outputs.where(F.col("topic") == ANOMALY_SINK).select("run_id", "timestamp", reading.alias("reading"))
    scenario = F.col("reading.Treat_ScenarioID")
    return rows.groupBy("run_id", F.window("timestamp", f"{quiet} seconds").alias("span")).agg(
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
        F.count(F.lit(1)).alias("outputs"),
        F.count_if(F.col("reading.label") == 1.0).alias("attacks"),
        F.collect_set(F.when(known(scenario), scenario)).alias("scenarios"),
    )


def incidents(spans: DataFrame, quiet: int = QUIET) -> DataFrame:
    """One row per incident, from :func:`anomaly_spans`."""
    in_run = Window.partitionBy("run_id").orderBy("span")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_run))
    begun = spans.withColumn("begins", F.coalesce(pause >= quiet * 1_000_000, F.lit(True)).cast("long"))
    numbered = begun.withColumn("incident", F.sum("begins").over(in_run))
    return numbered.groupBy("run_id", "incident").agg(
        F.min("first").alias("started_at"),
        F.max("last").alias("ended_at"),
        F.sum("outputs").alias("outputs"),
        F.sum("attacks").alias("attacks"),
        F.size(F.array_distinct(F.flatten(F.collect_list("scenarios")))).cast("long").alias("scenarios"),
    ).drop("incident")
