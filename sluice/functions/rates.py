"""Log arithmetic: batch rates, resource units and log time stamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEBIBYTE = 1048576.0


def input_rate(total_rows: Column, trigger_seconds: Column) -> Column:
    """Rows per second at the trigger interval, to 2 decimals (half up)."""
    return F.round(total_rows.cast("double") / trigger_seconds.cast("double"), 2)


def processed_rate(total_rows: Column, latency_ms: Column) -> Column:
    """Rows per second of batch handling time, to 2 decimals; 0.0 unless the latency is positive."""
    return F.when(
        latency_ms > F.lit(0), F.round(total_rows.cast("double") * F.lit(1000.0) / latency_ms.cast("double"), 2)
    ).otherwise(F.lit(0.0))


def batch_rates(log: DataFrame, trigger: Column | None = None) -> DataFrame:
    """Append input and processed rates to a batch log (``trigger`` defaults to 5 s)."""
    trig = trigger if trigger is not None else F.lit(5)
    return log.withColumn("input_rows_per_second", input_rate(F.col("totalRows"), trig)).withColumn(
        "processed_rows_per_second", processed_rate(F.col("totalRows"), F.col("latencyMs"))
    )


def log_time_ntz(text: Column) -> Column:
    """Zoneless ISO log time as ``timestamp_ntz``; digits past microseconds
    are dropped, and text that is not a date-time gives null."""
    return text.try_cast("timestamp_ntz")


def log_time_utc(text: Column) -> Column:
    """Zoneless ISO log time read as a UTC instant (``timestamp``), whatever
    the session time zone; invalid text gives null."""
    return F.concat(text, F.lit("Z")).try_cast("timestamp")


def normalize_resources(samples: DataFrame) -> DataFrame:
    """CPU as a share of the machine and memory in MiB, with a proper time stamp."""
    return samples.select(
        F.col("run_id"),
        F.timestamp_micros(F.floor(F.col("timestamp") * F.lit(1000000.0)).cast("long")).alias("sampled_at"),
        F.col("cpu_percent").cast("double").alias("process_cpu_percent"),
        (F.col("cpu_percent").cast("double") / F.col("cores").cast("double")).alias("system_relative_cpu"),
        (F.col("rss_bytes").cast("double") / F.lit(MEBIBYTE)).alias("ram_rss_mb"),
        (F.col("vms_bytes").cast("double") / F.lit(MEBIBYTE)).alias("ram_vms_mb"),
    )
