"""Exact ranks, indexes and percentiles without funnelling data into one task.

A window partitioned by a hot key (or by nothing) puts that whole group on
one task.  These helpers avoid that: they first aggregate to a table whose
size is bounded by the number of *distinct* values or partitions, take
prefix sums there, and join the few numbers needed back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import materialize

LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_row_index(df: DataFrame, order: list[str], output: str = "row_index") -> DataFrame:
    """Append a 0-based global row index in ``order`` (which must be unique).

    The frame is range-partitioned on ``order`` and sorted within partitions;
    each row's index is its position in its partition plus the row count of
    all earlier partitions.  Only one row per partition ever reaches a window.
    The sorted rows are written to the shared folder first: partition bounds
    are sampled and partitions merged at run time, so sorting twice could
    number the rows in two different ways."""
    sorted_df = materialize(
        df.repartitionByRange(*[F.col(c) for c in order])
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), LOCAL_BITS)),
        "row-index",
    )
    sizes = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"),
    )
    # One row per partition: its size is bounded by the partition count.
    return (
        sorted_df.join(F.broadcast(offsets), "_pid")
        .withColumn(output, F.col("_start") + F.col("_local"))
        .drop("_pid", "_local", "_start")
        .withColumnRenamed("_total", f"{output}_total")
    )


def nearest_rank(
    df: DataFrame, group: list[str], value: str, quantiles: dict[str, float], count_name: str = "n"
) -> DataFrame:
    """Exact nearest-rank percentiles per group: for each ``q`` the smallest
    value ``v`` with at least ``ceil(q * n)`` rows at or below it.

    Rows are first counted per (group, value), so the window only sees the
    distinct values of each group, never its rows."""
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(Window.partitionBy(*group)))
    aggs = [F.first("_n").alias(count_name)]
    for name, q in quantiles.items():
        need = F.ceil(F.lit(q) * F.col("_n"))
        aggs.append(F.min(F.when(F.col("_cum") >= need, F.col(value))).alias(name))
    return cum.groupBy(*group).agg(*aggs)


def percentile_rank_column(q: float, n: Column) -> Column:
    """``ceil(q * n)``, the rank a nearest-rank percentile needs."""
    return F.ceil(F.lit(q) * n)
