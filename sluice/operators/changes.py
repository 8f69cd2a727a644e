"""The moment at which a series of values changed most (Pettitt's rank test), for many long series at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.ranks import nearest_rank, with_row_index
from sluice.session import materialize

#: A change is more than chance below this probability.
CERTAIN = 1e-4
#: Positions in a block of a series of up to a million values; longer series have longer blocks.
SHORTEST_BLOCK = 256
#: Values that more than one in so many rows of a series have are joined by broadcast; a series has fewer of them than this.
MOST_COMMON = 1000


def running_sum(df: DataFrame, order: list[str], value: str, output: str) -> DataFrame:
    """Append the sum of ``value`` up to each row in ``order``, and the number ``_i`` of rows before it.

    Rows are range-partitioned, summed within each partition, and raised by the
    total of the partitions before, so no task sees more than its own part."""
    parts = materialize(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "running-sum")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    totals = parts.groupBy("_part").agg(F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_rows"))
    totals = totals.select("_part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("_sum", "_rows")])
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = parts.select("*", F.sum(value).over(within).alias(output), F.row_number().over(within).alias("_i"))
    summed = summed.join(F.broadcast(totals), "_part")
    return summed.withColumns({output: F.col("_sum") + F.col(output), "_i": F.col("_rows") + F.col("_i") - 1}).drop("_part", "_sum", "_rows")


def strongest_changes(rows: DataFrame, series: str, order: list[str], time: str, value: str) -> DataFrame:
    """Per series: values, p_value, changed, changed_at, median_before and median_after.

    ``rows`` hold numbers, without null and NaN, whose ``order`` within a series is
    unique.  Each value's rank by size, less the mean rank, is summed over time; the
    sum is farthest from zero where the values changed most (first such moment).
    Every series' ranks add up to zero, so one running sum serves them all.

    Only short blocks of neighbouring rows are summed first.  What a block adds and
    takes away limits how far the sum can get inside it, so that rows need to be put
    in order only in the few blocks that can hold the farthest sum.  A single column of
    whole numbers in ``order`` gives the blocks itself, so it should have few gaps;
    by any other ``order``, rows are numbered first."""
    at = order[0]
    if len(order) > 1 or not isinstance(rows.schema[at].dataType, T.IntegralType):
        rows, at = with_row_index(rows, [series, *order], "_at").drop("_at_total"), "_at"
    counts = rows.groupBy(series, value).agg(F.count(F.lit(1)).alias("_equal"))
    ranked = running_sum(counts, [series, value], "_equal", "_upto")
    sizes = ranked.groupBy(series).agg(F.sum("_equal").alias("values"), F.min(F.col("_upto") - F.col("_equal")).alias("_start"))
    # Equal values share the mean of their ranks; twice that is a whole number.
    twice = 2 * (F.col("_upto") - F.col("_start")) - F.col("_equal")
    # Blocks grow with the root of the series' length, as chance sums do with its length times that root.
    width = F.greatest(F.lit(SHORTEST_BLOCK), F.ceil(F.sqrt("values") / 4)).alias("_width")
    common = (F.col("_equal") * MOST_COMMON > F.col("values")).alias("_common")
    ranks = materialize(ranked.join(sizes, series).select(series, value, (twice - F.col("values")).alias("_rank"), width, common), "ranks")
    # A value that many rows share would bring them all to one task.
    few = F.broadcast(ranks.where("_common").drop("_common"))
    others = rows.join(few, [series, value], "left_anti").join(ranks.where(~F.col("_common")).drop("_common"), [series, value])
    scored = materialize(rows.join(few, [series, value]).unionByName(others), "ranked-rows")
    scored = scored.withColumn("_block", F.floor(F.col(at) / F.col("_width")))

    rises, falls = F.greatest("_rank", F.lit(0)), F.least("_rank", F.lit(0))
    blocks = scored.groupBy(series, "_block").agg(
        F.sum("_rank").alias("_change"), F.sum(rises).alias("_rise"), F.sum(falls).alias("_fall"), F.count(F.lit(1)).alias("_size")
    )
    blocks = materialize(running_sum(blocks, [series, "_block"], "_change", "_end").withColumn("_before", F.col("_end") - F.col("_change")), "block-sums")
    farthest_end = F.max(F.struct(F.abs("_end").alias("u"), (-F.col("_block")).alias("block"))).alias("_far")
    ends = blocks.groupBy(series).agg(farthest_end, F.sum("_size").alias("values"))
    reach = F.greatest(F.abs(F.col("_before") + F.col("_rise")), F.abs(F.col("_before") + F.col("_fall")))
    # A block that can only equal the farthest end matters if it comes no later.
    can_hold = (reach > F.col("_far.u")) | ((reach == F.col("_far.u")) & (F.col("_block") <= -F.col("_far.block")))
    near = blocks.join(F.broadcast(ends), series).where(can_hold).select(series, "_block", "_before", "values")
    within = Window.partitionBy(series, "_block").orderBy(at).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Without gaps in the order, n rows have at most four times the root of n blocks, or one per SHORTEST_BLOCK rows.
    summed = scored.select(series, "_block", at, "_rank").join(F.broadcast(near), [series, "_block"])
    summed = summed.withColumn("_u", F.col("_before") + F.sum("_rank").over(within))
    # The last sum of a series is zero and never the farthest, unless all are.
    strongest = F.max(F.struct(F.abs("_u").alias("u"), (-F.col(at)).alias("at"))).alias("_k")
    tops = summed.groupBy(series).agg(strongest, F.first("values").alias("values"))
    n = F.col("values").cast("double")
    chance = F.least(F.lit(1.0), 2 * F.exp(-6 * F.pow(F.col("_k.u").cast("double"), 2) / (n * n * n + n * n)))
    tops = tops.select(series, "values", F.when(n < 2, 1.0).otherwise(chance).alias("p_value"), (-F.col("_k.at")).alias("_last"))
    tops = materialize(tops.withColumn("changed", F.col("p_value") < CERTAIN), "changes")
    # One row per series.
    sides = scored.join(F.broadcast(tops.where("changed").select(series, "_last")), series).withColumn("_after", F.col(at) > F.col("_last"))
    began = sides.where("_after").groupBy(series).agg(F.min_by(time, at).alias("changed_at"))
    medians = nearest_rank(sides, [series, "_after"], value, {"median": 0.5})
    medians = medians.groupBy(series).agg(
        F.max(F.when(~F.col("_after"), F.col("median"))).alias("median_before"), F.max(F.when(F.col("_after"), F.col("median"))).alias("median_after")
    )
    return tops.drop("_last").join(began, series, "left").join(medians, series, "left")
