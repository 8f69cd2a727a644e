"""Shards whose files can be skipped by several columns at once.

Rows are placed on a Hilbert curve through the space of a few metadata
columns, each cut into ranges with about as many rows, and runs of the curve
become shards.  Neighbours on the curve are neighbours in every column, so
each file spans a small range of all of them and a filter on any one skips
most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.frames import free_name, materialize

BITS = 4
#: About as many rows are numbered by one task at a time.
RUN = 100_000


def _ranges(docs: DataFrame, dim: str, bits: int) -> Column:
    """The range, of 2 ** ``bits`` with about as many rows, that a value lies in; null is in the first.

    Numbers are cut by approximate percentiles.  Texts are cut by their whole
    values: each different one is counted, and the running counts in text order
    say where a range begins."""
    column, parts = F.col(dim), 1 << bits
    if isinstance(docs.schema[dim].dataType, T.StringType):
        values = docs.filter(column.isNotNull()).groupBy(column.alias("value")).agg(F.count(F.lit(1)).alias("n"))
        values = materialize(values.repartitionByRange("value").withColumn("part", F.spark_partition_id()), "text-values")
        # One row per partition, then running counts within each.
        sizes = values.groupBy("part").agg(F.sum("n").alias("n"))
        before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        sizes = sizes.select("part", before.alias("before"), F.sum("n").over(Window.partitionBy()).alias("all"))
        earlier = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
        placed = values.join(F.broadcast(sizes), "part").withColumn("at", F.col("before") + F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        begins = placed.groupBy(F.expr(f"at * {parts} div all").alias("range")).agg(F.min("value").alias("value"))
        bounds = [r.value for r in begins.filter("range > 0").collect()]
    else:
        column = column.cast("double")
        bounds = docs.agg(F.percentile_approx(column, [i / parts for i in range(1, parts)], 1000)).first()[0] or []
    return sum((F.coalesce(column >= F.lit(b), F.lit(False)).cast("int") for b in bounds), F.lit(0))


def hilbert_index(coordinates: list[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a point with ``bits`` bits per coordinate.

    The coordinates are turned, from the highest bit down, into the frame of
    the sub-cube that holds the point; the Gray code of their bits read
    across the coordinates is the position."""
    n = len(coordinates)

    def turned(point: Column, step: Column) -> Column:
        low, axis = step.bit - 1, step.axis
        own, first = F.element_at(point, axis + 1), F.element_at(point, 1)
        high = own.bitwiseAND(step.bit) != 0
        swap = first.bitwiseXOR(own).bitwiseAND(low)

        def changed(x: Column, i: Column) -> Column:
            flipped = F.when(i == 0, x.bitwiseXOR(low)).otherwise(x)
            swapped = F.when((i == 0) | (i == axis), x.bitwiseXOR(swap)).otherwise(x)
            return F.when(high, flipped).otherwise(swapped)

        return F.transform(point, changed)

    steps = [F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("axis")) for b in range(bits - 1, 0, -1) for i in range(n)]
    start = F.array(*[c.cast("int") for c in coordinates])
    point = F.aggregate(F.array(*steps), start, turned) if steps else start
    levels = F.sequence(F.lit(bits - 1), F.lit(0))
    across = F.flatten(
        F.transform(levels, lambda b: F.transform(point, lambda x: F.call_function("shiftright", x, b).bitwiseAND(1)))
    )
    # Each bit of a Gray code tells whether the bit of the number changes from the one before.
    state = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("last"))

    def decoded(s: Column, bit: Column) -> Column:
        last = s.last.bitwiseXOR(bit)
        return F.struct((s.index * 2 + last).alias("index"), last.alias("last"))

    return F.aggregate(across, state, decoded, lambda s: s.index)


def place(
    docs: DataFrame, dims: list[str], shards: int, key: str = "doc_id", into: str = "place", bits: int = BITS
) -> DataFrame:
    """Every row of ``docs`` with a struct ``into`` of curve, shard and slot.

    Shards 0 to ``shards - 1`` are runs of the curve and differ by at most
    one row; slots count from 0 without gaps.  Nulls are below all values of
    a column.  Rows of one curve position go by a hash of the key; repeated
    rows and rows without a key each get a slot of their own."""
    ranges = [_ranges(docs, dim, bits) for dim in dims]
    c, run, at = free_name(docs, "curve"), free_name(docs, "run"), free_name(docs, "start")
    placed = materialize(docs.withColumn(c, hilbert_index(ranges, bits)), "curve")

    # At most 2 ** (bits * len(dims)) positions, so this table is small for any number of rows.
    runs = placed.groupBy(c).agg(F.ceil(F.count(F.lit(1)) / RUN).alias(run))
    placed = placed.join(F.broadcast(runs), c).withColumn(run, F.pmod(F.xxhash64(key), F.col(run)))
    sizes = placed.groupBy(c, run).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy(c, run).rowsBetween(Window.unboundedPreceding, -1)
    first, total = F.coalesce(F.sum("n").over(before), F.lit(0)), F.sum("n").over(Window.partitionBy())
    starts = materialize(sizes.select(c, run, F.struct(first.alias("first"), total.alias("total")).alias(at)), "curve-runs")
    i = free_name(docs, "index")
    within = F.row_number().over(Window.partitionBy(c, run).orderBy(key))
    indexed = placed.join(starts, [c, run]).withColumn(i, F.col(at).first + within - 1)
    shard = f"`{i}` * {shards} div `{at}`.total"
    slot = f"`{i}` - (({shard}) * `{at}`.total + {shards - 1}) div {shards}"
    return indexed.select(
        *docs.columns,
        F.struct(F.col(c).alias("curve"), F.expr(shard).cast("int").alias("shard"), F.expr(slot).alias("slot")).alias(into),
    )


def write_shards(docs: DataFrame, path: str, dims: list[str], shards: int, key: str = "doc_id") -> None:
    """Write ``docs`` to ``path`` as one sorted file per shard (folders ``shard=N``)."""
    p = free_name(docs, "place")
    placed = place(docs, dims, shards, key, into=p).withColumn("shard", F.col(p).shard)
    placed.repartition(shards, "shard").sortWithinPartitions("shard", F.col(p).slot).drop(p).write.partitionBy("shard").parquet(path)
