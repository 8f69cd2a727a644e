"""As-of lookup: for each probe, the latest event time at or before it among
events with the same key.

Spark has no as-of join, so it is composed from windows.  Time is cut into
fixed buckets: within a (key, bucket) probes and events are merged in time
order, and the latest event of all earlier buckets is carried in from a
per-bucket table.  A window therefore spans one key's bucket, never all of a
hot key's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(
    events: DataFrame, probes: DataFrame, keys: list[str], time: str, output: str, bucket_seconds: int = 3600
) -> DataFrame:
    """``probes`` with ``output``: the latest ``events.time <= probes.time`` of the same keys, or null."""

    def bucket(c):
        return F.floor(F.unix_seconds(F.col(c)) / F.lit(bucket_seconds))

    ev = events.select(*keys, F.col(time).alias("_t")).withColumn("_b", bucket("_t"))
    pr = probes.withColumn("_b", bucket(time))
    ev_b = ev.groupBy(*keys, "_b").agg(F.max("_t").alias("_m"))
    pr_b = pr.select(*keys, "_b").distinct().withColumn("_m", F.lit(None).cast("timestamp"))
    per_bucket = ev_b.unionByName(pr_b).groupBy(*keys, "_b").agg(F.max("_m").alias("_m"))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, "_b", F.max("_m").over(earlier).alias("_carry"))

    probe_cols = [c for c in pr.columns if c not in keys and c != "_b"]
    merged = ev.select(*keys, "_b", "_t", F.lit(0).alias("_kind"), F.lit(None).alias("_p")).unionByName(
        pr.select(*keys, "_b", F.col(time).alias("_t"), F.lit(1).alias("_kind"), F.struct(*probe_cols).alias("_p")),
        allowMissingColumns=False,
    )
    upto = Window.partitionBy(*keys, "_b").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = merged.withColumn("_in", F.max(F.when(F.col("_kind") == 0, F.col("_t"))).over(upto)).where(F.col("_kind") == 1)
    out = within.join(carry, [*keys, "_b"], "left")
    return out.select(*keys, "_p.*", F.greatest(F.col("_in"), F.col("_carry")).alias(output))
