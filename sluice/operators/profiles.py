"""Column profiles, approximate quantiles and drift of feature distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.arith import ratio
from sluice.session import materialize


def _value(c: str) -> Column:
    """The column's value when it is a number, else null (NaN excluded)."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def unpivot_positions(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long form ``(position, column, v)`` of the given columns, 1-based positions."""
    return df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column"), F.col(c).cast("double").alias("v"))
                    for i, c in enumerate(columns)
                ]
            )
        )
    )


def column_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: rows, nulls, nans and, over numbers only, min, max,
    mean, population std and the count of distinct values.

    The moments come from one wide aggregation (map-side partial); the
    distinct counts from a two-level aggregation of the long form, which
    de-duplicates values before they are shuffled."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"nl{i}"),
            F.count_if(F.isnan(F.col(c))).alias(f"nn{i}"),
            F.min(_value(c)).alias(f"mn{i}"),
            F.max(_value(c)).alias(f"mx{i}"),
            F.avg(_value(c)).alias(f"av{i}"),
            F.stddev_pop(_value(c)).alias(f"sd{i}"),
        ]
    wide = df.agg(*aggs)
    stats = wide.select(
        "rows",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("position"),
                        F.lit(c).alias("column"),
                        F.col(f"nl{i}").alias("nulls"),
                        F.col(f"nn{i}").alias("nans"),
                        F.col(f"mn{i}").alias("min"),
                        F.col(f"mx{i}").alias("max"),
                        F.col(f"av{i}").alias("mean"),
                        F.col(f"sd{i}").alias("std"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        ),
    )
    long = unpivot_positions(df, columns).where(F.col("v").isNotNull() & ~F.isnan("v"))
    distinct = long.select("position", "v").distinct().groupBy("position").agg(F.count(F.lit(1)).alias("distinct"))
    return (
        stats.join(distinct, "position", "left")
        .select(
            F.col("position").cast("int").alias("position"),
            "column",
            F.col("rows").cast("long").alias("rows"),
            F.col("nulls").cast("long").alias("nulls"),
            F.col("nans").cast("long").alias("nans"),
            "min",
            "max",
            "mean",
            "std",
            F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct"),
        )
    )


def approx_quantiles(df: DataFrame, columns: list[str], qs: list[float], accuracy: int = 10000) -> DataFrame:
    """Per column and ``q``: an approximate quantile over numbers (null and NaN
    skipped) whose rank error is at most ``n / accuracy``, and ``n``.

    All columns are summarised in one pass of mergeable quantile sketches."""
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.percentile_approx(_value(c), list(qs), accuracy).alias(f"q{i}"))
        aggs.append(F.count(_value(c)).alias(f"n{i}"))
    wide = df.agg(*aggs)
    rows = []
    for i, c in enumerate(columns):
        for j, q in enumerate(qs):
            rows.append(
                F.struct(
                    F.lit(c).alias("feature"),
                    F.lit(float(q)).alias("q"),
                    F.get(F.col(f"q{i}"), j).alias("value"),
                    F.col(f"n{i}").alias("n"),
                )
            )
    return wide.select(F.inline(F.array(*rows))).select(
        "feature", "q", F.col("value").cast("double").alias("value"), F.col("n").cast("long").alias("n")
    )


def moments(df: DataFrame, columns: list[str], prefix: str) -> DataFrame:
    """Per column position: mean, population std and count over numbers."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.avg(_value(c)).alias(f"a{i}"), F.stddev_pop(_value(c)).alias(f"s{i}"), F.count(_value(c)).alias(f"n{i}")]
    wide = df.agg(*aggs)
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("position"),
                        F.col(f"a{i}").alias(f"{prefix}_mean"),
                        F.col(f"s{i}").alias(f"{prefix}_std"),
                        F.col(f"n{i}").alias(f"{prefix}_values"),
                    )
                    for i in range(len(columns))
                ]
            )
        )
    )


def mean_shift(train: DataFrame, stream: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: training and stream moments and the shift of the stream
    mean in training deviations (null when the training deviation is 0)."""
    names = F.array(*[F.lit(c) for c in columns])
    a = moments(train, columns, "train")
    b = moments(stream, columns, "stream")
    return a.join(b, "position").select(
        F.col("position").cast("int").alias("position"),
        F.element_at(names, F.col("position")).alias("feature"),
        "train_mean",
        "train_std",
        "stream_mean",
        "stream_std",
        F.col("stream_values").cast("long").alias("stream_values"),
        ratio(F.col("stream_mean") - F.col("train_mean"), F.col("train_std")).alias("shift"),
    )


def population_stability(train: DataFrame, stream: DataFrame, columns: list[str], bins: int = 10, eps: float = 1e-4) -> DataFrame:
    """Population stability index of each column between ``train`` and ``stream``.

    Cut points are the training deciles (a mergeable quantile sketch, one
    pass; ``bins - 1`` numbers per column reach the driver).  Both frames are
    bucketed JVM-side and counted per (column, bin); the index is
    ``sum((s - t) * ln(s / t))`` over bin shares, each share floored at ``eps``."""
    from pyspark.ml.feature import Bucketizer

    qs = [i / bins for i in range(1, bins)]
    cuts = train.agg(*[F.percentile_approx(_value(c), qs, 10000).alias(c) for c in columns]).first()
    splits = []
    for c in columns:
        inner = sorted(set(float(v) for v in (cuts[c] or [])))
        splits.append([float("-inf")] + inner + [float("inf")])
    outs = [f"_b{i}" for i in range(len(columns))]

    def shares(df: DataFrame, name: str) -> DataFrame:
        clean = df.select(*[_value(c).alias(c) for c in columns])
        b = Bucketizer(splitsArray=splits, inputCols=columns, outputCols=outs, handleInvalid="keep").transform(clean)
        long = b.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(i + 1).alias("position"), F.when(F.col(c).isNotNull(), F.col(o)).alias("bin"))
                        for i, (c, o) in enumerate(zip(columns, outs))
                    ]
                )
            )
        ).where(F.col("bin").isNotNull())
        counts = long.groupBy("position", "bin").agg(F.count(F.lit(1)).alias("n"))
        total = counts.groupBy("position").agg(F.sum("n").alias("total"))
        return counts.join(total, "position").select("position", "bin", (F.col("n") / F.col("total")).alias(name))

    t = shares(train, "t")
    s = shares(stream, "s")
    j = t.join(s, ["position", "bin"], "full").select(
        "position",
        F.greatest(F.coalesce(F.col("t"), F.lit(0.0)), F.lit(eps)).alias("t"),
        F.greatest(F.coalesce(F.col("s"), F.lit(0.0)), F.lit(eps)).alias("s"),
    )
    names = F.array(*[F.lit(c) for c in columns])
    g = j.groupBy("position").agg(F.sum((F.col("s") - F.col("t")) * F.log(F.col("s") / F.col("t"))).alias("psi"), F.count(F.lit(1)).alias("bins"))
    return g.select(
        F.col("position").cast("int").alias("position"),
        F.element_at(names, F.col("position")).alias("feature"),
        F.col("bins").cast("long").alias("bins"),
        "psi",
    )


def stability_by_group(train: DataFrame, live: DataFrame, group: str, columns: list[str], eps: float = 1e-4) -> DataFrame:
    """Population stability index of each column between ``train`` and every ``group`` of ``live``.

    Bins end at the distinct exact deciles of ``train``.  Those come from counts
    per value, so the window sees a column's distinct values and never its rows.
    Only bin counts are shuffled on the side of ``live``."""
    counts = unpivot_positions(train, columns).where(F.col("v").isNotNull() & ~F.isnan("v")).groupBy("position", "v").count()
    at_or_below = F.sum("count").over(Window.partitionBy("position").orderBy("v"))
    total = F.sum("count").over(Window.partitionBy("position"))
    counts = materialize(counts.select("position", "v", "count", at_or_below.alias("below"), total.alias("total")), "value-counts")
    deciles = F.array(*[F.min(F.when(F.col("below") * 10 >= F.col("total") * k, F.col("v"))) for k in range(1, 10)])
    # One row per column.
    edges = F.broadcast(materialize(counts.groupBy("position").agg(F.array_distinct(deciles).alias("edges")), "deciles"))
    place = F.size(F.filter("edges", lambda edge: edge < F.col("v")))

    def bins(n: Column) -> Column:
        return F.array(*[F.coalesce(F.sum(F.when(F.col("bin") == b, n)), F.lit(0)) for b in range(10)])

    expected = counts.join(edges, "position").withColumn("bin", place).groupBy("position").agg(bins(F.col("count")).alias("expected"))
    items = F.array(*[F.struct(F.lit(i + 1).alias("position"), _value(c).alias("v")) for i, c in enumerate(columns)])
    seen = live.select(group, F.inline(items)).join(edges, "position", "left")
    seen = seen.withColumn("bin", F.when(F.col("v").isNotNull(), F.coalesce(place, F.lit(0))))
    seen = seen.groupBy(group, "position").agg(F.count("v").alias("values"), bins(F.lit(1)).alias("seen"))

    def share(n: Column, of: Column) -> Column:
        return F.when(n == 0, F.lit(eps)).otherwise(n / of)

    size = F.aggregate("expected", F.lit(0).cast("long"), lambda a, n: a + n)
    terms = F.zip_with(
        "seen", "expected", lambda s, e: (share(s, F.col("values")) - share(e, size)) * F.log(share(s, F.col("values")) / share(e, size))
    )
    psi = F.when((F.col("values") > 0) & F.col("expected").isNotNull(), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x))
    return seen.join(F.broadcast(expected), "position", "left").select(
        group, "position", F.element_at(F.array(*[F.lit(c) for c in columns]), F.col("position")).alias("feature"), "values", psi.alias("psi")
    )
