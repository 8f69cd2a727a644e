"""Feature scalers: fitting, importing from text lines and exporting.

A scaler is one (mean, std) pair per feature position.  The deviation is the
*population* one (divide by n); MLlib's ``StandardScaler`` uses the sample
deviation, so it is not used here.  A constant feature gets deviation 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.schema import FEATURES


def fit_scaler(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """One row per feature: position, feature, mean, std (population; 1.0 when 0) and n.

    A single aggregation pass computes every statistic with map-side partial
    aggregation; the 1-row result is unpivoted."""
    features = features or FEATURES
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(features):
        aggs.append(F.avg(F.col(c)).alias(f"m{i}"))
        aggs.append(F.stddev_pop(F.col(c)).alias(f"s{i}"))
    row = df.agg(*aggs)
    stacked = row.select(
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("position"),
                        F.lit(c).alias("feature"),
                        F.col(f"m{i}").alias("mean"),
                        F.col(f"s{i}").alias("std"),
                    )
                    for i, c in enumerate(features)
                ]
            )
        ).alias("s"),
    )
    return stacked.select(
        F.col("s.position").cast("int").alias("position"),
        F.col("s.feature").alias("feature"),
        F.col("s.mean").alias("mean"),
        F.when(F.col("s.std") == F.lit(0.0), F.lit(1.0)).otherwise(F.col("s.std")).alias("std"),
        F.col("n").cast("long").alias("n"),
    )


def _clean(text):
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def scaler_from_lines(lines: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Parse scaler text lines ``(scaler_id, stat, line_no, text)`` into one row
    per scaler and position that has a non-empty line in both the mean and
    the std file.  ``complete`` is true when all positions are present."""
    features = features or FEATURES
    n = len(features)
    cleaned = lines.select(
        "scaler_id", "stat", F.col("line_no").cast("int").alias("position"), _clean(F.col("text")).alias("t")
    ).where((F.col("t") != F.lit("")) & F.col("position").between(1, n))
    pairs = cleaned.groupBy("scaler_id", "position").agg(
        F.max(F.when(F.col("stat") == "mean", F.col("t").try_cast("double"))).alias("mean"),
        F.max(F.when(F.col("stat") == "std", F.col("t").try_cast("double"))).alias("std"),
    ).where(F.col("mean").isNotNull() & F.col("std").isNotNull())
    names = F.array(*[F.lit(c) for c in features])
    full = pairs.groupBy("scaler_id").agg(F.count(F.lit(1)).alias("_positions"))
    return pairs.join(full, "scaler_id").select(
        "scaler_id",
        "position",
        F.element_at(names, F.col("position")).alias("feature"),
        "mean",
        "std",
        (F.col("_positions") == F.lit(n)).alias("complete"),
    )


def scaler_stats(scaler: DataFrame, scaler_id: str | None = None, features: list[str] | None = None) -> list[tuple[float, float]]:
    """The (mean, std) pairs of one scaler, in feature order, on the driver.

    A scaler has one row per feature, so this is a fixed, tiny collect.  It
    fails when a position is missing rather than score with a partial scaler."""
    features = features or FEATURES
    rows = scaler if scaler_id is None else scaler.where(F.col("scaler_id") == F.lit(scaler_id))
    got = {r["position"]: (float(r["mean"]), float(r["std"])) for r in rows.select("position", "mean", "std").collect()}
    missing = [i for i in range(1, len(features) + 1) if i not in got]
    if missing:
        raise ValueError(f"scaler {scaler_id!r} lacks positions {missing}")
    return [got[i] for i in range(1, len(features) + 1)]


def scaler_lines(scaler: DataFrame) -> DataFrame:
    """Export form of a fitted scaler: one row per (stat, line_no) with the
    number in e-notation with 18 digits after the point."""

    def fmt(c):
        return F.format_string("%.18e", F.col(c))

    mean = scaler.select(F.lit("mean").alias("stat"), F.col("position").cast("int").alias("line_no"), fmt("mean").alias("text"))
    std = scaler.select(F.lit("std").alias("stat"), F.col("position").cast("int").alias("line_no"), fmt("std").alias("text"))
    return mean.unionByName(std)


def write_scaler_files(lines: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write ``path/mean`` and ``path/std``: text files of one number per line
    in feature order.  A scaler has a fixed, small number of lines, so each
    file is written by one task."""
    for stat in ("mean", "std"):
        (
            lines.where(F.col("stat") == F.lit(stat))
            .repartition(1)
            .sortWithinPartitions("line_no")
            .select("text")
            .write.mode("overwrite" if overwrite else "errorifexists")
            .text(f"{path}/{stat}")
        )


def read_scaler_files(spark: SparkSession, path: str, scaler_id: str = "scaler") -> DataFrame:
    """Read files written by :func:`write_scaler_files` back as scaler lines.

    Each file is read whole (``wholetext``) and split into numbered lines, so
    line numbers do not depend on how the file is split into tasks."""
    out = None
    for stat in ("mean", "std"):
        df = spark.read.text(f"{path}/{stat}", wholetext=True).select(
            F.posexplode(F.split(F.col("value"), "\n")).alias("i", "text")
        )
        df = df.select(
            F.lit(scaler_id).alias("scaler_id"), F.lit(stat).alias("stat"), (F.col("i") + 1).cast("int").alias("line_no"), "text"
        )
        out = df if out is None else out.unionByName(df)
    return out
