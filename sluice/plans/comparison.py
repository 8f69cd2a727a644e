"""Side-by-side comparison of model kinds: holdout accuracy of each kind's
training job with the throughput, latency and resource use of its runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.rates import MEBIBYTE
from sluice.operators import runlogs, training
from sluice.sources.tables import read_table

MLP_KINDS = ("mlp_onnx", "mlp_savedmodel")


def holdout_accuracy(spark: SparkSession, root: str, kinds: list[str]) -> DataFrame:
    """(model_kind, accuracy) from the train-and-evaluate job of each kind;
    both network kinds take the trained network's final test accuracy."""
    from sluice.plans import models, networks

    jobs = {
        training.LOGISTIC: models.train_evaluate_logistic,
        training.RANDOM_FOREST: models.train_evaluate_random_forest,
        training.GBT: models.train_evaluate_gbt,
    }
    parts = []
    for kind in kinds:
        if kind in jobs:
            parts.append(jobs[kind](spark, root).select(F.lit(kind).alias("model_kind"), "accuracy"))
    if any(k in MLP_KINDS for k in kinds):
        hist = networks.train_evaluate_mlp(spark, root)
        last = hist.agg(F.max("epoch")).first()[0]
        final = hist.where(F.col("epoch") == F.lit(last)).select("test_accuracy")
        for kind in kinds:
            if kind in MLP_KINDS:
                parts.append(final.select(F.lit(kind).alias("model_kind"), F.col("test_accuracy").alias("accuracy")))
    if not parts:
        return spark.createDataFrame([], "model_kind string, accuracy double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """One row per model kind with runs: holdout accuracy, batches, rows,
    mean latency and mean batch rate, mean CPU share and resident memory."""
    runs = read_table(spark, root, "stream_runs").select("run_id", "model_kind")
    kinds = sorted(r[0] for r in runs.select("model_kind").distinct().collect())
    b = runlogs.batches_once(read_table(spark, root, "batch_log")).join(runs, "run_id")
    rate = F.when(F.col("latencyMs") > 0, F.col("totalRows") * F.lit(1000.0) / F.col("latencyMs"))
    perf = b.groupBy("model_kind").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("totalRows").cast("long").alias("total_rows"),
        F.avg(F.col("latencyMs").cast("double")).alias("avg_latency_ms"),
        F.avg(rate).alias("rows_per_second"),
    )
    s = read_table(spark, root, "resource_samples").where(F.col("run_id").isNotNull()).distinct().join(runs, "run_id")
    res = s.groupBy("model_kind").agg(
        F.avg(F.col("cpu_percent") / F.col("cores")).alias("avg_cpu_share"),
        F.avg(F.col("rss_bytes") / F.lit(MEBIBYTE)).alias("avg_rss_mb"),
    )
    acc = holdout_accuracy(spark, root, kinds)
    present = runs.select("model_kind").distinct()
    return (
        present.join(acc, "model_kind", "left")
        .join(perf, "model_kind", "left")
        .join(res, "model_kind", "left")
        .select(
            "model_kind",
            "accuracy",
            F.coalesce(F.col("batches"), F.lit(0)).cast("long").alias("batches"),
            F.coalesce(F.col("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
            "avg_latency_ms",
            "rows_per_second",
            "avg_cpu_share",
            "avg_rss_mb",
        )
    )
