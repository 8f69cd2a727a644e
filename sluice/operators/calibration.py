"""Correcting probabilities so that they match observed shares (isotonic regression)."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_calibrations(train: DataFrame, test: DataFrame, by: str, p: str, label: str) -> tuple[DataFrame, DataFrame]:
    """``test`` with ``calibrated``, and the curves (``by``, p, calibrated) between whose points it is linear.

    Each value of ``by``, such as a model, has a calibration of its own, fitted on
    ``train``: of all functions that never fall, the one with the least squared
    error.  Where ``train`` has no rows, probabilities stay as they are.  Models
    are fitted one after another, each on the whole cluster."""
    spark = train.sparkSession
    groups = sorted(r[0] for r in test.select(by).distinct().collect())
    fitted = {r[0] for r in train.select(by).distinct().collect()}
    scored, points = [test.limit(0).withColumn("calibrated", F.lit(0.0))], []
    for group in groups:
        rows = test.where(F.col(by) == group)
        if group not in fitted:
            scored.append(rows.withColumn("calibrated", F.col(p)))
            continue
        known = train.where(F.col(by) == group).select(F.col(p).alias("p"), F.col(label).alias("label"))
        model = IsotonicRegression(featuresCol="p", labelCol="label", predictionCol="calibrated").fit(known)
        scored.append(model.setFeaturesCol(p).transform(rows))
        points += [(group, float(x), float(y)) for x, y in zip(model.boundaries, model.predictions)]
    return reduce(DataFrame.unionByName, scored), spark.createDataFrame(points, f"{by} string, p double, calibrated double")
