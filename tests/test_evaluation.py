"""Metrics from confusion counts, AUC and percentiles against brute force."""

import itertools
import math
import random

import numpy as np
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from sluice.operators import evaluation
from sluice.operators.ranks import nearest_rank, with_row_index


def _scored(spark, counts):
    rows = [(lab, pred) for (lab, pred), n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "label double, prediction double")


def test_weighted_metrics_match_mllib_evaluator(spark):
    counts = {(0.0, 0.0): 1268, (0.0, 1.0): 122, (1.0, 0.0): 261, (1.0, 1.0): 270}
    df = _scored(spark, counts)
    m = evaluation.holdout_metrics(df).first()
    assert math.isclose(m["accuracy"], 0.800625, abs_tol=5e-7)
    assert math.isclose(m["weighted_precision"], 0.790457, abs_tol=5e-7)
    assert math.isclose(m["weighted_recall"], 0.800625, abs_tol=5e-7)
    assert math.isclose(m["weighted_f1"], 0.790359, abs_tol=5e-7)
    for name, metric in [("accuracy", "accuracy"), ("weighted_precision", "weightedPrecision"), ("weighted_f1", "f1")]:
        ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName=metric)
        assert math.isclose(m[name], ev.evaluate(df), rel_tol=1e-12)


def test_class_never_predicted_counts_zero(spark):
    df = _scored(spark, {(0.0, 0.0): 5, (1.0, 0.0): 3})
    m = evaluation.holdout_metrics(df).first()
    assert math.isclose(m["weighted_precision"], (5 / 8) * (5 / 8), rel_tol=1e-12)


def test_roc_auc_matches_all_pairs(spark):
    rnd = random.Random(3)
    # made-up scores with many ties, two runs, one run with a single class
    rows = [(1, float(rnd.random() < 0.3), rnd.choice([0.0, 1.0, 1 - 1e-12, 1e-300, round(rnd.random(), 2)])) for _ in range(400)]
    rows += [(2, 0.0, rnd.random()) for _ in range(20)]
    df = spark.createDataFrame(rows, "run_id long, label double, p double")
    got = {r["run_id"]: r for r in evaluation.roc_auc(df, ["run_id"], per_unit=2).collect()}
    assert set(got) == {1}
    pos = [p for run, y, p in rows if run == 1 and y == 1.0]
    neg = [p for run, y, p in rows if run == 1 and y == 0.0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    assert math.isclose(got[1]["auc"], wins / (len(pos) * len(neg)), rel_tol=1e-12)


def test_nearest_rank_percentiles(spark):
    vals = [5, 1, 9, 9, 3, 7, 2, 8, 8, 8, 4]
    df = spark.createDataFrame([(1, v) for v in vals], "g long, v long")
    got = nearest_rank(df, ["g"], "v", {"p50": 0.5, "p95": 0.95, "p99": 0.99}).first()
    s = sorted(vals)
    for name, q in [("p50", 0.5), ("p95", 0.95), ("p99", 0.99)]:
        assert got[name] == s[math.ceil(q * len(s)) - 1]


def test_row_index_is_dense_and_ordered(spark):
    df = spark.range(0, 3000, 3).withColumnRenamed("id", "k").repartition(5)
    rows = with_row_index(df, ["k"], "i").select("k", "i", "i_total").collect()
    assert sorted(r["i"] for r in rows) == list(range(1000))
    assert all(r["i"] == r["k"] // 3 and r["i_total"] == 1000 for r in rows)


def test_threshold_sweep_counts_sum_to_rows(spark):
    rnd = np.random.default_rng(0)
    rows = [(1, float(y), float(p)) for y, p in zip(rnd.integers(0, 2, 300), rnd.random(300))]
    df = spark.createDataFrame(rows, "run_id long, label double, p double")
    for r in evaluation.threshold_sweep(df, ["run_id"], [k / 20 for k in range(1, 20)]).collect():
        assert r["tp"] + r["fp"] + r["tn"] + r["fn"] == 300
        assert r["tp"] == sum(1 for _, y, p in rows if y == 1.0 and p >= r["threshold"])


def test_score_buckets_never_decrease(spark):
    ps = sorted({0.0, 1.0, 1e-300, 5e-324, 0.5, 0.5 + 1e-16, 1 - 1e-16, 1 - 2e-16, 0.25, 0.75, 1e-9, 1 - 1e-9} | {i / 997 for i in range(998)})
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[1] for r in df.select("p", evaluation.score_bucket(F.col("p"))).orderBy("p").collect()]
    assert got == sorted(got)
