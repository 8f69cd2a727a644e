"""MLlib trainers: reload gives identical predictions; probabilities agree with predictions."""

import pytest
from pyspark.sql import functions as F

from sluice.operators import training
from sluice.operators.importance import permutation_losses, with_donors
from sluice.plans import models, readings
from sluice.schema import FEATURES


def test_logistic_reload_and_floor(spark, data_dir, tmp_path):
    # the 0.72 accuracy floor holds at this scale; on the 10x smaller tables
    # sentinel rows pull the linear model below the majority share
    train, test = readings.keyed_train_test(spark, str(data_dir / "sf0.1"))
    model = training.fit(train, training.LOGISTIC)
    training.save_model(model, str(tmp_path / "m"))
    with pytest.raises(Exception):
        training.save_model(model, str(tmp_path / "m"))
    training.save_model(model, str(tmp_path / "m"), overwrite=True)
    again = training.load_model(str(tmp_path / "m"))
    a = training.predict(model, test, ["reading_id", "label"])
    b = training.predict(again, test, ["reading_id"]).withColumnRenamed("prediction", "p2").drop("probability")
    j = a.join(b, "reading_id")
    assert j.where(F.col("prediction") != F.col("p2")).count() == 0
    assert j.where((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)).count() == 0
    acc = j.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc >= 0.72


def test_stated_hyperparameters():
    lr = training.classifier(training.LOGISTIC)
    assert (lr.getMaxIter(), lr.getRegParam(), lr.getElasticNetParam(), lr.getFitIntercept(), lr.getStandardization(), lr.getTol(), lr.getThreshold()) == (
        100, 0.01, 0.1, True, True, 1e-6, 0.5)
    rf = training.classifier(training.RANDOM_FOREST)
    assert (rf.getNumTrees(), rf.getMaxDepth(), rf.getMaxBins(), rf.getImpurity(), rf.getBootstrap(), rf.getSeed(), rf.getFeatureSubsetStrategy()) == (
        50, 10, 32, "gini", True, 42, "4")
    gbt = training.classifier(training.GBT)
    assert (gbt.getMaxIter(), gbt.getMaxDepth(), gbt.getStepSize(), gbt.getLossType(), gbt.getMaxBins(), gbt.getSubsamplingRate(), gbt.getSeed()) == (
        50, 5, 0.1, "logistic", 32, 1.0, 42)


def test_tree_models_reach_their_floors(spark, sf001):
    for job, floor in ((models.train_random_forest, 0.72), (models.train_gbt, 0.85)):
        scored = job(spark, sf001).collect()
        assert sum(r.prediction == r.label for r in scored) / len(scored) >= floor
        assert all((r.probability > 0.5) == (r.prediction == 1.0) for r in scored)
        attacks, normals = ([r.probability for r in scored if r.label == label] for label in (1.0, 0.0))
        assert sum(a > n for a in attacks for n in normals) >= 0.8 * len(attacks) * len(normals)


def test_forest_is_tuned_without_the_test_side(spark, sf001, monkeypatch):
    got = models.tune_random_forest(spark, sf001).collect()
    assert [(r.depth, r.features_per_split) for r in got] == [(5, 4), (5, 16), (10, 4), (10, 16)]
    [best] = [r for r in got if r.chosen]
    assert best.cv_accuracy == max(r.cv_accuracy for r in got) and best.test_accuracy >= 0.80
    assert all(r.test_accuracy is None for r in got if not r.chosen)
    # With turned labels on the test side, the same setting wins by the same figures.
    train, test = readings.keyed_train_test(spark, sf001)
    monkeypatch.setattr(models, "keyed_train_test", lambda *_: (train, test.withColumn("label", 1 - F.col("label"))))
    again = models.tune_random_forest(spark, sf001).collect()
    assert [r[:4] for r in again] == [r[:4] for r in got]
    assert [r.test_accuracy for r in again if r.chosen] == [pytest.approx(1 - best.test_accuracy)]


def test_donors_are_a_permutation(spark):
    rows = [(i * 3, i % 7, float(i)) for i in range(500)]
    got = with_donors(spark.createDataFrame(rows, "id long, a int, b double").repartition(5), "id", ["a", "b"]).collect()
    assert sorted((r.id, r.a, r.b) for r in got) == rows
    assert sorted((r.donor.a, r.donor.b) for r in got) == sorted((a, b) for _, a, b in rows)
    assert sum(r.b == r.donor.b for r in got) < 10


def test_sensors_ranked_by_lost_accuracy(spark, sf001):
    train, test = readings.keyed_train_test(spark, sf001)
    model = training.fit(train, training.GBT)
    got = permutation_losses(model, test.withColumn("Dam_Pump1", F.lit(1.0)), "reading_id", FEATURES, "label").collect()
    assert [r.rank for r in got] == list(range(1, 17)) and {r.position: r.feature for r in got} == dict(enumerate(FEATURES, 1))
    assert [r.loss for r in got] == sorted((r.loss for r in got), reverse=True)
    assert [r.loss for r in got if r.feature == "Dam_Pump1"] == [0]
    assert got[0].loss > 0.01 and all(r.loss == pytest.approx(r.accuracy - r.shuffled_accuracy) for r in got)
    assert permutation_losses(model, test.limit(0), "reading_id", FEATURES, "label").count() == 0


def test_many_rows_of_one_partition_are_dealt_out(spark):
    rows = spark.range(0, 4 * training.TASK_ROWS, 1, 1)
    dealt = training.spread(rows)
    assert dealt.select(F.spark_partition_id()).distinct().count() == 4
    assert dealt.agg(F.count("id"), F.sum("id")).first() == rows.agg(F.count("id"), F.sum("id")).first()
    few = rows.limit(100)
    assert training.spread(few) is few


def test_rows_are_dealt_out_once_for_all_settings(spark, monkeypatch):
    seen, spread = [], training.spread
    monkeypatch.setattr(training, "spread", lambda df: seen.append(df.columns) or spread(df))
    df = spark.range(90).select((F.col("id") % 7).cast("double").alias("x"), (F.col("id") % 2).cast("double").alias("y"), (F.col("id") % 3).cast("int").alias("fold"))
    training.tune_forest(df, "fold", [2], [1], ["x"], "y")
    assert seen == [["x", "y", "fold"]]


def test_readings_are_dealt_out_before_scenarios_are_judged(spark, sf001, monkeypatch):
    seen, spread = [], training.spread
    monkeypatch.setattr(training, "spread", lambda df: seen.append(df.columns) or spread(df))
    judged = models.evaluate_unseen_scenarios(spark, sf001, groups=2).agg(F.sum(F.col("attacks") + F.col("normals"))).first()[0]
    assert "group" in seen[0] and judged == readings.eligible(readings.readings(spark, sf001)).count()
