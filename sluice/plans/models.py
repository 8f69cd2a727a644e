"""Jobs fitting MLlib classifiers on the labelled readings and scoring the
held-out readings or the input topic with them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import codec
from sluice.operators import training
from sluice.operators.importance import permutation_losses
from sluice.operators.splits import key_hash
from sluice.plans.readings import eligible, keyed_train_test, readings
from sluice.schema import FEATURES, LABEL, READING_FIELDS
from sluice.session import job_folder, materialize
from sluice.sources.tables import read_table


def _train_predict(spark: SparkSession, root: str, kind: str) -> DataFrame:
    train, test = keyed_train_test(spark, root)
    model = training.fit(train, kind)
    return training.predict(model, test, ["reading_id", LABEL])


def train_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Elastic-net logistic regression fitted on the keyed training side; predictions for the test side."""
    return _train_predict(spark, root, training.LOGISTIC)


def train_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random forest fitted on the keyed training side; predictions for the test side."""
    return _train_predict(spark, root, training.RANDOM_FOREST)


def train_gbt(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted trees fitted on the keyed training side; predictions for the test side."""
    return _train_predict(spark, root, training.GBT)


def tune_random_forest(spark: SparkSession, root: str, folds: int = 3) -> DataFrame:
    """Choose the forest's depth and features per split by cross-validation on the training side.

    The best setting is fitted again on all training rows, saved, and alone
    judged on the test side, which takes no part in the choice."""
    train, test = keyed_train_test(spark, root)
    # The end of the hash, since its beginning decides between training and test.
    drawn = F.conv(F.substring(key_hash("reading_id"), -8, 8), 16, 10).cast("long")
    model, settings = training.tune_forest(train.withColumn("fold", (drawn % folds).cast("int")), "fold", [5, 10], [4, len(FEATURES)])
    training.save_model(model, job_folder(spark, "tuned-forest") + "/model", overwrite=True)
    right = (F.col("prediction") == F.col(LABEL)).cast("double")
    accuracy = model.transform(test).agg(F.avg(right)).first()[0]
    best = max(settings, key=lambda s: s[-1])
    rows = [(*s, s is best, accuracy if s is best else None) for s in settings]
    schema = "depth int, features_per_split int, cv_accuracy double, chosen boolean, test_accuracy double"
    return spark.createDataFrame(rows, schema)


def rank_sensors(spark: SparkSession, root: str) -> DataFrame:
    """The features by how much accuracy the boosted trees lose when a feature's test values are shuffled."""
    train, test = keyed_train_test(spark, root)
    return permutation_losses(training.fit(train, training.GBT), test, "reading_id", FEATURES, LABEL)


def save_load_model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Fit a random forest, save it (overwriting), load it back and score the
    test side with both: the two predictions must agree on every row."""
    train, test = keyed_train_test(spark, root)
    model = training.fit(train, training.RANDOM_FOREST)
    path = job_folder(spark, "forest-model") + "/model"
    training.save_model(model, path)
    # saving again replaces the model this job just wrote
    training.save_model(model, path, overwrite=True)
    loaded = training.load_model(path)
    before = model.transform(test).select("reading_id", F.col("prediction").alias("prediction_before"))
    after = loaded.transform(test).select("reading_id", F.col("prediction").alias("prediction_after"))
    return before.join(after, "reading_id")


def _train_evaluate(spark: SparkSession, root: str, kind: str) -> DataFrame:
    folder = job_folder(spark, f"train-evaluate-{kind}")
    return training.train_and_evaluate(
        eligible(readings(spark, root)), kind, f"{folder}/model", f"{folder}/evaluation", overwrite=True
    )


def train_evaluate_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 split, logistic regression, holdout evaluation; model and evaluation saved."""
    return _train_evaluate(spark, root, training.LOGISTIC)


def train_evaluate_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 split, random forest, holdout evaluation; model and evaluation saved."""
    return _train_evaluate(spark, root, training.RANDOM_FOREST)


def train_evaluate_gbt(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 split, gradient-boosted trees, holdout evaluation; model and evaluation saved."""
    return _train_evaluate(spark, root, training.GBT)


def evaluate_unseen_scenarios(spark: SparkSession, root: str, groups: int = 5) -> DataFrame:
    """How well a random forest recognises attacks in scenarios it has not seen.

    Scenarios fall into ``groups`` by their code; the readings of each group are
    judged by a forest that learnt from the others, without the code itself."""
    code = "Treat_ScenarioID"
    features = [c for c in FEATURES if c != code]
    df = eligible(readings(spark, root)).withColumn("group", F.pmod(F.floor(code), F.lit(groups)))
    # Read by every fit and every prediction, each of which needs all cores.
    df = materialize(training.spread(df.select(*FEATURES, LABEL, "group")), "scenario-groups")
    judged = []
    for g in sorted(r.group for r in df.select("group").distinct().collect()):
        model = training.fit(df.where(F.col("group") != g), training.RANDOM_FOREST, features)
        judged.append(model.transform(df.where(F.col("group") == g)).select(F.col(code).alias("scenario"), LABEL, "prediction"))
    rows = reduce(DataFrame.unionAll, judged) if judged else df.select(F.col(code).alias("scenario"), LABEL, F.lit(0.0).alias("prediction"))
    attack, alarm = F.col(LABEL) == 1.0, F.col("prediction") == 1.0
    return rows.groupBy("scenario").agg(
        F.count_if(attack).alias("attacks"),
        F.count_if(attack & alarm).alias("detected"),
        F.count_if(~attack).alias("normals"),
        F.count_if(~attack & alarm).alias("false_alarms"),
        F.avg((F.col(LABEL) == F.col("prediction")).cast("double")).alias("accuracy"),
    )


def retrain_and_promote(spark: SparkSession, root: str, newest: str = "7 days") -> DataFrame:
    """Retrain the detector with the labelled messages of the input topic and keep the better model.

    The champion knows the labelled readings, the challenger also the messages
    older than the ``newest`` ones, on which both are compared.  The folder's model
    is the champion until a more accurate challenger replaces it."""
    topic = read_table(spark, root, "reading_messages")
    decoded = eligible(codec.decode_messages(topic, keep=["timestamp"]))
    # Replayed readings count once, when they first came.
    messages = decoded.groupBy(*READING_FIELDS).agg(F.min("timestamp").alias("timestamp"))
    since = topic.agg((F.max("timestamp") - F.expr(f"interval {newest}")).alias("since"))
    messages = materialize(messages.join(F.broadcast(since)).withColumn("new", F.col("timestamp") >= F.col("since")), "retrain-messages")
    known, test = eligible(readings(spark, root)).select(*READING_FIELDS), messages.where("new")
    folder = job_folder(spark, "retrain")
    sides = {"champion": known, "challenger": known.unionAll(messages.where("not new").select(*READING_FIELDS))}
    best, rows = None, []
    for name, train in sides.items():
        model = training.fit(train, training.GBT)
        right, attack, alarm = F.col(LABEL) == F.col("prediction"), F.col(LABEL) == 1.0, F.col("prediction") == 1.0
        found = model.transform(test).agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.avg(right.cast("double")).alias("accuracy"),
            F.avg(F.when(attack, alarm.cast("double"))).alias("detection_rate"),
            F.avg(F.when(~attack, alarm.cast("double"))).alias("false_alarm_rate"),
        ).first()
        rows.append((name, train.count(), *found))
        if best is None or (found.accuracy or 0.0) > (best[1] or 0.0):
            best = name, found.accuracy
            training.save_model(model, f"{folder}/model", overwrite=True)
    schema = "model string, train_rows long, test_rows long, accuracy double, detection_rate double, false_alarm_rate double"
    compared = spark.createDataFrame(rows, schema).withColumn("promoted", F.col("model") == best[0])
    compared.write.parquet(f"{folder}/comparison")
    return spark.read.parquet(f"{folder}/comparison")


def score_messages_pretrained(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted trees fitted on all eligible readings score every
    decoded message; per topic, predicted class counts and accuracy over
    messages whose label and features are all numbers."""
    model = training.fit(eligible(readings(spark, root)), training.GBT)
    decoded = codec.decode_messages(read_table(spark, root, "reading_messages"), keep=["topic"])
    scored = model.transform(decoded)
    complete = F.col(LABEL).isNotNull() & ~F.isnan(LABEL)
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(c)
    return scored.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("prediction") == 0.0).alias("normal_rows"),
        F.count_if(F.col("prediction") == 1.0).alias("anomaly_rows"),
        F.avg(F.when(complete, (F.col("prediction") == F.col(LABEL)).cast("double"))).alias("accuracy"),
    )
