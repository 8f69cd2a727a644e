"""MLlib classifiers of readings: logistic regression, random forest and
gradient-boosted trees, fitted as assembler-plus-classifier pipelines.

Fitting is distributed by MLlib itself (per-iteration aggregation of
gradients or split statistics).  The training frame is persisted to memory
and disk for the iterations; GBT checkpoints its lineage every few rounds
into the shared checkpoint folder, so a lost executor costs a few rounds,
not the whole fit.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.evaluation import holdout_metrics
from sluice.schema import FEATURES, LABEL
from sluice.session import ensure_checkpoint_dir

#: Rows that are worth a task of their own when a model is fitted.
TASK_ROWS = 25_000

LOGISTIC = "logistic_regression"
RANDOM_FOREST = "random_forest"
GBT = "gbt"
KINDS = (LOGISTIC, RANDOM_FOREST, GBT)


def classifier(kind: str, label: str = LABEL, seed: int = 42):
    """The estimator of ``kind`` with the detector's hyperparameters."""
    if kind == LOGISTIC:
        return LogisticRegression(
            labelCol=label,
            featuresCol="features",
            maxIter=100,
            regParam=0.01,
            elasticNetParam=0.1,
            fitIntercept=True,
            standardization=True,
            tol=1e-6,
            threshold=0.5,
        )
    if kind == RANDOM_FOREST:
        return RandomForestClassifier(
            labelCol=label,
            featuresCol="features",
            numTrees=50,
            maxDepth=10,
            maxBins=32,
            impurity="gini",
            bootstrap=True,
            # Features drawn for each split; a quarter of the 16 keeps the trees different.
            featureSubsetStrategy="4",
            seed=seed,
        )
    if kind == GBT:
        return GBTClassifier(
            labelCol=label,
            featuresCol="features",
            maxIter=50,
            maxDepth=5,
            stepSize=0.1,
            lossType="logistic",
            maxBins=32,
            subsamplingRate=1.0,
            featureSubsetStrategy="all",
            checkpointInterval=10,
            seed=seed,
        )
    raise ValueError(f"unknown classifier {kind!r}; expected one of {KINDS}")


def classifier_pipeline(kind: str, features: list[str] | None = None, label: str = LABEL) -> Pipeline:
    """Assembler (null features become NaN) followed by the classifier."""
    assembler = VectorAssembler(inputCols=features or FEATURES, outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[assembler, classifier(kind, label)])


def spread(df: DataFrame) -> DataFrame:
    """``df``, dealt out to more tasks if it has many rows in few partitions.

    A file is read by as many tasks as it has row groups, which may be one for a
    million rows; every pass of a fit over them would keep as few cores busy."""
    wanted = min(df.count() // TASK_ROWS, 3 * df.sparkSession.sparkContext.defaultParallelism)
    parts = df.groupBy(F.spark_partition_id()).count().count() if wanted > 1 else wanted
    return df.repartition(wanted) if wanted > parts else df


def fit(df: DataFrame, kind: str, features: list[str] | None = None, label: str = LABEL) -> PipelineModel:
    """Fit the pipeline of ``kind`` on ``df``."""
    ensure_checkpoint_dir(df.sparkSession)
    cols = (features or FEATURES) + [label]
    train = spread(df.select(*cols)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return classifier_pipeline(kind, features, label).fit(train)
    finally:
        train.unpersist()


def tune_forest(
    df: DataFrame, fold: str, depths: list[int], subsets: list[int], features: list[str] | None = None, label: str = LABEL
) -> tuple[PipelineModel, list[tuple[int, int, float]]]:
    """Choose a forest's depth and features per split by cross-validation.

    The column ``fold`` numbers the folds from 0, so all settings are judged by the
    same ones.  Returns the best setting's model, fitted on all of ``df``, and
    (depth, features per split, mean accuracy) of each setting; the best is the
    first with the highest accuracy.  Settings are fitted side by side."""
    ensure_checkpoint_dir(df.sparkSession)
    pipeline = classifier_pipeline(RANDOM_FOREST, features, label)
    forest = pipeline.getStages()[-1]
    settings = [(depth, subset) for depth in sorted(depths) for subset in sorted(subsets)]
    rows = spread(df.select(*(features or FEATURES), label, fold)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        search = CrossValidator(
            estimator=pipeline,
            estimatorParamMaps=[{forest.maxDepth: d, forest.featureSubsetStrategy: str(n)} for d, n in settings],
            evaluator=MulticlassClassificationEvaluator(labelCol=label, metricName="accuracy"),
            numFolds=rows.agg(F.max(fold)).first()[0] + 1,
            foldCol=fold,
            parallelism=len(settings),
        ).fit(rows)
    finally:
        rows.unpersist()
    return search.bestModel, [(d, n, float(accuracy)) for (d, n), accuracy in zip(settings, search.avgMetrics)]


def attack_probability(probability: str = "probability") -> Column:
    """Probability of class 1.0 from MLlib's probability vector."""
    return F.get(vector_to_array(F.col(probability)), 1)


def predict(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """Score ``df``: keep the given columns and add ``probability`` (of an
    attack) and ``prediction``."""
    scored = model.transform(df)
    return scored.select(*keep, attack_probability().alias("probability"), F.col("prediction"))


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Save a fitted pipeline.  With ``overwrite`` a model already at ``path``
    is replaced; callers pass it only for folders their own job created."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def write_evaluation(metrics: DataFrame, path: str, overwrite: bool = False) -> None:
    """Persist evaluation rows (model, counts, accuracy, weighted precision,
    recall and F1) as a table."""
    metrics.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)


def train_and_evaluate(
    df: DataFrame, kind: str, model_path: str, evaluation_path: str, seed: int = 42, overwrite: bool = False
) -> DataFrame:
    """Seeded 80/20 random split, fit on 80%, evaluate on 20%, save the model,
    the evaluation row and the holdout confusion counts (replacing earlier
    ones only with ``overwrite``).  Returns the evaluation row."""
    mode = "overwrite" if overwrite else "errorifexists"
    data = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = data.randomSplit([0.8, 0.2], seed=seed)
        model = fit(train, kind)
        scored = model.transform(test).select(F.col(LABEL).alias("label"), "prediction").persist(StorageLevel.MEMORY_AND_DISK)
        confusion = scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("count"))
        confusion.orderBy("label", "prediction").write.mode(mode).parquet(f"{evaluation_path}/confusion")
        counts = [train.count(), scored.count()]
        metrics = holdout_metrics(scored)
        row = metrics.select(
            F.lit(kind).alias("model"),
            F.lit(counts[0]).cast("long").alias("train_rows"),
            F.lit(counts[1]).cast("long").alias("test_rows"),
            "accuracy",
            "weighted_precision",
            "weighted_recall",
            "weighted_f1",
        )
        write_evaluation(row, f"{evaluation_path}/metrics", overwrite)
        save_model(model, model_path, overwrite)
        scored.unpersist()
        return df.sparkSession.read.parquet(f"{evaluation_path}/metrics")
    finally:
        data.unpersist()
