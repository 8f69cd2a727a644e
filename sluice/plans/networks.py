"""Jobs scoring readings and messages with imported dense networks, batch
norm folding, backend parity and time-cut micro-batch metering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import codec
from sluice.functions.decisions import route_predictions as add_sink
from sluice.functions.decisions import threshold_prediction
from sluice.functions.features import standardized_columns
from sluice.functions.rates import input_rate
from sluice.operators import mlp, scaling
from sluice.schema import MESSAGE_KEY
from sluice.session import job_folder
from sluice.sources.tables import read_table

BATCH_SECONDS = 5


def layers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mlp_layers")


def scaler(spark: SparkSession, root: str, scaler_id: str) -> list[tuple[float, float]]:
    return scaling.scaler_stats(scaling.scaler_from_lines(read_table(spark, root, "scaler_lines")), scaler_id)


def score_with_network(spark: SparkSession, df: DataFrame, net: list[mlp.Layer], stats: list[tuple[float, float]]) -> DataFrame:
    """Append ``p`` (network output, float) and ``prediction`` (p >= 0.5, NaN as 0.0)."""
    p = mlp.score_inputs(spark, net, standardized_columns(stats))
    return df.withColumn("p", p).withColumn("prediction", threshold_prediction(F.col("p").cast("double")))


def score_messages_with(spark: SparkSession, root: str, model_id: str) -> DataFrame:
    """Decoded messages scored with imported network and scaler ``model_id``."""
    net = mlp.network_from_layers(layers(spark, root), model_id)
    stats = scaler(spark, root, model_id)
    decoded = codec.decode_messages(read_table(spark, root, "reading_messages"), keep=MESSAGE_KEY + ["timestamp"])
    return score_with_network(spark, decoded, net, stats)


def score_readings_mlp(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled reading scored with network mlp_a (batch norm included) and its scaler."""
    net = mlp.network_from_layers(layers(spark, root), "mlp_a")
    stats = scaler(spark, root, "mlp_a")
    scored = score_with_network(spark, read_table(spark, root, "labelled_readings"), net, stats)
    return scored.select("reading_id", "p", "prediction")


def fold_batch_norm(spark: SparkSession, root: str) -> DataFrame:
    """Network mlp_a with its batch norms folded into the following layers, in the layer layout."""
    return mlp.fold_layers_sql(layers(spark, root), "mlp_a", "mlp_a_folded")


def score_readings_folded_mlp(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled reading scored with the folded network of mlp_a."""
    folded = fold_batch_norm(spark, root).withColumn("bn_gamma", F.lit(None).cast("array<float>"))
    for c in ("bn_beta", "bn_mean", "bn_var"):
        folded = folded.withColumn(c, F.lit(None).cast("array<float>"))
    folded = folded.withColumn("bn_epsilon", F.lit(None).cast("double"))
    net = mlp.network_from_layers(folded, "mlp_a_folded")
    stats = scaler(spark, root, "mlp_a")
    scored = score_with_network(spark, read_table(spark, root, "labelled_readings"), net, stats)
    return scored.select("reading_id", "p", "prediction")


def route_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every message scored with network mlp_b and assigned to the normal or anomaly sink."""
    scored = score_messages_with(spark, root, "mlp_b")
    return add_sink(scored).select(*MESSAGE_KEY, "prediction", "sink")


def backend_parity(spark: SparkSession, root: str) -> DataFrame:
    """Network mlp_b scored by NumPy in a pandas UDF and by ONNX Runtime in a
    batch-inference UDF over the same inputs: the largest output difference
    and the predictions that disagree."""
    net = mlp.network_from_layers(layers(spark, root), "mlp_b")
    stats = scaler(spark, root, "mlp_b")
    decoded = codec.decode_messages(read_table(spark, root, "reading_messages"), keep=MESSAGE_KEY)
    z = standardized_columns(stats)
    numpy_p = mlp.score_inputs(spark, net, z)
    onnx_p = mlp.onnx_udf(mlp.onnx_model_bytes(net), len(z))(F.array(*z))
    both = decoded.select(numpy_p.cast("double").alias("a"), onnx_p.cast("double").alias("b"))
    both_nan = F.isnan("a") & F.isnan("b")
    diff = F.when(both_nan, F.lit(0.0)).when(F.isnan("a") | F.isnan("b"), F.lit(float("inf"))).otherwise(F.abs(F.col("a") - F.col("b")))
    differ = threshold_prediction(F.col("a")) != threshold_prediction(F.col("b"))
    return both.agg(
        F.count(F.lit(1)).alias("messages"), F.max(diff).alias("max_abs_diff"), F.count_if(differ).alias("mismatches")
    ).select(
        F.lit("numpy").alias("backend_a"),
        F.lit("onnxruntime").alias("backend_b"),
        F.col("messages").cast("long").alias("messages"),
        F.coalesce(F.col("max_abs_diff"), F.lit(0.0)).alias("max_abs_diff"),
        F.col("mismatches").cast("long").alias("mismatches"),
    )


def meter_micro_batches(spark: SparkSession, root: str) -> DataFrame:
    """Cut the input topic into 5-second micro-batches of broker time from its
    first message, score each message with network mlp_b, and append one log
    record per batch, empty batches included."""
    scored = score_messages_with(spark, root, "mlp_b")
    t0 = F.lit(read_table(spark, root, "reading_messages").agg(F.min(F.unix_micros("timestamp"))).first()[0])
    bid = F.floor((F.unix_micros("timestamp") - t0) / F.lit(BATCH_SECONDS * 1_000_000)).cast("long")
    counts = scored.groupBy(bid.alias("batchId")).agg(
        F.count(F.lit(1)).alias("totalRows"),
        F.count_if(F.col("prediction") == 0.0).alias("normalRows"),
        F.count_if(F.col("prediction") == 1.0).alias("anomalyRows"),
    )
    last = counts.agg(F.max("batchId")).first()[0]
    every = spark.range(0, (last if last is not None else -1) + 1).withColumnRenamed("id", "batchId")
    log = every.join(counts, "batchId", "left").select(
        "batchId",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("totalRows", "normalRows", "anomalyRows")],
    )
    log = log.withColumn("input_rows_per_second", input_rate(F.col("totalRows"), F.lit(BATCH_SECONDS)))
    path = job_folder(spark, "micro-batch-log") + "/log"
    log.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _train(spark: SparkSession, root: str, train: DataFrame, test: DataFrame, job: str) -> DataFrame:
    from sluice.operators import mlp_training
    from sluice.schema import FEATURES, LABEL

    fitted = scaling.fit_scaler(train)
    stats = scaling.scaler_stats(fitted)
    history, net = mlp_training.train_network(train, test, FEATURES, LABEL, stats)
    folder = job_folder(spark, job)
    mlp_training.layers_table(spark, net, "mlp_trained").write.parquet(f"{folder}/layers")
    scaling.write_scaler_files(scaling.scaler_lines(fitted), f"{folder}/scaler")
    return spark.createDataFrame(history, mlp_training.HISTORY_SCHEMA)


def train_mlp(spark: SparkSession, root: str) -> DataFrame:
    """Train the 16-128-64-32-1 network data-parallel on the keyed training
    side, scaled by the fitted scaler; per-epoch losses and test accuracy.
    Trained weights (layer layout) and the scaler are written out."""
    from sluice.plans.readings import keyed_train_test

    train, test = keyed_train_test(spark, root)
    return _train(spark, root, train, test, "trained-network")


def train_evaluate_mlp(spark: SparkSession, root: str) -> DataFrame:
    """Stratified 80/20 split of eligible readings, scaler fitted on the
    training rows, network trained and evaluated per epoch; weights and
    scaler exported."""
    from sluice.operators import splits
    from sluice.plans.readings import eligible, readings
    from sluice.schema import LABEL

    rows = eligible(readings(spark, root))
    sided = splits.stratified_split(rows, LABEL, "reading_id")
    train = sided.where(F.col("side") == splits.TRAIN).drop("side")
    test = sided.where(F.col("side") == splits.TEST).drop("side")
    return _train(spark, root, train, test, "train-evaluate-network")


def detection_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many messages network mlp_b routes to each sink, and how many of
    them are labelled attacks, normals or unlabelled."""
    scored = add_sink(score_messages_with(spark, root, "mlp_b"))
    lab = F.col("label")
    return scored.groupBy("sink").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(lab == 1.0).alias("attacks"),
        F.count_if(lab == 0.0).alias("normals"),
        F.count_if(~F.coalesce(lab.isin(0.0, 1.0), F.lit(False))).alias("unlabelled"),
    )
