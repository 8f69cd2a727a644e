"""Jobs over the routed outputs of streaming runs: thresholds, per-run
evaluation, calibration, routing checks, detection rates by scenario and
disagreements between model kinds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import codec
from sluice.functions.arith import ratio
from sluice.functions.decisions import threshold_prediction
from sluice.functions.outputs import binary_label, known, parse_outputs, probability_rows
from sluice.operators import evaluation
from sluice.operators.asof import latest_before
from sluice.operators.calibration import fit_calibrations
from sluice.operators.ranks import nearest_rank, with_row_index
from sluice.schema import ANOMALY_SINK, MESSAGE_KEY, NORMAL_SINK, READING_FIELDS
from sluice.session import job_folder, materialize
from sluice.sources.tables import read_table

THRESHOLDS = [k / 20 for k in range(1, 20)]

# ``readings`` keeps the text of all 17 fields, in which "NaN" and missing ones equal themselves.
PARSED_READINGS_SQL = """
WITH readings AS (
  SELECT run_id, [FIELDS] AS reading, TRY_CAST(json_extract_string(value, '$.label') AS DOUBLE) AS label,
         TRY_CAST(json_extract_string(value, '$.prediction') AS DOUBLE) AS prediction
  FROM routed_outputs
)
""".replace("FIELDS", ", ".join(f"coalesce(json_extract_string(value, '$.{c}'), '')" for c in READING_FIELDS))

# Reference SQL (DuckDB, tables as views).  ``o`` parses the routed outputs:
# a field written as the string "NaN" reads as NaN, a missing one as null.
PARSED_OUTPUTS_SQL = """
WITH o AS (
  SELECT run_id, topic, "partition", "offset", timestamp,
         TRY_CAST(json_extract_string(value, '$.label') AS DOUBLE) AS label,
         TRY_CAST(json_extract_string(value, '$.prediction') AS DOUBLE) AS prediction,
         TRY_CAST(json_extract_string(value, '$.Treat_ScenarioID') AS DOUBLE) AS scenario,
         json_extract(value, '$.probability') IS NOT NULL AS has_p,
         TRY_CAST(json_extract_string(value, '$.probability.values[1]') AS DOUBLE) AS p
  FROM routed_outputs
)
"""

CLASS_COUNTS_PER_RUN_SQL = """
SELECT r.run_id,
       count(o.run_id) AS total_rows,
       count(o.run_id) FILTER (WHERE o.topic = 'normal-out') AS normal_rows,
       count(o.run_id) FILTER (WHERE o.topic = 'anomaly-out') AS anomaly_rows
FROM (SELECT DISTINCT run_id FROM stream_runs) r LEFT JOIN routed_outputs o ON o.run_id = r.run_id
GROUP BY r.run_id
"""

CONFUSION_MATRIX_PER_RUN_SQL = PARSED_OUTPUTS_SQL + """
SELECT run_id, label, prediction, count(*) AS count FROM o
WHERE label IS NOT NULL AND NOT isnan(label) AND prediction IS NOT NULL AND NOT isnan(prediction)
GROUP BY run_id, label, prediction
ORDER BY run_id, label, prediction
"""

EVALUATION_METRICS_PER_RUN_SQL = PARSED_OUTPUTS_SQL + """
, k AS (
  SELECT run_id, label, prediction FROM o
  WHERE label IS NOT NULL AND NOT isnan(label) AND prediction IS NOT NULL AND NOT isnan(prediction)
), lab AS (
  SELECT run_id, label AS c, count(*) AS n_c, count(*) FILTER (WHERE label = prediction) AS tp_c FROM k GROUP BY ALL
), pre AS (SELECT run_id, prediction AS c, count(*) AS m_c FROM k GROUP BY ALL),
cls AS (
  SELECT lab.run_id, n_c, tp_c,
         CASE WHEN coalesce(m_c, 0) = 0 THEN 0.0 ELSE tp_c / m_c END AS P,
         CASE WHEN n_c = 0 THEN 0.0 ELSE tp_c / n_c END AS R
  FROM lab LEFT JOIN pre ON lab.run_id = pre.run_id AND lab.c = pre.c
)
SELECT run_id, sum(n_c) AS rows,
       sum(tp_c) / sum(n_c) AS accuracy,
       sum(n_c * P) / sum(n_c) AS weighted_precision,
       sum(n_c * R) / sum(n_c) AS weighted_recall,
       sum(n_c * CASE WHEN P + R = 0 THEN 0.0 ELSE 2 * P * R / (P + R) END) / sum(n_c) AS weighted_f1
FROM cls GROUP BY run_id
"""

PROBABILITY_ROWS_SQL = PARSED_OUTPUTS_SQL + """
, q AS (SELECT * FROM o WHERE has_p AND label IN (0.0, 1.0) AND p IS NOT NULL AND NOT isnan(p))
"""

THRESHOLD_SWEEP_PER_RUN_SQL = PROBABILITY_ROWS_SQL + """
SELECT run_id, t.k / 20.0 AS threshold,
       count(*) FILTER (WHERE label = 1.0 AND p >= t.k / 20.0) AS tp,
       count(*) FILTER (WHERE label = 0.0 AND p >= t.k / 20.0) AS fp,
       count(*) FILTER (WHERE label = 0.0 AND p < t.k / 20.0) AS tn,
       count(*) FILTER (WHERE label = 1.0 AND p < t.k / 20.0) AS fn
FROM q, (SELECT range AS k FROM range(1, 20)) t
GROUP BY run_id, t.k
"""

ROC_AUC_PER_RUN_SQL = PROBABILITY_ROWS_SQL + """
, r AS (
  SELECT run_id, label,
         rank() OVER (PARTITION BY run_id ORDER BY p) + (count(*) OVER (PARTITION BY run_id, p) - 1) / 2.0 AS rk
  FROM q
), s AS (
  SELECT run_id, count(*) FILTER (WHERE label = 1.0) AS positives, count(*) FILTER (WHERE label = 0.0) AS negatives,
         sum(rk) FILTER (WHERE label = 1.0) AS rank_sum
  FROM r GROUP BY run_id
)
SELECT run_id, positives, negatives,
       (rank_sum - positives * (positives + 1) / 2.0) / (positives * negatives) AS auc
FROM s WHERE positives > 0 AND negatives > 0
"""

LOG_LOSS_PER_RUN_SQL = PROBABILITY_ROWS_SQL + """
SELECT run_id, count(*) AS rows,
       avg(-(label * ln(least(greatest(p, 1e-7), 1 - 1e-7)) + (1 - label) * ln(1 - least(greatest(p, 1e-7), 1 - 1e-7)))) AS log_loss
FROM q GROUP BY run_id
"""

CALIBRATION_BINS_PER_RUN_SQL = PROBABILITY_ROWS_SQL + """
SELECT run_id, CAST(least(floor(10 * p), 9) AS INTEGER) AS bin, count(*) AS rows, avg(p) AS mean_p,
       avg(CASE WHEN label = 1.0 THEN 1.0 ELSE 0.0 END) AS attack_rate
FROM q GROUP BY ALL
"""

APPLY_THRESHOLD_SQL = PARSED_OUTPUTS_SQL + """
SELECT topic, "partition", "offset", p,
       CASE WHEN p IS NOT NULL AND NOT isnan(p) AND p >= 0.5 THEN 1.0 ELSE 0.0 END AS prediction_at
FROM o WHERE has_p
"""

ROUTE_CONSISTENCY_CHECK_SQL = PARSED_OUTPUTS_SQL + """
SELECT run_id, count(*) AS outputs,
       count(*) FILTER (WHERE NOT coalesce(prediction IN (0.0, 1.0), false)) AS bad_prediction,
       count(*) FILTER (WHERE (prediction = 1.0 AND topic = 'normal-out') OR (prediction = 0.0 AND topic = 'anomaly-out')) AS misrouted,
       count(*) FILTER (WHERE has_p AND p IS NOT NULL AND NOT isnan(p) AND p <> 0.5
                        AND (p >= 0.5) <> coalesce(prediction = 1.0, false)) AS probability_disagrees
FROM o GROUP BY run_id
"""

SCENARIO_DETECTION_RATES_SQL = PARSED_OUTPUTS_SQL + """
, k AS (
  SELECT r.model_kind, CASE WHEN isnan(o.scenario) THEN NULL ELSE o.scenario END AS scenario, o.label, o.prediction
  FROM o JOIN stream_runs r ON o.run_id = r.run_id
  WHERE o.label IN (0.0, 1.0) AND o.prediction IN (0.0, 1.0)
), g AS (
  SELECT model_kind, scenario,
         count(*) FILTER (WHERE label = 1.0) AS attacks,
         count(*) FILTER (WHERE label = 1.0 AND prediction = 1.0) AS detected,
         count(*) FILTER (WHERE label = 0.0) AS normals,
         count(*) FILTER (WHERE label = 0.0 AND prediction = 1.0) AS false_alarms
  FROM k GROUP BY model_kind, scenario
)
SELECT *, CASE WHEN attacks = 0 THEN NULL ELSE detected / attacks END AS detection_rate,
       CASE WHEN normals = 0 THEN NULL ELSE false_alarms / normals END AS false_alarm_rate
FROM g
"""


def outputs(spark: SparkSession, root: str) -> DataFrame:
    """Routed outputs with their values parsed."""
    return parse_outputs(read_table(spark, root, "routed_outputs"))


def runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stream_runs")


def known_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outputs whose label and prediction are both known numbers."""
    return outputs(spark, root).where(known(F.col("label")) & known(F.col("prediction")))


def apply_threshold(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Each output with a probability vector: its attack probability and the
    0/1 prediction at ``threshold`` (NaN or null counts as normal)."""
    o = outputs(spark, root).where("has_probability")
    return o.select("topic", "partition", "offset", "p", threshold_prediction(F.col("p"), threshold).alias("prediction_at"))


def class_counts_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Total, normal and anomaly outputs of every run, zeros for runs without outputs."""
    counts = read_table(spark, root, "routed_outputs").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("topic") == NORMAL_SINK).alias("normal_rows"),
        F.count_if(F.col("topic") == ANOMALY_SINK).alias("anomaly_rows"),
    )
    reg = runs(spark, root).select("run_id").distinct()
    return reg.join(counts, "run_id", "left").select(
        "run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("total_rows", "normal_rows", "anomaly_rows")]
    )


def confusion_matrix_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Outputs counted per run, true label and prediction."""
    return evaluation.confusion_matrix(known_outcomes(spark, root), ["run_id"])


def evaluation_metrics_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of each run's outputs."""
    conf = evaluation.confusion_matrix(known_outcomes(spark, root), ["run_id"])
    return evaluation.weighted_metrics(conf, ["run_id"])


def log_loss_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Mean cross-entropy of each run's attack probabilities."""
    ll = evaluation.log_loss(probability_rows(outputs(spark, root)), ["run_id"])
    return ll.select("run_id", F.col("rows").cast("long").alias("rows"), "log_loss")


def roc_auc_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Area under the ROC curve of each run's attack probabilities."""
    return evaluation.roc_auc(probability_rows(outputs(spark, root)), ["run_id"])


def threshold_sweep_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts of each run at thresholds 0.05, 0.10, ..., 0.95."""
    return evaluation.threshold_sweep(probability_rows(outputs(spark, root)), ["run_id"], THRESHOLDS)


def calibration_bins_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Reliability table per run over ten equal probability bins."""
    c = evaluation.calibration_bins(probability_rows(outputs(spark, root)), ["run_id"])
    return c.select("run_id", "bin", F.col("rows").cast("long").alias("rows"), "mean_p", "attack_rate")


def route_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Per run: outputs, invalid predictions, outputs on the wrong topic and
    outputs whose probability contradicts their prediction."""
    o = outputs(spark, root)
    pred = F.col("prediction")
    valid = F.coalesce(pred.isin(0.0, 1.0), F.lit(False))
    attack = F.col("p") >= F.lit(0.5)
    disagrees = (
        F.col("has_probability")
        & known(F.col("p"))
        & (F.col("p") != F.lit(0.5))
        & (attack != F.coalesce(pred == F.lit(1.0), F.lit(False)))
    )
    return o.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("outputs"),
        F.count_if(~valid).alias("bad_prediction"),
        F.count_if(
            ((pred == F.lit(1.0)) & (F.col("topic") == NORMAL_SINK)) | ((pred == F.lit(0.0)) & (F.col("topic") == ANOMALY_SINK))
        ).alias("misrouted"),
        F.count_if(disagrees).alias("probability_disagrees"),
    )


def scenario_detection_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per model kind and scenario: detection rate of attacks and false-alarm rate of normals."""
    o = outputs(spark, root).where(binary_label(F.col("label")) & binary_label(F.col("prediction")))
    s = F.col("Treat_ScenarioID")
    scen = F.when(~F.isnan(s), s)
    # Pre-aggregate per run before attaching the (small) run registry.
    per_run = evaluation.detection_rates(o.withColumn("scenario", scen), ["run_id", "scenario"]).drop(
        "detection_rate", "false_alarm_rate"
    )
    kinds = runs(spark, root).select("run_id", "model_kind")
    g = per_run.join(kinds, "run_id").groupBy("model_kind", "scenario").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("attacks", "detected", "normals", "false_alarms")]
    )
    return g.withColumn("detection_rate", ratio(F.col("detected"), F.col("attacks"))).withColumn(
        "false_alarm_rate", ratio(F.col("false_alarms"), F.col("normals"))
    )


def prediction_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Per pair of model kinds: readings both scored, and readings they classified differently."""
    o = outputs(spark, root).join(runs(spark, root).select("run_id", "model_kind"), "run_id")
    reading = F.struct(*[F.col(c) for c in READING_FIELDS]).alias("reading")
    per_kind = o.groupBy(reading, "model_kind").agg(F.array_sort(F.collect_set("prediction")).alias("preds"))
    # At most one entry per model kind, so each list is bounded by the number of kinds.
    per_reading = per_kind.groupBy("reading").agg(F.collect_list(F.struct("model_kind", "preds")).alias("k"))
    pairs = per_reading.select(
        F.explode(
            F.flatten(
                F.transform(
                    "k",
                    lambda a: F.transform(
                        F.filter("k", lambda b: b["model_kind"] > a["model_kind"]),
                        lambda b: F.struct(
                            a["model_kind"].alias("kind_a"),
                            b["model_kind"].alias("kind_b"),
                            (a["preds"] != b["preds"]).alias("conflict"),
                        ),
                    ),
                )
            )
        ).alias("x")
    )
    return pairs.groupBy(F.col("x.kind_a").alias("kind_a"), F.col("x.kind_b").alias("kind_b")).agg(
        F.count(F.lit(1)).alias("shared"), F.count_if("x.conflict").alias("conflicting")
    )


ACCURACY_DIFFERENCES_SQL = PARSED_READINGS_SQL + """
, per_kind AS (
  SELECT reading, model_kind, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM readings JOIN stream_runs USING (run_id)
  WHERE label IN (0.0, 1.0) AND prediction IN (0.0, 1.0) GROUP BY ALL
), pairs AS (
  SELECT a.model_kind AS kind_a, b.model_kind AS kind_b, count(*) AS shared, avg(a.accuracy - b.accuracy) AS difference,
         1.96 * stddev_pop(a.accuracy - b.accuracy) / sqrt(count(*)) AS half
  FROM per_kind a JOIN per_kind b ON a.reading = b.reading AND a.model_kind < b.model_kind GROUP BY ALL
)
SELECT kind_a, kind_b, shared, difference, difference - half AS low, difference + half AS high,
       CASE WHEN difference - half > 0 THEN kind_a WHEN difference + half < 0 THEN kind_b END AS better
FROM pairs
"""


def accuracy_differences(spark: SparkSession, root: str) -> DataFrame:
    """Per pair of model kinds: the difference of their accuracies on readings that both scored.

    low and high bound it with 95% confidence, had other readings been shared;
    ``better`` is the kind that is more accurate even so, else null."""
    o = outputs(spark, root).where(binary_label(F.col("label")) & binary_label(F.col("prediction")))
    o = o.join(runs(spark, root).select("run_id", "model_kind"), "run_id")
    right = F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy")
    per_kind = o.groupBy(F.struct(*READING_FIELDS).alias("reading"), "model_kind").agg(right)
    # At most one entry per model kind, so each list is bounded by the number of kinds.
    kinds = per_kind.groupBy("reading").agg(F.collect_list(F.struct("model_kind", "accuracy")).alias("kinds"))
    pairs = kinds.select(F.explode("kinds").alias("a"), "kinds").select("a", F.explode("kinds").alias("b")).where("a.model_kind < b.model_kind")
    d = F.col("a.accuracy") - F.col("b.accuracy")
    compared = pairs.groupBy(F.col("a.model_kind").alias("kind_a"), F.col("b.model_kind").alias("kind_b")).agg(
        F.count(F.lit(1)).alias("shared"), F.avg(d).alias("difference"), (1.96 * F.stddev_pop(d) / F.sqrt(F.count(F.lit(1)))).alias("half")
    )
    low, high = F.col("difference") - F.col("half"), F.col("difference") + F.col("half")
    better = F.when(low > 0, F.col("kind_a")).when(high < 0, F.col("kind_b"))
    return compared.select("kind_a", "kind_b", "shared", "difference", low.alias("low"), high.alias("high"), better.alias("better"))


def calibrate_attack_probability(spark: SparkSession, root: str) -> DataFrame:
    """Each saved model's newest fifth of outputs with attack probabilities that match the observed share of attacks.

    The older outputs fit the calibration, which never falls as the probability
    grows.  Every model's curve is written, and its log loss before and after."""
    o = parse_outputs(read_table(spark, root, "routed_outputs"), keep=["run_id", *MESSAGE_KEY, "timestamp", "value"])
    order = F.struct("timestamp", *MESSAGE_KEY)
    # A repeated delivery counts once, as the first.
    first = probability_rows(o).groupBy("run_id", F.sha2("value", 256).alias("value")).agg(F.min(F.struct(order.alias("at"), "label", "p")).alias("r"))
    first = first.join(runs(spark, root).select("run_id", "model_id"), "run_id").select("model_id", "r.at.*", "r.label", "r.p")
    indexed = with_row_index(first, ["model_id", "timestamp", *MESSAGE_KEY], "i")
    sizes = indexed.groupBy("model_id").agg(F.min("i").alias("start"), F.count(F.lit(1)).alias("n"))
    newest = F.col("i") - F.col("start") >= F.col("n") - F.floor(F.col("n") / 5)
    rows = materialize(indexed.join(sizes, "model_id").withColumn("newest", newest), "calibration-rows")
    folder = job_folder(spark, "calibration")
    calibrated, curves = fit_calibrations(rows.where("not newest"), rows.where("newest"), "model_id", "p", "label")
    curves.write.parquet(f"{folder}/curves")
    found = materialize(calibrated.select("model_id", *MESSAGE_KEY, "label", "p", "calibrated"), "calibrated")
    before, after = (
        evaluation.log_loss(found.select("model_id", "label", F.col(c).alias("p")), ["model_id"]).select("model_id", F.col("log_loss").alias(name))
        for c, name in (("p", "before"), ("calibrated", "after"))
    )
    before.join(after, "model_id").write.parquet(f"{folder}/log_loss")
    return found


def match_keys(rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, time ``t`` and a digest ``reading`` that is equal for equal readings.

    Rows without any value get digests of their own: they match nothing, and
    together they would overload one task."""
    has_values = F.coalesce(*READING_FIELDS).isNotNull()
    told = F.when(has_values, F.to_json(F.struct(*READING_FIELDS))).otherwise(F.concat_ws("/", "partition", "offset", *keep))
    digest = F.sha2(told, 256)
    return rows.select(*keep, F.col("timestamp").alias("t"), digest.alias("reading"), has_values.alias("has_values"))


def end_to_end_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per run: outputs matched to the input message they came from, and the
    time from broker arrival on the run's source topic to the routed output.

    An output is matched to the latest message on the run's source topic with
    the same reading that arrived no later than the output.  Without a single
    value there is no telling which message an output came from, so broken
    messages match nothing."""
    reg = runs(spark, root).select("run_id", F.col("source_topic").alias("src"))
    o = materialize(match_keys(outputs(spark, root).join(reg, "run_id"), ["run_id", "src"]), "latency-outputs")
    m = codec.decode_messages(read_table(spark, root, "reading_messages"), keep=["topic", "partition", "offset", "timestamp"])
    m = materialize(match_keys(m.withColumnRenamed("topic", "src"), ["src"]).where("has_values"), "latency-messages")
    matched = latest_before(m.drop("has_values"), o.drop("has_values"), ["reading", "src"], "t", "arrived")
    # whole milliseconds: the percentile window then spans at most (largest latency) distinct values per run
    lat = F.floor((F.unix_micros("t") - F.unix_micros("arrived")) / F.lit(1000)).cast("long").alias("latency_ms")
    per = matched.select("run_id", lat)
    g = per.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("outputs"),
        F.count("latency_ms").alias("matched"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    )
    pct = nearest_rank(per.where(F.col("latency_ms").isNotNull()), ["run_id"], "latency_ms", {"p50_latency_ms": 0.5, "p95_latency_ms": 0.95})
    return g.join(pct.drop("n"), "run_id", "left").select(
        "run_id",
        F.col("outputs").cast("long").alias("outputs"),
        F.col("matched").cast("long").alias("matched"),
        "avg_latency_ms",
        "p50_latency_ms",
        "p95_latency_ms",
        "max_latency_ms",
    )
