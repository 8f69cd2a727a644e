"""Classifier evaluation: confusion counts, weighted metrics, log loss, ROC
AUC, threshold sweeps and calibration tables.

All metrics are derived from aggregated counts, never from sorted rows:
the confusion table has one row per (group, label, prediction), so it is
tiny whatever the data size, and every weighted metric is computed from it.
For ROC AUC the scores are counted per distinct value and prefix sums are
taken over fixed score buckets, so no group is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.arith import ratio, ratio_or_zero

CLIP = 1e-7  # probabilities are clipped to [CLIP, 1 - CLIP] for the log loss
AUC_BUCKETS_PER_LOGIT = 4096  # score buckets per unit of log-odds


def confusion_matrix(df: DataFrame, by: list[str] | None = None, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts per (by..., label, prediction), sorted; empty cells are absent."""
    by = by or []
    return (
        df.groupBy(*by, label, prediction)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(*by, label, prediction)
    )


def weighted_metrics(confusion: DataFrame, by: list[str] | None = None, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 per group, from a
    confusion table.  A class weighs by its share of labels; an undefined
    ratio counts 0."""
    by = by or []
    c = confusion.select(*by, F.col(label).alias("_l"), F.col(prediction).alias("_p"), F.col("count").alias("_n"))
    per_label = c.groupBy(*by, F.col("_l").alias("_c")).agg(
        F.sum("_n").alias("n_c"), F.sum(F.when(F.col("_l") == F.col("_p"), F.col("_n")).otherwise(F.lit(0))).alias("tp_c")
    )
    per_pred = c.groupBy(*by, F.col("_p").alias("_c")).agg(F.sum("_n").alias("m_c"))
    cls = per_label.join(per_pred, [*by, "_c"], "left")
    prec = ratio_or_zero(F.col("tp_c"), F.col("m_c"))
    rec = ratio_or_zero(F.col("tp_c"), F.col("n_c"))
    f1 = ratio_or_zero(F.lit(2.0) * prec * rec, prec + rec)
    cls = cls.select(*by, "n_c", "tp_c", prec.alias("P"), rec.alias("R"), f1.alias("F"))
    g = cls.groupBy(*by).agg(
        F.sum("n_c").alias("rows"),
        F.sum("tp_c").alias("_tp"),
        F.sum(F.col("n_c") * F.col("P")).alias("_wp"),
        F.sum(F.col("n_c") * F.col("R")).alias("_wr"),
        F.sum(F.col("n_c") * F.col("F")).alias("_wf"),
    )
    n = F.col("rows")
    return g.select(
        *by,
        F.col("rows").cast("long").alias("rows"),
        ratio_or_zero(F.col("_tp"), n).alias("accuracy"),
        ratio_or_zero(F.col("_wp"), n).alias("weighted_precision"),
        ratio_or_zero(F.col("_wr"), n).alias("weighted_recall"),
        ratio_or_zero(F.col("_wf"), n).alias("weighted_f1"),
    )


def log_loss(df: DataFrame, by: list[str], label: str = "label", p: str = "p", clip: float = CLIP) -> DataFrame:
    """Mean binary cross-entropy per group, ``p`` clipped to ``[clip, 1 - clip]``."""
    q = F.least(F.greatest(F.col(p), F.lit(clip)), F.lit(1.0 - clip))
    y = F.col(label)
    loss = -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.avg(loss).alias("log_loss"))


def score_bucket(p: Column, per_unit: int = AUC_BUCKETS_PER_LOGIT) -> Column:
    """A bucket number that never decreases as ``p`` grows: the log-odds of
    ``p`` in steps of ``1 / per_unit`` (clamped to +-800), with p <= 0 and
    p >= 1 in the end buckets.  Log-odds spread the scores a confident model
    piles up near 0 and 1, so no bucket holds a large share of them."""
    lo, hi = -800 * per_unit - 1, 800 * per_unit + 1
    logit = F.log(p) - F.log(F.lit(1.0) - p)
    inner = F.floor(F.greatest(F.least(logit, F.lit(800.0)), F.lit(-800.0)) * F.lit(float(per_unit)))
    return F.when(p <= 0, F.lit(lo)).when(p >= 1, F.lit(hi)).otherwise(inner).cast("long")


def roc_auc(df: DataFrame, by: list[str], label: str = "label", p: str = "p", per_unit: int = AUC_BUCKETS_PER_LOGIT) -> DataFrame:
    """Per group with both classes: positives, negatives and the share of
    (positive, negative) pairs where the positive scores higher, ties half.

    Scores are counted per (group, distinct score); negatives below each
    score come from prefix sums over score buckets (:func:`score_bucket`)
    plus a prefix within the score's own bucket."""
    pos = F.col(label) == F.lit(1.0)
    per_score = df.groupBy(*by, score_bucket(F.col(p), per_unit).alias("_b"), F.col(p).alias("_s")).agg(
        F.count_if(pos).alias("_pos"), F.count_if(~pos).alias("_neg")
    )
    per_bucket = per_score.groupBy(*by, "_b").agg(F.sum("_neg").alias("_bneg"))
    earlier_buckets = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*by, "_b", F.coalesce(F.sum("_bneg").over(earlier_buckets), F.lit(0)).alias("_carry"))
    earlier_scores = Window.partitionBy(*by, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    scored = per_score.join(carry, [*by, "_b"]).withColumn(
        "_below", F.col("_carry") + F.coalesce(F.sum("_neg").over(earlier_scores), F.lit(0))
    )
    wins = F.col("_pos").cast("double") * F.col("_below").cast("double") + F.lit(0.5) * F.col("_pos").cast("double") * F.col(
        "_neg"
    ).cast("double")
    g = scored.groupBy(*by).agg(F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"), F.sum(wins).alias("_w"))
    return g.where((F.col("positives") > 0) & (F.col("negatives") > 0)).select(
        *by,
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
        (F.col("_w") / (F.col("positives").cast("double") * F.col("negatives").cast("double"))).alias("auc"),
    )


def threshold_sweep(df: DataFrame, by: list[str], thresholds: list[float], label: str = "label", p: str = "p") -> DataFrame:
    """Per group and threshold ``t``: tp, fp, tn, fn with attack predicted when ``p >= t``.
    All thresholds are counted in one aggregation pass."""
    y = F.col(label) == F.lit(1.0)
    aggs = []
    for i, t in enumerate(thresholds):
        hit = F.col(p) >= F.lit(t)
        aggs += [
            F.count_if(y & hit).alias(f"tp{i}"),
            F.count_if(~y & hit).alias(f"fp{i}"),
            F.count_if(~y & ~hit).alias(f"tn{i}"),
            F.count_if(y & ~hit).alias(f"fn{i}"),
        ]
    wide = df.groupBy(*by).agg(*aggs)
    rows = [
        F.struct(
            F.lit(float(t)).alias("threshold"),
            F.col(f"tp{i}").alias("tp"),
            F.col(f"fp{i}").alias("fp"),
            F.col(f"tn{i}").alias("tn"),
            F.col(f"fn{i}").alias("fn"),
        )
        for i, t in enumerate(thresholds)
    ]
    return wide.select(*by, F.inline(F.array(*rows)))


def calibration_bins(df: DataFrame, by: list[str], bins: int = 10, label: str = "label", p: str = "p") -> DataFrame:
    """Reliability table: per group and equal-width probability bin, rows,
    mean predicted probability and observed attack rate (p = 1 falls in the last bin)."""
    b = F.least(F.floor(F.col(p) * F.lit(bins)), F.lit(bins - 1)).cast("int")
    return df.groupBy(*by, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col(p)).alias("mean_p"),
        F.avg(F.when(F.col(label) == F.lit(1.0), F.lit(1.0)).otherwise(F.lit(0.0))).alias("attack_rate"),
    )


def detection_rates(df: DataFrame, by: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group: attacks, detected attacks, normals, false alarms and the two rates."""
    y = F.col(label) == F.lit(1.0)
    hit = F.col(prediction) == F.lit(1.0)
    g = df.groupBy(*by).agg(
        F.count_if(y).alias("attacks"),
        F.count_if(y & hit).alias("detected"),
        F.count_if(~y).alias("normals"),
        F.count_if(~y & hit).alias("false_alarms"),
    )
    return g.withColumn("detection_rate", ratio(F.col("detected"), F.col("attacks"))).withColumn(
        "false_alarm_rate", ratio(F.col("false_alarms"), F.col("normals"))
    )


def holdout_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of one scored frame (one row)."""
    conf = scored.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("count"))
    return weighted_metrics(conf, [], label, prediction)


def known_number(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def class_counts(scored: DataFrame, by: list[str] | None = None, prediction: str = "prediction") -> DataFrame:
    """Total, normal and anomaly rows of a scored frame (per group); zeros for an empty frame."""
    p = F.col(prediction)
    return scored.groupBy(*(by or [])).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(p == F.lit(0.0)).alias("normal_rows"),
        F.count_if(p == F.lit(1.0)).alias("anomaly_rows"),
    )
