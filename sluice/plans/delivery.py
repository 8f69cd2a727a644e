"""Jobs on what the standing detector delivered: lost and repeated messages,
and how long alerts took."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import codec
from sluice.functions.decisions import route_name
from sluice.plans.streams import network_scorer
from sluice.schema import MESSAGE_KEY, READING_FIELDS
from sluice.session import job_folder, materialize
from sluice.sources.tables import read_table
from sluice.streaming.publishing import SOURCE, publish_once, published_messages

ALERT_MINUTES = 5
#: Size of a quantile sketch; its rank error is about 2 / SKETCH.
SKETCH = 2000
#: Output topics of the standing detector: for anomalies, and for the rest.
LIVE_TOPICS = ["live-anomaly", "live-normal"]

AUDIT_DELIVERY_SQL = """
with sent as (
    select source_topic as topic, source_partition as partition, source_offset as "offset",
           count(*) as outputs, count(distinct live_run) as live_runs, count(distinct live_outputs.topic) > 1 as conflicting
    from live_outputs group by all
),
judged as (
    select m.topic, m.partition, m."offset", coalesce(outputs, 0) as outputs, coalesce(live_runs, 0) as live_runs,
           coalesce(conflicting, false) as conflicting,
           max(case when outputs > 0 then m."offset" end) over (partition by m.topic, m.partition) as reached
    from (select distinct topic, partition, "offset" from reading_messages) m
    left join sent s on s.topic = m.topic and s.partition = m.partition and s."offset" = m."offset"
)
select topic, partition, "offset",
       case when outputs > 1 then 'repeated' when "offset" < reached then 'lost' else 'waiting' end as status,
       outputs, live_runs, conflicting
from judged where outputs <> 1
"""

ALERT_DELAY_SQL = """
with alerts as (
    select run_id, window_start, count(*) as alerts, min(timestamp) as alerted_at from alert_messages group by all
),
firsts as (
    select a.run_id, a.window_start, min(o.timestamp) as first_anomaly_at
    from alerts a join routed_outputs o
      on o.run_id = a.run_id and o.topic = 'anomaly-out'
     and o.timestamp >= a.window_start and o.timestamp < a.window_start + interval 5 minutes
    group by all
)
select run_id, window_start, alerts, alerted_at, first_anomaly_at,
       cast(floor((epoch_us(alerted_at) - epoch_us(first_anomaly_at)) / 1000) as bigint) as delay_ms
from alerts left join firsts using (run_id, window_start)
"""


def audit_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Messages that the standing detector lost, repeated or has not reached yet.

    A message without an output is lost if a later one of its topic partition
    has an output, else it is waiting.  Lost messages are also written with
    their payload to a table, to be replayed."""
    messages = read_table(spark, root, "reading_messages")
    source = [F.col(f"source_{c}").alias(c) for c in MESSAGE_KEY]
    sent = read_table(spark, root, "live_outputs").select(*source, "live_run", F.col("topic").alias("live_topic"))
    sent = sent.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("outputs"),
        F.countDistinct("live_run").alias("live_runs"),
        (F.min("live_topic") != F.max("live_topic")).alias("conflicting"),
    )
    keys = messages.select(*MESSAGE_KEY).distinct()
    joined = materialize(keys.join(sent, MESSAGE_KEY, "left").na.fill(0, ["outputs", "live_runs"]), "delivery")
    # One row per topic partition.
    reached = joined.where("outputs > 0").groupBy("topic", "partition").agg(F.max("offset").alias("reached"))
    status = (
        F.when(F.col("outputs") > 1, "repeated").when(F.col("offset") < F.col("reached"), "lost").otherwise("waiting")
    )
    audit = joined.where("outputs != 1").join(reached, ["topic", "partition"], "left").select(
        *MESSAGE_KEY, status.alias("status"), "outputs", "live_runs", F.coalesce("conflicting", F.lit(False)).alias("conflicting")
    )
    audit = materialize(audit, "delivery-audit")
    lost = messages.join(audit.where("status = 'lost'").select(*MESSAGE_KEY), MESSAGE_KEY, "left_semi")
    lost.write.parquet(job_folder(spark, "lost-messages") + "/messages")
    return audit


class Crash(RuntimeError):
    """Stops a job on purpose, to show that it recovers."""


def recover_missed_messages(spark: SparkSession, root: str, sink: dict | None = None, most: int = 500_000) -> DataFrame:
    """Score what the standing detector lost or has not reached, and publish each message exactly once.

    ``sink`` is a broker or files (by default of the job's folder) whose topics
    only grow.  Each run crashes once between publishing a batch of at most about
    ``most`` messages and recording it, and starts again.  Returns what the
    topics hold."""
    missed = audit_delivery(spark, root).where("status in ('lost', 'waiting')").select(*MESSAGE_KEY)
    messages = read_table(spark, root, "reading_messages").join(missed, MESSAGE_KEY, "left_semi").dropDuplicates(MESSAGE_KEY)
    scored = network_scorer(spark, root, "mlp_b", "onnxruntime")(codec.decode_messages(messages, keep=MESSAGE_KEY))
    rows = materialize(
        scored.select(
            route_name(F.col("prediction"), *LIVE_TOPICS).alias("topic"),
            F.to_json(F.struct(*READING_FIELDS, "prediction")).alias("value"),
            *[F.col(c).alias(f"source_{c}") for c in MESSAGE_KEY],
        ),
        "missed-messages",
    )
    folder = job_folder(spark, "recover-missed")
    sink = sink or {"kind": "files", "path": f"{folder}/topics"}

    def crash(batch: int) -> None:
        raise Crash(f"after publishing batch {batch}")

    whole = {"sink": sink, "ledger": f"{folder}/ledger", "topics": LIVE_TOPICS, "batches": max(2, -(-rows.count() // most))}
    try:
        publish_once(rows, **whole, before_record=crash)
    except Crash:
        publish_once(rows, **whole)
    prediction = F.get_json_object("value", "$.prediction").cast("double")
    return published_messages(spark, sink, LIVE_TOPICS).select(*SOURCE, "topic", prediction.alias("prediction"))


def live_delay_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly and daily percentiles of the standing detector's delay, from one small summary per minute.

    The summaries are quantile sketches that merge, so any longer period is
    answered from them without the delays; their rank error stays far below 0.5%."""
    source = [F.col(f"source_{c}").alias(c) for c in MESSAGE_KEY]
    sent = read_table(spark, root, "live_outputs").groupBy(*source).agg(F.min("timestamp").alias("sent"))
    arrived = read_table(spark, root, "reading_messages").select(*MESSAGE_KEY, "timestamp").dropDuplicates(MESSAGE_KEY)
    delay = F.unix_micros("sent") - F.unix_micros("timestamp")
    minutes = arrived.join(sent, MESSAGE_KEY).groupBy(F.col("topic").alias("source_topic"), F.date_trunc("minute", "sent").alias("minute"))
    minutes = materialize(
        minutes.agg(F.count(F.lit(1)).alias("messages"), F.kll_sketch_agg_bigint(delay, F.lit(SKETCH)).alias("delays")), "delay-minutes"
    )
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.date_trunc(p, "minute").alias("started_at")) for p in ("hour", "day")]))
    merged = minutes.select("source_topic", "messages", "delays", periods.alias("p")).groupBy("source_topic", "p.period", "p.started_at").agg(
        F.sum("messages").alias("messages"), F.kll_merge_agg_bigint("delays", F.lit(SKETCH)).alias("delays")
    )
    quantiles = [(F.kll_sketch_get_quantile_bigint("delays", F.lit(q)) / 1000).alias(f"p{q * 100:.0f}_ms") for q in (0.5, 0.95, 0.99)]
    return merged.select("source_topic", "period", "started_at", "messages", *quantiles)


def alert_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per run and alerted window: from the first anomaly output in it to the first alert.

    Windows begin on whole minutes, so the first anomaly of every minute of a
    run is all that a window needs to look up."""
    alerts = read_table(spark, root, "alert_messages").groupBy("run_id", "window_start").agg(
        F.count(F.lit(1)).alias("alerts"), F.min("timestamp").alias("alerted_at")
    )
    anomalies = read_table(spark, root, "routed_outputs").where("topic = 'anomaly-out'")
    minutes = anomalies.groupBy("run_id", F.date_trunc("minute", "timestamp").alias("minute")).agg(F.min("timestamp").alias("first"))
    covered = F.sequence(F.lit(0), F.lit(ALERT_MINUTES - 1))
    windows = alerts.select("run_id", "window_start", F.explode(covered).alias("m")).select(
        "run_id", "window_start", (F.col("window_start") + F.make_dt_interval(mins=F.col("m"))).alias("minute")
    )
    firsts = windows.join(minutes, ["run_id", "minute"]).groupBy("run_id", "window_start").agg(F.min("first").alias("first_anomaly_at"))
    delay = F.floor((F.unix_micros("alerted_at") - F.unix_micros("first_anomaly_at")) / 1000)
    return alerts.join(firsts, ["run_id", "window_start"], "left").select(
        "run_id", "window_start", "alerts", "alerted_at", "first_anomaly_at", delay.cast("long").alias("delay_ms")
    )
