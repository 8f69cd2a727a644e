"""Streaming-run logs: per-batch records, process samples and the run registry.

The batch log has one record per micro-batch of a run; a restarted run
repeats its predecessor's last batch id, and a record may be logged twice.
Summaries therefore count each (run_id, batchId) once, taking the record
with the smallest time text.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.arith import ratio
from sluice.functions.rates import MEBIBYTE, log_time_ntz, log_time_utc
from sluice.operators.ranks import nearest_rank
from sluice.session import materialize

# Width of the time buckets used to pair batches with samples.
PAIRING_BUCKET_SECONDS = 60


def batches_once(log: DataFrame) -> DataFrame:
    """Non-empty batches, each (run_id, batchId) once: the record with the
    smallest timestamp text.  An aggregation, so it combines map-side."""
    first = F.min_by(F.struct("timestamp", "totalRows", "normalRows", "anomalyRows", "latencyMs"), F.col("timestamp"))
    return (
        log.where(F.col("totalRows") > 0)
        .groupBy("run_id", "batchId")
        .agg(first.alias("_r"))
        .select("run_id", "batchId", "_r.*")
    )


def summarize_batches(log: DataFrame) -> DataFrame:
    """Per run: batches, rows, mean and max latency, the mean of batch rates
    and total rows over total handling time."""
    b = batches_once(log)
    rate = F.when(F.col("latencyMs") > 0, F.col("totalRows").cast("double") * F.lit(1000.0) / F.col("latencyMs").cast("double"))
    g = b.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("totalRows").alias("total_rows"),
        F.avg(F.col("latencyMs").cast("double")).alias("avg_latency_ms"),
        F.max("latencyMs").alias("max_latency_ms"),
        F.avg(rate).alias("mean_rate"),
        F.sum(F.when(F.col("latencyMs") > 0, F.col("latencyMs"))).alias("_lat"),
    )
    return g.select(
        "run_id",
        F.col("batches").cast("long").alias("batches"),
        F.col("total_rows").cast("long").alias("total_rows"),
        "avg_latency_ms",
        F.col("max_latency_ms").cast("long").alias("max_latency_ms"),
        "mean_rate",
        ratio(F.col("total_rows") * F.lit(1000.0), F.col("_lat")).alias("overall_rate"),
    )


def latency_percentiles(log: DataFrame) -> DataFrame:
    """Exact nearest-rank p50, p95 and p99 batch latency per run."""
    pct = nearest_rank(batches_once(log), ["run_id"], "latencyMs", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}, "batches")
    return pct.select(
        "run_id",
        F.col("batches").cast("long").alias("batches"),
        F.col("p50_ms").cast("long").alias("p50_ms"),
        F.col("p95_ms").cast("long").alias("p95_ms"),
        F.col("p99_ms").cast("long").alias("p99_ms"),
    )


def offset_cap_sweep(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Per model kind and per-trigger offset cap: runs, batches, mean and p95
    latency, and overall rate over batches with positive latency."""
    b = batches_once(log).join(runs.select("run_id", "model_kind", "max_offsets_per_trigger"), "run_id")
    key = ["model_kind", "max_offsets_per_trigger"]
    pos = F.col("latencyMs") > 0
    g = b.groupBy(*key).agg(
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("batches"),
        F.avg(F.col("latencyMs").cast("double")).alias("avg_latency_ms"),
        F.sum(F.when(pos, F.col("totalRows"))).alias("_rows"),
        F.sum(F.when(pos, F.col("latencyMs"))).alias("_lat"),
    )
    p95 = nearest_rank(b, key, "latencyMs", {"p95_latency_ms": 0.95}).drop("n")
    return g.join(p95, key).select(
        "model_kind",
        F.col("max_offsets_per_trigger").cast("long").alias("max_offsets_per_trigger"),
        F.col("runs").cast("long").alias("runs"),
        F.col("batches").cast("long").alias("batches"),
        "avg_latency_ms",
        F.col("p95_latency_ms").cast("long").alias("p95_latency_ms"),
        ratio(F.col("_rows") * F.lit(1000.0), F.col("_lat")).alias("overall_rate"),
    )


def throughput_timeseries(log: DataFrame) -> DataFrame:
    """Per run and minute of log time: records, rows and mean latency (repeats count)."""
    minute = F.date_trunc("minute", log_time_ntz(F.col("timestamp"))).cast("timestamp_ntz")
    return log.groupBy("run_id", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("totalRows").cast("long").alias("rows"),
        F.avg(F.col("latencyMs").cast("double")).alias("avg_latency_ms"),
    )


def consistency_problems(log: DataFrame) -> DataFrame:
    """Records breaking the log's rules, with the ordered list of problems."""
    checks = [
        (F.col("normalRows") + F.col("anomalyRows") != F.col("totalRows"), "sum_mismatch"),
        (
            (F.col("totalRows") < 0) | (F.col("normalRows") < 0) | (F.col("anomalyRows") < 0) | (F.col("latencyMs") < 0),
            "negative",
        ),
        ((F.col("latencyMs") == 0) & (F.col("totalRows") > 0), "zero_latency"),
        (log_time_ntz(F.col("timestamp")).isNull(), "bad_time"),
    ]
    problems = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for cond, name in checks]), lambda x: x.isNotNull()
    )
    return log.select("run_id", "batchId", "timestamp", problems.alias("problems")).where(F.size("problems") > 0)


def with_batch_window(log: DataFrame) -> DataFrame:
    """Append the batch's handling interval in epoch seconds: it ends at the
    log time (read as UTC) and starts ``latencyMs`` earlier."""
    end = F.unix_micros(log_time_utc(F.col("timestamp"))).cast("double") / F.lit(1e6)
    return log.withColumn("_end", end).withColumn("_start", F.col("_end") - F.col("latencyMs").cast("double") / F.lit(1000.0))


def batch_resources(log: DataFrame, samples: DataFrame, bucket_seconds: int = PAIRING_BUCKET_SECONDS) -> DataFrame:
    """Each log record with the samples of its run taken during its handling time.

    A range join made an equi-join: each batch is listed under every time
    bucket its interval touches (a handful, since batches last seconds) and
    each sample under its own bucket; the interval test then runs only on
    pairs sharing run and bucket."""
    rows = with_batch_window(log).withColumn("_row", F.monotonically_increasing_id())
    first_b = F.floor(F.col("_start") / F.lit(bucket_seconds)).cast("long")
    last_b = F.floor(F.col("_end") / F.lit(bucket_seconds)).cast("long")
    spans = rows.where(F.col("_end").isNotNull()).select(
        "_row", "run_id", "_start", "_end", F.explode(F.sequence(F.least(first_b, last_b), F.greatest(first_b, last_b))).alias("_bucket")
    )
    s = samples.where(F.col("run_id").isNotNull()).select(
        "run_id",
        F.col("timestamp").alias("_t"),
        F.floor(F.col("timestamp") / F.lit(bucket_seconds)).cast("long").alias("_bucket"),
        (F.col("cpu_percent") / F.col("cores")).alias("_share"),
        (F.col("rss_bytes") / F.lit(MEBIBYTE)).alias("_rss"),
    )
    pairs = spans.join(s, ["run_id", "_bucket"]).where((F.col("_t") >= F.col("_start")) & (F.col("_t") <= F.col("_end")))
    per_row = pairs.groupBy("_row").agg(
        F.count(F.lit(1)).alias("samples"), F.avg("_share").alias("avg_cpu_share"), F.max("_rss").alias("max_rss_mb")
    )
    return rows.join(per_row, "_row", "left").select(
        "run_id",
        "batchId",
        "timestamp",
        F.coalesce(F.col("samples"), F.lit(0)).cast("long").alias("samples"),
        "avg_cpu_share",
        "max_rss_mb",
    )


def summarize_resources(samples: DataFrame) -> DataFrame:
    """Per run: distinct samples, mean and peak CPU share, mean and peak
    resident memory in MiB and the sampled duration."""
    s = samples.where(F.col("run_id").isNotNull()).distinct()
    share = F.col("cpu_percent") / F.col("cores")
    rss = F.col("rss_bytes") / F.lit(MEBIBYTE)
    return s.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg(share).alias("avg_cpu_share"),
        F.max(share).alias("max_cpu_share"),
        F.avg(rss).alias("avg_rss_mb"),
        F.max(rss).alias("max_rss_mb"),
        (F.max("timestamp") - F.min("timestamp")).alias("duration_s"),
    )


def resolve_lineage(runs: DataFrame) -> DataFrame:
    """Each run's restart-chain root, depth and chain size.

    Pointer jumping: every round replaces a run's ancestor pointer by that
    ancestor's own pointer, doubling the distance covered, so a chain of
    length d resolves in about log2(d) rounds of joins.  A cycle never
    resolves and fails the job.  Each round is written out and read by the
    next, so plans do not grow with the chain."""
    reg = runs.select("run_id", "resumed_from").distinct()
    known = reg.select(F.col("run_id").alias("_p"))
    parent = reg.join(known, reg["resumed_from"] == known["_p"], "left").select(
        "run_id", F.col("_p").alias("anc")
    )
    state = parent.select("run_id", "anc", F.when(F.col("anc").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("depth"))
    total = reg.count()
    rounds = max(1, math.ceil(math.log2(max(total, 2)))) + 2
    for _ in range(rounds):
        pending = state.where(F.col("anc").isNotNull()).alias("a").join(
            state.alias("b"), F.col("a.anc") == F.col("b.run_id")
        )
        # a run is resolved once its ancestor has no ancestor of its own
        step = pending.where(F.col("b.anc").isNotNull()).select(
            F.col("a.run_id").alias("run_id"), F.col("b.anc").alias("anc"), (F.col("a.depth") + F.col("b.depth")).alias("depth")
        )
        if step.limit(1).count() == 0:
            break
        moved = step.select(F.col("run_id").alias("_m"))
        state = state.join(moved, state["run_id"] == moved["_m"], "left_anti").unionByName(step)
        state = materialize(state, "lineage-round")
    else:
        raise ValueError("stream_runs has a resume cycle")
    roots = state.select(
        "run_id", F.coalesce(F.col("anc"), F.col("run_id")).alias("root_run_id"), F.col("depth").cast("int").alias("depth")
    )
    sizes = roots.groupBy("root_run_id").agg(F.count(F.lit(1)).alias("chain_runs"))
    return roots.join(sizes, "root_run_id").select("run_id", "root_run_id", "depth", F.col("chain_runs").cast("long").alias("chain_runs"))


def batch_gaps(log: DataFrame, lineage: DataFrame) -> DataFrame:
    """Per restart chain: batch id range, records, distinct ids, ids never
    logged and ids logged more than once across the chain's runs."""
    chained = log.select("run_id", "batchId").join(lineage.select("run_id", "root_run_id", "chain_runs"), "run_id")
    per_id = chained.groupBy("root_run_id", "batchId").agg(F.count(F.lit(1)).alias("_n"), F.first("chain_runs").alias("_runs"))
    g = per_id.groupBy("root_run_id").agg(
        F.first("_runs").alias("runs"),
        F.min("batchId").alias("first_batch"),
        F.max("batchId").alias("last_batch"),
        F.sum("_n").alias("logged"),
        F.count(F.lit(1)).alias("distinct_batches"),
        F.count_if(F.col("_n") > 1).alias("repeated"),
    )
    return g.select(
        "root_run_id",
        F.col("runs").cast("long").alias("runs"),
        "first_batch",
        "last_batch",
        F.col("logged").cast("long").alias("logged"),
        F.col("distinct_batches").cast("long").alias("distinct_batches"),
        (F.col("last_batch") - F.col("first_batch") + F.lit(1) - F.col("distinct_batches")).cast("long").alias("missing"),
        F.col("repeated").cast("long").alias("repeated"),
    )
