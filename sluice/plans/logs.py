"""Jobs over the run registry, batch logs and process samples: rates,
summaries, percentiles, restart chains and log consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.rates import batch_rates as add_batch_rates
from sluice.functions.rates import normalize_resources as to_machine_units
from sluice.operators import runlogs
from sluice.sources.tables import read_table

DEFAULT_TRIGGER_SECONDS = 5

# Reference SQL (DuckDB, tables as views).  ``b`` keeps non-empty batches,
# each (run_id, batchId) once, taking the record with the smallest time text.
BATCHES_ONCE_SQL = """
WITH b AS (
  SELECT run_id, batchId, arg_min(totalRows, timestamp) AS totalRows, arg_min(latencyMs, timestamp) AS latencyMs
  FROM batch_log WHERE totalRows > 0 GROUP BY run_id, batchId
)
"""

BATCH_RATES_SQL = """
SELECT l.run_id, l.batchId, l.timestamp,
       round(l.totalRows / CAST(coalesce(r.trigger_seconds, 5) AS DOUBLE), 2) AS input_rows_per_second,
       CASE WHEN l.latencyMs > 0 THEN round(l.totalRows * 1000.0 / l.latencyMs, 2) ELSE 0.0 END AS processed_rows_per_second
FROM batch_log l LEFT JOIN stream_runs r ON l.run_id = r.run_id
"""

SUMMARIZE_BATCHES_SQL = BATCHES_ONCE_SQL + """
SELECT run_id, count(*) AS batches, sum(totalRows) AS total_rows, avg(latencyMs) AS avg_latency_ms,
       max(latencyMs) AS max_latency_ms,
       avg(CASE WHEN latencyMs > 0 THEN totalRows * 1000.0 / latencyMs END) AS mean_rate,
       CASE WHEN coalesce(sum(latencyMs) FILTER (WHERE latencyMs > 0), 0) = 0 THEN NULL
            ELSE sum(totalRows) * 1000.0 / sum(latencyMs) FILTER (WHERE latencyMs > 0) END AS overall_rate
FROM b GROUP BY run_id
"""

LATENCY_PERCENTILES_SQL = BATCHES_ONCE_SQL + """
, r AS (
  SELECT run_id, latencyMs, row_number() OVER (PARTITION BY run_id ORDER BY latencyMs) AS rn,
         count(*) OVER (PARTITION BY run_id) AS n FROM b
)
SELECT run_id, max(n) AS batches,
       min(latencyMs) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_ms,
       min(latencyMs) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95_ms,
       min(latencyMs) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99_ms
FROM r GROUP BY run_id
"""

OFFSET_CAP_SWEEP_SQL = BATCHES_ONCE_SQL + """
, k AS (SELECT s.model_kind, s.max_offsets_per_trigger, b.* FROM b JOIN stream_runs s ON b.run_id = s.run_id),
r AS (
  SELECT *, row_number() OVER (PARTITION BY model_kind, max_offsets_per_trigger ORDER BY latencyMs) AS rn,
         count(*) OVER (PARTITION BY model_kind, max_offsets_per_trigger) AS n FROM k
)
SELECT model_kind, max_offsets_per_trigger, count(DISTINCT run_id) AS runs, count(*) AS batches,
       avg(latencyMs) AS avg_latency_ms,
       min(latencyMs) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95_latency_ms,
       sum(totalRows) FILTER (WHERE latencyMs > 0) * 1000.0 / sum(latencyMs) FILTER (WHERE latencyMs > 0) AS overall_rate
FROM r GROUP BY model_kind, max_offsets_per_trigger
"""

RUN_THROUGHPUT_TIMESERIES_SQL = """
SELECT run_id, date_trunc('minute', strptime(substr(timestamp, 1, 19), '%Y-%m-%dT%H:%M:%S')) AS minute,
       count(*) AS batches, sum(totalRows) AS rows, avg(latencyMs) AS avg_latency_ms
FROM batch_log GROUP BY ALL
"""

BATCH_LOG_CONSISTENCY_SQL = """
SELECT * FROM (
  SELECT run_id, batchId, timestamp, list_filter([
      CASE WHEN normalRows + anomalyRows <> totalRows THEN 'sum_mismatch' END,
      CASE WHEN totalRows < 0 OR normalRows < 0 OR anomalyRows < 0 OR latencyMs < 0 THEN 'negative' END,
      CASE WHEN latencyMs = 0 AND totalRows > 0 THEN 'zero_latency' END,
      CASE WHEN TRY_CAST(timestamp AS TIMESTAMP) IS NULL THEN 'bad_time' END
  ], lambda x: x IS NOT NULL) AS problems
  FROM batch_log
) WHERE len(problems) > 0
"""

RUN_LINEAGE_SQL = """
WITH RECURSIVE runs AS (SELECT DISTINCT run_id, resumed_from FROM stream_runs),
chain(run_id, anc, depth) AS (
  SELECT r.run_id, r.run_id, 0 FROM runs r
  UNION ALL
  SELECT c.run_id, p.run_id, c.depth + 1
  FROM chain c JOIN runs a ON a.run_id = c.anc JOIN runs p ON p.run_id = a.resumed_from
),
roots AS (SELECT run_id, arg_max(anc, depth) AS root_run_id, max(depth) AS depth FROM chain GROUP BY run_id)
SELECT run_id, root_run_id, CAST(depth AS INTEGER) AS depth, count(*) OVER (PARTITION BY root_run_id) AS chain_runs FROM roots
"""

BATCH_LOG_GAPS_SQL = RUN_LINEAGE_SQL.replace("SELECT run_id, root_run_id, CAST(depth", ", lin AS (SELECT run_id, root_run_id, CAST(depth").rstrip() + """)
, ids AS (
  SELECT lin.root_run_id, max(lin.chain_runs) AS runs, l.batchId, count(*) AS n
  FROM batch_log l JOIN lin ON l.run_id = lin.run_id GROUP BY lin.root_run_id, l.batchId
)
SELECT root_run_id, max(runs) AS runs, min(batchId) AS first_batch, max(batchId) AS last_batch, sum(n) AS logged,
       count(*) AS distinct_batches, max(batchId) - min(batchId) + 1 - count(*) AS missing,
       count(*) FILTER (WHERE n > 1) AS repeated
FROM ids GROUP BY root_run_id
"""

SUMMARIZE_RESOURCES_SQL = """
WITH s AS (SELECT DISTINCT * FROM resource_samples WHERE run_id IS NOT NULL)
SELECT run_id, count(*) AS samples, avg(cpu_percent / cores) AS avg_cpu_share, max(cpu_percent / cores) AS max_cpu_share,
       avg(rss_bytes / 1048576.0) AS avg_rss_mb, max(rss_bytes / 1048576.0) AS max_rss_mb,
       max(timestamp) - min(timestamp) AS duration_s
FROM s GROUP BY run_id
"""

NORMALIZE_RESOURCES_SQL = """
SELECT run_id, make_timestamp(CAST(floor(timestamp * 1000000.0) AS BIGINT)) AS sampled_at,
       cpu_percent AS process_cpu_percent, cpu_percent / cores AS system_relative_cpu,
       rss_bytes / 1048576.0 AS ram_rss_mb, vms_bytes / 1048576.0 AS ram_vms_mb
FROM resource_samples
"""

BATCH_RESOURCE_JOIN_SQL = """
WITH b AS (
  SELECT row_number() OVER () AS rid, run_id, batchId, timestamp, latencyMs,
         epoch_us(TRY_CAST(timestamp AS TIMESTAMP)) / 1e6 AS t_end
  FROM batch_log
)
SELECT b.run_id, b.batchId, b.timestamp, count(s.timestamp) AS samples,
       avg(s.cpu_percent / s.cores) AS avg_cpu_share, max(s.rss_bytes / 1048576.0) AS max_rss_mb
FROM b LEFT JOIN resource_samples s
  ON s.run_id = b.run_id AND s.timestamp >= b.t_end - b.latencyMs / 1000.0 AND s.timestamp <= b.t_end
GROUP BY b.rid, b.run_id, b.batchId, b.timestamp
"""


def batch_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "batch_log")


def stream_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stream_runs")


def samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "resource_samples")


def batch_rates(spark: SparkSession, root: str) -> DataFrame:
    """Input and processed rows per second of every logged micro-batch, at
    its run's trigger interval (5 s for unknown runs)."""
    trig = stream_runs(spark, root).select("run_id", "trigger_seconds")
    log = batch_log(spark, root).join(trig, "run_id", "left")
    out = add_batch_rates(log, F.coalesce(F.col("trigger_seconds"), F.lit(DEFAULT_TRIGGER_SECONDS)))
    return out.select("run_id", "batchId", "timestamp", "input_rows_per_second", "processed_rows_per_second")


def normalize_resources(spark: SparkSession, root: str) -> DataFrame:
    """Process samples as machine share of CPU and memory in MiB, with timestamps."""
    return to_machine_units(samples(spark, root))


def summarize_batches(spark: SparkSession, root: str) -> DataFrame:
    """Per-run throughput and latency: mean of batch rates and total rows over total time."""
    return runlogs.summarize_batches(batch_log(spark, root))


def summarize_resources(spark: SparkSession, root: str) -> DataFrame:
    """Per-run mean and peak CPU share and resident memory."""
    return runlogs.summarize_resources(samples(spark, root))


def latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact p50, p95 and p99 batch latency of each run."""
    return runlogs.latency_percentiles(batch_log(spark, root))


def offset_cap_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Throughput and latency per model kind and per-trigger offset cap."""
    return runlogs.offset_cap_sweep(batch_log(spark, root), stream_runs(spark, root))


def run_throughput_timeseries(spark: SparkSession, root: str) -> DataFrame:
    """Per run and minute of log time: batches, rows and mean latency."""
    return runlogs.throughput_timeseries(batch_log(spark, root))


def batch_resource_join(spark: SparkSession, root: str) -> DataFrame:
    """Each logged micro-batch with the process samples of its run taken while it was handled."""
    return runlogs.batch_resources(batch_log(spark, root), samples(spark, root))


def batch_log_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Log records whose counts, latency or time text break the log's rules."""
    return runlogs.consistency_problems(batch_log(spark, root))


def run_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Each run's restart chain: root run, depth and chain size."""
    return runlogs.resolve_lineage(stream_runs(spark, root))


def batch_log_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing and repeated batch ids per restart chain."""
    return runlogs.batch_gaps(batch_log(spark, root), run_lineage(spark, root))
