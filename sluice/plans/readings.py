"""Jobs over the labelled readings: feature packing, scaling, splits,
profiles and validation.

Every job reads ``labelled_readings`` (and, where stated, the imported scaler
lines or the input topic) from the folder ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import codec
from sluice.functions.arith import ratio
from sluice.functions.features import complete_reading, feature_array, select_features, standardized_columns
from sluice.operators.changes import strongest_changes
from sluice.operators import profiles, scaling, splits, validation
from sluice.operators.ranks import with_row_index
from sluice.schema import FEATURES, LABEL, MESSAGE_KEY, READING_FIELDS, csv_reading_schema
from sluice.session import job_folder, materialize
from sluice.sources import csv as csv_io
from sluice.sources.tables import read_table
from sluice.plans.messages import DECODED_MESSAGES_SQL

QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]

# Reference SQL (DuckDB, tables as views) stating what some of these jobs return.
KEYED_RANDOM_SPLIT_SQL = """
SELECT reading_id,
       CASE WHEN md5('42:' || CAST(reading_id AS VARCHAR)) < 'cccc' THEN 'train' ELSE 'test' END AS side
FROM labelled_readings
"""

SPLIT_COUNTS_SQL = """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE md5('42:' || CAST(reading_id AS VARCHAR)) < 'cccc') AS train_rows,
       count(*) FILTER (WHERE md5('42:' || CAST(reading_id AS VARCHAR)) >= 'cccc') AS test_rows
FROM labelled_readings
"""

STRATIFIED_SPLIT_SQL = """
WITH h AS (
  SELECT reading_id, label, md5('42:' || CAST(reading_id AS VARCHAR)) AS h
  FROM labelled_readings WHERE label IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY h, reading_id) AS rn,
         count(*) OVER (PARTITION BY label) AS n
  FROM h
)
SELECT reading_id, label, CASE WHEN rn <= floor(0.2 * n + 0.5) THEN 'test' ELSE 'train' END AS side FROM r
"""

LOAD_SCALER_SQL = """
WITH t AS (
  SELECT scaler_id, stat, line_no AS position, trim(text, ' ' || chr(9) || chr(10) || chr(13)) AS t
  FROM scaler_lines
), p AS (
  SELECT scaler_id, position,
         max(TRY_CAST(t AS DOUBLE)) FILTER (WHERE stat = 'mean') AS mean,
         max(TRY_CAST(t AS DOUBLE)) FILTER (WHERE stat = 'std') AS std
  FROM t WHERE t <> '' AND position BETWEEN 1 AND 16
  GROUP BY scaler_id, position
), q AS (SELECT * FROM p WHERE mean IS NOT NULL AND std IS NOT NULL)
SELECT scaler_id, position,
       ['FEATURE_LIST'][position] AS feature,
       mean, std,
       count(*) OVER (PARTITION BY scaler_id) = 16 AS complete
FROM q
""".replace("'FEATURE_LIST'", ", ".join("'" + c + "'" for c in FEATURES))

ASSEMBLE_FEATURE_VECTORS_SQL = """
SELECT reading_id, label, [FEATURE_ITEMS] AS features FROM labelled_readings
""".replace("FEATURE_ITEMS", ", ".join('coalesce("' + c + '", CAST(\'NaN\' AS DOUBLE))' for c in FEATURES))

CSV_ROUNDTRIP_READINGS_SQL = """
SELECT reading_id, FIELDS FROM labelled_readings
""".replace("FIELDS", ", ".join('"' + c + '"' for c in READING_FIELDS))

VALIDATE_LABELLED_READINGS_SQL = """
WITH d AS (
  SELECT *, min(reading_id) OVER (PARTITION BY ALL_FIELDS) AS first_id FROM labelled_readings
)
SELECT reading_id,
       len(reasons) = 0 AS valid,
       reasons
FROM (
  SELECT reading_id, list_filter([
      CASE WHEN label IS NULL THEN 'null_label' END,
      CASE WHEN label IS NOT NULL AND NOT (label IN (0.0, 1.0)) THEN 'bad_label' END,
      CASE WHEN ANY_NULL THEN 'missing' END,
      CASE WHEN ANY_NAN THEN 'nan' END,
      CASE WHEN ANY_OUT THEN 'out_of_range' END,
      CASE WHEN reading_id > first_id THEN 'duplicate' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM d
)
""".replace("ALL_FIELDS", ", ".join('"' + c + '"' for c in READING_FIELDS)).replace(
    "ANY_NULL", " OR ".join('"' + c + '" IS NULL' for c in FEATURES)
).replace("ANY_NAN", " OR ".join('coalesce(isnan("' + c + '"), false)' for c in FEATURES)).replace(
    "ANY_OUT", " OR ".join('coalesce(NOT isnan("' + c + '") AND ("' + c + '" < 0 OR "' + c + '" > 1000), false)' for c in FEATURES)
)


ELIGIBLE_TRAIN_SQL = """
WITH e AS (
  SELECT * FROM labelled_readings
  WHERE label IN (0.0, 1.0) AND md5('42:' || CAST(reading_id AS VARCHAR)) < 'cccc' AND ALL_NUMBERS
)
""".replace("ALL_NUMBERS", " AND ".join('"' + c + '" IS NOT NULL AND NOT isnan("' + c + '")' for c in FEATURES))

FIT_SCALER_SQL = ELIGIBLE_TRAIN_SQL + " UNION ALL ".join(
    "SELECT " + str(i + 1) + " AS position, '" + c + "' AS feature, avg(\"" + c + "\") AS mean, "
    "CASE WHEN stddev_pop(\"" + c + "\") = 0 THEN 1.0 ELSE stddev_pop(\"" + c + "\") END AS std, count(*) AS n FROM e"
    for i, c in enumerate(FEATURES)
)

FEATURE_PROFILE_SQL = " UNION ALL ".join(
    "SELECT " + str(i + 1) + " AS position, '" + c + "' AS \"column\", count(*) AS rows, "
    "count(*) FILTER (WHERE \"" + c + "\" IS NULL) AS nulls, count(*) FILTER (WHERE isnan(\"" + c + "\")) AS nans, "
    "min(v) AS min, max(v) AS max, avg(v) AS mean, stddev_pop(v) AS std, count(DISTINCT v) AS \"distinct\" "
    "FROM (SELECT \"" + c + "\", CASE WHEN NOT isnan(\"" + c + "\") THEN \"" + c + "\" END AS v FROM labelled_readings)"
    for i, c in enumerate(READING_FIELDS)
)

SCENARIO_PROFILE_SQL_TAIL = """
, r AS (
  SELECT CASE WHEN isnan(Treat_ScenarioID) THEN NULL ELSE Treat_ScenarioID END AS scenario,
         count(*) AS readings, count(*) FILTER (WHERE label = 1.0) AS reading_attacks,
         count(*) FILTER (WHERE label IN (0.0, 1.0)) AS labelled
  FROM labelled_readings GROUP BY 1
), m AS (
  SELECT CASE WHEN isnan(Treat_ScenarioID) THEN NULL ELSE Treat_ScenarioID END AS scenario,
         count(*) AS messages, count(*) FILTER (WHERE label = 1.0) AS message_attacks
  FROM decoded GROUP BY 1
)
SELECT coalesce(r.scenario, m.scenario) AS scenario, coalesce(readings, 0) AS readings,
       coalesce(reading_attacks, 0) AS reading_attacks, coalesce(messages, 0) AS messages,
       coalesce(message_attacks, 0) AS message_attacks,
       CASE WHEN coalesce(labelled, 0) = 0 THEN NULL ELSE reading_attacks / labelled END AS attack_share
FROM r FULL OUTER JOIN m ON r.scenario IS NOT DISTINCT FROM m.scenario
"""

DECODED_SCENARIO_PROFILE_SQL = DECODED_MESSAGES_SQL + SCENARIO_PROFILE_SQL_TAIL


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "labelled_readings")


def eligible(df: DataFrame) -> DataFrame:
    """Rows a model may use: label 0.0 or 1.0 and every feature a number."""
    return df.where(complete_reading())


def assemble_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's 16 features packed into one array in vector order, null as NaN."""
    return readings(spark, root).select("reading_id", LABEL, feature_array().alias("features"))


def load_scaler(spark: SparkSession, root: str) -> DataFrame:
    """The imported scaler text lines as one row per scaler and feature position."""
    return scaling.scaler_from_lines(read_table(spark, root, "scaler_lines"))


def imported_stats(spark: SparkSession, root: str, scaler_id: str) -> list[tuple[float, float]]:
    """(mean, std) per feature of an imported scaler; fails on a partial scaler."""
    return scaling.scaler_stats(load_scaler(spark, root), scaler_id)


def standardize_features(spark: SparkSession, root: str, scaler_id: str = "mlp_a") -> DataFrame:
    """Network inputs of every reading: 16 single-precision scaled features."""
    stats = imported_stats(spark, root, scaler_id)
    return readings(spark, root).select("reading_id", F.array(*standardized_columns(stats)).alias("z"))


def keyed_random_split(spark: SparkSession, root: str) -> DataFrame:
    """About 80% 'train' and 20% 'test' by a seeded hash of each reading id."""
    return readings(spark, root).select("reading_id", splits.keyed_side("reading_id").alias("side"))


def split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Total, training and test row counts of the keyed split."""
    return splits.split_counts(keyed_random_split(spark, root))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """20% of each class held out, chosen by the smallest seeded hashes."""
    df = readings(spark, root).select("reading_id", LABEL)
    return splits.stratified_split(df, LABEL, "reading_id").select("reading_id", LABEL, "side")


def keyed_train_test(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Eligible training and test rows of the keyed split."""
    df = eligible(readings(spark, root)).withColumn("side", splits.keyed_side("reading_id"))
    return df.where(F.col("side") == splits.TRAIN), df.where(F.col("side") == splits.TEST)


def fit_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population deviation of each feature over the eligible training rows."""
    train, _ = keyed_train_test(spark, root)
    return scaling.fit_scaler(train)


def export_scaler_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the fitted scaler as a mean file and a std file of one number per
    line, then read both back as (stat, line_no, text)."""
    lines = scaling.scaler_lines(fit_scaler(spark, root))
    path = job_folder(spark, "scaler-files")
    scaling.write_scaler_files(lines, path)
    back = scaling.read_scaler_files(spark, path)
    return back.where(F.col("text") != F.lit("")).select("stat", "line_no", "text")


def feature_profile(spark: SparkSession, root: str) -> DataFrame:
    """Counts, nulls, NaN, range, mean, deviation and distinct values of every
    feature and the label."""
    return profiles.column_profile(readings(spark, root), READING_FIELDS)


def feature_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of every feature with rank error below 1%."""
    return profiles.approx_quantiles(readings(spark, root), FEATURES, QUANTILES)


def validate_labelled_readings(spark: SparkSession, root: str) -> DataFrame:
    """Check each reading and write valid rows to a clean table and failing
    rows, with reasons, to a quarantine table: the folders ``valid=true`` and
    ``valid=false`` of one write.  Returns every row's verdict."""
    checked = validation.validate_readings(readings(spark, root))
    path = job_folder(spark, "validated-readings")
    checked.write.partitionBy("valid").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).select("reading_id", "valid", "reasons")


def csv_roundtrip_readings(spark: SparkSession, root: str) -> DataFrame:
    """Write the readings as a headed CSV file and read them back with the fixed
    schema, binding by position.  A read whose header names do not match the
    schema must be rejected, and the job checks that it is."""
    df = readings(spark, root).select("reading_id", *READING_FIELDS)
    path = job_folder(spark, "readings-csv")
    csv_io.write_csv(df, path)
    schema = csv_reading_schema()
    csv_io.assert_header_rejected(spark, path, csv_io.swap_last_two(schema))
    return csv_io.read_csv_fixed(spark, path, schema, enforce_header=True)


def scenario_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per scenario code: labelled readings, messages and the attack share of each."""
    r = readings(spark, root)
    m = codec.decode_messages(read_table(spark, root, "reading_messages"), keep=[])

    def scenario(df):
        s = F.col("Treat_ScenarioID")
        return df.select(F.when(~F.isnan(s), s).alias("scenario"), F.col(LABEL).alias("lab"))

    ra = scenario(r).groupBy("scenario").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("lab") == 1.0).alias("reading_attacks"),
        F.count_if(F.col("lab").isin(0.0, 1.0)).alias("_labelled"),
    )
    ma = scenario(m).groupBy("scenario").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("lab") == 1.0).alias("message_attacks")
    )
    joined = ra.alias("a").join(ma.alias("b"), F.col("a.scenario").eqNullSafe(F.col("b.scenario")), "full")
    return joined.select(
        F.coalesce(F.col("a.scenario"), F.col("b.scenario")).alias("scenario"),
        F.coalesce(F.col("readings"), F.lit(0)).alias("readings"),
        F.coalesce(F.col("reading_attacks"), F.lit(0)).alias("reading_attacks"),
        F.coalesce(F.col("messages"), F.lit(0)).alias("messages"),
        F.coalesce(F.col("message_attacks"), F.lit(0)).alias("message_attacks"),
        ratio(F.col("reading_attacks"), F.col("_labelled")).alias("attack_share"),
    )


def stream_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Shift of each feature's mean on the input topic, in training deviations."""
    m = codec.decode_messages(read_table(spark, root, "reading_messages"), keep=[])
    return profiles.mean_shift(readings(spark, root), m, FEATURES)


def feature_drift_psi_daily(spark: SparkSession, root: str) -> DataFrame:
    """Population stability index of every feature between the labelled
    readings and each day (UTC) of the input topic: when did the live distribution move?"""
    m = codec.decode_messages(read_table(spark, root, "reading_messages"), keep=["timestamp"])
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86_400).cast("int"))
    return profiles.stability_by_group(readings(spark, root), m.withColumn("day", day), "day", FEATURES)


def training_rows_from_csv(spark: SparkSession, path: str, report: str, label: str = LABEL, key: str = "reading_id") -> DataFrame:
    """Training rows (key, label, features) of a headed CSV of unknown columns.

    Types are inferred from all lines and written to ``report``, one row per
    column.  The features are all columns but the label and the key, in file
    order; an empty cell is null."""
    table = csv_io.read_csv_inferred(spark, path)
    columns = [(i + 1, name, kind) for i, (name, kind) in enumerate(table.dtypes)]
    spark.createDataFrame(columns, "position int, column string, type string").coalesce(1).write.parquet(report)
    features = F.array(*[F.col(c).cast("double") for c in select_features(table, label, (key,))])
    return table.select(F.col(key).cast("long").alias(key), F.col(label).cast("double").alias(label), features.alias("features"))


def feature_drift_psi(spark: SparkSession, root: str) -> DataFrame:
    """Population stability index of every feature between the labelled
    readings and the decoded input topic, over the training deciles.  Values
    above about 0.25 usually mean the live distribution has moved enough to
    retrain the detector."""
    m = codec.decode_messages(read_table(spark, root, "reading_messages"), keep=[])
    return profiles.population_stability(readings(spark, root), m, FEATURES)


def find_input_change(spark: SparkSession, root: str) -> DataFrame:
    """For every feature, the moment at which its values on the input topic changed most, if that is more than chance."""
    topic = read_table(spark, root, "reading_messages").unionByName(read_table(spark, root, "recent_messages"))
    decoded = codec.decode_messages(topic, keep=["timestamp", *MESSAGE_KEY])
    # A message has sixteen values, each of which is sorted several times: its number stands for its time and key.
    numbered = with_row_index(decoded.select("timestamp", *MESSAGE_KEY, *FEATURES), ["timestamp", *MESSAGE_KEY], "message")
    values = numbered.select("message", F.posexplode(F.array(*FEATURES)).alias("series", "value"))
    values = values.where(F.col("value").isNotNull() & ~F.isnan("value"))
    found = strongest_changes(values, "series", ["message"], "message", "value").withColumnRenamed("changed_at", "message")
    # One row per feature.
    found = materialize(found, "input-changes")
    moments = F.broadcast(found.select("message").distinct())
    times = numbered.join(moments, "message").select("message", F.col("timestamp").alias("changed_at"))
    found = found.join(times, "message", "left")
    every = spark.createDataFrame(list(enumerate(FEATURES)), "series int, feature string")
    return every.join(found, "series", "left").select(
        (F.col("series") + 1).alias("position"),
        "feature",
        F.coalesce("values", F.lit(0)).cast("long").alias("values"),
        F.coalesce("p_value", F.lit(1.0)).alias("p_value"),
        F.coalesce("changed", F.lit(False)).alias("changed"),
        "changed_at",
        "median_before",
        "median_after",
    )
