"""Batch rates and resource units on hand-built log rows."""

from pyspark.sql import functions as F

from sluice.functions.rates import batch_rates, log_time_utc, normalize_resources


def test_batch_rates_cases(spark):
    # (totalRows, latencyMs) -> (input rate, processed rate); the last row hits the zero-latency guard
    rows = [(0, 544, 0.0, 0.0), (919, 1856, 183.8, 495.15), (2474, 543, 494.8, 4556.17), (100, 0, 20.0, 0.0)]
    df = spark.createDataFrame([(t, lat) for t, lat, _, _ in rows], "totalRows long, latencyMs long")
    got = batch_rates(df).collect()
    for r, (_, _, i, p) in zip(got, rows):
        assert r["input_rows_per_second"] == i
        assert r["processed_rows_per_second"] == p


def test_cpu_share_and_mebibytes(spark):
    df = spark.createDataFrame([(1773268320.5, 1, 78.8, 2 * 1048576, 3 * 1048576, 4)], "timestamp double, run_id long, cpu_percent double, rss_bytes long, vms_bytes long, cores int")
    r = normalize_resources(df).first()
    assert abs(r["system_relative_cpu"] - 19.7) < 1e-12
    assert r["ram_rss_mb"] == 2.0 and r["ram_vms_mb"] == 3.0
    assert r["sampled_at"].timestamp() == 1773268320.5


def test_log_time_is_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2026-03-11T22:32:06.539836894",), ("not a time",)], "t string")
        got = df.select(F.unix_micros(log_time_utc(F.col("t"))).alias("us")).collect()
        assert got[0]["us"] == 1773268326539836
        assert got[1]["us"] is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
