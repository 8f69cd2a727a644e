"""Changes of made-up series against a plain reading of the same test, and delays from merged summaries."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sluice.operators import changes
from sluice.operators.changes import running_sum, strongest_changes
from sluice.plans import delivery, readings
from sluice.schema import FEATURES
from sluice.session import materialize

T0 = dt.datetime(2026, 3, 1)


def plain(values):
    """(p_value, K) by comparing all pairs of ranks."""
    n = len(values)
    rank = [sum(w < v for w in values) + (1 + sum(w == v for w in values)) / 2 for v in values]
    sums = [2 * sum(rank[:k]) - k * (n + 1) for k in range(1, n)]
    if not sums:
        return 1.0, None
    k = max(range(len(sums)), key=lambda i: (abs(sums[i]), -i))
    return min(1.0, 2 * math.exp(-6 * sums[k] ** 2 / (n**3 + n**2))), k + 1


def test_planted_shift_is_found_and_steady_series_are_quiet(spark):
    rnd = random.Random(8)
    series = {
        0: [float(rnd.randrange(10) + 4 * (i >= 130)) for i in range(300)],
        1: [float(rnd.randrange(10)) for _ in range(300)],
        2: [1.0] * 50,
        3: [2.0],
        4: [float(i >= 70) for i in range(100)],
    }
    rows = [(s, i, T0 + dt.timedelta(seconds=i), v) for s, values in series.items() for i, v in enumerate(values)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "s int, i long, t timestamp, v double").repartition(5)
    got = {r.s: r for r in strongest_changes(df, "s", ["i"], "t", "v").collect()}
    assert got.keys() == series.keys() and [got[s].changed for s in range(5)] == [True, False, False, False, True]
    for s, values in series.items():
        p, k = plain(values)
        r = got[s]
        assert r["values"] == len(values) and r.p_value == pytest.approx(p)
        if r.changed:
            low = lambda part: sorted(part)[-(-len(part) // 2) - 1]
            assert (r.changed_at - T0).total_seconds() == k
            assert (r.median_before, r.median_after) == (low(values[:k]), low(values[k:]))
    assert abs((got[0].changed_at - T0).total_seconds() - 130) <= 5


def test_running_sum_also_numbers_the_rows(spark):
    df = spark.range(0, 500, 1, 7).select("id", (F.col("id") % 5 - 2).alias("v"))
    got = running_sum(df, ["id"], "v", "u").collect()
    assert sorted((r.id, r._i, r.u) for r in got) == [(i, i, sum(j % 5 - 2 for j in range(i + 1))) for i in range(500)]


@pytest.mark.parametrize("order", [["i"], ["t", "i"]])
def test_first_farthest_moment_is_found_in_any_block(spark, monkeypatch, order):
    monkeypatch.setattr(changes, "SHORTEST_BLOCK", 4)
    monkeypatch.setattr(changes, "CERTAIN", 2.0)  # every series shows its moment
    rnd = random.Random(5)
    series = {s: [float(rnd.randrange(1 + s % 4)) for _ in range(rnd.randrange(2, 60))] for s in range(60)}
    # The sum stays at its farthest through all middle values.
    series[60] = [0.0] * 10 + [1.0] * 21 + [2.0] * 10
    # Row numbers start below zero and have gaps.
    rows = [(s, 3 * i - 50, T0 + dt.timedelta(seconds=i), v) for s, values in series.items() for i, v in enumerate(values)]
    rows += [(None, 1, T0, 1.0), (None, 2, T0, 2.0)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "s int, i long, t timestamp, v double")
    got = {r.s: r for r in strongest_changes(df, "s", order, "t", "v").collect()}
    assert got.keys() == series.keys()
    for s, values in series.items():
        p, k = plain(values)
        assert (got[s]["values"], (got[s].changed_at - T0).total_seconds()) == (len(values), k)
        assert got[s].p_value == pytest.approx(p)


def test_rows_are_summed_in_blocks_before_any_are_put_in_order(spark, monkeypatch):
    summed = []

    def counted(df, *args):
        summed.append(df.count())
        return running_sum(df, *args)

    monkeypatch.setattr(changes, "running_sum", counted)
    df = spark.range(20_000).select(F.lit(0).alias("s"), "id", (F.col("id") * 7 % 10 + (F.col("id") >= 9_000).cast("int")).cast("double").alias("v"))
    (got,) = strongest_changes(df, "s", ["id"], "id", "v").collect()
    assert got.changed and abs(got.changed_at - 9_000) < 20
    assert summed == [11, 79]  # different values, blocks of 256 rows


def test_rows_with_common_values_are_not_brought_to_one_task(spark, monkeypatch):
    plans = {}

    def noted(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return materialize(df, label)

    monkeypatch.setattr(changes, "materialize", noted)
    monkeypatch.setattr(changes, "MOST_COMMON", 10)
    monkeypatch.setattr(changes, "CERTAIN", 2.0)  # every series shows its moment
    rnd = random.Random(3)
    values = [rnd.choice([0.0, -0.0, rnd.random() + (i >= 250)]) for i in range(400)]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)] + [(None, 1, 0.0), (None, 2, 0.5)], "s int, i long, v double")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        (got,) = strongest_changes(df, "s", ["i"], "i", "v").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    p, k = plain(values)
    assert got["values"] == 400 and got.p_value == pytest.approx(p) and got.changed_at == k
    assert "Inner, BuildRight" in plans["ranked-rows"] and "LeftAnti, BuildRight" in plans["ranked-rows"]


def test_every_feature_has_a_verdict(spark, sf001):
    got = readings.find_input_change(spark, sf001).collect()
    assert sorted((r.position, r.feature) for r in got) == list(enumerate(FEATURES, 1))
    assert all((r.changed_at is None) != r.changed and (r.p_value < 1e-4) == r.changed and r["values"] > 0 for r in got)


def test_percentiles_from_summaries(spark, sf001):
    sent = {}
    for r in spark.read.parquet(f"{sf001}/live_outputs.parquet").collect():
        key = r.source_topic, r.source_partition, r.source_offset
        sent[key] = min(sent.get(key, r.timestamp), r.timestamp)
    delays = defaultdict(list)
    for r in spark.read.parquet(f"{sf001}/reading_messages.parquet").collect():
        if out := sent.get((r.topic, r.partition, r.offset)):
            hour = out.replace(minute=0, second=0, microsecond=0)
            delays[r.topic, "hour", hour].append((out - r.timestamp).total_seconds() * 1000)
            delays[r.topic, "day", hour.replace(hour=0)].append((out - r.timestamp).total_seconds() * 1000)
    got = delivery.live_delay_rollup(spark, sf001).collect()
    assert {(r.source_topic, r.period, r.started_at): r.messages for r in got} == {k: len(v) for k, v in delays.items()}
    for r in got:
        own = delays[r.source_topic, r.period, r.started_at]
        for q, found in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            e = 1 + 0.005 * len(own)
            assert sum(d <= found + 1e-6 for d in own) >= q * len(own) - e and sum(d < found - 1e-6 for d in own) <= q * len(own) + e
