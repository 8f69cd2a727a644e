"""Jobs that say when and how to retrain: daily drift, unseen scenarios, champion and challenger, CSV input."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sluice.functions import codec
from sluice.operators.profiles import stability_by_group
from sluice.plans import models, readings
from sluice.schema import FEATURES, LABEL, READING_FIELDS


def plain_psi(train, live):
    train, live = ([v for v in side if v is not None and not math.isnan(v)] for side in (train, live))
    if not train or not live:
        return None
    ordered = sorted(train)
    edges = sorted({ordered[-(-k * len(ordered) // 10) - 1] for k in range(1, 10)})
    total = 0.0
    for lo, hi in zip([-math.inf, *edges], [*edges, math.inf]):
        e, s = (sum(lo < v <= hi for v in side) / len(side) or 1e-4 for side in (train, live))
        total += (s - e) * math.log(s / e)
    return total


def test_daily_stability_equals_plain_computation(spark):
    nan = math.nan
    # made-up values: ties, few distinct ones, a day without numbers and a column without training values
    train = [(float(i % 7), None, float(i)) for i in range(60)] + [(nan, nan, None)]
    live = [("a", float(i % 9), 1.0, i * 1.5) for i in range(40)] + [("b", nan, 2.0, None), ("b", None, 2.0, 59.0)]
    got = stability_by_group(
        spark.createDataFrame(train, "x double, y double, z double"), spark.createDataFrame(live, "day string, x double, y double, z double"), "day", ["x", "y", "z"]
    ).collect()
    assert len(got) == 6
    for r in got:
        values = [row[r.position] for row in live if row[0] == r.day]
        want = plain_psi([row[r.position - 1] for row in train], values)
        assert r["values"] == sum(v is not None and not math.isnan(v) for v in values)
        assert r.psi is None if want is None else r.psi == pytest.approx(want, abs=1e-9)


def test_daily_drift_of_the_topic(spark, sf001):
    got = readings.feature_drift_psi_daily(spark, sf001).collect()
    messages = codec.decode_messages(spark.read.parquet(f"{sf001}/reading_messages.parquet"), keep=["timestamp"]).collect()
    days = defaultdict(list)
    for m in messages:
        days[m.timestamp.astimezone(dt.timezone.utc).date()].append(m)
    assert {(r.day, r.position) for r in got} == {(d, i + 1) for d in days for i in range(16)} and len(got) == 16 * len(days)
    train = [r.Dam_Level for r in spark.read.parquet(f"{sf001}/labelled_readings.parquet").collect()]
    for r in got:
        assert r.feature == FEATURES[r.position - 1] and r.psi >= 0
        if r.feature == "Dam_Level":
            assert r.psi == pytest.approx(plain_psi(train, [m.Dam_Level for m in days[r.day]]), abs=1e-9)


def test_every_scenario_is_judged_by_a_model_that_has_not_seen_it(spark, sf001):
    got = {r.scenario: r for r in models.evaluate_unseen_scenarios(spark, sf001).collect()}
    rows = readings.eligible(readings.readings(spark, sf001)).select("Treat_ScenarioID", LABEL).collect()
    counts = Counter(map(tuple, rows))
    assert set(got) == {s for s, _ in counts}
    for s, r in got.items():
        assert (r.attacks, r.normals) == (counts[s, 1.0], counts[s, 0.0])
        assert r.accuracy == pytest.approx((r.detected + r.normals - r.false_alarms) / (r.attacks + r.normals))


def test_the_more_accurate_model_is_promoted(spark, sf001):
    got = {r.model: r for r in models.retrain_and_promote(spark, sf001).collect()}
    old, new = got["champion"], got["challenger"]
    topic = spark.read.parquet(f"{sf001}/reading_messages.parquet")
    newest = topic.agg(F.max("timestamp")).first()[0] - dt.timedelta(days=7)
    first = {}
    for r in readings.eligible(codec.decode_messages(topic, keep=["timestamp"])).collect():
        key = tuple(r[c] for c in READING_FIELDS)
        first[key] = min(first.get(key, r.timestamp), r.timestamp)
    tests = sum(t >= newest for t in first.values())
    assert old.test_rows == new.test_rows == tests
    assert old.train_rows == readings.eligible(readings.readings(spark, sf001)).count()
    assert new.train_rows == old.train_rows + len(first) - tests
    assert (new.promoted, old.promoted) == (new.accuracy > old.accuracy, new.accuracy <= old.accuracy)
    assert tests < 300 or min(old.accuracy, new.accuracy) >= 0.8


def test_training_rows_from_a_csv_of_unknown_columns(spark, tmp_path):
    # made-up file: whole numbers until the last line, an empty column, NaN and an empty cell
    (tmp_path / "in.csv").write_text("label,b,empty,a,reading_id\n1.0,1,,NaN,7\n0.0,2,,,8\n,2.5,,3.0,9\n")
    rows = readings.training_rows_from_csv(spark, str(tmp_path / "in.csv"), str(tmp_path / "columns")).orderBy("reading_id").collect()
    assert [(r.reading_id, r.label) for r in rows] == [(7, 1.0), (8, 0.0), (9, None)]
    assert repr([r.features for r in rows]) == "[[1.0, None, nan], [2.0, None, None], [2.5, None, 3.0]]"
    types = {r.column: r.type for r in spark.read.parquet(str(tmp_path / "columns")).collect()}
    assert types["b"] == types["a"] == "double" and list(types) == ["label", "b", "empty", "a", "reading_id"]
    with pytest.raises(Exception):
        readings.training_rows_from_csv(spark, str(tmp_path / "missing.csv"), str(tmp_path / "none"))
