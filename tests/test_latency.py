"""Matching outputs to the messages they came from, on made-up messages."""

import datetime as dt

from sluice.plans.outputs import end_to_end_latency
from sluice.schema import MESSAGE_SCHEMA

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_latest_equal_reading_before_each_output(spark, tmp_path):
    a, b = '{"Dam_Level":1.5,"label":0}', '{"Dam_Level":2,"label":NaN}'
    sent = [("in", a, 0), ("in", a, 50), ("other", b, 60), ("in", b, 4000), ("in", "junk", 0), ("in", "{}", 1), ("in", None, 2)]
    messages = [(t, 0, i, at(s), 0, None, v and v.encode()) for i, (t, v, s) in enumerate(sent)]
    out_a, out_b = '{"label":0.0,"Dam_Level":1.5,"prediction":1.0}', '{"Dam_Level":2.0,"label":"NaN","prediction":0.0}'
    # run 1: a after 5 s, a after 10 s, b before it came, b 9 s after it, and an output without a reading
    outputs = [(1, out_a, 5), (1, out_a, 60), (1, out_b, 3999), (1, out_b, 4009), (1, '{"prediction":1.0}', 10), (2, out_a, 70)]
    outputs = [(r, "normal-out", 0, i, at(s), v) for i, (r, v, s) in enumerate(outputs)]
    spark.createDataFrame(messages, MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/reading_messages.parquet")
    spark.createDataFrame(outputs, "run_id long, topic string, partition int, offset long, timestamp timestamp, value string").write.parquet(
        f"{tmp_path}/routed_outputs.parquet"
    )
    spark.createDataFrame([(1, "in"), (2, "other")], "run_id long, source_topic string").write.parquet(f"{tmp_path}/stream_runs.parquet")
    first, second = end_to_end_latency(spark, str(tmp_path)).orderBy("run_id").collect()
    assert tuple(first) == (1, 5, 3, 8000.0, 9000, 10000, 10000)
    assert tuple(second)[:4] == (2, 1, 0, None)
