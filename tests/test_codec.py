"""Decoding, encoding and classifying message payloads."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import codec

FIELDS = ["a", "b"]

# Payloads made up for the test: well-formed, partial, mistyped and broken.
CASES = [
    ('{"a":1,"b":2.5}', 1.0, 2.5, "ok", None),
    ('{"a":1}', 1.0, None, "partial", "missing_field"),
    ('{"a":"1.5","b":2}', None, 2.0, "partial", "wrong_type"),
    ('{"a":true,"b":2}', None, 2.0, "partial", "wrong_type"),
    ('{"a":NaN,"b":2}', "nan", 2.0, "ok", None),
    ('{"a":"NaN","b":2}', None, 2.0, "partial", "wrong_type"),
    ('{"A":1,"b":2,"z":9}', None, 2.0, "partial", "missing_field"),
    ('{"a":null,"b":2}', None, 2.0, "partial", "wrong_type"),
    ('{"a":1,"b":', None, None, "broken", "not_json"),
    ("junk", None, None, "broken", "not_json"),
    ('[{"a":1,"b":2}]', None, None, "broken", "not_object"),
    ("", None, None, "broken", "not_json"),
    ("null", None, None, "broken", "not_object"),
    ("{}", None, None, "partial", "missing_field"),
    (None, None, None, "broken", "null_value"),
]


def _frame(spark):
    return spark.createDataFrame([(c[0],) for c in CASES], "value string")


def test_decode_status_and_reason(spark):
    decoded = codec.decode_messages(_frame(spark), keep=["value"], fields=FIELDS, status="s")
    out = decoded.withColumn("r", codec.failure_reason(F.col("s"), F.col("value"), FIELDS)).collect()
    got = {r["value"]: r for r in out}
    for value, a, b, status, reason in CASES:
        r = got[value]
        if a == "nan":
            assert math.isnan(r["a"]), value
        else:
            assert r["a"] == a, value
        assert r["b"] == b, value
        assert r["s"] == status, value
        assert r["r"] == reason, value


def test_each_payload_is_parsed_once(spark):
    decoded = codec.decode_messages(spark.createDataFrame([(1, "{}")], "k long, value string"))
    for df in (decoded, decoded.where(F.col("label") > F.col("Dam_Level")), decoded.groupBy("label").count()):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_no_message_dropped(spark):
    df = _frame(spark)
    assert codec.decode_messages(df, fields=FIELDS).count() == len(CASES)


def test_encode_omits_null_and_writes_nan_as_text(spark):
    df = spark.createDataFrame([(float("nan"), None, 1.0)], "a double, b double, c double")
    assert df.select(codec.encode_columns(["a", "b", "c"]).alias("v")).first()["v"] == '{"a":"NaN","c":1.0}'


finite = st.floats(allow_nan=False, allow_infinity=False, width=64)
maybe = st.one_of(st.none(), finite, st.just(float("nan")))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(maybe, maybe), min_size=1, max_size=20))
def test_encode_decode_round_trip(spark, rows):
    schema = T.StructType([T.StructField("a", T.DoubleType()), T.StructField("b", T.DoubleType())])
    df = spark.createDataFrame(rows, schema)
    back = codec.decode_messages(codec.encode_messages(df, FIELDS), fields=FIELDS, nan_strings=True).collect()
    assert len(back) == len(rows)
    got = sorted([(repr(r["a"]), repr(r["b"])) for r in back])
    want = sorted([(repr(a), repr(b)) for a, b in rows])
    assert got == want
