"""A payload decodes only if it is exactly one JSON object."""

import pytest
from pyspark.sql import functions as F

from sluice.functions import codec

FIELDS = ["a", "b"]
# Deliberately damaged payloads, made up for this test: reason and decoded fields.
CASES = {
    '{"a":1,"b":2}': (None, (1.0, 2.0)),
    ' {"b":2,"a":1,"note":"x}] y"} ': (None, (1.0, 2.0)),
    '{"a":1,"b":2} x': (codec.NOT_JSON, (None, None)),
    '{"a":1,"b":2}] x': (codec.NOT_JSON, (None, None)),
    '{"a":1,"b":2}{"a":1,"b":2}': (codec.NOT_JSON, (None, None)),
    '{"a":1,"b":2},{"a":1,"b":2}': (codec.NOT_JSON, (None, None)),
    "{'a':1,'b':2}": (codec.NOT_JSON, (None, None)),
    "": (codec.NOT_JSON, (None, None)),
    "null": (codec.NOT_OBJECT, (None, None)),
    '[{"a":1,"b":2}]': (codec.NOT_OBJECT, (None, None)),
    '{"a":"1","b":2}': (codec.WRONG_TYPE, (None, 2.0)),
    '{"A":1,"b":2}': (codec.MISSING_FIELD, (None, 2.0)),
}


@pytest.mark.parametrize("payload", CASES)
def test_payload(spark, payload):
    payloads = spark.createDataFrame([(payload,)], "t string")
    decoded = codec.decode_messages(payloads, "t", ["t"], FIELDS, status="status")
    row = decoded.withColumn("reason", codec.failure_reason(F.col("status"), F.col("t"), FIELDS)).first()
    reason, fields = CASES[payload]
    assert (row.reason, (row.a, row.b)) == (reason, fields)
    broken = reason in (codec.NOT_JSON, codec.NOT_OBJECT)
    assert row.status == (codec.BROKEN if broken else codec.PARTIAL if reason else codec.OK)
