"""JSON codec of reading messages.

Decoding rules: each field takes the JSON number under its exact,
case-sensitive key; a bare ``NaN`` is NaN; any other JSON value (a string, a
boolean, null, an object) gives null; a payload that is not one JSON object
gives all nulls.  No message is ever dropped.

Everything here is a JVM-side column expression (``from_json``,
``json_object_keys``, ``try_parse_json``), so it stays inside whole-stage
code generation and works on batch and streaming frames alike.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.schema import READING_FIELDS

# Message status values.
OK = "ok"
PARTIAL = "partial"
BROKEN = "broken"

# Quarantine reasons, in the order they are tested.
NULL_VALUE = "null_value"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
MISSING_FIELD = "missing_field"
WRONG_TYPE = "wrong_type"


def payload_text(value: Column | str = "value") -> Column:
    """The payload as UTF-8 text (binary payloads are cast)."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def parse_once(df: DataFrame, text: Column, schema: T.StructType, into: str, options: dict[str, str] | None = None) -> DataFrame:
    """``df`` with JSON text parsed into the struct column ``into``.

    The struct is exploded from an array of one, because the optimizer copies a
    plain column into every later filter and field that uses it, and each copy
    would parse the text again."""
    parsed = F.from_json(text, schema, {"mode": "PERMISSIVE", **(options or {})})
    return df.withColumn(into, F.explode(F.array(parsed)))


def _parse(df: DataFrame, value: str, fields: list[str], into: str) -> DataFrame:
    """``df`` with its payloads as readings: a struct, or null unless the text is exactly one JSON object.

    A parser that is given the text alone stops after its first object.  Inside
    an array inside an object, whatever else the text holds breaks the syntax
    or adds an element."""
    reading = T.StructType([T.StructField(c, T.DoubleType(), True) for c in fields])
    schema = T.StructType([T.StructField("o", T.ArrayType(reading), True)])
    wrapped = F.concat(F.lit('{"o":['), payload_text(value), F.lit("]}"))
    found = F.col(into)["o"]
    one = F.when(F.size(found) == 1, F.get(found, 0))
    return parse_once(df, wrapped, schema, into, {"allowSingleQuotes": "false"}).withColumn(into, one)


def _field(parsed: Column, text: Column, name: str) -> Column:
    """One decoded field.  Spark reads a quoted "NaN" or "Infinity" as a
    number; the rules call it a string, so such a value becomes null."""
    v = parsed[name]
    non_finite = F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
    quoted = text.rlike('"' + name + r'"\s*:\s*"')
    return F.when(non_finite & quoted, F.lit(None).cast("double")).otherwise(v)


def _number_safe_text(text: Column) -> Column:
    """The payload with bare NaN / Infinity tokens replaced by ``0`` so that
    strict JSON functions accept it while keys and value types are kept."""
    return F.regexp_replace(text, r"(?<p>[:\[,]\s*)-?(?:NaN|Infinity)", "${p}0")


def decode_messages(
    df: DataFrame,
    value: str = "value",
    keep: list[str] | None = None,
    fields: list[str] | None = None,
    nan_strings: bool = False,
    status: str | None = None,
) -> DataFrame:
    """Decode the JSON payload of every message into one double column per field.

    ``keep`` lists the columns carried through (default: every column but the
    payload).  Rows are never dropped.  With ``nan_strings`` the strings "NaN"
    and "Infinity" read as numbers, as in JSON this library writes itself;
    input messages are decoded strictly.  ``status`` names a further column:
    'ok' when all fields are numbers (NaN allowed), 'partial' with some of them
    null, and 'broken' for a payload that is no JSON object, a null one included.
    """
    fields = fields or READING_FIELDS
    keep = keep if keep is not None else [c for c in df.columns if c != value]
    parsed = _parse(df.select(*dict.fromkeys([value, *keep])), value, fields, "_reading")
    reading = F.col("_reading")
    decoded = [(reading[c] if nan_strings else _field(reading, payload_text(value), c)).alias(c) for c in fields]
    if not status:
        return parsed.select(*keep, *decoded)
    complete = reduce(and_, [F.col(c).isNotNull() for c in fields])
    judged = F.when(F.col("_broken"), BROKEN).when(complete, OK).otherwise(PARTIAL)
    return parsed.select(*keep, *decoded, reading.isNull().alias("_broken")).select(*keep, *fields, judged.alias(status))


def failure_reason(status: Column, text: Column, fields: list[str] | None = None) -> Column:
    """First reason why a payload of this ``status`` is no complete reading, or
    null for a complete one: null_value, not_json, not_object, missing_field,
    wrong_type."""
    fields = fields or READING_FIELDS
    safe = _number_safe_text(text)
    whole = F.concat(F.lit('{"o":'), safe, F.lit("}"))  # text after a first value breaks this
    present = F.size(F.array_intersect(F.json_object_keys(safe), F.array(*map(F.lit, fields))))
    return (
        F.when(status == OK, F.lit(None).cast("string"))
        .when(text.isNull(), NULL_VALUE)
        .when(status == BROKEN, F.when(F.try_parse_json(whole).isNull(), NOT_JSON).otherwise(NOT_OBJECT))
        .when(present < len(fields), MISSING_FIELD)
        .otherwise(WRONG_TYPE)
    )


def encode_columns(fields: list[str]) -> Column:
    """JSON text of the given columns: null fields omitted, NaN as "NaN",
    numbers in a form that parses back to the same double."""
    return F.to_json(F.struct(*[F.col(c) for c in fields]))


def encode_messages(df: DataFrame, fields: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Serialise the reading fields of each row into one JSON ``value``."""
    fields = fields or READING_FIELDS
    keep = keep or []
    return df.select(*[F.col(c) for c in keep], encode_columns(fields).alias("value"))
