"""Row checks for labelled readings: schema, ranges and repeated readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.schema import FEATURES, LABEL

# Plausible range of every sensor value; readings outside it are suspect.
LOW, HIGH = 0.0, 1000.0


def reading_tuple(fields: list[str]) -> Column:
    """The reading as one struct: grouping on it matches null with null and NaN with NaN."""
    return F.struct(*[F.col(c) for c in fields])


def first_copy_ids(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Per distinct reading tuple, the smallest ``key`` carrying it.

    This is a plain aggregation, partially combined on the map side, so a
    reading repeated across a large share of the table costs no single task
    more than its own partition."""
    return df.groupBy(reading_tuple(fields).alias("_t")).agg(F.min(key).alias("_first"))


def validate_readings(
    df: DataFrame, key: str = "reading_id", features: list[str] | None = None, label: str = LABEL
) -> DataFrame:
    """Every row with ``valid`` and the ordered list of ``reasons`` that apply:
    null_label, bad_label, missing, nan, out_of_range, duplicate."""
    features = features or FEATURES
    fields = features + [label]
    missing = F.lit(False)
    nan = F.lit(False)
    out = F.lit(False)
    for c in features:
        x = F.col(c)
        missing = missing | x.isNull()
        nan = nan | F.coalesce(F.isnan(x), F.lit(False))
        out = out | F.coalesce(~F.isnan(x) & ((x < F.lit(LOW)) | (x > F.lit(HIGH))), F.lit(False))
    lab = F.col(label)
    # Joined on the ids, which are unique, not on the readings: one reading may fill much of the table.
    firsts = first_copy_ids(df, key, fields).select("_first")
    tagged = df.join(firsts, F.col(key) == F.col("_first"), "left")
    duplicate = F.col(key).isNotNull() & F.col("_first").isNull()
    checks = [
        (lab.isNull(), "null_label"),
        (lab.isNotNull() & ~F.coalesce(lab.isin(0.0, 1.0), F.lit(False)), "bad_label"),
        (missing, "missing"),
        (nan, "nan"),
        (out, "out_of_range"),
        (duplicate, "duplicate"),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]), lambda r: r.isNotNull()
    )
    return tagged.select(*df.columns, reasons.alias("reasons")).withColumn("valid", F.size("reasons") == F.lit(0))
