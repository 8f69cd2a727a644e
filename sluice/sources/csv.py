"""CSV files of readings.

With an explicit schema Spark ignores the header's names and binds columns by
position, so a file whose columns were reordered would be read silently
swapped.  ``read_csv_fixed`` therefore checks the header against the schema
(``enforceSchema=False``) unless told otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a headed CSV: null as an empty cell, NaN as ``NaN``."""
    df.write.mode("overwrite" if overwrite else "errorifexists").option("header", True).option("nullValue", "").option("nanValue", "NaN").csv(path)


def read_csv_fixed(spark: SparkSession, path: str, schema: T.StructType, enforce_header: bool = True) -> DataFrame:
    """Read a headed CSV with a fixed schema, binding columns by position.

    Bad cells become null.  With ``enforce_header`` a header whose names do
    not match the schema fails the read."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", not enforce_header)
        .option("nullValue", "")
        .option("nanValue", "NaN")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV taking names from the header and inferring types."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def swap_last_two(schema: T.StructType) -> T.StructType:
    """The schema with its last two field names exchanged."""
    fields = list(schema.fields)
    a, b = fields[-2], fields[-1]
    fields[-2] = T.StructField(b.name, a.dataType, a.nullable)
    fields[-1] = T.StructField(a.name, b.dataType, b.nullable)
    return T.StructType(fields)


def assert_header_rejected(spark: SparkSession, path: str, wrong: T.StructType) -> None:
    """Raise unless reading ``path`` with the mismatching schema ``wrong`` fails."""
    try:
        read_csv_fixed(spark, path, wrong, enforce_header=True).write.format("noop").mode("overwrite").save()
    except Exception as err:
        if "header" in str(err).lower() or "schema" in str(err).lower():
            return
        raise
    raise AssertionError("a CSV header that does not match the schema was accepted")
