"""CSV binding by position, header checks and the replay of readings as messages."""

import json

import pytest
from pyspark.sql import types as T
from sluice.sources import csv as csv_io


def test_csv_binds_by_position_and_checks_the_header(spark, tmp_path):
    path = tmp_path / "in.csv"
    # made-up file whose header names are swapped against the schema, with a bad cell and a short line
    path.write_text("b,a\n1,2\nx,3\n4\n")
    schema = T.StructType([T.StructField("a", T.DoubleType()), T.StructField("b", T.DoubleType())])
    rows = csv_io.read_csv_fixed(spark, str(path), schema, enforce_header=False).collect()
    assert [(r["a"], r["b"]) for r in rows] == [(1.0, 2.0), (None, 3.0), (4.0, None)]
    with pytest.raises(Exception):
        csv_io.read_csv_fixed(spark, str(path), schema, enforce_header=True).collect()


def test_writer_does_not_replace_existing_data(spark, tmp_path):
    df = spark.createDataFrame([(1.0,)], "a double")
    csv_io.write_csv(df, str(tmp_path / "out"))
    with pytest.raises(Exception):
        csv_io.write_csv(df, str(tmp_path / "out"))
