"""Population deviation, constant features and scaler text files."""

import math

from pyspark.sql import functions as F

from sluice.operators import scaling


def test_population_std_and_constant_feature(spark):
    df = spark.createDataFrame([(0.0, 5.0), (1.0, 5.0), (0.0, 5.0), (1.0, 5.0)], "a double, b double")
    rows = {r["feature"]: r for r in scaling.fit_scaler(df, ["a", "b"]).collect()}
    assert rows["a"]["std"] == 0.5 and rows["a"]["mean"] == 0.5
    assert rows["b"]["std"] == 1.0
    assert rows["a"]["n"] == 4


def test_scaler_lines_with_carriage_returns_and_gaps(spark):
    # made-up scaler files: a complete one with CR line ends, a partial one and a trailing empty line
    lines = [("s1", st, i, f"{i}.5e+00\r") for st in ("mean", "std") for i in range(1, 4)]
    lines += [("s2", "mean", 1, "1e0"), ("s2", "std", 1, " 2e0 "), ("s2", "mean", 2, "3e0"), ("s1", "mean", 4, "")]
    df = spark.createDataFrame(lines, "scaler_id string, stat string, line_no int, text string")
    got = scaling.scaler_from_lines(df, ["f1", "f2", "f3"]).collect()
    s1 = sorted((r["position"], r["mean"], r["std"], r["complete"]) for r in got if r["scaler_id"] == "s1")
    assert s1 == [(1, 1.5, 1.5, True), (2, 2.5, 2.5, True), (3, 3.5, 3.5, True)]
    s2 = [(r["position"], r["feature"], r["mean"], r["std"], r["complete"]) for r in got if r["scaler_id"] == "s2"]
    assert s2 == [(1, "f1", 1.0, 2.0, False)]


def test_scaler_files_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1.0 / 3, 2.0), (2.0 / 3, 4.0), (0.1, 8.0)], "a double, b double")
    fitted = scaling.fit_scaler(df, ["a", "b"])
    scaling.write_scaler_files(scaling.scaler_lines(fitted), str(tmp_path / "scaler"))
    back = scaling.read_scaler_files(spark, str(tmp_path / "scaler")).where(F.col("text") != "")
    text = {(r["stat"], r["line_no"]): r["text"] for r in back.collect()}
    assert len(text) == 4
    for r in fitted.collect():
        for stat in ("mean", "std"):
            v = float(text[(stat, r["position"])])
            assert math.isclose(v, r[stat], rel_tol=1e-16)
            assert "e" in text[(stat, r["position"])] and len(text[(stat, r["position"])].split("e")[0].split(".")[1]) == 18
