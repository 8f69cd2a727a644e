"""Keyed and stratified splits: complete, disjoint, exact and partition-independent."""

import hashlib
import math

from pyspark.sql import functions as F

from sluice.operators import splits


def _ids(spark, n=2000):
    # made-up readings: ids with gaps, three label values and some null labels
    rows = [(i * 7 + 3, [0.0, 1.0, 2.0, None][i % 4 if i % 11 else 3]) for i in range(n)]
    return spark.createDataFrame(rows, "reading_id long, label double")


def test_keyed_split_matches_md5_rule_and_ignores_partitioning(spark):
    df = _ids(spark)
    a = {r[0]: r[1] for r in splits.keyed_split(df, "reading_id").select("reading_id", "side").collect()}
    b = {r[0]: r[1] for r in splits.keyed_split(df.repartition(7), "reading_id").select("reading_id", "side").collect()}
    assert a == b and len(a) == df.count()
    for rid, side in a.items():
        h = hashlib.md5(f"42:{rid}".encode()).hexdigest()
        assert side == ("train" if h < "cccc" else "test")


def test_stratified_split_is_exact_per_class(spark):
    df = _ids(spark)
    got = {r[0]: r[1] for r in splits.stratified_split(df, "label", "reading_id", prefix_chars=2).select("reading_id", "side").collect()}
    rows = [r for r in df.collect() if r["label"] is not None]
    assert len(got) == len(rows)
    by = {}
    for r in rows:
        by.setdefault(r["label"], []).append(r["reading_id"])
    for label, ids in by.items():
        k = math.floor(0.2 * len(ids) + 0.5)
        ordered = sorted(ids, key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
        assert {i for i in ordered[:k]} == {i for i in ids if got[i] == "test"}


def test_split_counts_add_up(spark):
    c = splits.split_counts(splits.keyed_split(_ids(spark), "reading_id")).first()
    assert c["train_rows"] + c["test_rows"] == c["total_rows"] == 2000
