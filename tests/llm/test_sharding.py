import os
from collections import Counter
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sluice.llm import sharding


@pytest.mark.parametrize("dims,bits", [(2, 3), (3, 2), (3, 4), (1, 3)])
def test_curve_visits_every_cell_and_moves_by_one(spark, dims, bits):
    names = [f"x{i}" for i in range(dims)]
    cells = spark.createDataFrame(list(product(range(1 << bits), repeat=dims)), ", ".join(f"{n} int" for n in names))
    rows = cells.withColumn("h", sharding.hilbert_index([F.col(n) for n in names], bits)).orderBy("h").collect()
    assert [r.h for r in rows] == list(range(1 << bits * dims))
    for a, b in zip(rows, rows[1:]):
        assert sum(abs(a[n] - b[n]) for n in names) == 1


def check(rows, shards):
    counts = Counter(r.place.shard for r in rows)
    assert set(counts) <= set(range(shards))
    sizes = [counts[s] for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    for s in counts:
        assert sorted(r.place.slot for r in rows if r.place.shard == s) == list(range(counts[s]))


@pytest.mark.parametrize("run", [7, 100_000])
def test_rows_are_spread_evenly_without_gaps(spark, monkeypatch, run):
    monkeypatch.setattr(sharding, "RUN", run)
    rows = [(i, "src0" if i % 3 else f"src{i % 11}", i * i % 1000, "x") for i in range(1000)]
    rows += [(5, None, None, "x"), (5, None, None, "x"), (None, "src", -3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int, curve string")
    found = sharding.place(docs, ["source", "size"], 24).collect()
    assert len(found) == len(rows)
    check(found, 24)
    few = sharding.place(docs.limit(3), ["source", "size"], 24).collect()
    check(few, 24)
    assert sharding.place(docs.limit(0), ["source", "size"], 24).count() == 0


def test_files_can_be_skipped_by_each_column(spark, tmp_path):
    rows = [(i, i * 7919 % 1000, i * 104729 % 997) for i in range(4000)]
    sharding.write_shards(spark.createDataFrame(rows, "doc_id long, a int, b int"), str(tmp_path / "s"), ["a", "b"], 16)
    files = [os.path.join(d, f) for d, _, fs in os.walk(tmp_path / "s") for f in fs if f.endswith(".parquet")]
    assert len(files) == 16 and sum(pq.read_metadata(f).num_rows for f in files) == 4000
    for column in (1, 2):
        stats = [pq.read_metadata(f).row_group(0).column(column).statistics for f in files]
        assert sum(s.min <= 500 <= s.max for s in stats) <= 8


def test_texts_are_ordered_by_their_whole_value(spark, tmp_path):
    # Made-up addresses that differ only after a long common beginning, and one host with half of the rows.
    hosts = [f"http{'s' * (i % 2)}://www.a-long-common-name.example/{i:03}" for i in range(100)]
    rows = [(i, hosts[i // 2 * 7919 % 100] if i % 2 else hosts[50], i * 104729 % 997) for i in range(4000)]
    sharding.write_shards(spark.createDataFrame(rows, "doc_id long, source string, b int"), str(tmp_path / "s"), ["source", "b"], 16)
    files = [os.path.join(d, f) for d, _, fs in os.walk(tmp_path / "s") for f in fs if f.endswith(".parquet")]
    stats = [pq.read_metadata(f).row_group(0).column(1).statistics for f in files]
    for wanted in (hosts[3], hosts[40], hosts[97]):
        assert 1 <= sum(s.min <= wanted <= s.max for s in stats) <= 8
