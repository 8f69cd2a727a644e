"""Restart chains of any length resolve in few rounds; cycles are an error."""

import time

import pytest

from sluice.operators.runlogs import resolve_lineage


def test_long_chain(spark):
    runs = spark.createDataFrame([(i, i - 1 if i else None) for i in range(64)] + [(100, 99)], "run_id long, resumed_from long")
    began = time.time()
    found = {r.run_id: (r.root_run_id, r.depth, r.chain_runs) for r in resolve_lineage(runs).collect()}
    assert found == {i: (0, i, 64) for i in range(64)} | {100: (100, 0, 1)}
    assert time.time() - began < 60


def test_cycle_fails(spark):
    runs = spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "run_id long, resumed_from long")
    with pytest.raises(ValueError):
        resolve_lineage(runs)
