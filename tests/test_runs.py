"""Restart chains and batch-id gaps on a made-up run registry."""

import pytest
from pyspark.sql import functions as F

from sluice.operators import runlogs

RUNS = "run_id long, resumed_from long"


def test_chains_resolve_to_roots(spark):
    # 1 <- 2 <- 3 <- 4, 5 alone, 6 resumes from an unknown run
    df = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 3), (5, None), (6, 99)], RUNS)
    got = {r["run_id"]: (r["root_run_id"], r["depth"], r["chain_runs"]) for r in runlogs.resolve_lineage(df).collect()}
    assert got == {1: (1, 0, 4), 2: (1, 1, 4), 3: (1, 2, 4), 4: (1, 3, 4), 5: (5, 0, 1), 6: (6, 0, 1)}


def test_cycle_fails(spark):
    df = spark.createDataFrame([(1, 2), (2, 1)], RUNS)
    with pytest.raises(ValueError):
        runlogs.resolve_lineage(df)


def test_gaps_follow_chains(spark):
    runs = spark.createDataFrame([(1, None), (2, 1)], RUNS)
    log = spark.createDataFrame([(1, 0), (1, 1), (1, 2), (2, 2), (2, 5)], "run_id long, batchId long")
    r = runlogs.batch_gaps(log, runlogs.resolve_lineage(runs)).first()
    assert (r["root_run_id"], r["runs"], r["first_batch"], r["last_batch"], r["logged"], r["distinct_batches"], r["missing"], r["repeated"]) == (
        1, 2, 0, 5, 5, 4, 2, 1)
