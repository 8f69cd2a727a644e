"""Calibrated probabilities against pool-adjacent-violators in plain Python."""

import json
from collections import defaultdict

import numpy as np
import pytest

from sluice.plans.outputs import calibrate_attack_probability


def fitted(rows):
    """The least-squares function that never falls, as points of (p, value)."""
    blocks = []
    for p in sorted({p for p, _ in rows}):
        labels = [label for q, label in rows if q == p]
        blocks.append([sum(labels), len(labels), [p]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, ps = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + ps]
    return [(p, total / n) for total, n, ps in blocks for p in ps]


def test_newest_outputs_are_calibrated_by_the_older_ones(spark, sf001):
    models = {r.run_id: r.model_id for r in spark.read.parquet(f"{sf001}/stream_runs.parquet").collect()}
    first = {}
    for r in spark.read.parquet(f"{sf001}/routed_outputs.parquet").collect():
        v = json.loads(r.value)
        if r.run_id in models and v.get("probability") and v.get("label") in (0.0, 1.0) and isinstance(p := v["probability"]["values"][1], float) and p == p:
            row = (r.timestamp, r.topic, r.partition, r.offset, p, v["label"])
            first[r.run_id, r.value] = min(first.get((r.run_id, r.value), row), row)
    rows = defaultdict(list)
    for (run, _), row in first.items():
        rows[models[run]].append(row)
    want = {}
    for model, own in rows.items():
        own.sort()
        cut = len(own) - len(own) // 5
        x, y = zip(*fitted([r[4:] for r in own[:cut]]))
        want |= {(model, *r[1:4]): (r[4], np.interp(r[4], x, y)) for r in own[cut:]}
    got = {(r.model_id, r.topic, r.partition, r.offset): (r.p, r.calibrated) for r in calibrate_attack_probability(spark, sf001).collect()}
    assert got.keys() == want.keys() and want
    for k, (p, calibrated) in want.items():
        assert got[k] == (p, pytest.approx(calibrated, abs=1e-9))
