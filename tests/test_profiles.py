"""Profiles and drift: population stability against a NumPy computation."""

import math

import numpy as np

from sluice.operators import profiles


def test_population_stability_matches_numpy(spark):
    rng = np.random.default_rng(0)
    train = [(float(v),) for v in rng.integers(0, 20, 2000)]
    stream = [(float(v),) for v in rng.integers(5, 25, 1500)] + [(float("nan"),), (None,)]
    a = spark.createDataFrame(train, "x double")
    b = spark.createDataFrame(stream, "x double")
    got = profiles.population_stability(a, b, ["x"]).first()
    cuts = a.agg(profiles.F.percentile_approx("x", [i / 10 for i in range(1, 10)], 10000)).first()[0]
    edges = [-math.inf] + sorted(set(cuts)) + [math.inf]

    def shares(values):
        v = np.array([x for (x,) in values if x is not None and not math.isnan(x)])
        idx = np.searchsorted(edges, v, side="right") - 1
        idx = np.minimum(idx, len(edges) - 2)
        return np.bincount(idx, minlength=len(edges) - 1) / len(v)

    t, s = np.maximum(shares(train), 1e-4), np.maximum(shares(stream), 1e-4)
    assert math.isclose(got["psi"], float(np.sum((s - t) * np.log(s / t))), rel_tol=1e-9)
    same = profiles.population_stability(a, a, ["x"]).first()
    assert abs(same["psi"]) < 1e-12
