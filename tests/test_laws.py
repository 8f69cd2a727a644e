"""Laws the jobs promise, checked on the real tables."""

import json
import math

import pytest
from pyspark.sql import functions as F
from sluice.plans import readings


def test_scaler_files_parse_back_to_the_fitted_statistics(spark, sf001):
    fitted = {r["position"]: r for r in readings.fit_scaler(spark, sf001).collect()}
    lines = readings.export_scaler_files(spark, sf001).collect()
    assert sorted((r["stat"], r["line_no"]) for r in lines) == sorted((s, i) for s in ("mean", "std") for i in range(1, 17))
    for r in lines:
        want = fitted[r["line_no"]][r["stat"]]
        assert abs(float(r["text"]) - want) <= 1e-16 * abs(want) * 10
