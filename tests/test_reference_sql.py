"""Every job that has reference SQL returns the same rows as DuckDB."""

import pytest

from compare import assert_same
from sluice.plans import logs, outputs, readings


FLOAT_CASES = {
    "accuracy_differences": (outputs.accuracy_differences, outputs.ACCURACY_DIFFERENCES_SQL),
    "fit_scaler": (readings.fit_scaler, readings.FIT_SCALER_SQL),
    "feature_profile": (readings.feature_profile, readings.FEATURE_PROFILE_SQL),
    "summarize_resources": (logs.summarize_resources, logs.SUMMARIZE_RESOURCES_SQL),
    "log_loss_per_run": (outputs.log_loss_per_run, outputs.LOG_LOSS_PER_RUN_SQL),
    "calibration_bins_per_run": (outputs.calibration_bins_per_run, outputs.CALIBRATION_BINS_PER_RUN_SQL),
    "normalize_resources": (logs.normalize_resources, logs.NORMALIZE_RESOURCES_SQL),
    "batch_resource_join": (logs.batch_resource_join, logs.BATCH_RESOURCE_JOIN_SQL),
}


@pytest.mark.parametrize("name", sorted(FLOAT_CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_float_aggregates_match_reference_sql(spark, data_dir, name, folder):
    """Sums of doubles depend on their order, so these compare to 1e-9 relative."""
    job, sql = FLOAT_CASES[name]
    root = str(data_dir / folder)
    assert_same(job(spark, root), sql, root, rel=1e-9)
