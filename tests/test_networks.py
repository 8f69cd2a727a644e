"""Network scoring: backends agree, folding preserves outputs, gradients are right."""

import numpy as np
from pyspark.sql import functions as F
from sluice.operators import mlp_training
from sluice.plans import networks


def _layers(spark, data_dir):
    return spark.read.parquet(str(data_dir / "sf0.01" / "mlp_layers.parquet"))


def test_backend_parity_job(spark, sf001):
    r = networks.backend_parity(spark, sf001).first()
    assert r["messages"] > 0 and r["max_abs_diff"] <= 1e-5


def test_folded_scores_match_unfolded_scores(spark, sf001):
    a = networks.score_readings_mlp(spark, sf001).withColumnRenamed("p", "pa").withColumnRenamed("prediction", "ya")
    b = networks.score_readings_folded_mlp(spark, sf001)
    j = a.join(b, "reading_id")
    assert j.count() == a.count()
    worst = j.select(F.max(F.when(F.isnan("pa") & F.isnan("p"), 0.0).otherwise(F.abs(F.col("pa") - F.col("p"))))).first()[0]
    assert worst <= 1e-5


def test_gradient_check():
    rng = np.random.default_rng(0)
    p = {k: v.astype(np.float64) for k, v in mlp_training.init_params(5, 1, (7, 6, 4)).items()}
    p["g1"] = rng.uniform(0.5, 1.5, 7)
    p["be1"] = rng.normal(size=7) * 0.1
    x = rng.normal(size=(9, 5))
    y = (rng.random(9) > 0.5).astype(float)
    _, g = mlp_training.loss_and_grads(p, x, y, None)
    for k in mlp_training.PARAM_NAMES:
        flat = p[k].reshape(-1)
        for i in range(0, flat.size, max(1, flat.size // 7)):
            old = flat[i]
            flat[i] = old + 1e-6
            lp, _ = mlp_training.loss_and_grads(p, x, y, None)
            flat[i] = old - 1e-6
            lm, _ = mlp_training.loss_and_grads(p, x, y, None)
            flat[i] = old
            num = (lp - lm) / 2e-6
            assert abs(num - g[k].reshape(-1)[i]) <= 1e-5 * max(1.0, abs(num))
