import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm.neighbours import nearest

COLUMNS = "vec_id long, embedding array<double>, score int"


def brute(rows, k):
    table = {i: np.array(v, float) for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    table = {i: v for i, v in table.items() if len(v) == 16}
    out = {}
    for q in table:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(table[q], v)), i) for i, v in table.items() if i != q)
            out[q] = [(i, -s) for s, i in scores[:k]]
    return out


@pytest.mark.parametrize("spread", [0.0, 1.5])
def test_recall_and_exact_scores(spark, spread):
    random = np.random.default_rng(5)
    data = random.standard_normal((3000, 16)) * np.exp(spread * random.standard_normal((3000, 1)))
    data[100:400] = data[100]  # many equal vectors: ties go to the smaller id
    rows = [(i, v.tolist(), 0) for i, v in enumerate(data)]
    rows += [(3000, None, 0), (3020, [0.0] * 16, 0), (3040, [float("nan")] * 16, 0), (3060, [None] * 16, 0), (3080, [1.0], 0), (None, [1.0] * 16, 0)]
    rows.append(rows[20])
    got = nearest(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % 20 == 0).toPandas()
    want = brute(rows[:-1], 20)
    assert set(got.query_id) == set(want) and (got.groupby("query_id").size() == 20).all()
    hits = 0
    for q, own in got.sort_values("rank").groupby("query_id"):
        assert own["rank"].tolist() == list(range(1, 21)) and own.vec_id.is_unique
        assert list(zip(-own.score, own.vec_id)) == sorted(zip(-own.score, own.vec_id))
        exact = dict(want[q])
        assert all(s == pytest.approx(exact[i], rel=1e-12) for i, s in zip(own.vec_id, own.score) if i in exact)
        hits += len(set(own.vec_id) & set(exact))
    assert hits >= 0.9 * 20 * len(want)


def test_scattered_vectors_among_clusters_find_theirs(spark):
    random = np.random.default_rng(8)
    clusters = np.repeat(random.standard_normal((80, 16)), 100, axis=0) + 0.05 * random.standard_normal((8000, 16))
    data = np.concatenate([random.standard_normal((2000, 16)), clusters])
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(data)]
    got = nearest(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % 20 == 0).toPandas()
    scores = data[::20] @ data.T
    scores[np.arange(500), np.arange(0, 10_000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    hit = np.array([len(set(best[q // 20]) & set(own.vec_id)) / 20 for q, own in got.groupby("query_id")])
    assert hit[:100].mean() >= 0.9 and hit[100:].mean() >= 0.9


def test_few_vectors_are_all_returned(spark):
    rows = [(i, np.eye(16)[i % 16].tolist(), 0) for i in range(7)]
    got = nearest(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % 20 == 0).collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in sorted(got)] == [(0, i, i) for i in range(1, 7)]
    assert nearest(spark.createDataFrame([], COLUMNS), F.col("vec_id") % 20 == 0).count() == 0
    assert nearest(spark.createDataFrame(rows[:1], COLUMNS), F.col("vec_id") % 20 == 0).count() == 0
