import hashlib
import math
import random

from pyspark.sql import functions as F

from sluice.llm import clusters
from sluice.llm.clusters import cluster_vectors, whole_components


def plain(rows, k, rounds):
    """The same clustering with Python's numbers, vector by vector."""
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in rows:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = [(key, *nearest(v)[::-1]) for key, v in rows]
    return found, [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]


def test_same_clusters_as_brute_force(spark, monkeypatch):
    monkeypatch.setattr(clusters, "CHUNK", 50)
    rnd = random.Random(3)
    centres = [[rnd.randrange(-40, 40) for _ in range(5)] for _ in range(4)]
    rows = [(i, [x + rnd.randrange(-9, 9) for x in rnd.choice(centres)]) for i in range(400)]
    rows += [(7, rows[7][1]), (1000, [1 << 20, 0, 0, 0, -(1 << 20)])]
    # a clashing column name, and a row without a vector
    df = spark.createDataFrame([(*r, "x") for r in rows] + [(5000, None, "x")], "id long, v array<long>, cluster string").repartition(3)
    got = cluster_vectors(df, "id", "v", dims=5, clusters=6, rounds=3).collect()
    want, digests = plain(rows, 6, 3)
    assert sorted((r.id, r.cluster, r.distance) for r in got) == sorted(want)
    for r in got:
        assert r.centroid_sha256 == digests[r.cluster]
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.inertia == sum(d for _, _, d in want)


def test_components_and_small_tables(spark):
    inf, nan = math.inf, math.nan
    rows = [([0.5, -0.01],), ([1.0],), ([1.0, None],), ([nan, 1.0],), ([inf, 1.0],), (None,), ([0.0, 0.0, 0.0],)]
    df = spark.createDataFrame(rows, "v array<float>")
    assert [r.w for r in df.select(whole_components(F.col("v"), 2, 64).alias("w")).collect()] == [[32, -1], *[None] * 6]
    few = spark.createDataFrame([(None, [3, 4]), (1, [0, 0])], "id long, v array<long>")
    assert {(r.id, r.distance) for r in cluster_vectors(few, "id", "v", 2).collect()} == {(None, 0), (1, 0)}
    assert cluster_vectors(few.limit(0), "id", "v", 2).count() == 0
