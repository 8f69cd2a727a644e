"""Approximate nearest neighbours by multi-probe p-stable hashing.

Vectors are mapped to the unit sphere such that the largest inner product is
the smallest distance: each is divided by the largest norm among vectors of
about its length and gets one more component that fills it up to length one.
A hash table cuts several random projections into cells of equal width.  A
query visits the bucket it falls into and then perturbed ones, in the order of
the estimated chance that a near neighbour lies there, until those chances add
up to ``TABLE_SUCCESS``.  Candidates of all tables are ranked by their exact
inner product.  How near a neighbour is gets estimated from a sample; a query
whose neighbours turn out to be farther away searches again for its own distance.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.closures import ship_by_value
from sluice.llm.frames import materialize

TABLES, PROJECTIONS, CELLS, WIDTH = 2, 6, 4, 1.2
#: Chance of finding a neighbour in one table; two tables miss it with the square of the rest.
TABLE_SUCCESS = 0.8
#: Vectors that the similarity of a near neighbour is estimated from.
SAMPLE = 2000
#: Nearest vectors of the sample that tell how their number grows with distance.
NEAR = 10
#: Most vectors and queries that meet in one task.
POINTS, QUERIES = 16_384, 4_096
BUCKETS = CELLS**PROJECTIONS


def usable(vector: Column) -> Column:
    """True for vectors with finite components, not all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def norm(vector: Column) -> Column:
    """Euclidean length, without overflow on the way."""
    largest = F.array_max(F.transform(vector, F.abs))
    return largest * F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, x: s + F.pow(x / largest, 2)))


def projections(table: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Random directions of one table, and where their cells begin."""
    random = np.random.default_rng([table, size])
    first = random.uniform(-1, 0, PROJECTIONS) * WIDTH
    edges = first[:, None] + WIDTH * np.arange(CELLS - 1)[None, :] - WIDTH * (CELLS - 3) / 2
    return random.standard_normal((size, PROJECTIONS)), edges


def bucket_of(sphere: np.ndarray, table: int) -> np.ndarray:
    """Bucket numbers of points on the sphere."""
    directions, edges = projections(table, sphere.shape[1])
    cells = (sphere @ directions)[:, :, None] >= edges[None, :, :]
    return cells.sum(2) @ CELLS ** np.arange(PROJECTIONS)


def chances(sphere: np.ndarray, table: int, similarity: np.ndarray) -> np.ndarray:
    """For each query and bucket, the chance that a point of the query's ``similarity`` lies there.

    On the sphere, a neighbour's projection is normal around ``similarity``
    times the query's."""
    directions, edges = projections(table, sphere.shape[1])
    centre = similarity[:, None] * (sphere @ directions)
    spread = np.sqrt(2 * np.maximum(1 - similarity**2, 1e-6))[:, None, None]
    below = 0.5 * (1 + _erf((edges[None, :, :] - centre[:, :, None]) / spread))
    ends = np.concatenate([np.zeros((*centre.shape, 1)), below, np.ones((*centre.shape, 1))], axis=2)
    cells = np.diff(ends, axis=2)
    out = np.ones((len(sphere), 1))
    for k in range(PROJECTIONS):
        out = (cells[:, k, :, None] * out[:, None, :]).reshape(len(sphere), -1)
    return out


def _erf(x: np.ndarray) -> np.ndarray:
    return np.vectorize(math.erf, otypes=[float])(x)


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.float64)


def _on_sphere(vectors: np.ndarray, scale: np.ndarray) -> np.ndarray:
    short = vectors / scale[:, None]
    return np.hstack([short, np.sqrt(np.maximum(1 - (short**2).sum(1, keepdims=True), 0))])


def _similarity(sample: pd.DataFrame, n: int, k: int) -> float:
    """Inner product on the sphere that most queries' ``k``-th neighbour among ``n`` reaches.

    A large table has nearer neighbours than any sample.  Around a query, the
    number of vectors grows as a power of the distance; the sample's nearest
    vectors give that power, and it leads on to smaller distances."""
    if len(sample) < 2:
        return 0.0
    vectors, scale = _stack(sample["vector"]), sample["scale"].to_numpy()
    points = _on_sphere(vectors, scale)
    queries = _on_sphere(vectors[:300], sample["norm"].to_numpy()[:300])
    found = queries @ points.T
    found[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    rank = k * len(sample) / n
    nearest = min(max(round(rank), NEAR), len(sample) - 1)
    distance = np.sqrt(np.maximum(2 + 2 * np.sort(-found, axis=1)[:, :nearest], 1e-12))
    at = distance[:, min(max(1, round(rank)), nearest) - 1]
    if rank < 1 and nearest > 1:
        at = at * rank ** np.log(distance[:, -1:] / distance[:, :-1]).mean(1)
    return float(np.clip(np.quantile(1 - at**2 / 2, 0.25), 0.0, 0.999))


def _rank(points: pd.DataFrame, queries: pd.DataFrame, table: int, k: int) -> pd.DataFrame:
    """The ``k`` best of the points whose buckets each query visits."""
    ids, vectors, bucket = points["id"].to_numpy(), _stack(points["vector"]), points["bucket"].to_numpy()
    largest = np.sqrt((vectors**2).sum(1)).max()
    out = []
    for at in range(0, len(queries), 256):
        part = queries.iloc[at : at + 256]
        own, wanted = part["id"].to_numpy(), _stack(part["vector"])
        lengths = part["norm"].to_numpy()
        visited = chances(_on_sphere(wanted, lengths), table, part["similarity"].to_numpy()) >= part["least"].to_numpy()[:, None]
        rough = wanted @ vectors.T
        rough[~visited[:, bucket] | (own[:, None] == ids[None, :])] = -np.inf
        last = min(k, len(ids)) - 1
        kth = -np.partition(-rough, last, axis=1)[:, last]
        # A matrix product rounds each pair in its own way; what comes close is added up in one fixed order.
        q, p = np.nonzero((rough >= (kth - 1e-9 * lengths * largest)[:, None]) & (rough > -np.inf))
        score = np.zeros(len(q))
        for j in range(vectors.shape[1]):
            score += wanted[q, j] * vectors[p, j]
        order = np.lexsort((ids[p], -score, q))
        q, p, score = q[order], p[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        best = place < k
        out.append(pd.DataFrame({"query_id": own[q[best]], "vec_id": ids[p[best]], "score": score[best]}))
    return pd.concat(out)


def _search(points: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score) of the best candidates of each group of buckets.

    Each query has the ``similarity`` of the neighbours that it looks for and
    its chance of ``success`` in one table; 1 visits all buckets."""
    n = points.count()
    width = max(1, BUCKETS // max(1, n // POINTS))  # buckets of one group

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sphere = _on_sphere(_stack(batch["vector"]), batch["scale"].to_numpy())
            for table in range(TABLES):
                bucket = bucket_of(sphere, table)
                yield pd.DataFrame({"id": batch["id"], "vector": batch["vector"], "cell": table, "bucket": bucket, "part": bucket // width})

    def probed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                sphere = _on_sphere(_stack(part["vector"]), part["norm"].to_numpy())
                similarity, success = part["similarity"].to_numpy(), part["success"].to_numpy()
                for table in range(TABLES):
                    chance = chances(sphere, table, similarity)
                    ordered = -np.sort(-chance, axis=1)
                    count = (np.cumsum(ordered, axis=1) < success[:, None]).sum(1)
                    least = np.where(success < 1, ordered[np.arange(len(part)), np.minimum(count, BUCKETS - 1)], 0.0)
                    groups = [np.unique(np.nonzero(c >= m)[0] // width) for c, m in zip(chance, least)]
                    yield part[["id", "vector", "norm", "similarity"]].assign(cell=table, least=least, parts=groups)

    stored = points.select("id", "vector", "scale").mapInPandas(hashed, "id long, vector array<double>, cell long, bucket long, part long")
    stored = materialize(stored, "hashed-vectors")
    asked = queries.select("id", "vector", "norm", "similarity", "success").mapInPandas(
        probed, "id long, vector array<double>, norm double, similarity double, cell long, least double, parts array<long>"
    )
    asked = materialize(asked, "probes").withColumn("part", F.explode("parts")).drop("parts")
    # At most TABLES * BUCKETS groups.  Large ones are cut into blocks, and every block of queries meets every block of points.
    sizes = stored.groupBy("cell", "part").agg(F.ceil(F.count(F.lit(1)) / POINTS).alias("point_blocks"))
    sizes = sizes.join(asked.groupBy("cell", "part").agg(F.ceil(F.count(F.lit(1)) / QUERIES).alias("query_blocks")), ["cell", "part"])
    sizes = F.broadcast(materialize(sizes, "probe-groups"))
    spread = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks))
    each = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    stored = stored.join(sizes, ["cell", "part"]).withColumn("p", spread("point_blocks")).withColumn("q", each("query_blocks"))
    asked = asked.join(sizes, ["cell", "part"]).withColumn("q", spread("query_blocks")).withColumn("p", each("point_blocks"))

    def ranked(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(points) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _rank(points, queries, int(points["cell"].iloc[0]), k)

    keys = ["cell", "part", "p", "q"]
    stored, asked = stored.select(*keys, "id", "vector", "bucket"), asked.select(*keys, "id", "vector", "norm", "similarity", "least")
    return stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(ranked, "query_id long, vec_id long, score double")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding", success: float = TABLE_SUCCESS
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` largest inner products found.

    Queries are the rows for which ``is_query`` holds; their own key is no
    candidate.  Equal scores go by the smaller key.  Vectors that are null,
    zero, or hold null or non-finite components take no part, nor do those
    of another length than most, nor rows without a key.  Rows that repeat a
    key and vector count once.  A query whose ``k``-th find is less similar than
    most searches again for neighbours as far away as that.  One that found
    fewer than ``k`` searches all buckets, so it gets every candidate if there
    are no more."""
    rows = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    rows = rows.filter(F.col("id").isNotNull() & usable(F.col("vector"))).dropDuplicates(["id", "vector"])
    rows = rows.withColumn("norm", norm(F.col("vector"))).withColumn("band", F.floor(F.log2("norm") + 0.5))
    rows = materialize(rows, "vectors")
    length = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], empty)
    rows = rows.filter(F.size("vector") == length["size"])
    # One row for each power of two among the norms.
    scales = F.broadcast(rows.groupBy("band").agg(F.max("norm").alias("scale")))
    points = rows.join(scales, "band")
    queries = points.filter("asks")
    n = length["count"]
    sample = points.orderBy(F.xxhash64("id")).limit(SAMPLE).toPandas()
    similarity = _similarity(sample, n, k)
    queries = queries.withColumns({"similarity": F.lit(similarity), "success": F.lit(float(success))})
    found = materialize(_best(_search(points, queries, k), k), "neighbours")
    reached = found.groupBy(F.col("query_id").alias("id")).agg(F.count(F.lit(1)).alias("count"), F.min("score").alias("kth"))
    # The k-th true neighbour is at least as near as the k-th found; the largest scale gives the least similarity it can have.
    own = F.greatest(F.lit(0.0), F.col("kth") / F.col("norm") / F.col("widest"))
    few = F.coalesce(F.col("count"), F.lit(0)) < min(k, n - 1)
    again = queries.join(reached, "id", "left").crossJoin(F.broadcast(scales.agg(F.max("scale").alias("widest"))))
    again = again.filter(few | (own < F.col("similarity"))).withColumns(
        {"similarity": F.when(few, 0.0).otherwise(own), "success": F.when(few, 1.0).otherwise(F.col("success"))}
    )
    again = materialize(again.select(*queries.columns), "far-queries")
    if not again.isEmpty():
        found = _best(found.drop("rank").unionByName(_search(points, again, k)), k)
    return found.select("query_id", "rank", "vec_id", "score")


ship_by_value(sys.modules[__name__])
