"""K-means over integer vectors with exact distances from dictionaries of subvectors.

Vectors are cut into blocks of a few components.  Few different subvectors
occur in a block, so each chunk of rows keeps them once, in a dictionary, and
the rows as codes.  A round measures every dictionary entry against all
centroids once; a vector's distance is then a sum of looked-up numbers.  The
codes lose nothing, and all arithmetic is on integers, so results don't depend
on how rows are spread.  The driver holds the centroids only.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.closures import ship_by_value
from sluice.llm.frames import materialize

#: Components per block, and vectors that share dictionaries.
BLOCK, CHUNK = 2, 1 << 15
#: Larger components could overflow a squared distance.
LARGEST = 1 << 26


def whole_components(vector: Column, dims: int, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null unless there are exactly ``dims``, all of them finite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    fine = (F.size(vector) == dims) & F.forall(wide, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(fine, F.transform(wide, lambda x: F.floor(x * scale)))


def first_centroids(vectors: DataFrame, key: str, vector: str, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest SHA-256 of ``seed:key``, in that order (ties by components)."""
    order = F.sha2(F.concat_ws(":", F.lit(seed), F.col(key).cast("string")), 256)
    found = vectors.select(order.alias("order"), F.col(vector).alias("vector")).orderBy("order", "vector").limit(clusters)
    return np.array([r.vector for r in found.collect()], np.int64)


def encode(vectors: DataFrame, key: str, vector: str, dims: int) -> DataFrame:
    """Chunks of vectors: ``keys``, and per block the rows' ``codes`` and the ``entries`` that they stand for."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunk(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            rows = pa.Table.from_batches(parts).combine_chunks()
            keys = rows["key"].combine_chunks()
            values = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(keys), dims)
            if np.abs(values).max() > LARGEST:
                raise ValueError(f"components beyond {LARGEST} would overflow the distances")
            codes, entries = [], []
            for at in range(0, dims, BLOCK):
                block = values[:, at : at + BLOCK]
                # One number per subvector: components are shifted to be positive and joined.
                joined = np.zeros(len(keys), np.int64)
                for column in block.T:
                    joined = (joined << 28) + (column + LARGEST)
                _, first, code = np.unique(joined, return_index=True, return_inverse=True)
                codes.append(code.astype("<u2" if len(first) <= 1 << 16 else "<u4").tobytes())
                entries.append(block[first].astype("<i8").tobytes())
            columns = [pa.ListArray.from_arrays([0, len(keys)], keys), pa.array([codes], pa.list_(pa.binary())), pa.array([entries], pa.list_(pa.binary()))]
            return pa.RecordBatch.from_arrays(columns, names=["keys", "codes", "entries"])

        held, n = [], 0
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                held.append(batch.slice(at, CHUNK))
                n += len(held[-1])
                if n >= CHUNK:
                    yield chunk(held)
                    held, n = [], 0
        if n:
            yield chunk(held)

    kind = vectors.schema[key].dataType.simpleString()
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    return rows.mapInArrow(encoded, f"keys array<{kind}>, codes array<binary>, entries array<binary>")


class Chunk:
    """One row of :func:`encode`, measured against ``centroids``."""

    def __init__(self, codes: list[bytes], entries: list[bytes], centroids: np.ndarray):
        self.entries = [np.frombuffer(e, "<i8").reshape(-1, min(BLOCK, centroids.shape[1] - BLOCK * b)) for b, e in enumerate(entries)]
        self.codes = [np.frombuffer(c, "<u2" if len(e) <= 1 << 16 else "<u4") for c, e in zip(codes, self.entries)]
        distances = np.zeros((len(self.codes[0]), len(centroids)), np.int64)
        for b, (code, entry) in enumerate(zip(self.codes, self.entries)):
            part = centroids[:, BLOCK * b : BLOCK * b + entry.shape[1]]
            distances += ((entry[:, None, :] - part) ** 2).sum(axis=2)[code]
        self.cluster = distances.argmin(axis=1)
        self.distance = distances[np.arange(len(distances)), self.cluster]

    def sums(self, clusters: int) -> np.ndarray:
        """Per cluster: its number of vectors, then the sum of each component."""
        found = [np.bincount(self.cluster, minlength=clusters)[:, None]]
        for code, entry in zip(self.codes, self.entries):
            cell = np.bincount(self.cluster * len(entry) + code, minlength=clusters * len(entry))
            found.append(cell.reshape(clusters, -1) @ entry)
        return np.hstack(found)


def next_centroids(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floor of its vectors' mean; those without vectors stay."""
    k = len(centroids)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, centroids.shape[1] + 1), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                total += Chunk(row["codes"], row["entries"], centroids).sums(k)
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], names=["at", "n"])

    parts = chunks.select("codes", "entries").mapInArrow(summed, "at long, n long")
    total = np.zeros(k * (centroids.shape[1] + 1), np.int64)
    for at, n in parts.groupBy("at").agg(F.sum("n")).collect():
        total[at] = n
    total = total.reshape(k, -1)
    return np.where(total[:, :1] > 0, total[:, 1:] // np.maximum(total[:, :1], 1), centroids)


def assign(chunks: DataFrame, centroids: np.ndarray, kind: str) -> DataFrame:
    """(key, cluster, distance) of every vector."""

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.select(["codes", "entries"]).to_pylist()):
                found = Chunk(row["codes"], row["entries"], centroids)
                columns = [batch["keys"][i].values, pa.array(found.cluster.astype(np.int32)), pa.array(found.distance)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "cluster", "distance"])

    return chunks.mapInArrow(assigned, f"key {kind}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, key: str, vector: str, dims: int, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """One row per vector: ``key``, cluster, distance (squared), cluster_inertia, inertia, centroid_sha256.

    ``vector`` holds ``dims`` whole numbers; rows where it is null take no part,
    and other columns are ignored.  Repeated rows each count; of equally near
    centroids the first wins.  With fewer vectors than ``clusters``, each one
    starts a cluster; an empty table gives no rows.  Of a centroid, the digest
    covers its components as decimal numbers, joined by commas."""
    vectors = vectors.filter(F.col(vector).isNotNull())
    kind = vectors.schema[key].dataType.simpleString()
    centroids = first_centroids(vectors, key, vector, clusters, seed)
    if not len(centroids):
        centroids = np.zeros((1, dims), np.int64)
    chunks = materialize(encode(vectors, key, vector, dims), "vector-chunks")
    for _ in range(rounds):
        centroids = next_centroids(chunks, centroids)
    found = materialize(assign(chunks, centroids, kind), "vector-clusters")
    spread = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(c, n, sum(spread.values()), digest[c]) for c, n in spread.items()]
    table = vectors.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # At most ``clusters`` rows.
    return found.join(F.broadcast(table), "cluster").select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


ship_by_value(sys.modules[__name__])
