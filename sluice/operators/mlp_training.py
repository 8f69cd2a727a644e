"""Data-parallel training of the 16-128-64-32-1 detector network.

Architecture: dense 128, ReLU, batch norm, dropout 0.3; dense 64, ReLU,
batch norm, dropout 0.2; dense 32, ReLU; dense 1, sigmoid.  Loss is binary
cross-entropy, the optimiser Adam (beta 0.9 / 0.999, eps 1e-7), weights
Glorot-uniform.

Each epoch is one Spark job: the current weights and optimiser state are
broadcast, every shard of the (cached, hash-partitioned) training set runs
minibatch Adam over its rows in ``mapInPandas``, and the shards' weights are
averaged by row count (model averaging, McMahan et al. 2017).  Only weights
-- a fixed ~13,000 numbers per shard -- reach the driver.  After each epoch
the batch-norm statistics used for inference are recomputed exactly over
the training set, one aggregation pass per batch-norm layer, and the test
loss and accuracy are computed by Spark over the test set.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.closures import ship_by_value
from sluice.operators.mlp import Layer

HIDDEN = (128, 64, 32)
DROPOUT = (0.3, 0.2)
BN_EPS = 1e-3
ADAM = (0.9, 0.999, 1e-7)
CLIP = 1e-7

PARAM_NAMES = ["W1", "b1", "g1", "be1", "W2", "b2", "g2", "be2", "W3", "b3", "W4", "b4"]


def init_params(n_in: int, seed: int, hidden: tuple[int, int, int] = HIDDEN) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    sizes = [n_in, *hidden, 1]

    def glorot(a, b):
        lim = np.sqrt(6.0 / (a + b))
        return rng.uniform(-lim, lim, size=(a, b)).astype(np.float32)

    p = {}
    for i in range(4):
        p[f"W{i + 1}"] = glorot(sizes[i], sizes[i + 1])
        p[f"b{i + 1}"] = np.zeros(sizes[i + 1], np.float32)
    for i in (1, 2):
        p[f"g{i}"] = np.ones(sizes[i], np.float32)
        p[f"be{i}"] = np.zeros(sizes[i], np.float32)
    return p


def _bn_train(r, g, be):
    mu = r.mean(axis=0)
    var = r.var(axis=0)
    inv = 1.0 / np.sqrt(var + BN_EPS)
    xhat = (r - mu) * inv
    return g * xhat + be, (xhat, inv)


def _bn_back(dy, cache, g):
    xhat, inv = cache
    n = dy.shape[0]
    dg = (dy * xhat).sum(axis=0)
    dbe = dy.sum(axis=0)
    dx = dy * g
    dr = (inv / n) * (n * dx - dx.sum(axis=0) - xhat * (dx * xhat).sum(axis=0))
    return dr, dg, dbe


def loss_and_grads(p: dict, x: np.ndarray, y: np.ndarray, rng: np.random.Generator | None, dropout=DROPOUT):
    """Mean cross-entropy of one minibatch and its gradients (training mode:
    batch statistics, dropout when ``rng`` is given)."""
    n = x.shape[0]
    a1 = x @ p["W1"] + p["b1"]
    r1 = np.maximum(a1, 0)
    y1, c1 = _bn_train(r1, p["g1"], p["be1"])
    m1 = (rng.random(y1.shape) >= dropout[0]) / (1 - dropout[0]) if rng is not None else 1.0
    d1 = y1 * m1
    a2 = d1 @ p["W2"] + p["b2"]
    r2 = np.maximum(a2, 0)
    y2, c2 = _bn_train(r2, p["g2"], p["be2"])
    m2 = (rng.random(y2.shape) >= dropout[1]) / (1 - dropout[1]) if rng is not None else 1.0
    d2 = y2 * m2
    a3 = d2 @ p["W3"] + p["b3"]
    r3 = np.maximum(a3, 0)
    a4 = (r3 @ p["W4"] + p["b4"])[:, 0]
    q = 1.0 / (1.0 + np.exp(-a4))
    qc = np.clip(q, CLIP, 1 - CLIP)
    loss = float(-np.mean(y * np.log(qc) + (1 - y) * np.log(1 - qc)))
    da4 = ((q - y) / n)[:, None]
    g = {"W4": r3.T @ da4, "b4": da4.sum(axis=0)}
    da3 = (da4 @ p["W4"].T) * (a3 > 0)
    g["W3"], g["b3"] = d2.T @ da3, da3.sum(axis=0)
    dy2 = (da3 @ p["W3"].T) * m2
    dr2, g["g2"], g["be2"] = _bn_back(dy2, c2, p["g2"])
    da2 = dr2 * (a2 > 0)
    g["W2"], g["b2"] = d1.T @ da2, da2.sum(axis=0)
    dy1 = (da2 @ p["W2"].T) * m1
    dr1, g["g1"], g["be1"] = _bn_back(dy1, c1, p["g1"])
    da1 = dr1 * (a1 > 0)
    g["W1"], g["b1"] = x.T @ da1, da1.sum(axis=0)
    return loss, g


def adam_step(p: dict, g: dict, m: dict, v: dict, t: int, lr: float) -> None:
    b1, b2, eps = ADAM
    for k in PARAM_NAMES:
        m[k] = b1 * m[k] + (1 - b1) * g[k]
        v[k] = b2 * v[k] + (1 - b2) * g[k] * g[k]
        mhat = m[k] / (1 - b1**t)
        vhat = v[k] / (1 - b2**t)
        p[k] = (p[k] - lr * mhat / (np.sqrt(vhat) + eps)).astype(np.float32)


def _pack(obj) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, **{k: np.asarray(v) for k, v in obj.items()})
    return buf.getvalue()


def _unpack(blob: bytes) -> dict:
    with np.load(io.BytesIO(blob)) as z:
        return {k: z[k] for k in z.files}


def _matrix(pdf: pd.DataFrame, n_in: int) -> tuple[np.ndarray, np.ndarray]:
    x = pdf[[f"x{i}" for i in range(n_in)]].to_numpy(dtype=np.float32)
    y = pdf["y"].to_numpy(dtype=np.float64)
    return x, y


SHUFFLE_WINDOW = 64  # minibatches shuffled together while streaming through a shard


def make_epoch_fn(shared, n_in: int, batch: int, lr: float, seed: int, epoch: int):
    """One epoch of minibatch Adam over a shard, streaming its Arrow batches
    through a shuffle buffer of ``SHUFFLE_WINDOW`` minibatches, so a shard
    never has to fit in memory."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        state = shared.value
        p = {k: state[f"p_{k}"].copy() for k in PARAM_NAMES}
        m = {k: state[f"m_{k}"].copy() for k in PARAM_NAMES}
        v = {k: state[f"v_{k}"].copy() for k in PARAM_NAMES}
        t = int(state["t"])
        rng = np.random.default_rng([seed, epoch, TaskContext.get().partitionId()])
        loss_sum, seen, rows = 0.0, 0, 0
        window = batch * SHUFFLE_WINDOW

        def train_on(xs, ys):
            nonlocal t, loss_sum, seen
            x, y = np.concatenate(xs), np.concatenate(ys)
            order = rng.permutation(len(y))
            # Batch norm needs two rows: a single last one joins the minibatch before it.
            starts = [s for s in range(0, len(y), batch) if s == 0 or len(y) - s > 1]
            for s, end in zip(starts, [*starts[1:], len(y)]):
                idx = order[s:end]
                loss, g = loss_and_grads(p, x[idx], y[idx], rng)
                t += 1
                adam_step(p, g, m, v, t, lr)
                loss_sum += loss * len(idx)
                seen += len(idx)

        xs, ys, held = [], [], 0
        for f in frames:
            if not len(f):
                continue
            x, y = _matrix(f, n_in)
            xs.append(x)
            ys.append(y)
            held += len(y)
            rows += len(y)
            if held >= window:
                train_on(xs, ys)
                xs, ys, held = [], [], 0
        if held:
            train_on(xs, ys)
        if not rows:
            return
        out = {**{f"p_{k}": p[k] for k in PARAM_NAMES}, **{f"m_{k}": m[k] for k in PARAM_NAMES}, **{f"v_{k}": v[k] for k in PARAM_NAMES}}
        yield pd.DataFrame({"blob": [_pack(out)], "rows": [rows], "loss_sum": [loss_sum], "seen": [seen], "t": [t]})

    return run


def make_bn_stats_fn(shared, n_in: int, layer: int):
    """Sums and squared sums of a batch-norm layer's input over a shard,
    earlier batch norms using their population statistics."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = shared.value
        s = ss = None
        n = 0
        for f in frames:
            if not len(f):
                continue
            x, _ = _matrix(f, n_in)
            r = np.maximum(x @ state["W1"] + state["b1"], 0)
            if layer == 2:
                h = state["g1"] * (r - state["mu1"]) / np.sqrt(state["var1"] + BN_EPS) + state["be1"]
                r = np.maximum(h @ state["W2"] + state["b2"], 0)
            r = r.astype(np.float64)
            s = r.sum(axis=0) if s is None else s + r.sum(axis=0)
            ss = (r * r).sum(axis=0) if ss is None else ss + (r * r).sum(axis=0)
            n += len(r)
        if n:
            yield pd.DataFrame({"blob": [_pack({"s": s, "ss": ss})], "rows": [n]})

    return run


BLOB_SCHEMA = "blob binary, rows long, loss_sum double, seen long, t long"
STATS_SCHEMA = "blob binary, rows long"


def inference_layers(p: dict, mu: list, var: list) -> list[Layer]:
    """The trained network in inference form (batch norm on population statistics)."""
    bn1 = (p["g1"], p["be1"], mu[0].astype(np.float32), var[0].astype(np.float32), BN_EPS)
    bn2 = (p["g2"], p["be2"], mu[1].astype(np.float32), var[1].astype(np.float32), BN_EPS)
    return [
        Layer(p["W1"], p["b1"], "relu", bn1),
        Layer(p["W2"], p["b2"], "relu", bn2),
        Layer(p["W3"], p["b3"], "relu", None),
        Layer(p["W4"], p["b4"], "sigmoid", None),
    ]


#: Least rows that a part contributes to each step, which limits the parts that are trained at once.
LEAST_SHARE = 8


def train_network(
    train: DataFrame,
    test: DataFrame,
    features: list[str],
    label: str,
    stats: list[tuple[float, float]],
    epochs: int = 15,
    batch: int = 512,
    lr: float = 1e-3,
    seed: int = 42,
    key: str = "reading_id",
    shards: int | None = None,
):
    """Train on ``train`` (inputs scaled by ``stats``), evaluating on ``test``
    after every epoch.  Returns (history rows, inference layers).

    Rows are dealt to ``shards`` (by default one per core of the cluster, as far as the
    batch allows) by a hash of ``key`` at every size.  All
    shards together see ``batch`` rows per step, each its share of them, and
    their weights are averaged after every epoch."""
    from sluice.operators.mlp import network_udf

    ship_by_value(sys.modules[__name__])
    spark = train.sparkSession
    n_in = len(features)

    def scaled(df):
        cols = [
            ((F.col(c).cast("double") - F.lit(float(mu))) / F.lit(float(sd))).cast("float").alias(f"x{i}")
            for i, (c, (mu, sd)) in enumerate(zip(features, stats))
        ]
        return df.select(*cols, F.col(label).cast("double").alias("y"))

    shards = shards or max(1, min(batch // LEAST_SHARE, train.sparkSession.sparkContext.defaultParallelism))
    spread = train.repartition(shards, F.xxhash64(key))
    data = scaled(spread).persist(StorageLevel.MEMORY_AND_DISK)
    share = max(2, batch // shards)
    test_x = scaled(test).persist(StorageLevel.MEMORY_AND_DISK)
    p = init_params(n_in, seed)
    zeros = {k: np.zeros_like(v) for k, v in p.items()}
    state = {**{f"p_{k}": p[k] for k in PARAM_NAMES}, **{f"m_{k}": zeros[k] for k in PARAM_NAMES}, **{f"v_{k}": zeros[k] for k in PARAM_NAMES}, "t": 0}
    history = []
    net = None
    try:
        for epoch in range(1, epochs + 1):
            shared = spark.sparkContext.broadcast(state)
            outs = data.mapInPandas(make_epoch_fn(shared, n_in, share, lr, seed, epoch), BLOB_SCHEMA).collect()
            shared.unpersist()
            total = sum(r["rows"] for r in outs)
            avg = {}
            for r in outs:
                part = _unpack(r["blob"])
                for k, val in part.items():
                    avg[k] = avg.get(k, 0) + val.astype(np.float64) * (r["rows"] / total)
            state = {k: val.astype(np.float32) for k, val in avg.items()}
            state["t"] = max(r["t"] for r in outs)
            train_loss = sum(r["loss_sum"] for r in outs) / max(1, sum(r["seen"] for r in outs))
            p = {k: state[f"p_{k}"] for k in PARAM_NAMES}
            mu, var = [], []
            for layer in (1, 2):
                bn_state = dict(p)
                if mu:
                    bn_state["mu1"], bn_state["var1"] = mu[0], var[0]
                shared = spark.sparkContext.broadcast(bn_state)
                parts = data.mapInPandas(make_bn_stats_fn(shared, n_in, layer), STATS_SCHEMA).collect()
                shared.unpersist()
                n = sum(r["rows"] for r in parts)
                s = sum(_unpack(r["blob"])["s"] for r in parts)
                ss = sum(_unpack(r["blob"])["ss"] for r in parts)
                mean = s / n
                mu.append(mean)
                var.append(np.maximum(ss / n - mean * mean, 0.0))
            net = inference_layers(p, mu, var)
            q = network_udf(spark, net)(*[F.col(f"x{i}") for i in range(n_in)]).cast("double")
            qc = F.least(F.greatest(q, F.lit(CLIP)), F.lit(1 - CLIP))
            yv = F.col("y")
            ev = test_x.select(
                (-(yv * F.log(qc) + (1 - yv) * F.log(1 - qc))).alias("l"),
                ((F.when(~F.isnan(q) & (q >= 0.5), 1.0).otherwise(0.0)) == yv).cast("double").alias("hit"),
            ).agg(F.avg("l").alias("test_loss"), F.avg("hit").alias("test_accuracy")).first()
            history.append((epoch, float(train_loss), float(ev["test_loss"]), float(ev["test_accuracy"])))
    finally:
        data.unpersist()
        test_x.unpersist()
    return history, net


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("epoch", T.IntegerType()),
        T.StructField("train_loss", T.DoubleType()),
        T.StructField("test_loss", T.DoubleType()),
        T.StructField("test_accuracy", T.DoubleType()),
    ]
)


def layers_table(spark, net: list[Layer], model_id: str) -> DataFrame:
    """The network in the layer layout (one row per dense layer)."""
    from sluice.schema import LAYER_SCHEMA

    rows = []
    for i, layer in enumerate(net):
        bn = layer.bn
        rows.append(
            (
                model_id,
                i + 1,
                int(layer.weights.shape[0]),
                int(layer.weights.shape[1]),
                layer.activation,
                layer.weights.reshape(-1).astype(float).tolist(),
                layer.bias.astype(float).tolist(),
                None if bn is None else bn[0].astype(float).tolist(),
                None if bn is None else bn[1].astype(float).tolist(),
                None if bn is None else bn[2].astype(float).tolist(),
                None if bn is None else bn[3].astype(float).tolist(),
                None if bn is None else float(bn[4]),
            )
        )
    return spark.createDataFrame(rows, LAYER_SCHEMA)
