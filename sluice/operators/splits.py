"""Train/test splits that do not depend on partitioning.

* ``keyed_side``: a row trains when ``md5('<seed>:<key>')`` sorts below a
  cut-off, so the split is a pure function of the key.
* ``stratified_split``: exactly ``floor(test_size * n_c + 0.5)`` rows of each
  class go to test, those with the smallest hash.  Rows are bucketed by the
  hash prefix and only the one boundary bucket per class is ranked, so no
  class is ever sorted in a single task.
* ``random_split``: MLlib-style ``randomSplit`` for the trainers, with an
  optional keyed variant.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"


def key_hash(key: Column | str, seed: int = 42) -> Column:
    """Lower-case hex md5 of ``'<seed>:' || key``."""
    col = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), col.cast("string")))


def train_cutoff(train_weight: float) -> str:
    """Four hex digits: hashes below it train.  0.8 gives 'cccc'."""
    return format(int(math.floor(train_weight * 65536)), "04x")


def keyed_side(key: Column | str, weights: tuple[float, float] = (0.8, 0.2), seed: int = 42) -> Column:
    """'train' or 'test' for each row, from its key alone."""
    train_share = weights[0] / (weights[0] + weights[1])
    return F.when(key_hash(key, seed) < F.lit(train_cutoff(train_share)), F.lit(TRAIN)).otherwise(F.lit(TEST))


def keyed_split(df: DataFrame, key: str, weights: tuple[float, float] = (0.8, 0.2), seed: int = 42) -> DataFrame:
    """Append ``side`` computed by :func:`keyed_side`."""
    return df.withColumn("side", keyed_side(key, weights, seed))


def split_counts(df: DataFrame, side: str = "side") -> DataFrame:
    """One row: total, training and test row counts."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(side) == F.lit(TRAIN)).alias("train_rows"),
        F.count_if(F.col(side) == F.lit(TEST)).alias("test_rows"),
    )


def stratified_split(
    df: DataFrame, label: str, key: str, test_size: float = 0.2, seed: int = 42, prefix_chars: int = 4
) -> DataFrame:
    """Append ``side``: per class, the ``floor(test_size * n_c + 0.5)`` rows
    with the smallest (hash, key) are 'test'.  Rows with a null label are dropped."""
    d = (
        df.where(F.col(label).isNotNull())
        .withColumn("_h", key_hash(key, seed))
        .withColumn("_b", F.substring("_h", 1, prefix_chars))
    )
    # At most (classes x 16^prefix_chars) rows, whatever the data size.
    buckets = d.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = (
        buckets.withColumn("_cum", F.sum("_c").over(upto))
        .withColumn("_k", F.floor(F.lit(test_size) * F.sum("_c").over(Window.partitionBy(label)) + F.lit(0.5)))
        .withColumn("_before", F.col("_cum") - F.col("_c"))
    )
    tagged = d.join(buckets.select(label, "_b", "_cum", "_k", "_before"), [label, "_b"])
    decided = tagged.where((F.col("_cum") <= F.col("_k")) | (F.col("_before") >= F.col("_k"))).withColumn(
        "side", F.when(F.col("_cum") <= F.col("_k"), F.lit(TEST)).otherwise(F.lit(TRAIN))
    )
    # Only the boundary bucket of each class needs ranks.
    boundary = tagged.where((F.col("_cum") > F.col("_k")) & (F.col("_before") < F.col("_k")))
    rank = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", key))
    boundary = boundary.withColumn(
        "side", F.when(F.col("_before") + rank <= F.col("_k"), F.lit(TEST)).otherwise(F.lit(TRAIN))
    )
    cols = df.columns + ["side"]
    return decided.select(*cols).unionByName(boundary.select(*cols))


def random_split(df: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Seeded ``randomSplit``: sizes are approximate and depend on partitioning."""
    train, test = df.randomSplit(list(weights), seed=seed)
    return train, test
