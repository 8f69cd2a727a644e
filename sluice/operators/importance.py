"""How much a model's accuracy rests on each feature.

A feature's values are shuffled among all rows, which keeps their distribution
but breaks their tie to the label; what accuracy is lost then was owed to the
feature.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.ranks import with_row_index
from sluice.operators.splits import key_hash


def with_donors(df: DataFrame, key: str, columns: list[str], donor: str = "donor", seed: int = 42) -> DataFrame:
    """``df`` with a struct ``donor``: the ``columns`` of another row, by a random permutation of all rows.

    ``key`` must be unique.  Row i in key order gets the i-th row in the order of
    a seeded hash; both orders are numbered partition by partition."""
    by_key = with_row_index(df, [key], "_i").drop("_i_total")
    drawn = df.select(key_hash(key, seed).alias("_h"), key, F.struct(*columns).alias(donor))
    by_hash = with_row_index(drawn, ["_h", key], "_i").select("_i", donor)
    return by_key.join(by_hash, "_i").drop("_i")


def permutation_losses(model: PipelineModel, df: DataFrame, key: str, features: list[str], label: str, seed: int = 42) -> DataFrame:
    """Per feature: position (from 1), feature, accuracy, shuffled_accuracy, loss, and rank from 1 for the largest loss.

    All shuffled copies of a row are scored in one pass, next to the row itself."""
    rows = with_donors(df.select(key, *features, label), key, features, seed=seed)

    def row(position: int):
        return F.struct(
            F.lit(position).alias("position"),
            *[(F.col("donor")[c] if i == position else F.col(c)).alias(c) for i, c in enumerate(features, 1)],
        )

    copies = rows.select(label, F.explode(F.array(*map(row, range(len(features) + 1)))).alias("r")).select(label, "r.*")
    right = F.avg((F.col("prediction") == F.col(label)).cast("double")).alias("right")
    found = {r.position: r.right for r in model.transform(copies).groupBy("position").agg(right).collect()}
    losses = [(i, c, found[0], found[i], found[0] - found[i]) for i, c in enumerate(features, 1) if found]
    losses.sort(key=lambda r: (-r[-1], r[0]))
    schema = "position int, feature string, accuracy double, shuffled_accuracy double, loss double, rank int"
    return df.sparkSession.createDataFrame([(*r, i) for i, r in enumerate(losses, 1)], schema)
