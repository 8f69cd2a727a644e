"""Mixing sources to target weights by repeating and thinning documents.

Each source gets a target number of words.  A document of a source whose
target is ``rate`` times its size is taken ``floor(rate)`` times, and once
more with the probability of the remaining fraction, drawn from a seeded hash
of its key: reruns and retried tasks draw the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.frames import WORD, free_name, materialize

SEED = 8


def word_count(text: Column) -> Column:
    """Number of words; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sizes: DataFrame, source: str, weights: list[float]) -> DataFrame:
    """``sizes`` with ``weight``: the weights in turn over the sources in code-point order, null last.

    One row per source passes through one task: sources are the named parts
    of a corpus, not its hosts."""
    order = Window.orderBy(F.col(source).asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    return sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """``sizes`` (with ``size`` and ``weight``) and each source's ``target``.

    ``share`` times the total is dealt out by weight.  No source gets more
    than ``most`` times its size; what is beyond is dealt out again among the
    others until none is above.  If all are full, the rest is not dealt."""
    cap = F.col("size") * F.lit(float(most))
    left, level, full = None, None, 0
    total = sizes.agg(F.sum("size").alias("size")).first().size or 0
    while True:
        capped = F.lit(False) if level is None else F.col("weight") * level >= cap
        now = sizes.agg(
            F.sum(F.when(capped, cap)).alias("filled"),
            F.sum(F.when(~capped, F.col("weight"))).alias("weight"),
            F.count_if(capped).alias("full"),
        ).first()
        left = share * total - (now.filled or 0.0)
        if not now.weight:
            return sizes.withColumn("target", cap)
        if level is not None and now.full == full:
            return sizes.withColumn("target", F.least(F.col("weight") * level, cap))
        level, full = left / now.weight, now.full


def copies(docs: DataFrame, targets: DataFrame, into: str, key: str, text: str, source: str, seed: int) -> DataFrame:
    """``docs`` with a struct ``into``: size, source_size, target and number of copies."""
    s = free_name(docs, "mixed")
    targets = targets.select(F.struct(F.col(source).alias("source"), "size", "target").alias(s))
    rate = F.when(F.col(s).size > 0, F.col(s).target / F.col(s).size).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) / F.lit(float(1 << 53))
    return docs.join(targets, F.col(source).eqNullSafe(F.col(s).source), "left").select(
        *docs.columns,
        F.struct(
            word_count(F.col(text)).alias("size"),
            F.col(s).size.alias("source_size"),
            F.col(s).target.alias("target"),
            (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).alias("copies"),
        ).alias(into),
    )


def plan_mix(
    docs: DataFrame,
    weights: list[float],
    share: float,
    most: float,
    into: str = "mix",
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = SEED,
) -> DataFrame:
    """Every row of ``docs`` with a struct of how often the mix takes it.

    Null texts have size zero.  A null source is a source of its own, the
    last.  Rows that repeat a key are drawn alike.  A source without words has
    target zero and none of its texts is taken."""
    sizes = docs.groupBy(source).agg(F.sum(word_count(F.col(text))).alias("size"))
    targets = source_targets(cyclic_weights(materialize(sizes, "source-sizes"), source, weights), share, most)
    return copies(docs, materialize(targets, "source-targets"), into, key, text, source, seed)


def mix(docs: DataFrame, weights: list[float], share: float, most: float, **names) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as :func:`plan_mix` says."""
    m = free_name(docs, "mix")
    planned = plan_mix(docs, weights, share, most, into=m, **names)
    turn = free_name(planned, "turn")
    return planned.withColumn(turn, F.explode(F.array_repeat(F.lit(1), F.col(m).copies.cast("int")))).select(*docs.columns)
