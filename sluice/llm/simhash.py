"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits: the majority vote, bit by bit, over the hashes of
the text's word shingles.  Two texts are linked if their fingerprints differ
in at most ``distance`` bits.

Links are found without comparing all pairs.  Fingerprints within
``distance`` bits agree on all but ``distance`` of any set of bit blocks, so
only fingerprints that agree on such a choice of blocks meet.  Those that
meet are looked up in a table of their Hamming distances to reference
fingerprints (pivots): by the triangle inequality a pair whose distances to
any pivot differ by more than ``distance`` is no link.  What is left is
verified bit by bit.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.closures import ship_by_value
from sluice.llm.components import connected_components
from sluice.llm.frames import free_name, materialize

SEED = 42
PIVOTS = np.array([xxhash.xxh64_intdigest(b"pivot %d" % i, SEED) for i in range(12)], np.uint64)
#: Most fingerprints of one group that are compared in one piece; larger groups are cut into pairs of blocks.
BLOCK = 4096


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Fingerprint of a UTF-8 text; zero if it has no words.

    A-Z is lower-cased, words are separated by ASCII white space, shingles
    count as often as they occur, and a text of fewer words is one shingle."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    votes, n = np.zeros(64, np.int64), len(words) - shingle + 1
    for at in range(0, n, 1 << 16):
        part = words[at : at + (1 << 16) + shingle - 1]
        grams = map(b" ".join, zip(*(part[k:] for k in range(shingle))))
        hashes = np.array([xxhash.xxh64_intdigest(g, SEED) for g in grams], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def fingerprint_column(text: Column, shingle: int) -> Column:
    """Fingerprints as signed 64-bit integers."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text.cast("binary"))


def block_masks(distance: int, n: int) -> list[int]:
    """Masks of which two fingerprints within ``distance`` bits agree on at least one.

    64 bits are cut into blocks and each mask leaves ``distance`` of them
    out.  More blocks give longer keys and more masks; the number follows
    the count ``n`` of fingerprints, so that few of them meet by chance."""
    blocks = distance + 1
    while blocks < distance + 4 and n > 1 << (64 - 64 * distance // blocks + 6):
        blocks += 1
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    masks = [sum(c) for c in combinations(parts, blocks - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def roots_of(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index that each of ``n`` items reaches over the links (a, b)."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return root


def link_block(cell: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (as a forest: print, smallest-index print it reaches) between prints of equal ``cell``."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    order = np.lexsort((table[:, 0], cell))
    cell, prints, table = cell[order], prints[order], table[order]
    root = np.arange(len(prints))
    left, step, found, held = np.arange(len(prints) - 1), 1, [], 0
    while len(left):
        # Sorted by the first pivot: once it tells a neighbour apart, all later ones are too far as well.
        left = left[left + step < len(prints)]
        right = left + step
        near = (cell[left] == cell[right]) & (table[right, 0] - table[left, 0] <= distance)
        left, right = left[near], right[near]
        a, b = left, right
        for k in range(1, len(PIVOTS)):
            close = np.abs(table[a, k] - table[b, k]) <= distance
            a, b = a[close], b[close]
        linked = np.bitwise_count(prints[a] ^ prints[b]) <= distance
        found.append((a[linked], b[linked]))
        held += int(linked.sum())
        step += 1
        if held > 1 << 20 or not len(left):
            a, b = (np.concatenate(x) for x in zip(*found))
            root = roots_of(len(prints), np.concatenate([a, np.arange(len(prints))]), np.concatenate([b, root]))
            found, held = [], 0
    other = root != np.arange(len(prints))
    return prints[other], prints[root[other]]


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``prints`` within ``distance`` bits.

    Links that follow from others of the same group are left out, so a dense
    group gives as many rows as it has members, not their square."""
    n = prints.count()
    masks = block_masks(distance, n)
    keyed = prints.select(
        F.col("print"),
        F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])).alias("key"),
    )
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("print", F.lit(SEED)), F.col("blocks")).cast("int")
    met = keyed.join(sizes.select("key", blocks.alias("blocks")), "key").withColumn("own", own)
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.xxhash64("key", F.least(other, F.col("own")), F.greatest(other, F.col("own"))),
    )
    cells = met.select("print", F.explode(F.when(F.col("blocks") == 1, F.array("key")).otherwise(pairs)).alias("cell"))

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            rest.append((batch["cell"].to_numpy(), batch["print"].to_numpy().view(np.uint64)))
            cell = np.concatenate([c for c, _ in rest])
            value = np.concatenate([v for _, v in rest])
            whole = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0  # the last cell may go on
            rest = [(cell[whole:], value[whole:])]
            if whole:
                a, b = link_block(cell[:whole], value[:whole], distance)
                yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})
        if rest and len(rest[0][0]):
            a, b = link_block(*rest[0], distance)
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(linked, "a long, b long")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``print`` (signed), ``root`` and ``component``.

    ``root`` is the smallest fingerprint that the text reaches over links, and
    ``component`` the smallest key.
    Null and empty texts have fingerprint zero and are linked like any other;
    rows with a null key take part, but name no component unless all of its
    rows lack a key, which makes it null.  Other columns are ignored."""
    prints = materialize(
        docs.select(F.col(key).alias("key"), fingerprint_column(F.col(text), shingle).alias("print")), "fingerprints"
    )
    groups = materialize(prints.groupBy("print").agg(F.min("key").alias("least")), "fingerprint-groups")
    roots = connected_components(links(groups.select("print"), distance))
    rooted = groups.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print")
    )
    least = rooted.groupBy("root").agg(F.min("least").alias("component"))
    component = materialize(rooted.join(least, "root").select("print", "root", "component"), "fingerprint-components")
    return prints.join(component, "print").select(F.col("key").alias(key), "print", "root", "component")


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that of the smallest key.

    Rows that share a key may have different texts: each group is judged by
    itself, and of several rows with its smallest key one stays, that of the
    smallest fingerprint.  Rows without a key can't be told apart by it and
    all stay."""
    found = near_duplicates(docs, key, text, shingle, distance)
    k, p, row = free_name(docs, "kept"), free_name(docs, "print"), free_name(docs, "row")
    keys = found.filter(F.col(key).isNotNull()).select(F.col(key).alias(k), "print", "root", (F.col(key) == F.col("component")).alias("first"))
    # Nearly all keys have one row, which the key alone tells to keep or to drop.
    verdicts = keys.groupBy(k).agg(F.count(F.lit(1)).alias(row), F.bool_or("first").alias("first")).filter(f"not first or {row} > 1")
    verdicts = materialize(verdicts, "near-duplicates")
    left = docs.join(verdicts, F.col(key) == F.col(k), "left_anti")
    repeated = verdicts.filter("first").select(k)
    if repeated.isEmpty():
        return left
    repeated = keys.filter("first").join(repeated, k).groupBy(k, "root").agg(F.min("print").alias(p)).drop("root")
    once = docs.join(repeated, F.col(key) == F.col(k)).filter(fingerprint_column(F.col(text), shingle) == F.col(p))
    once = once.groupBy(k, p).agg(F.first(F.struct(*docs.columns)).alias(row)).select(f"{row}.*")
    return left.unionByName(once)


ship_by_value(sys.modules[__name__])
