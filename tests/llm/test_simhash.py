import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from sluice.llm import simhash
from sluice.llm.components import connected_components


def plain_print(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or [" ".join(words)]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_prints_and_components_equal_brute_force(spark):
    rnd = random.Random(1)
    texts = [None, "", "One", "one", "É a", "two words"]
    for _ in range(12):
        words = [f"W{rnd.randrange(500)}" for _ in range(150)]
        for _ in range(8):
            copy = list(words)
            for _ in range(rnd.randrange(3)):
                copy[rnd.randrange(150)] = "changed"
            texts.append(" ".join(copy))
    rows = [(i + 10, t, "x") for i, t in enumerate(texts)] + [(12, "One", "x"), (None, texts[-1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    prints = {i + 10: plain_print(t) for i, t in enumerate(texts)}
    close = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert any(prints[a] != prints[b] for a, b in close)
    want = plain_components(prints, close)
    for r in found:
        if r.doc_id is not None:
            assert (r.print % (1 << 64), r.component) == (prints[r.doc_id], want[r.doc_id])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.filter("doc_id is not null").collect()) == sorted(set(want.values()))


def test_rows_that_share_a_key_lose_no_group(spark):
    rows = [(1, "one text"), (2, "one text"), (2, "another"), (3, "another"), (4, "third"), (4, "third"), (4, "fourth"), (5, "fifth")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == [(1, "one text"), (2, "another"), (4, "fourth"), (4, "third"), (5, "fifth")]


@pytest.mark.parametrize("block", [16, 4096])
def test_dense_groups_stay_connected_in_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rnd = random.Random(2)
    prints = set()
    for _ in range(3):
        at = rnd.getrandbits(64)
        for _ in range(150):
            at ^= 1 << rnd.randrange(12)
            prints.add(at ^ (rnd.getrandbits(1) << 40))
    prints |= {rnd.getrandbits(64) for _ in range(200)}
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    found = simhash.links(spark.createDataFrame([(p,) for p in signed], "print long"), 3).collect()
    pairs = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) % (1 << 64)).bit_count() <= 3]
    assert plain_components(signed, found) == plain_components(signed, pairs)


@pytest.mark.parametrize("n", [10, 10**7, 10**10])
def test_masks_find_every_close_pair(n):
    rnd = random.Random(3)
    masks = simhash.block_masks(3, n)
    for _ in range(2000):
        flips = sum(1 << b for b in rnd.sample(range(64), 3))
        assert any(flips & (m % (1 << 64)) == 0 for m in masks)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(7, 7), (None, 3), (5, 100)]
    out = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = plain_components({x for e in edges[:-3] for x in e}, edges[:-3] + [(5, 100)])
    assert {r.node: r.root for r in out} == want and len(out) == len(want)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0 and simhash.drop_near_duplicates(docs).count() == 0
