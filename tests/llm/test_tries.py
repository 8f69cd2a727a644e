import hashlib
import random
from collections import defaultdict

import pytest

from sluice.llm import tries
from sluice.llm.tries import prefix_trie


def plain(conversations):
    """Every node of the trie with its facts, from sets of members."""
    said = {c: tuple((r or "", t or "") for r, t in turns or []) for c, turns in conversations}
    members = defaultdict(list)
    for c in sorted(said):
        for d in range(len(said[c]) + 1):
            members[said[c][:d]].append(c)
    found = []
    for node, own in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(n[: len(m)] == m and len(n) > len(m) for n in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        ends = ",".join(str(c) for c in own if len(said[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found.append((own[0], len(node), parent, len(own), len(children), len(leaves), saved, digest))
    return sorted(found, key=repr)


def test_same_nodes_as_brute_force(spark, monkeypatch):
    monkeypatch.setattr(tries, "FAN_IN", 2)
    monkeypatch.setattr(tries, "RUN_BITS", 2)
    rnd = random.Random(5)
    # Made-up turns, few enough that conversations often begin alike; some are empty, one is long.
    words = [("user", "a"), ("user", "é"), ("assistant", "bb"), (None, "a"), ("user", None), ("use", "ra")]
    rows = [(i, [rnd.choice(words) for _ in range(rnd.randrange(6))]) for i in range(0, 900, 3)]
    rows += [(1000 + i, [("user", "a")] * 3) for i in range(40)] + [(2000, [("user", "a")] * 60), (2001, None)]
    schema = "conv_id long, turns array<struct<role: string, text: string>>, path string"
    df = spark.createDataFrame([(*r, "x") for r in rows] + [(None, [("user", "a")], "x")], schema).repartition(4)
    assert sorted(map(tuple, prefix_trie(df).collect()), key=repr) == plain(rows)
    few = [(5, []), (3, [("user", "a")])]
    assert sorted(map(tuple, prefix_trie(df.sparkSession.createDataFrame([(*r, "") for r in few], schema)).collect()), key=repr) == plain(few)
    assert prefix_trie(df.limit(0)).count() == 0


@pytest.mark.parametrize("a, b, n", [(0, 0, 0), (3, 5, 3), (5, 5, 5)])
def test_shared_turns(a, b, n):
    turn = "0" * tries.STEP
    assert tries.shared(turn * a + "1" * tries.STEP * (a != b), turn * b) == n
