"""The prefix trie of conversations: which of them begin with the same turns.

Every conversation is a path of turn digests.  In sorted order, conversations
that share their first turns are neighbours, so the lengths that neighbours
share tell the whole trie.  Each partition joins its paths by union-find over
these lengths, longest first; what is joined at a depth is a node there.

Only prefixes of a partition's first and last path can reach into other
partitions.  They are left open: the partition's forest is contracted to
these prefixes, each with what hangs on it, and a next pass over far fewer
partitions joins them in the same way, until a single partition is left.
"""

from __future__ import annotations

import hashlib
import math
import sys
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.closures import ship_by_value
from sluice.llm.frames import materialize

#: Characters of a path per turn: 32 of a digest, then the text's length in bytes in hexadecimal.
DIGEST, STEP = 32, 40
#: Binary digits of how many ids are joined to one text, and partitions that meet in one of the next pass.
RUN_BITS, FAN_IN = 10, 256
ROWS = (
    "path string, conv_id long, depth long, parent_conv_id long, parent_key string, key string,"
    " n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
NOBODY = hashlib.sha256(b"").hexdigest()


def steps(turns: Column) -> Column:
    """The path of an array of (role, text): equal turns give equal steps."""

    def step(turn: Column) -> Column:
        role, text = F.coalesce(turn.role, F.lit("")), F.coalesce(turn.text, F.lit(""))
        said = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
        return F.concat(F.substring(F.sha2(said, 256), 1, DIGEST), F.lpad(F.hex(F.octet_length(text)), STEP - DIGEST, "0"))

    return F.array_join(F.transform(F.coalesce(turns, F.array()), step), "")


def shared(a: str, b: str) -> int:
    """How many turns two paths have in common."""
    most = min(len(a), len(b)) // STEP
    return bisect_left(range(1, most + 1), True, key=lambda n: a[: n * STEP] != b[: n * STEP])


@dataclass(slots=True)
class Node:
    """What is known of one node: its members and what hangs on it."""

    path: str
    depth: int
    n_convs: int = 0
    conv_id: int | None = None
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: str | None = None
    key: str | None = None
    #: Finished children, which still lack their parent's smallest member.
    children: list[dict] = field(default_factory=list)

    def join(self, other: Node) -> None:
        """Add what ``other`` knows of the same node."""
        self.n_convs += other.n_convs
        self.conv_id = min((i for i in (self.conv_id, other.conv_id) if i is not None), default=None)
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens
        self.ends, self.key = self.ends or other.ends, self.key or other.key
        if len(self.children) < len(other.children):
            self.children, other.children = other.children, self.children
        self.children += other.children


class Forest:
    """Joins the sorted, different paths of one partition; ``whole`` if there is no other partition."""

    def __init__(self, nodes: list[Node], whole: bool):
        self.nodes, self.whole, self.rows = nodes, whole, []
        self.parent, self.last = list(range(len(nodes))), list(range(len(nodes)))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def is_open(self, i: int) -> bool:
        """Whether the component with the root ``i`` may go on in another partition."""
        return not self.whole and (i == 0 or self.last[i] == len(self.nodes) - 1)

    def close(self, node: Node) -> Node:
        """Finish a node and go on with its parent, which has no other children yet."""
        text = int(node.path[node.depth * STEP - STEP + DIGEST : node.depth * STEP], 16) if node.depth else 0
        leaves, saved = node.n_leaves + (not node.n_children), node.saved_tokens + (node.n_convs - 1) * text
        for child in node.children:
            child["parent_conv_id"] = node.conv_id
        row = {"conv_id": node.conv_id, "depth": node.depth, "key": node.key, "n_convs": node.n_convs}
        row |= {"n_children": node.n_children, "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": node.ends or NOBODY}
        self.rows.append(row)
        return Node(node.path, node.depth - 1, node.n_convs, node.conv_id, 1, leaves, saved, children=[row])

    def contract(self, node: Node) -> None:
        """Leave an open node, with what hangs on it, to the next pass."""
        if not node.n_convs:
            return
        path = node.path[: node.depth * STEP]
        if node.children:
            node.key = node.key or hashlib.sha256(path.encode()).hexdigest()
            for child in node.children:
                child["parent_key"] = node.key
        row = {c: getattr(node, c) for c in ("conv_id", "depth", "key", "n_convs", "n_children", "n_leaves", "saved_tokens")}
        self.rows.append(row | {"path": path, "ends_sha256": node.ends})

    def climb(self, i: int, depth: int) -> Node:
        """The node of component ``i`` at ``depth``; those below it are done with."""
        node = self.nodes[i]
        if node.depth > depth and self.is_open(i):
            self.contract(node)
            node = Node(node.path, depth)
        while node.depth > depth:
            node = self.close(node)
        return node

    def join(self) -> list[dict]:
        nodes = self.nodes
        edges = [(shared(a.path, b.path), i) for i, (a, b) in enumerate(zip(nodes, nodes[1:]))]
        for depth, i in sorted(edges, key=lambda e: -e[0]):
            left, right = self.find(i), i + 1
            nodes[left] = self.climb(left, depth)
            nodes[left].join(self.climb(right, depth))
            # The left end stands for a component, so a right neighbour always is one.
            self.parent[right], self.last[left] = left, self.last[right]
        if self.whole:
            self.climb(0, -1)
        else:
            self.contract(nodes[0])
        return self.rows


def same_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[Node]:
    """One node per path from sorted rows; ids of its conversations come in ascending runs."""
    node, ends = None, None
    for batch in batches:
        for row in batch.to_pylist():
            if node is None or row["path"] != node.path:
                if node is not None:
                    node.ends = ends.hexdigest() if ends else node.ends
                    yield node
                node, ends = Node(row["path"], len(row["path"]) // STEP), None
            if row["ids"] is not None:
                ends = ends or hashlib.sha256()
                ends.update((b"," if node.n_convs else b"") + row["ids"].encode())
            facts = [row[c] for c in ("n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "key")]
            node.join(Node(node.path, node.depth, *facts))
    if node is not None:
        node.ends = ends.hexdigest() if ends else node.ends
        yield node


def grow(items: DataFrame, partitions: int) -> DataFrame:
    """Finished nodes (path is null) and, with several partitions, what they leave open."""

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = list(same_paths(batches))
        rows = Forest(nodes, partitions == 1).join() if nodes else []
        kinds = {"string": pa.string(), "long": pa.int64()}
        schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, ROWS.split(", "))])
        for at in range(0, len(rows), 10_000):
            yield pa.RecordBatch.from_pylist(rows[at : at + 10_000], schema)

    dealt = items.repartitionByRange(partitions, "path") if partitions > 1 else items.coalesce(1)
    return dealt.sortWithinPartitions("path", "run").mapInArrow(grown, ROWS)


def prefix_trie(conversations: DataFrame, conv: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row per different sequence of first turns, from the empty one on: a node of the trie.

    ``turns`` is an array of (role, text); null and null parts count as empty.  A
    node has: conv_id, its smallest member; depth, its number of turns;
    parent_conv_id, null for the root; n_convs; n_children; n_leaves, the
    childless nodes in its subtree; saved_tokens, the bytes of text that its
    subtree stores once instead of once per member; ends_sha256, over the ids of
    the conversations that end there, ascending and joined by commas.

    ``conv`` holds whole numbers, each once; rows without one take no part, other
    columns are ignored, and an empty table has no trie.  Equal conversations are
    joined before they meet, in runs of ids, so there may be any number."""
    spark = conversations.sparkSession
    paths = conversations.filter(F.col(conv).isNotNull()).select(F.col(conv).cast("long").alias("conv"), steps(F.col(turns)).alias("path"))
    runs = paths.groupBy("path", F.shiftright("conv", RUN_BITS).alias("run")).agg(
        F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"),
        F.count(F.lit(1)).alias("n_convs"),
        F.min("conv").alias("conv_id"),
    )
    none = {c: F.lit(0).cast("long") for c in ("n_children", "n_leaves", "saved_tokens")}
    items = runs.withColumns(none | {c: F.lit(None).cast("string") for c in ("ends_sha256", "key")})
    partitions, passes = int(spark.conf.get("spark.sql.shuffle.partitions")), []
    while True:
        grown = materialize(grow(items, partitions), "trie-pass")
        passes.append(grown.filter("path is null").drop("path"))
        if partitions == 1:
            break
        items = grown.filter("path is not null").withColumns({"run": F.lit(0), "ids": F.lit(None).cast("string")})
        partitions = math.ceil(partitions / FAN_IN)
    nodes = reduce(DataFrame.unionAll, passes)
    # Children of nodes that were left open learn their parent's member by its key.
    named = nodes.filter("key is not null").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("named"))
    orphans = nodes.filter("parent_key is not null").join(named, "parent_key").withColumn("parent_conv_id", F.col("named"))
    wanted = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return nodes.filter("parent_key is null").select(*wanted).unionAll(orphans.select(*wanted))


ship_by_value(sys.modules[__name__])
