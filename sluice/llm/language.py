"""Log probabilities of texts under a hierarchical Pitman-Yor language model.

Words are customers that sit down in restaurants.  In the corpus, every word has
a restaurant for the words that follow it; their parent is the corpus restaurant,
over a uniform choice of known words and an unknown one.  Who opens a table is a
customer of the parent as well, so rare words count there by the words that they
follow.  Each document has restaurants of its own before these, one for every
word's followers and one for all, so it soon expects its own words again; tables
opened there are the corpus's customers.  The corpus's seats are drawn by Gibbs
sampling: the customers of a dish leave and sit down again, given all others.
Documents are seated in several sweeps, over which probabilities are averaged.

Documents are handled in chunks of about a million words.  A chunk sends its
different words and word pairs, sorted by hash and cut into ranges, to where those
of all chunks meet, and gets back what the whole corpus knows of each of them.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.closures import ship_by_value
from sluice.llm.frames import materialize

#: Words of a chunk, beyond which it is full.
CHUNK = 1 << 20
#: Discount and strength of the restaurants of one word's followers in a document, and of a document.
FOLLOWERS, DOCUMENT = (0.9, 1.0), (0.8, 200.0)
#: Those of one word's followers in the corpus, and of the corpus.
CONTEXT, CORPUS = (0.8, 1.0), (0.8, 1.0)
#: Sweeps over a chunk, of which the first is not used, and over the dishes of a corpus restaurant.
SWEEPS, DISH_SWEEPS = 3, 5
SCORES = "learnt boolean, n_tokens long, n_known long, base_score double, score double"


class Grouping:
    """Running sums over the earlier members of each group."""

    def __init__(self, group: np.ndarray):
        self.order = np.argsort(group, kind="stable").astype(np.int32)
        self.start = np.diff(group[self.order], prepend=-1) != 0
        self.first = np.maximum.accumulate(np.where(self.start, np.arange(len(group), dtype=np.int32), np.int32(0)))

    def before(self, values: np.ndarray) -> np.ndarray:
        ordered = values[self.order].astype(np.int32)
        run = np.cumsum(ordered, dtype=np.int32) - ordered
        sums = np.empty_like(run)
        sums[self.order] = run - run[self.first]
        return sums

    def numbers(self) -> np.ndarray:
        """The number of each member's group."""
        found = np.empty(len(self.order), np.int64)
        found[self.order] = np.cumsum(self.start) - 1
        return found


class Seats:
    """The restaurants of a chunk: each token's document and word, both as numbers from 0."""

    def __init__(self, document: np.ndarray, word: np.ndarray, seed: int):
        words = int(word.max()) + 2
        previous = np.where(np.diff(document, prepend=-1) == 0, np.roll(word, 1) + 1, 0).astype(np.int64)
        self.document = Grouping(document)
        self.dish = Grouping(document.astype(np.int64) * words + word)
        self.context = Grouping(document.astype(np.int64) * words + previous)
        self.context_dish = Grouping(self.context.numbers() * words + word)
        everyone = np.ones(len(word), bool)
        self.seen, self.seen_dish = self.context.before(everyone), self.context_dish.before(everyone)
        # At first, only who meets no equal word opens a table.
        self.opens, self.opens_above = self.seen_dish == 0, self.dish.before(everyone) == 0
        self.random = np.random.default_rng(seed)

    def sweep(self, corpus: np.ndarray) -> np.ndarray:
        """Seat everyone anew; returns each token's probability given the tokens before it.

        ``corpus`` is the corpus restaurant's probability of each token."""
        discount, strength = DOCUMENT
        old = np.maximum(self.dish.before(self.opens) - discount * self.dish.before(self.opens_above), 0)
        new = (strength + discount * self.document.before(self.opens_above)) * corpus
        above = (old + new) / (strength + self.document.before(self.opens))
        opens_above = self.random.random(len(corpus)) * (old + new) >= old
        discount, strength = FOLLOWERS
        old = np.maximum(self.seen_dish - discount * self.context_dish.before(self.opens), 0)
        new = (strength + discount * self.context.before(self.opens)) * above
        self.opens = self.random.random(len(corpus)) * (old + new) >= old
        self.opens_above = self.opens & opens_above
        return (old + new) / (strength + self.seen)


def root_tables(
    customers: np.ndarray,
    base: np.ndarray | float,
    random: np.random.Generator,
    discount: float = CORPUS[0],
    chance: np.ndarray | None = None,
) -> np.ndarray:
    """Tables of each dish when its customers sit down in turn; ``base`` is the weight of opening another one.

    The first customers choose one by one, later ones in groups of a sixteenth of
    those seated, whose weights hardly differ.  ``chance`` gains the logarithm of
    all weights that the customers of a dish chose from."""
    base, tables = np.broadcast_to(np.asarray(base, float), customers.shape), np.minimum(customers, 1)
    chance = np.zeros(len(customers)) if chance is None else chance
    left, seated = np.flatnonzero(customers > 1), 1
    while len(left):
        group = max(seated // 16, 1)
        come = np.minimum(customers[left] - seated, group)
        weight = seated + (come - 1) / 2 - discount * tables[left] + base[left]
        chance[left] += come * np.log(weight)
        share = base[left] / weight
        tables[left] += random.random(len(left)) < share if group == 1 else random.binomial(come, share)
        seated += group
        left = left[customers[left] > seated]
    return tables


def seat_dishes(customers: np.ndarray, base: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Gibbs sampling of each dish's tables, given how the customers of all other dishes sit.

    In each sweep the customers of a dish leave and sit down again in turn.  As
    each of them chooses without regard to those who follow, the new seats are
    taken with the probability that makes up for it, else the old ones stay."""
    tables, many = np.minimum(customers, 1), np.flatnonzero(customers > 1)
    seated, weight, now = customers[many], base[many], np.zeros(len(many))
    kept = root_tables(seated, weight, random, discount, now)
    for _ in range(DISH_SWEEPS):
        chance = np.zeros(len(many))
        again = root_tables(seated, weight, random, discount, chance)
        taken = np.log(1 - random.random(len(many))) < chance - now
        kept, now = np.where(taken, again, kept), np.where(taken, chance, now)
    tables[many] = kept
    return tables


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text, A to Z in lower case."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    # White space at either end of a text leaves an empty part there.
    full = pc.greater(pc.binary_length(parts.values), 0)
    before = np.append(0, np.cumsum(full.to_numpy(zero_copy_only=False)))
    return pa.ListArray.from_arrays(before[parts.offsets.to_numpy()].astype(np.int32), parts.values.filter(full))


def pack(values: np.ndarray) -> bytes:
    """Compressed 64-bit numbers; bytes of equal rank lie together, as those of sorted or small numbers are alike."""
    return pa.compress(np.ascontiguousarray(values.reshape(-1, 1).view(np.uint8).T).tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, rows: int, size: int) -> np.ndarray:
    """The ``rows`` times ``size`` numbers given to ``pack``."""
    parts = np.frombuffer(pa.decompress(data, rows * size * 8, "zstd"), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(parts.T).view(np.int64).reshape(rows, size)


def encode(docs: DataFrame) -> DataFrame:
    """Chunks of (key, text, learnt): per document its length, per token the number of its word.

    ``words`` lists the chunk's different words as sorted 64-bit hashes, and
    ``opens`` has a bit for each token that opened a table in a learnt document."""

    def chunk(parts: list[pa.RecordBatch], number: int) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks()
        words = rows["words"].combine_chunks()
        learnt = rows["learnt"].to_numpy(zero_copy_only=False).astype(bool)
        named = words.flatten().dictionary_encode()
        lengths = words.value_lengths().to_numpy() + 1
        known = np.append(named.dictionary.to_numpy(zero_copy_only=False).astype(object), "")
        hashes = pd.util.hash_array(known, categorize=False)
        order = np.argsort(hashes)
        rank = np.empty(len(known), np.int32)
        rank[order] = np.arange(len(known), dtype=np.int32)
        document = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        # Every text ends with a token of its own, the empty word.
        word = np.full(len(document), rank[-1], np.int32)
        inside = np.ones(len(word), bool)
        inside[np.cumsum(lengths) - 1] = False
        word[inside] = rank[named.indices.to_numpy()]
        seats = Seats(document, word, number)
        seats.sweep((np.bincount(word) / len(word))[word])
        columns = {
            "chunk": [number],
            "keys": pa.ListArray.from_arrays([0, len(rows)], rows["key"].combine_chunks()),
            "learnt": [learnt.tolist()],
            "lengths": [lengths.tolist()],
            "tokens": [pack(word.astype(np.int64))],
            "opens": [np.packbits(seats.opens_above & learnt[document]).tobytes()],
            "n_words": [len(known)],
            "words": [pack(hashes[order])],
        }
        return pa.RecordBatch.from_pydict(columns)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                words = split_words(part["text"])
                held.append(pa.RecordBatch.from_arrays([part["key"], words, part["learnt"]], ["key", "words", "learnt"]))
                size += len(words.flatten()) + len(part)
                if size >= CHUNK:
                    yield chunk(held, number)
                    number, held, size = number + 1, [], 0
        if held:
            yield chunk(held, number)

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(
        encoded,
        f"chunk long, keys array<{kind}>, learnt array<boolean>, lengths array<long>, tokens binary, opens binary, n_words long, words binary",
    )


class Chunk:
    """A row of ``encode``: its tokens, and its different pairs of a word and the word before it."""

    def __init__(self, row: dict):
        self.number, self.lengths = row["chunk"], np.array(row["lengths"])
        size = int(self.lengths.sum())
        self.word = unpack(row["tokens"], 1, size)[0].astype(np.int32)
        # Before a text's first word is the end of another text.
        self.previous = np.roll(self.word, 1)
        self.opens = np.unpackbits(np.frombuffer(row["opens"], np.uint8), count=size).astype(bool)
        self.learnt = np.repeat(np.array(row["learnt"], bool), self.lengths)
        self.words = unpack(row["words"], 1, row["n_words"])[0].view(np.uint64)
        each = self.words[self.previous] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.word]
        self.pairs, self.first, pair = np.unique(each, return_index=True, return_inverse=True)
        self.pair = pair.astype(np.int32)

    def ask_words(self, tables: np.ndarray, buckets: int) -> pa.Table:
        """What the chunk adds to each word: tokens, and customers and tables of its followers, and its own customers.

        ``tables`` are those of each pair, which are customers of the corpus restaurant."""
        context, dish, size = self.previous[self.first], self.word[self.first], len(self.words)
        tallies = [
            np.bincount(self.word[self.learnt], minlength=size),
            np.bincount(self.previous[self.opens], minlength=size),
            np.bincount(context, tables, size),
            np.bincount(dish, tables, size),
        ]
        return self.ask(self.words, np.array(tallies).astype(np.int64), buckets)

    def customers(self) -> np.ndarray:
        """Customers of each pair: tables that learnt documents opened for it."""
        return np.bincount(self.pair[self.opens], minlength=len(self.pairs))

    def ask(self, keys: np.ndarray, tallies: np.ndarray, buckets: int) -> pa.Table:
        """Sorted ``keys`` with their numbers, cut into ranges of equal width."""
        edges = np.arange(1, buckets, dtype=np.uint64) * np.uint64(2**64 // buckets)
        cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
        parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        asked = np.vstack([keys.view(np.int64), tallies])
        columns = {
            "bucket": [i for i, _, _ in parts],
            "of": [self.number] * len(parts),
            "size": [b - a for _, a, b in parts],
            "asked": [pack(asked[:, a:b]) for _, a, b in parts],
        }
        return pa.table(columns)


ASKED = "bucket long, of long, size long, asked binary"
ANSWERED = "bucket long, of long, size long, found binary, tokens long, known long, customers long, seated long"


def store(df: DataFrame, label: str) -> DataFrame:
    """``materialize``, after which the table's shuffle files are no longer needed and deleted by Spark."""
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name, None)
    conf.set(name, "true")
    try:
        return materialize(df, label)
    finally:
        if before is None:
            conf.unset(name)
        else:
            conf.set(name, before)


def answers(rows: pa.Table, kind: str, n: int) -> np.ndarray:
    """The ``n`` numbers found for each of a chunk's words or pairs, in the order of their keys."""
    parts = [r for r in rows.to_pylist() if r["kind"] == kind]
    return np.concatenate([unpack(r["found"], n, r["size"]) for r in sorted(parts, key=lambda r: r["bucket"])], axis=1)


def answer(asked: DataFrame, n: int, find: Callable) -> DataFrame:
    """Bring equal keys of all chunks together and return to each chunk what ``find`` says of its keys.

    ``find(tallies, at, first, random)`` gets ``n`` numbers a key and chunk, the number of
    each key, and where each key comes first; it returns numbers in the same order, and totals."""

    def found(rows: pa.Table) -> pa.Table:
        parts = rows.to_pylist()
        asked = np.concatenate([unpack(r["asked"], n + 1, r["size"]) for r in parts], axis=1)
        _, first, at = np.unique(asked[0], return_index=True, return_inverse=True)
        results, totals = find(asked[1:], at, first, np.random.default_rng(parts[0]["bucket"]))
        ends = np.cumsum([r["size"] for r in parts])
        packed = [pack(results[:, end - r["size"] : end]) for r, end in zip(parts, ends)]
        # A bucket's totals stand in its first row.
        sums = {name: [int(total)] + [0] * (len(parts) - 1) for name, total in zip(("tokens", "known", "customers", "seated"), totals)}
        return pa.table({"bucket": rows["bucket"], "of": rows["of"], "size": rows["size"], "found": packed, **sums})

    return asked.groupBy("bucket").applyInArrow(found, ANSWERED)


def seat_words(base: float, since: int = 0) -> Callable:
    """Per word: tokens, customers and tables of its followers' restaurant, and its customers and tables in the corpus restaurant.

    The first ``since`` of these numbers are left out."""

    def find(tallies: np.ndarray, at: np.ndarray, first: np.ndarray, random: np.random.Generator) -> tuple:
        sums = np.array([np.bincount(at, row, len(first)) for row in tallies]).astype(np.int64)
        seated = seat_dishes(sums[3], np.full(len(first), base), CORPUS[0], random)
        totals = sums[0].sum(), (sums[0] > 0).sum(), sums[3].sum(), seated.sum()
        return np.vstack([sums, seated])[since:, at], totals

    return find


def seat_pairs(tallies: np.ndarray, at: np.ndarray, first: np.ndarray, random: np.random.Generator) -> tuple:
    """Per pair: its customers and tables in the restaurant of the word before, and the tables again for one of its chunks."""
    customers = np.bincount(at, tallies[0], len(first)).astype(np.int64)
    # All chunks with customers give the same weight of opening a table, the others none.
    weights = np.bincount(at, tallies[1].view(np.float64), len(first)) / np.maximum(np.bincount(at, tallies[1] > 0, len(first)), 1)
    tables = seat_dishes(customers, weights, CONTEXT[0], random)
    once = np.zeros(len(at), np.int64)
    once[first] = tables
    return np.vstack([customers[at], tables[at], once]), (0, 0, 0, 0)


class Corpus:
    """Totals of the corpus restaurant, from the answers about all words."""

    def __init__(self, words: DataFrame):
        names = ("tokens", "known", "customers", "seated")
        self.tokens, self.known, self.customers, tables = (x or 0 for x in words.agg(*(F.sum(c) for c in names)).first())
        self.base = (CORPUS[1] + CORPUS[0] * tables) / (self.known + 1)

    def chance(self, found: np.ndarray) -> np.ndarray:
        """The corpus restaurant's probability of each word; the last of ``found`` are its customers and tables there."""
        return (found[-2] - CORPUS[0] * found[-1] + self.base) / (CORPUS[1] + self.customers)


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, learnt, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from the rows for which ``learn`` is true and scores all of
    them.  Tokens are the text's words, A to Z in lower case, and one end; null
    and empty texts have only the end.  ``score`` is the base-10 logarithm of the
    text's probability, ``base_score`` that by smoothed word counts alone, and
    n_known counts tokens that occur in learnt texts.  Repeated rows and rows
    without a key each count and are scored; other columns are ignored."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learnt"))
    chunks = materialize(encode(rows), "language-chunks")
    buckets = max(chunks.count() // 2, 8)
    discount, strength = CONTEXT

    def first_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                # At first, everyone has a table of their own.
                chunk = Chunk(row)
                yield from chunk.ask_words(chunk.customers(), buckets).to_batches()

    def pairs_of(rows: pa.Table, found: pa.Table) -> pa.Table:
        chunk, words = Chunk(rows.to_pylist()[0]), answers(found, "words", 3)
        context, dish = chunk.previous[chunk.first], chunk.word[chunk.first]
        customers, opening = chunk.customers(), (strength + discount * words[0][context]) * start.chance(words)[dish]
        # Only customers need the weight of another table; a precision of 0.4% takes less room on the way.
        opening = np.where(customers > 0, opening.view(np.int64) >> 44 << 44, 0)
        return chunk.ask(chunk.pairs, np.vstack([customers, opening]), buckets)

    def words_of(rows: pa.Table, found: pa.Table) -> pa.Table:
        return Chunk(rows.to_pylist()[0]).ask_words(answers(found, "pairs", 3)[2], buckets)

    def known_chances(row: dict, found: pa.Table) -> tuple:
        """Lengths of texts, each token's word, each word's tokens, and each token's probability after the word before it."""
        chunk, words, pairs = Chunk(row), answers(found, "words", 5), answers(found, "pairs", 3)
        context, dish = chunk.previous[chunk.first], chunk.word[chunk.first]
        new = (strength + discount * words[2][context]) * corpus.chance(words)[dish]
        chance = (pairs[0] - discount * pairs[1] + new) / (strength + words[1][context])
        return chunk.lengths, chunk.word, words[0], chance[chunk.pair]

    def scored(rows: pa.Table, found: pa.Table) -> pa.Table:
        row = rows.drop(["keys"]).to_pylist()[0]
        lengths, word, count, chance = known_chances(row, found)
        seats = Seats(np.repeat(np.arange(len(lengths), dtype=np.int32), lengths), word, row["chunk"])
        seen = [seats.sweep(chance) for _ in range(SWEEPS)][1:]
        starts = np.cumsum(lengths) - lengths
        of_base = np.log10((count + 0.5) / (corpus.tokens + 0.5 * (corpus.known + 1)))
        columns = {
            "key": rows["keys"].combine_chunks().flatten(),
            "learnt": row["learnt"],
            "n_tokens": lengths,
            "n_known": np.add.reduceat((count > 0).astype(np.int64)[word], starts),
            "base_score": np.add.reduceat(of_base[word], starts),
            "score": np.add.reduceat(np.log10(sum(seen) / (SWEEPS - 1)), starts),
        }
        return pa.table(columns)

    def with_answers(found: DataFrame):
        return chunks.groupBy("chunk").cogroup(found.select("of", "kind", "bucket", "size", "found").groupBy("of"))

    words = answer(chunks.mapInArrow(first_words, ASKED), 4, seat_words(CORPUS[0], since=2))
    words = store(words.withColumn("kind", F.lit("words")), "language-words")
    start = Corpus(words)
    pairs = answer(with_answers(words).applyInArrow(pairs_of, ASKED), 2, seat_pairs)
    pairs = store(pairs.withColumn("kind", F.lit("pairs")), "language-pairs")
    words = answer(with_answers(pairs).applyInArrow(words_of, ASKED), 4, seat_words(start.base))
    words = store(words.withColumn("kind", F.lit("words")), "language-words")
    corpus = Corpus(words)
    kind = docs.schema[key].dataType.simpleString()
    scores = with_answers(words.unionByName(pairs)).applyInArrow(scored, f"key {kind}, {SCORES}")
    return scores.select(
        F.col("key").alias(key), "learnt", "n_tokens", "n_known", F.lit(corpus.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


ship_by_value(sys.modules[__name__])
