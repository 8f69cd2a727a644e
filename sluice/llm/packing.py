"""Packing texts into training sequences without padding.

A text's token ids are cut into pieces whose lengths are powers of two: as
many of the longest as fit, then the binary digits of what remains.  Each
piece is a sequence of its own, so no sequence crosses documents, and
sequences of equal length form the buckets that batches are drawn from.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.closures import ship_by_value

END = 0
#: How byte-level BPE of this family splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def merge_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Tokens as bytes.  Visible Latin-1 characters stand for themselves in the
    file, the other bytes for the characters from 256 on, in order."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary.items()}


class Encoder:
    """Token ids of whole texts by the byte-level BPE in a ``tokenizers`` file.

    tiktoken merges with the same vocabulary several times faster.  It gives
    up on very long runs of white space; such texts go through ``tokenizers``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            saved = json.load(f)
        special = {t["content"]: t["id"] for t in saved["added_tokens"]}
        vocabulary = {t: i for t, i in saved["model"]["vocab"].items() if t not in special}
        self.path, self.whole = path, None
        self.fast = tiktoken.Encoding(
            "own", pat_str=SPLIT, mergeable_ranks=merge_ranks(vocabulary), special_tokens=special
        )

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()
        except ValueError:
            self.whole = self.whole or Tokenizer.from_file(self.path)
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def piece_lengths(n: int, longest: int) -> list[int]:
    """Powers of two that add up to ``n``: ``longest`` as often as it fits, then falling."""
    whole, rest = divmod(n, longest)
    return [longest] * whole + [1 << b for b in range(longest.bit_length() - 1, -1, -1) if rest >> b & 1]


PIECES = "start long, length long, doc_tokens long, ids binary"


def pack(
    docs: DataFrame, tokenizer: str | None = None, longest: int = 1024, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece: ``key``, start, length, doc_tokens, ids, sequence_id, offset.

    ``ids`` holds little-endian unsigned 32-bit numbers
    (``numpy.frombuffer(ids, "<u4")``); every text ends with id 0, so null and
    empty texts give one piece of one id.  ``longest`` must be a power of two.
    Every piece fills its sequence, hence offset 0 and no padding.  Repeated
    rows and rows without a key are packed each on their own; other columns
    are ignored.  ``tokenizer`` is a file that all executors have."""
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    path = tokenizer or default_tokenizer()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(path)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                rows = []
                for k, t in zip(part["key"], part["text"]):
                    ids = encoder.encode(t or "") + END.to_bytes(4, "little")
                    start, total = 0, len(ids) // 4
                    for n in piece_lengths(total, longest):
                        rows.append((k, start, n, total, ids[4 * start : 4 * (start + n)]))
                        start += n
                yield pd.DataFrame(rows, columns=["key", "start", "length", "doc_tokens", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInPandas(packed, f"key {kind}, {PIECES}").select(
        F.col("key").alias(key),
        "start",
        "length",
        "doc_tokens",
        "ids",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences to ``path``, one folder per length, for batches of equal length."""
    sequences.write.partitionBy("length").parquet(path)


ship_by_value(sys.modules[__name__])
