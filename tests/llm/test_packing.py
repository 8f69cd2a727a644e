import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from sluice.llm.packing import default_tokenizer, pack, piece_lengths, write_buckets

# Made-up texts with every kind of white space, empty text and the tokenizer's own control string.
TEXTS = [
    None,
    "",
    " ",
    "a",
    "Two words\nand a line",
    "  leading,  double \n\n breaks\t tab \r\n end ",
    "no break  em  \x1c sep \0 nul\0",
    "it's <|endoftext|> we'll <|endoftext|>",
    "naïve 東京 12,345.67 ### \n",
    "long " * 3000,
    "a" + " " * 400_000 + "b",
    "a" * 50_000,
]


@pytest.fixture(scope="module")
def packed(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, "a", "x"), (None, "a", "x")]
    return pack(spark.createDataFrame(rows, "doc_id long, text string, ids string"), longest=64).toPandas()


def test_ids_equal_those_of_the_whole_text(packed):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for i, text in enumerate(TEXTS):
        pieces = packed[packed.doc_id == i].drop_duplicates("start").sort_values("start")
        ids = np.frombuffer(b"".join(pieces.ids), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0], text
        assert (pieces.doc_tokens == len(ids)).all()


def test_pieces_are_powers_of_two_and_fill_their_sequences(packed):
    assert {n & (n - 1) for n in packed.length} == {0} and packed.length.max() == 64
    assert packed.sequence_id.is_unique and (packed.offset == 0).all()
    assert (packed.doc_id == 3).sum() == 2 * len(piece_lengths(2, 64)) and packed.doc_id.isna().any()


def test_lengths_add_up():
    for n in range(1, 300):
        assert sum(piece_lengths(n, 64)) == n
    assert piece_lengths(200, 64) == [64, 64, 64, 8]


def test_empty_table_and_buckets(spark, tmp_path):
    assert pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    write_buckets(pack(spark.createDataFrame([(1, "a b c")], "doc_id long, text string")), str(tmp_path / "b"))
    assert {p for p in os.listdir(tmp_path / "b") if "=" in p} == {"length=4"}


def test_longest_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([], "doc_id long, text string"), longest=100)
