import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import language
from sluice.llm.language import Grouping, Seats, root_tables, score_texts, seat_dishes


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), ""]


def test_counts_and_better_than_word_counts(spark, monkeypatch):
    monkeypatch.setattr(language, "CHUNK", 2000)
    rnd = random.Random(2)
    # Made-up texts in two "languages", with a long one, repeated rows and odd white space.
    pools = [[f"{p}{i}" for i in range(300)] for p in ("a", "É")]
    texts = [" ".join(rnd.choice(pool)[: 1 + rnd.randrange(4)] for _ in range(rnd.randrange(1, 90))) for pool in pools for _ in range(150)]
    texts += [None, "", " \t ", "A a\x0bB\x1cb   é É", "x " * 5000, texts[3], texts[3]]
    rows = [(i if i else None, t, i % 4 != 1, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, known boolean, chunk string").repartition(3)
    got = {r.doc_id: r for r in score_texts(df, F.col("known")).collect()}
    count = Counter(w for _, t, known, _ in rows if known for w in tokens(t))
    n, v = sum(count.values()), len(count)
    assert len(got) == len(rows)
    for key, text, known, _ in rows:
        r, said = got[key], tokens(text)
        assert (r.learnt, r.n_tokens, r.n_known, r.train_tokens) == (known, len(said), sum(w in count for w in said), n)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in said))
        assert r.score < 0
    unseen = [r for r in got.values() if not r.learnt]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert score_texts(df.limit(0), F.col("known")).count() == 0
    assert score_texts(df.limit(3), F.lit(False)).agg(F.max("n_known")).first()[0] == 0


def test_running_sums():
    rnd = np.random.default_rng(1)
    group, values = rnd.integers(0, 5, 60), rnd.integers(0, 3, 60)
    want = [sum(values[j] for j in range(i) if group[j] == group[i]) for i in range(60)]
    assert Grouping(group).before(values).tolist() == want


def test_probabilities_of_the_next_word_add_up_to_one():
    corpus = np.array([0.5, 0.2, 0.2, 0.1])
    said = [0, 1, 0, 1, 1, 2, 0]
    total = 0
    for following in range(4):
        word = np.array([*said, following], np.int32)
        total += Seats(np.zeros(8, np.int32), word, 1).sweep(corpus[word])[-1]
    assert total == pytest.approx(1)


def test_tables_grow_slowly_with_customers():
    random_ = np.random.default_rng(1)
    few, many = (root_tables(np.full(4000, n), 0.8, random_) for n in (2, 10_000))
    assert set(root_tables(np.array([0, 1]), 0.8, random_)) == {0, 1} and set(few) == {1, 2}
    # Seating one by one, the second customer opens a table with probability b / (1 - discount + b).
    assert few.mean() == pytest.approx(1 + 0.8 / (0.2 + 0.8), abs=0.05)
    one_by_one = np.ones(4000)
    for seated in range(1, 10_000):
        one_by_one += random_.random(4000) * (seated - language.CORPUS[0] * one_by_one + 0.8) < 0.8
    assert many.mean() == pytest.approx(one_by_one.mean(), rel=0.05)


def test_words_are_expected_after_those_they_follow_in_other_texts(spark, monkeypatch):
    monkeypatch.setattr(language, "CHUNK", 500)
    rnd = random.Random(3)
    # Made-up texts in which b7 always follows a7, and so on.
    texts = [" ".join(f"a{i} b{i}" for i in rnd.sample(range(40), 8)) for _ in range(200)]
    apart = " ".join(f"a{i} b{i + 1}" for i in range(8))
    together = " ".join(f"a{i} b{i}" for i in range(1, 9))
    rows = [(i, t, i > 1) for i, t in enumerate([together, apart, *texts])]
    df = spark.createDataFrame(rows, "doc_id long, text string, known boolean").repartition(3)
    got = {r.doc_id: r for r in score_texts(df, F.col("known")).filter("doc_id < 2").collect()}
    assert got[0].score > got[1].score + 5


def test_seats_are_drawn_given_all_customers():
    customers, base, discount = np.full(40_000, 3), np.full(40_000, 0.7), 0.8
    tables = seat_dishes(customers, base, discount, np.random.default_rng(1))
    # All ways to seat three customers, by their number of tables.
    ways = np.array([(1 - discount) * (2 - discount) * 0.7, 3 * (1 - discount) * 0.7**2, 0.7**3])
    assert np.bincount(tables, minlength=4)[1:] / 40_000 == pytest.approx(ways / ways.sum(), abs=0.01)
