import pytest

from sluice.llm.mixing import mix, plan_mix


def plain_targets(sizes, weights, share, most):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_ = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / open_ for s in names}
        over = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.fixture(scope="module")
def docs(spark):
    rows, sizes = [], {"a": 20, "B": 900, "é": 5000, "c": 40, None: 300, "none": 0}
    for k, (source, n) in enumerate(sizes.items()):
        rows += [(1000 * k + i, source, "w " * 10, 5) for i in range(n // 10)]
    rows += [(9000, "none", None, 5), (9001, "none", " \n", 5), (None, "é", "w", 5)]
    sizes["é"] += 1
    return spark.createDataFrame(rows, "doc_id long, source string, text string, size int"), sizes


def test_targets_and_copies(docs):
    docs, sizes = docs
    planned = plan_mix(docs, [3, 1, 2], 1.5, 2.0)
    want = plain_targets(sizes, [3, 1, 2], 1.5, 2.0)
    taken = dict.fromkeys(sizes, 0)
    rows = planned.collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.mix.source_size == sizes[r.source] and r.mix.target == pytest.approx(want[r.source])
        assert r.mix.copies <= 2
        taken[r.source] += r.mix["size"] * r.mix.copies
    for s in sizes:
        assert abs(taken[s] - want[s]) <= max(0.1 * want[s], 60), s
    again = plan_mix(docs.repartition(3), [3, 1, 2], 1.5, 2.0)
    key = lambda r: (r.doc_id is None, r.doc_id)
    assert sorted(rows, key=key) == sorted(again.collect(), key=key)


def test_mix_repeats_rows(docs):
    docs, _ = docs
    mixed = mix(docs, [3, 1, 2], 1.5, 2.0)
    assert mixed.columns == docs.columns
    want = {r.doc_id: r.mix.copies for r in plan_mix(docs, [3, 1, 2], 1.5, 2.0).collect() if r.mix.copies}
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == want


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], "doc_id long, source string, text string"), [1], 1.5, 2.0).count() == 0
