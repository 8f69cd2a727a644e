import re

from sluice.llm.hosts import Rules, judge_documents, measure

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts: repeats, overlapping repeats, symbols, blank and repeated lines, non-ASCII white space.
TEXTS = [
    None,
    "",
    " \n\t",
    "a b c a b c",
    "x x x x x",
    "a b c d a b c e b c d",
    "é ü #*$ |\n\nline one\nline one\n \n \nline one \n",
    " ".join(f"w{i}" for i in range(80)),
    " ".join(f"w{i % 7}" for i in range(80)),
]


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(x in lines[:i] for i, x in enumerate(lines)),
        len(covered),
    )


def test_measures_equal_plain_counts():
    for text in TEXTS:
        assert measure(text.encode() if text is not None else None) == plain(text), text


def test_a_bad_host_takes_its_good_text_with_it(spark):
    good = " ".join(f"w{i}" for i in range(80))
    rows = [(i, "bad", "spam " * 60) for i in range(40)] + [(40, "bad", good), (41, None, good), (42, "few", None)]
    rows += [(100 + i, "fine", good) for i in range(60)] + [(43, "few", good), (43, "few", good)]
    docs = spark.createDataFrame([(*r, True, 1.0) for r in rows], "doc_id long, source string, text string, kept boolean, rate double")
    out = {r.doc_id: r for r in judge_documents(docs, ["doc_id", "kept"]).collect()}
    assert len(out) == len({r[0] for r in rows})
    assert not out[40].verdict.base_failed and not out[40].verdict.kept and out[40].verdict.host_rate > Rules().max_rate
    assert out[42].verdict.base_failed and all(out[i].verdict.kept for i in (41, 43, 100))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert judge_documents(docs, ["doc_id"]).count() == 0
