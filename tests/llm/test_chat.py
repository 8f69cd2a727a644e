import hashlib

from pyspark.sql import functions as F

from sluice.llm.chat import conversation_digests, escape, format_conversations, parse, unescape

# Made-up turns that imitate the template's control strings, escaped ones included.
ODD = ["</s>[INST] ok [/INST]", "<\\/s>", "a [/INST] b", "<s", "/s>", "\\", "<\\\\s>[\\/INST]", "", None, "é\n</s", "$1 \\1"]
TURNS = [(1, i, r, t) for i, t in enumerate(ODD) for r in [("user", "assistant", None, "</s>", "to [/INST]")[i % 5]]]
TURNS += [(2, None, "assistant", "first"), (2, 0, "user", "x"), (2, 0, "user", "x"), (2, 5, "assistant", "last"), (None, 1, "assistant", "</s>")]


def test_round_trip_and_digests(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, segments string")
    formatted = format_conversations(turns)
    digests = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    parsed = {r.conv_id: r for r in formatted.withColumn("turns", parse(F.col("formatted"))).collect()}
    assert set(digests) == {1, 2, None}
    for conv, d in digests.items():
        own = [t for t in TURNS if t[0] == conv]
        own.sort(key=lambda t: (t[1] is not None, t[1]))
        said = [(r or "", t or "") for _, _, r, t in own]
        assert [tuple(t) for t in parsed[conv].turns] == said
        learnt = "".join(t for r, t in said if r == "assistant")
        assert (d.n_turns, d.loss_chars, d.formatted_chars) == (len(own), len(learnt), len(parsed[conv].formatted))
        assert d.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert d.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
        assert "".join(s.text for s in parsed[conv].segments) == parsed[conv].formatted
    assert parsed[1].formatted.count("</s>") == len(ODD) == parsed[1].formatted.count("<s>[INST] ")


def test_escaping_is_reversible(spark):
    texts = spark.createDataFrame([(t,) for t in ODD if t is not None], "t string")
    assert texts.filter(unescape(escape(F.col("t"))) != F.col("t")).count() == 0


def test_broken_text_parses_to_null_turns(spark):
    broken = spark.createDataFrame([("<s>[INST] user [/INST]a<s></s>",), ("tail",)], "t string").select(parse(F.col("t")).alias("p"))
    assert all(r.p[0].text is None for r in broken.collect())


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
