import random
import re

import pytest

from sluice.llm.urls import Rule, judge_urls, log_probability, smoothed

RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "com", "/de/"), Rule("allow", "com", "/fr/")]


def plain(url):
    m = re.match(r"(?s)(.*?)://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda c: c[0].lower(), m[2]) if m else ""
    path = m[3] if m else ""
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(r.name), default=None)


@pytest.fixture(scope="module")
def judged(spark):
    rnd = random.Random(4)
    word = lambda letters: "".join(rnd.choice(letters) for _ in range(8))
    # Made-up addresses: allowed and blocked ones use different letters, and unknown ones (net) show the same.
    urls = [f"https://{word('abcde')}.org/{word('abcde')}" for _ in range(300)]
    urls += [f"http://{word('vwxyz')}.com/de/{word('vwxyz')}" for _ in range(300)]
    good = [f"http://{word('abcde')}.net/{word('abcde')}?q#f" for _ in range(100)]
    bad = [f"http://{word('vwxyz')}.net/{word('vwxyz')}" for _ in range(100)]
    odd = [None, "", "no address", "HTTPS://A.Example.ORG/es/1", "x://org", "x://notexample.org/es/", "a://b://com/fr/", "http:///de/", "x://com/fr/é\n"]
    rows = [(i, u, "x") for i, u in enumerate(urls + good + bad + odd + odd)]
    docs = spark.createDataFrame(rows, "page_id long, url string, host string")
    return judge_urls(docs, RULES).collect(), set(good), set(bad)


def test_rules_equal_a_plain_search(judged):
    rows, _, _ = judged
    for r in rows:
        host, path, rule = plain(r.url)
        assert (r.judged.host, r.judged.path, r.judged.rule) == (host, path, rule and rule.name), r.url
        assert r.judged.verdict == rule.verdict if rule else r.judged.verdict in ("allow", "block")


def test_unknown_urls_are_told_apart(judged):
    rows, good, bad = judged
    right = sum(r.judged.verdict == "allow" for r in rows if r.url in good) + sum(r.judged.verdict == "block" for r in rows if r.url in bad)
    assert right >= 0.95 * (len(good) + len(bad))


def test_probabilities_add_up():
    model = smoothed({"": {"a": 3, "b": 1}, "a": {"b": 2}})
    for context in ("", "a", "xa", "b"):
        seen = sum(2.718281828459045 ** log_probability(model, context, c) for c in "ab")
        unseen = 126 * 2.718281828459045 ** log_probability(model, context, "?")
        assert seen + unseen == pytest.approx(1, abs=0.02)


def test_nothing_to_learn_from(spark):
    rows = judge_urls(spark.createDataFrame([("x://a.net/b",), (None,)], "url string"), RULES).collect()
    assert [r.judged.verdict for r in rows] == ["allow", "allow"]
    assert judge_urls(spark.createDataFrame([], "url string"), RULES).count() == 0


def test_rare_contexts_are_remembered_in_large_tables(spark):
    rnd = random.Random(9)
    # Made-up addresses: only three of the allowed ones hold the letters "qzxjk", in this order.
    word = lambda: "".join(rnd.choice("abcde") for _ in range(400))
    urls = [f"x://a.org/{word()}" for _ in range(1500)] + [f"x://a.com/de/{word()}" for _ in range(1500)]
    urls += [f"x://a.org/qzxjk{i}" for i in range(3)] + ["x://a.net/qzxjk", "x://a.net/qjxkz"]
    rows = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), RULES).filter("url like 'x://a.net/%'").collect()
    score = {r.url[-5:]: r.judged.score for r in rows}
    assert score["qzxjk"] > score["qjxkz"] + 0.3
