"""Judging URLs by rules, and by language models where no rule fits.

Rules name a host and the start of a path.  The URLs that they allow and block
also teach two character models, and a URL that no rule knows is judged by
which model finds it likelier, per character.  The models are variable-order:
a character is predicted from the longest context that was seen,
smoothed with the predictions of the shorter ones.  The models grow with the
table and stay in Spark: URLs are scored in groups, each with the contexts that
occur in it.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.closures import ship_by_value
from sluice.llm.frames import free_name, materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Longest context in characters, and characters that a URL may hold (for the flat distribution below all contexts).
ORDER, ALPHABET = 5, 128
#: Characters of the URLs that are scored together.
GROUP = 250_000
#: One URL in so many is kept from the models and sets the threshold.
HELD_OUT = 5
START = "\x02"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """Host in lower case: after the first ``://`` up to a slash, question mark or hash; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path: what follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of name and verdict, or null."""
    ordered = sorted(rules, key=lambda r: len(r.name), reverse=True)
    return F.coalesce(
        *[
            F.when(
                ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict")),
            )
            for r in ordered
        ],
        F.lit(None).cast("struct<name:string,verdict:string>"),
    )


def _context_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: Counter[tuple[str, str, str]] = Counter()
        for verdict, text in zip(batch["verdict"], batch["text"]):
            padded = START * ORDER + text
            for i in range(ORDER, len(padded)):
                for k in range(ORDER + 1):
                    counts[verdict, padded[i - k : i], padded[i]] += 1
        rows = [(*key, n) for key, n in counts.items()]
        yield pd.DataFrame(rows, columns=["verdict", "context", "next", "n"])


def train(labelled: DataFrame) -> DataFrame:
    """What follows each context in rows of (verdict, text): (verdict, context, seen), ``seen`` with next characters and counts."""
    counts = labelled.mapInPandas(_context_counts, "verdict string, context string, next string, n long")
    counts = counts.groupBy("verdict", "context", "next").agg(F.sum("n").alias("n"))
    seen = F.map_from_entries(F.collect_list(F.struct("next", "n")))
    return materialize(counts.groupBy("verdict", "context").agg(seen.alias("seen")), "url-contexts")


def _contexts_within(texts: pd.DataFrame) -> pd.DataFrame:
    """Every context in a group of texts, once."""
    found = set()
    for text in texts["text"]:
        padded = START * ORDER + text
        found.update(padded[i - k : i] for i in range(ORDER, len(padded)) for k in range(ORDER + 1))
    return pd.DataFrame({"part": texts["part"].iloc[0], "context": list(found)})


def _score_group(texts: pd.DataFrame, contexts: pd.DataFrame) -> pd.DataFrame:
    models: dict[str, dict[str, dict[str, int]]] = {"allow": {}, "block": {}}
    for verdict, context, seen in zip(contexts["verdict"], contexts["context"], contexts["seen"]):
        models[verdict][context] = dict(seen)
    allow, block = smoothed(models["allow"]), smoothed(models["block"])
    return pd.DataFrame({"text": texts["text"], "score": [log_ratio(allow, block, text) for text in texts["text"]]})


def score_texts(texts: DataFrame, contexts: DataFrame) -> DataFrame:
    """(text, score) for every different text, by the contexts that :func:`train` found.

    A context's smoothing needs only its own ends, and those occur wherever it
    does, so a group's contexts give the same scores as the whole models."""
    texts = materialize(texts.select("text").distinct(), "url-texts")
    size = texts.agg(F.sum(F.char_length("text"))).first()[0] or 0
    texts = texts.withColumn("part", F.pmod(F.xxhash64("text", F.lit("part")), F.lit(size // GROUP + 1)))
    within = texts.groupBy("part").applyInPandas(_contexts_within, "part long, context string")
    known = within.join(contexts, "context")
    return materialize(
        texts.groupBy("part").cogroup(known.groupBy("part")).applyInPandas(_score_group, "text string, score double"), "url-scores"
    )


def smoothed(contexts: dict[str, dict[str, int]]) -> dict[str, dict[str, float]]:
    """Log-probabilities of the counts, shorter contexts first.

    Probabilities are smoothed by Witten and Bell's rule: a context gives to
    the shorter one as much weight as it has seen different characters.  The
    key "" of a context holds the log of that weight, for characters not seen
    there."""
    model: dict[str, dict[str, float]] = {}
    for context in sorted(contexts, key=len):
        counts = contexts[context]
        total, kinds = sum(counts.values()), len(counts)
        model[context] = {
            c: math.log((n + kinds * math.exp(log_probability(model, context[1:], c, not context))) / (total + kinds))
            for c, n in counts.items()
        }
        model[context][""] = math.log(kinds / (total + kinds))
    return model


def log_probability(model: dict[str, dict[str, float]], context: str, char: str, flat: bool = False) -> float:
    """Log-probability of ``char`` after the longest known end of ``context``."""
    weight = 0.0
    while not flat:
        known = model.get(context)
        if known is not None:
            if char in known:
                return weight + known[char]
            weight += known[""]
        if not context:
            break
        context = context[1:]
    return weight - math.log(ALPHABET)


def log_ratio(allow: dict[str, dict[str, float]], block: dict[str, dict[str, float]], text: str) -> float:
    """How much likelier ``text`` is among allowed URLs: mean log-ratio per character."""
    padded, total = START * ORDER + text, 0.0
    for i in range(ORDER, len(padded)):
        context, char = padded[i - ORDER : i], padded[i]
        total += log_probability(allow, context, char) - log_probability(block, context, char)
    return total / max(len(text), 1)


def threshold(scores: DataFrame) -> float:
    """The score from which a URL is allowed, set on rows of (verdict, score).

    It gives the largest mean of the shares of allowed and of blocked URLs
    judged rightly; scores are counted in steps of a hundredth."""
    step = F.round(F.greatest(F.lit(-20.0), F.least(F.lit(20.0), F.col("score"))) * 100).cast("int")
    rows = scores.groupBy(step.alias("step")).agg(
        F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block")
    )
    table = sorted((r.step, r.allow, r.block) for r in rows.collect())
    allowed, blocked = sum(r[1] for r in table), sum(r[2] for r in table)
    if not allowed or not blocked:
        return 0.0
    best, right, below, passed, at = -1.0, 0.0, 0, 0, 0.0
    for step_, a, b in table:
        right = (allowed - passed) / allowed + below / blocked
        if right > best:
            best, at = right, (step_ - 0.5) / 100
        passed, below = passed + a, below + b
    return at


def judge_urls(urls: DataFrame, rules: list[Rule], into: str = "judged", url: str = "url") -> DataFrame:
    """``urls`` with a struct ``into``: host, path, rule, verdict, score.

    ``rule`` and its verdict where a rule fits, else the verdict of the models
    and their ``score``.  URLs without a host (null among them) are unknown to
    rules, and empty ones score zero.  If the rules allow or block nothing in
    the table, there is nothing to compare with and unknown URLs are
    allowed.  Repeated rows are judged alike and count each for the models."""
    h, p, r, t = (free_name(urls, x) for x in ("host", "path", "rule", "model_text"))
    read = urls.withColumn(h, host_of(F.col(url))).withColumn(p, path_of(F.col(url)))
    read = read.withColumn(r, matching_rule(F.col(h), F.col(p), rules)).withColumn(t, F.concat(h, p))
    labelled = materialize(
        read.filter(F.col(r).isNotNull()).select(F.col(r).verdict.alias("verdict"), F.col(t).alias("text")), "labelled-urls"
    )
    held = F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0
    contexts = train(labelled.filter(~held))
    s = free_name(read, "score")
    if contexts.filter("context = ''").count() < 2:
        read, limit = read.withColumn(s, F.lit(None).cast("double")), 0.0
    else:
        scores = score_texts(read.select(F.col(t).alias("text")), contexts)
        limit = threshold(labelled.filter(held).join(scores, "text").select("verdict", "score"))
        read = read.join(scores.select(F.col("text").alias(t), F.col("score").alias(s)), t, "left")
    unknown = F.when(F.coalesce(F.col(s), F.lit(0.0)) < limit, "block").otherwise("allow")
    unknown = F.when(F.col(t) == "", "allow").otherwise(unknown)
    return read.select(
        *urls.columns,
        F.struct(
            F.col(h).alias("host"),
            F.col(p).alias("path"),
            F.col(r)["name"].alias("rule"),
            F.coalesce(F.col(r).verdict, unknown).alias("verdict"),
            F.col(s).alias("score"),
        ).alias(into),
    )


ship_by_value(sys.modules[__name__])
