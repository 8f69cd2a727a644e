"""Quality rules on texts, and verdicts on the hosts they come from.

Every text is measured once.  The share of a host's texts that fail a rule is
shrunk towards the share of all hosts with a beta prior fitted to those
shares, so that a host with three texts is not condemned by one of them, and
texts of hosts beyond ``max_rate`` are rejected along with those that fail a
base rule themselves.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.closures import ship_by_value
from sluice.llm.frames import free_name, materialize

SYMBOLS = b"#*$%&|<>"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class Rules:
    """Limits of the rules; the first two are the base rules that reject a text outright."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 30
    max_dup_line_words: int = 10
    max_rate: float = 0.5


def repeated_words(words: list[bytes]) -> int:
    """Words covered by windows of three that occur twice or more in the text."""
    n = len(words)
    if n < 4:
        return 0
    codes = {w: i for i, w in enumerate(set(words))}
    size = len(codes)
    code = np.fromiter(map(codes.__getitem__, words), np.int64, n)
    pair = code[:-1] * size + code[1:]
    if size >= 1 << 20:
        pair = np.unique(pair, return_inverse=True)[1]
    window = pair[:-1] * size + code[2:]
    order = np.argsort(window, kind="stable")
    same = np.diff(window[order]) == 0
    if not same.any():
        return 0
    starts = np.concatenate([order[:-1][same], order[1:][same]])
    covered = np.zeros(n, bool)
    for k in range(3):
        covered[starts + k] = True
    return int(covered.sum())


def measure(text: bytes | None) -> tuple[int, int, int, int, int]:
    """The five measures of one UTF-8 text; a missing text measures as an empty one."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(joined.decode("utf-8", "replace")),
        len(joined) - len(joined.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def measures(text: Column) -> Column:
    """A struct of the measures of ``text``."""

    @F.pandas_udf(MEASURES)
    def measured(texts: pd.Series) -> pd.DataFrame:
        names = [x.split()[0] for x in MEASURES.split(", ")]
        return pd.DataFrame([measure(t) for t in texts], columns=names, dtype="int64")

    return measured(text.cast("binary"))


def base_failed(m: Column, rules: Rules) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (m.n_words < rules.min_words) | (100 * m.n_repeat_words > rules.max_repeat_percent * m.n_words)


def any_failed(m: Column, rules: Rules) -> Column:
    """A base rule, too many symbols, or too many repeated lines for the text's length."""
    return (
        base_failed(m, rules)
        | (100 * m.n_symbols > rules.max_symbol_percent * m.n_words)
        | (m.n_dup_lines * rules.max_dup_line_words > m.n_words)
    )


def host_rates(failures: DataFrame) -> DataFrame:
    """Shrunk failure rate of each row of ``failures`` (host, n, failed).

    The beta prior has the mean of all texts, and as many pseudo-texts as
    the spread of the hosts' rates (method of moments) supports: hosts that
    differ no more than chance get a strong prior, diverse ones a weak one."""
    total = failures.agg(
        F.sum("n").alias("n"),
        F.sum("failed").alias("failed"),
        F.count(F.lit(1)).alias("hosts"),
        F.sum(F.col("n") * F.pow(F.col("failed") / F.col("n"), 2)).alias("squares"),
        F.sum(F.col("n") * F.col("n")).alias("n2"),
    ).first()
    if not total.n:
        return failures.withColumn("rate", F.lit(0.0))
    mean = (total.failed + 0.5) / (total.n + 1)
    spread = max(total.squares / total.n - (total.failed / total.n) ** 2, 0.0)
    chance = mean * (1 - mean)
    beyond = max(spread - chance * total.hosts / total.n, 1e-6)
    strength = min(max(chance / beyond - 1, 2.0), 1000.0)
    return failures.withColumn("rate", (F.col("failed") + mean * strength) / (F.col("n") + strength))


def judge_documents(
    docs: DataFrame,
    carry: list[str],
    into: str = "verdict",
    text: str = "text",
    host: str = "source",
    rules: Rules = Rules(),
) -> DataFrame:
    """Columns ``carry`` of every row of ``docs`` and a struct ``into``.

    The struct holds the measures, ``base_failed``, the host's shrunk failure
    rate ``host_rate`` and ``kept``.  A null or empty text has no words and
    fails; texts without a host form one host; repeated rows count each.  An
    empty table gives an empty result."""
    if into in carry:
        raise ValueError(f"column {into!r} is carried along; choose another name for the verdict")
    m, h, r = free_name(docs, "measures"), free_name(docs, "host"), free_name(docs, "rated")
    measured = materialize(
        docs.select(*carry, F.col(host).cast("string").alias(h), measures(F.col(text)).alias(m)), "text-measures"
    )
    failures = measured.groupBy(h).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(any_failed(F.col(m), rules)).alias("failed")
    )
    rates = materialize(host_rates(failures).select(F.struct(F.col(h).alias("host"), "rate").alias(r)), "host-rates")
    failed = base_failed(F.col(m), rules)
    return measured.join(rates, F.col(h).eqNullSafe(F.col(r).host), "left").select(
        *carry,
        F.struct(
            f"{m}.*",
            failed.alias("base_failed"),
            F.col(r).rate.alias("host_rate"),
            (~failed & (F.col(r).rate <= rules.max_rate)).alias("kept"),
        ).alias(into),
    )


ship_by_value(sys.modules[__name__])
