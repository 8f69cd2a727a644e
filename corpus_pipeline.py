"""From raw documents to training sequences.

Stages in order: reject low-quality texts and hosts, keep one of each group of
near-duplicates, mix the sources to their target weights, and pack what is
left into sequences.  Each stage takes ``(spark, docs, sf_dir)``; its result is
written and read again before the next one starts, so a lost executor never
costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.llm.frames import free_name, materialize
from sluice.llm.hosts import judge_documents
from sluice.llm.jobs import MIX_MOST, MIX_SHARE, MIX_WEIGHTS
from sluice.llm.mixing import mix
from sluice.llm.packing import pack
from sluice.llm.simhash import drop_near_duplicates
from sluice.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules themselves and come from a host that does."""
    verdict = free_name(docs, "verdict")
    judged = judge_documents(docs, docs.columns, into=verdict)
    return judged.filter(f"{verdict}.kept").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with fingerprints of three-word shingles at most three bits apart."""
    return drop_near_duplicates(docs, shingle=3, distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned until each source has its share of words."""
    return mix(docs, MIX_WEIGHTS, MIX_SHARE, MIX_MOST)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths, none across two documents."""
    return pack(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", drop_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
