"""Named corpus jobs: each reads one table of a data folder and returns a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.clusters import cluster_vectors, whole_components
from sluice.llm.extraction import extract_text
from sluice.llm.hosts import judge_documents
from sluice.llm.language import score_texts
from sluice.llm.licenses import known_licenses, scan_licenses
from sluice.llm.mixing import plan_mix
from sluice.llm.neighbours import nearest
from sluice.llm.packing import pack
from sluice.llm.sharding import place
from sluice.llm.simhash import near_duplicates
from sluice.llm.urls import Rule, judge_urls
from sluice.sources.tables import read_table

#: Weights of the sources in turn, the mix's share of all words, and the most that a source is repeated.
MIX_WEIGHTS, MIX_SHARE, MIX_MOST = [3, 1, 2], 1.5, 2.0

SHARDS, SHARD_DIMENSIONS = 24, ["source", "lang", "n_chars"]
URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document's token ids lies in sequences without padding."""
    pieces = pack(read_table(spark, root, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def judge_document_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's measures and whether it and its source pass the quality rules."""
    return judge_documents(read_table(spark, root, "documents"), ["doc_id"]).select("doc_id", "verdict.*")


def group_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def mix_document_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    docs = read_table(spark, root, "documents")
    return plan_mix(docs, MIX_WEIGHTS, MIX_SHARE, MIX_MOST).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    )


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place in 24 shards of nearly equal row counts, cut from a Hilbert curve."""
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    sized = read_table(spark, root, "documents").select(
        "doc_id", *SHARD_DIMENSIONS, (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32")
    )
    return place(sized, SHARD_DIMENSIONS, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "place.shard",
        "place.slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def scan_document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Documents, and lines of documents, that are a known licence text or notice."""
    return scan_licenses(read_table(spark, root, "documents"), known_licenses(spark))


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Each page's host and path, the URL rule that fits it, and whether to keep it."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "judged.*")


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every twentieth vector."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's log probability under a model that learns from about four fifths of them."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    scored = score_texts(read_table(spark, root, "documents"), F.coalesce(fold != 1, F.lit(True)))
    return scored.withColumn("held_out", ~F.col("learnt")).drop("learnt")


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every 64-dimensional vector, after three rounds from 16 vectors."""
    whole = whole_components(F.col("embedding"), 64, 64)
    return cluster_vectors(read_table(spark, root, "embeddings").select("vec_id", whole.alias("whole")), "vec_id", "whole", 64)


def extract_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page, without its surroundings."""
    texts = extract_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
