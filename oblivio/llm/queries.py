"""The operators over the tables of a folder, each a function of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oblivio.llm import mixing, quality_model, sharding
from oblivio.llm.bpe import token_digests
from oblivio.llm.byte_bpe import byte_token_digests
from oblivio.llm.line_dedup import remove_repeated_lines
from oblivio.llm.near_duplicates import near_duplicates
from oblivio.llm.personal_data import KINDS, find_personal_data, span_list
from oblivio.llm.quality_rules import apply_rules
from oblivio.llm.ranked_search import rank_documents
from oblivio.plans.workspace import scratch_path
from oblivio.sources.tables import read_table


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document when the sources are mixed to their weights."""
    docs = read_table(spark, folder, "documents")
    taken = mixing.taken_words(docs, mixing.mixing_cuts(docs))
    return taken.select("doc.doc_id", "size", "source_size", "target", "taken")


def resharded(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Documents, which lie in the shards of column ``shard``, in shards of near equal size.

    The changed shards are written to a new folder and read again; the result says where each
    document lies."""
    placed, changed = sharding.reshard(docs, shards)
    folder = scratch_path(docs.sparkSession, "shards")
    total = docs.agg(F.sum(sharding.stored_bytes("text"))).first()[0] or 0
    if changed:
        sharding.write_shards(placed, changed, folder, total, shards)
        kept = placed.where(~F.col("shard").isin(changed)).select("doc_id", "text", "shard")
        new = docs.sparkSession.read.parquet(folder).select("doc_id", "text", "shard")
        placed = new if len(changed) == shards else new.unionByName(kept)
    return sharding.with_slots(placed).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each document and whether the rules keep it."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return apply_rules(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in each document: the four basic kinds counted and digested, and all
    of them listed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "personal_data")
    basic = KINDS[:4]
    of = lambda kind: F.filter("personal_data", lambda s: s["kind"] == kind)
    counts = [F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in basic]
    base = F.filter("personal_data", lambda s: s["kind"].isin(*basic))
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("personal_data")).alias("spans"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, digested, and the digest of the text they decode to."""
    vocabulary = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return token_digests(read_table(spark, folder, "documents"), vocabulary)


def byte_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level tokens of each document, digested, and the digest of the bytes they decode to."""
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    return byte_token_digests(read_table(spark, folder, "documents"), ranks)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; those scored 0.7 or more are predicted good."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = quality_model.score_quality(docs.select("doc_id", "text"), quality_model.train(docs, labels))
    return scored.select("doc_id", quality_model.held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= quality_model.GOOD).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages that stand in an earlier one."""
    return remove_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "removed_lines", "text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group and number of links of each document."""
    return near_duplicates(read_table(spark, folder, "documents"))
