"""From a table of raw documents to the token lists of a training corpus.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)``, where ``folder`` holds the
tables of labels, and returns a DataFrame that is written before the next step reads it. All but the
last return the columns of ``documents``, with ``n_chars`` brought up to date.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oblivio.llm import bpe, quality_model
from oblivio.llm.line_dedup import remove_repeated_lines
from oblivio.llm.mixing import mix_sources
from oblivio.llm.near_duplicates import near_duplicates
from oblivio.operators.joins import broadcast_if_small
from oblivio.plans.workspace import scratch_path
from oblivio.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that the quality model rejects."""
    model = quality_model.train(docs, read_table(spark, folder, "labels"))
    scored = quality_model.score_quality(docs, model, name="_score")
    return scored.where(F.col("_score") >= quality_model.GOOD).drop("_score")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the passages of earlier documents; a document that was nothing else goes."""
    cleaned = remove_repeated_lines(docs, removed="_removed")
    return _measured(cleaned.where((F.col("_removed") == 0) | F.col("text").rlike(r"\S")).drop("_removed"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    later = near_duplicates(docs).where("doc_id != class_id").select(F.col("doc_id").alias("_later"))
    later, _ = broadcast_if_small(later.checkpoint())
    return docs.join(later, F.col("doc_id") == F.col("_later"), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources in their target weights, documents repeated as often as the mix takes them."""
    return _measured(mix_sources(docs))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    vocabulary = bpe.load_vocabulary(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return bpe.encode(docs, vocabulary).select(
        "doc_id", "lang", "source", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality", drop_low_quality),
    ("passages", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
