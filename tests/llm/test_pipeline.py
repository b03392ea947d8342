"""Stages of the corpus pipeline on a few made-up documents with missing and repeated values."""

from pyspark.sql import functions as F

import corpus_pipeline as pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PASSAGE = "first line here\nsecond line here\nthird line here"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, "a", 0) for i, t in texts], COLUMNS)


def test_only_documents_that_were_all_repeats_go(spark):
    docs = documents(spark, [(1, PASSAGE), (2, PASSAGE), (3, PASSAGE + "\nown words"), (4, None), (5, ""), (None, "x")])
    kept = pipeline.drop_repeated_passages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in kept.collect()} == {
        1: (PASSAGE, len(PASSAGE)), 3: ("own words", 9), 4: (None, None), 5: ("", 0), None: ("x", 1)}


def test_mixed_documents_keep_their_columns(spark):
    docs = documents(spark, [(1, "one two three four"), (2, "five six"), (3, None), (4, "")])
    mixed = pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    assert {r.doc_id for r in mixed.collect()} == {1, 2}
    assert mixed.where(F.length("text") != F.col("n_chars")).isEmpty()
