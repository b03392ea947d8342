"""A cleaned zone in which each landed file's rows lie apart, so that a request rewrites few files.

The zone has two tables, both partitioned by landed file: ``rows``, and ``index`` with the number of rows
that each customer has in each file. A request log is held against the index; only files that hold a
subject of an enforced request are read and replaced, by Spark's overwriting of single partitions. Rows
know whether they were hashed, so the same log changes nothing a second time, and a run that stopped
half-way is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oblivio.functions.digests import md5_text
from oblivio.operators.joins import left_join_unique
from oblivio.operators.subjects import APPLIED, NOT_FOUND
from oblivio.plans.ingest import ingest_landing_files
from oblivio.plans.requests import batch_actions, few_subjects, request_batch_outcomes
from oblivio.sources import fs
from oblivio.sources.schemas import SUBSCRIPTION_SCHEMA, DeclaredSchema

INDEX = "file_path string, key bigint, n bigint, clear bigint, file bigint"


def _rows(spark: SparkSession, zone: str, schema: DeclaredSchema) -> DataFrame:
    names = schema.struct().add("file_path", "string").add("line_no", "long").add("hashed", "boolean").add("file", "long")
    return spark.read.schema(names).parquet(f"{zone}/rows")


def _write(table: DataFrame, path: str) -> None:
    """Replace the partitions that ``table`` has rows for; the others keep their files."""
    table.repartition("file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "file").parquet(path)


def _write_index(rows: DataFrame, zone: str, schema: DeclaredSchema) -> None:
    """``clear`` counts the rows whose personal values aren't hashed, unless they have none."""
    named = F.coalesce(*schema.personal).isNotNull() & ~F.col("hashed")
    kept = F.count("line_no")
    _write(rows.groupBy("file", "file_path", F.col(schema.key).alias("key")).agg(
        kept.alias("n"), F.count(F.when(named, 1)).alias("clear")), f"{zone}/index")


def add_landed_files(lines: DataFrame, zone: str, schema: DeclaredSchema = SUBSCRIPTION_SCHEMA) -> None:
    """Load the landed files that the zone doesn't have yet, and note which customers are in them."""
    spark = lines.sparkSession
    if fs.exists(spark, f"{zone}/index"):
        known = spark.read.schema(INDEX).parquet(f"{zone}/index").select("file_path").distinct()
        lines = lines.join(known, "file_path", "left_anti")
    loaded = ingest_landing_files(lines, schema).withColumns(
        {"hashed": F.lit(False), "file": F.xxhash64("file_path")}).checkpoint()
    if not loaded.isEmpty():
        _write(loaded, f"{zone}/rows")
        _write_index(loaded, zone, schema)


def rewrite_affected_files(spark: SparkSession, zone: str, typed: DataFrame, requests: DataFrame,
                           schema: DeclaredSchema = SUBSCRIPTION_SCHEMA) -> DataFrame:
    """Enforce the request log on the zone; per landed file ``rows_before``, ``erased_rows``,
    ``hashed_rows`` and whether it was ``rewritten``.

    Requests are judged against ``typed``, the subscription table: those whose subject several of its
    rows share are refused, all others enforced. Rows without a key stay. Files without any of the
    subjects aren't opened. A file that loses all its rows keeps one without values."""
    outcomes = request_batch_outcomes(typed, requests, schema.key)
    actions = batch_actions(outcomes.where(F.col("status").isin(APPLIED, NOT_FOUND)).withColumn(
        "status", F.lit(APPLIED))).checkpoint()
    few = few_subjects(requests) or None
    index = spark.read.schema(INDEX).parquet(f"{zone}/index")
    found = left_join_unique(index, actions, "key", "subject_id", small_is_bounded=few)
    zero = F.lit(0).cast("bigint")
    report = found.groupBy("file", "file_path").agg(
        F.sum("n").alias("rows_before"), F.sum(F.when(F.col("_drop"), F.col("n")).otherwise(zero)).alias("erased_rows"),
        F.sum(F.when(~F.col("_drop"), F.col("clear")).otherwise(zero)).alias("hashed_rows")).where("rows_before > 0")
    report = report.withColumn("rewritten", F.expr("erased_rows + hashed_rows > 0")).checkpoint()
    # One number per file, as many as there are folders to replace.
    affected = [r["file"] for r in report.where("rewritten").select("file").collect()]
    if affected:
        rows = _rows(spark, zone, schema).where(F.col("file").isin(affected))
        judged = left_join_unique(rows, actions, schema.key, "subject_id", small_is_bounded=few)
        gone, hashing = F.coalesce("_drop", F.lit(False)), F.coalesce(~F.col("_drop") & ~F.col("hashed"), F.lit(False))
        kept = judged.where(~gone).select(
            *[F.when(hashing, md5_text(c)).otherwise(F.col(c)).alias(c) if c in schema.personal else F.col(c)
              for c in schema.names], "file_path", "line_no", (F.col("hashed") | hashing).alias("hashed"), "file").checkpoint()
        emptied = report.where("erased_rows = rows_before").select(
            *[F.lit(None).cast(c.spark_type).alias(c.name) for c in schema.columns], "file_path",
            F.lit(None).cast("bigint").alias("line_no"), F.lit(False).alias("hashed"), "file")
        changed = kept.unionByName(emptied)
        _write(changed, f"{zone}/rows")
        _write_index(changed, zone, schema)
    return report.drop("file")


def zone_table(spark: SparkSession, zone: str, schema: DeclaredSchema = SUBSCRIPTION_SCHEMA) -> DataFrame:
    """The rows of all files, with ``file_path`` and ``line_no``."""
    return _rows(spark, zone, schema).where("line_no IS NOT NULL").drop("hashed", "file")
