"""The two services end to end: read CSV under the declared schema, check the subject, transform,
write CSV.

Each request makes two passes over the input: one aggregation for the check (match count, NULL
keys, and every column, so a header that does not match the declared names fails before anything
is written) and one scan-filter-project-write pass with no shuffle and no Python.
A refused request writes nothing and leaves the output location as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oblivio.operators.sinks import UnsafeOutputError, csv_sink_overwrite
from oblivio.operators.subjects import (
    APPLIED,
    NOT_FOUND,
    NOT_UNIQUE,
    duplicate_subject_rows,
    erased,
    pseudonymized,
)
from oblivio.sources import fs
from oblivio.sources.csv_files import csv_scan_typed
from oblivio.sources.schemas import SUBSCRIPTION_SCHEMA, DeclaredSchema
from oblivio.sources.split_csv import csv_scan_split

SERVICES = ("delete", "hasher")


@dataclass
class RequestOutcome:
    """What a request run reports: ``status`` is applied, not_found or not_unique; for
    not_unique, ``conflicts`` holds the ambiguous rows (lazy)."""

    subject_id: int
    service: str
    status: str
    match_count: int
    null_key_rows: int
    conflicts: DataFrame | None = None


def check_service(service: str) -> None:
    if service not in SERVICES:
        raise ValueError(f"unknown service {service!r}; expected one of {SERVICES}")


def check_paths(spark: SparkSession, input_path: str, output_path: str) -> None:
    src, dst = fs.qualify(spark, input_path), fs.qualify(spark, output_path)
    if fs.is_within(dst, src):
        raise UnsafeOutputError(f"output {output_path} is or lies inside input {input_path}")


def check_pass(typed: DataFrame, subject_id: int, key: str) -> tuple[int, int, int]:
    """``(match_count, null_key_rows, non_null_rows)``; reads every column."""
    k = F.col(key)
    row = typed.agg(
        F.count(F.when(k == F.lit(subject_id), 1)).alias("m"),
        F.count(F.when(k.isNull(), 1)).alias("z"),
        F.count(k).alias("nn"),
        F.max(F.xxhash64(*typed.columns)).alias("_all_columns"),
    ).first()
    return int(row["m"]), int(row["z"]), int(row["nn"])


def transform(service: str, typed: DataFrame, subject_id: int,
              schema: DeclaredSchema = SUBSCRIPTION_SCHEMA) -> DataFrame:
    if service == "delete":
        return erased(typed, subject_id, schema.key)
    return pseudonymized(typed, subject_id, schema.key, schema.personal)


def outcome_of(service: str, subject_id: int, m: int, z: int, typed: DataFrame,
               key: str) -> RequestOutcome:
    status = APPLIED if m == 1 else (NOT_FOUND if m == 0 else NOT_UNIQUE)
    conflicts = duplicate_subject_rows(typed, subject_id, key) if m > 1 else None
    return RequestOutcome(subject_id, service, status, m, z, conflicts)


def run_request(spark: SparkSession, service: str, subject_id: int, input_path: str,
                output_path: str, schema: DeclaredSchema = SUBSCRIPTION_SCHEMA,
                multi_line: bool = True, split_files: bool = False) -> RequestOutcome:
    """Apply one delete or hasher request from ``input_path`` to ``output_path``.

    The service and paths are checked before any read; the output may neither be the input nor
    lie inside it. Rows with a NULL key do not reach the output; their number is reported. With
    ``split_files`` many tasks share a large file; one that can't be split is refused before any write."""
    check_service(service)
    check_paths(spark, input_path, output_path)
    typed = (csv_scan_split(spark, input_path, schema) if split_files
             else csv_scan_typed(spark, input_path, schema, multi_line=multi_line))
    m, z, _ = check_pass(typed, subject_id, schema.key)
    outcome = outcome_of(service, subject_id, m, z, typed, schema.key)
    if m == 1:
        csv_sink_overwrite(transform(service, typed, subject_id, schema), output_path,
                           inputs=[input_path])
    return outcome


def request_outcome(typed: DataFrame, service: str, subject_id: int,
                    key: str = SUBSCRIPTION_SCHEMA.key) -> DataFrame:
    """The one-row outcome a run reports, as a DataFrame: ``subject_id, service, status,
    match_count, null_key_rows``. An unknown service raises before anything is read."""
    check_service(service)
    k = F.col(key)
    counts = typed.agg(
        F.count(F.when(k == F.lit(subject_id), 1)).alias("match_count"),
        F.count(F.when(k.isNull(), 1)).alias("null_key_rows"),
    )
    m = F.col("match_count")
    status = F.when(m == 1, F.lit(APPLIED)).when(m == 0, F.lit(NOT_FOUND)).otherwise(F.lit(NOT_UNIQUE))
    return counts.select(
        F.lit(subject_id).cast("bigint").alias("subject_id"),
        F.lit(service).alias("service"),
        status.alias("status"),
        m.cast("bigint").alias("match_count"),
        F.col("null_key_rows").cast("bigint"),
    )


def promote_zone(spark: SparkSession, service: str, subject_id: int, bronze_uri: str,
                 silver_uri: str, schema: DeclaredSchema = SUBSCRIPTION_SCHEMA,
                 multi_line: bool = True, split_files: bool = False) -> RequestOutcome:
    """Run one request from a raw (bronze) zone to a cleaned (silver) zone on any
    Hadoop-compatible file system. Bronze is only read; a silver URI equal to or inside the
    bronze URI is refused."""
    return run_request(spark, service, subject_id, bronze_uri, silver_uri, schema, multi_line, split_files)
