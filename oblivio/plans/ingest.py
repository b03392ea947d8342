"""Landed subscription files: header checks, scans of each dialect, rejects and the cleaned load.

Files arrive as a line table (see ``oblivio.sources.landing``). A file is loaded only after its
header is checked: the five declared names in any order, split on ';' when the header holds one
and on ',' otherwise. Records bind to columns by header name. A record is rejected when it does
not have exactly five fields, or when its key is non-empty text that is not a valid key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oblivio.functions.keys import is_malformed_key, parse_key
from oblivio.operators.subjects import APPLIED, NOT_FOUND
from oblivio.operators.typed import typed_view
from oblivio.plans.requests import (
    batch_actions,
    few_subjects,
    request_batch_outcomes,
)
from oblivio.functions.digests import md5_text
from oblivio.operators.joins import left_join_unique, skew_safe_join
from oblivio.sources import landing
from oblivio.sources.schemas import SUBSCRIPTION_SCHEMA, DeclaredSchema

NAMES = SUBSCRIPTION_SCHEMA.names


def _is_csv(path: Column) -> Column:
    return path.endswith(".csv")


def file_header_report(lines: DataFrame, names: list[str] = NAMES) -> DataFrame:
    """One row per file: delimiter, whether the header names the declared columns (as a set and
    in order), and the number of other lines."""
    h = landing.file_headers(lines)
    hdr = F.col("header")
    return h.select(
        "file_path",
        "delimiter",
        F.coalesce(landing.names_match(hdr, names), F.lit(False)).alias("names_match"),
        F.coalesce(landing.order_match(hdr, names), F.lit(False)).alias("order_match"),
        F.col("data_lines").cast("bigint"),
    )


def data_records(lines: DataFrame, width: int = 5, delimiter: str | None = None,
                 block_lines: int = landing.BLOCK_LINES) -> DataFrame:
    """Records after each file's header, split into fields."""
    return landing.records_after_header(lines, width, delimiter, block_lines)


def scan_landed_raw(lines: DataFrame, names: list[str] = NAMES) -> DataFrame:
    """Records of the .csv files whose header is exactly the comma header, as raw text bound by
    position. Repeated header lines further down are records too."""
    hdr = landing.comma_schema_header(names)
    recs = data_records(lines).where(_is_csv(F.col("file_path")) & (F.col("header") == hdr))
    return recs.select(*landing.bind_by_position(recs, names))


def scan_landed_directory(lines: DataFrame, names: list[str] = NAMES) -> DataFrame:
    """Every file whose name does not start with '_' or '.', any extension: first line skipped,
    fields split on ',' and bound by position, values as text."""
    base = landing.base_name(F.col("file_path"))
    visible = ~(base.startswith("_") | base.startswith("."))
    recs = data_records(lines.where(visible), delimiter=",")
    return recs.select(*landing.bind_by_position(recs, names))


def scan_landed_typed(lines: DataFrame, schema: DeclaredSchema) -> DataFrame:
    """Comma-header .csv files typed by a declared schema, bound by position."""
    return typed_view(scan_landed_raw(lines, schema.names), schema)


def scan_landed_by_name(lines: DataFrame, schema: DeclaredSchema, sep: str = ";") -> DataFrame:
    """.csv files whose header uses ``sep`` and names the declared columns in any order; fields
    bind by header name."""
    recs = data_records(lines).where(
        _is_csv(F.col("file_path"))
        & (landing.header_delimiter(F.col("header")) == sep)
        & F.coalesce(landing.names_match(F.col("header"), schema.names), F.lit(False))
    )
    return typed_view(recs.select(*landing.bind_by_name(recs, schema.names)), schema)


def _loadable(lines: DataFrame, schema: DeclaredSchema,
              block_lines: int = landing.BLOCK_LINES) -> DataFrame:
    """Records of .csv files whose header fits, bound by name, with a reject reason (or NULL)."""
    recs = data_records(lines, block_lines=block_lines).where(
        _is_csv(F.col("file_path"))
        & F.coalesce(landing.names_match(F.col("header"), schema.names), F.lit(False))
    )
    bound = recs.select("file_path", "line_no", "line_count", "field_count_ok",
                        *landing.bind_by_name(recs, schema.names))
    key = F.col(schema.key)
    key_type = next(c.spark_type for c in schema.columns if c.is_key)
    reason = F.when(~F.col("field_count_ok"), F.lit("field_count")).when(
        (key != "") & is_malformed_key(key, key_type), F.lit("bad_key")
    )
    return bound.withColumn("reason", reason)


def landing_reject_report(lines: DataFrame, schema: DeclaredSchema = SUBSCRIPTION_SCHEMA) -> DataFrame:
    """``file_path, line_no, reason`` for every record that cannot be loaded."""
    return _loadable(lines, schema).where(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "reason"
    )


def landing_lineage(lines: DataFrame, schema: DeclaredSchema = SUBSCRIPTION_SCHEMA) -> DataFrame:
    """Where each loaded record stands: ``file_path``, its first line ``line_no`` and the number of
    physical lines it spans, ``line_count``."""
    return _loadable(lines, schema).where(F.col("reason").isNull()).select(
        "file_path", "line_no", "line_count")


def landing_outcomes(lines: DataFrame, schema: DeclaredSchema = SUBSCRIPTION_SCHEMA,
                     block_lines: int = landing.BLOCK_LINES) -> DataFrame:
    """Every record of a loadable file with its ``outcome`` (loaded or rejected) and ``reason``:
    declared columns typed for loaded rows (an empty key is NULL), ``raw_key`` as landed, and the
    lineage ``file_path, line_no``."""
    rows = _loadable(lines, schema, block_lines)
    key = F.col(schema.key)
    key_type = next(c.spark_type for c in schema.columns if c.is_key)
    ok = F.col("reason").isNull()
    typed_key = F.when(ok & (key != ""), parse_key(key, key_type))
    return rows.select(
        typed_key.alias(schema.key),
        *[F.col(n) for n in schema.names if n != schema.key],
        "file_path", "line_no",
        key.alias("raw_key"), "reason",
        F.when(ok, F.lit("loaded")).otherwise(F.lit("rejected")).alias("outcome"),
    )


def ingest_landing_files(lines: DataFrame, schema: DeclaredSchema = SUBSCRIPTION_SCHEMA,
                         output: str | None = None,
                         block_lines: int = landing.BLOCK_LINES) -> DataFrame:
    """Typed rows of every loadable record with their lineage (``file_path, line_no``).

    With ``output``, one pass writes every record as Parquet partitioned by outcome:
    ``outcome=loaded`` is the cleaned zone, ``outcome=rejected`` the quarantine (raw key and
    reason kept); the returned table is read back from the cleaned zone."""
    out = landing_outcomes(lines, schema, block_lines)
    cols = [*schema.names, "file_path", "line_no"]
    if output is None:
        return out.where(F.col("outcome") == "loaded").select(*cols)
    out.write.mode("overwrite").partitionBy("outcome").parquet(output)
    written = out.sparkSession.read.schema(out.schema).parquet(output)
    return written.where(F.col("outcome") == "loaded").select(*cols)


def ingest_and_apply_requests(typed: DataFrame, lines: DataFrame, requests: DataFrame,
                              schema: DeclaredSchema = SUBSCRIPTION_SCHEMA) -> DataFrame:
    """The subscription table plus newly landed rows, with the request log enforced on both.

    Requests are judged against the existing table, as a batch is. Their effect is then applied
    to every row of the subject in the combined table, so a landed file cannot bring back an
    erased customer or the clear values of a pseudonymised one. A subject that the table does not
    hold, or no longer holds, is enforced on landed rows all the same."""
    landed = ingest_landing_files(lines, schema).select(*schema.names)
    combined = typed.select(*schema.names).unionByName(landed)
    outcomes = request_batch_outcomes(typed, requests, schema.key)
    gone = F.col("status") == NOT_FOUND
    actions = batch_actions(outcomes.withColumn(
        "status", F.when(gone, F.lit(APPLIED)).otherwise(F.col("status"))))
    j = left_join_unique(combined.where(F.col(schema.key).isNotNull()), actions, schema.key,
                         "subject_id", small_is_bounded=few_subjects(requests) or None)
    j = j.where(~F.coalesce(F.col("_drop"), F.lit(False)))
    acted = F.col("subject_id").isNotNull()
    return j.select(
        *[
            F.when(acted, md5_text(c)).otherwise(F.col(c)).alias(c) if c in schema.personal
            else F.col(c)
            for c in schema.names
        ]
    )


def subject_access_export(typed: DataFrame, lines: DataFrame, requests: DataFrame,
                          schema: DeclaredSchema = SUBSCRIPTION_SCHEMA) -> DataFrame:
    """Every record held about each subject of a valid request, as it stands before any request runs:
    ``subject_id, source`` (``table`` or ``landing``), ``file_path, line_no`` and the record's values.

    A subject whose id several rows of the table share is left out, as these may be other people's. The
    number of requests for a subject doesn't matter."""
    outcomes = request_batch_outcomes(typed, requests, schema.key)
    subjects = outcomes.where(F.col("status").isin(APPLIED, NOT_FOUND)).select("subject_id").distinct()
    values = [c for c in schema.names if c != schema.key]
    held = typed.select(schema.key, F.lit("table").alias("source"), F.lit(None).cast("string").alias("file_path"),
                        F.lit(None).cast("bigint").alias("line_no"), *values)
    landed = ingest_landing_files(lines, schema).select(
        schema.key, F.lit("landing").alias("source"), "file_path", "line_no", *values)
    found = skew_safe_join(held.unionByName(landed).where(F.col(schema.key).isNotNull()), subjects, schema.key,
                           "subject_id", "inner", small_is_bounded=few_subjects(requests) or None)
    return found.select("subject_id", "source", "file_path", "line_no", *values)
