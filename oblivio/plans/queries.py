"""Ready-to-run jobs over a folder of Parquet tables.

Each function takes ``(spark, folder)``; the folder holds ``subscriptions``,
``subscription_lines``, ``privacy_requests`` and ``schema_columns`` as ``<name>.parquet``.
``subscriptions`` is the raw table as a header-bound CSV scan hands it over (all text), and its
typed view follows the declared schema. Jobs that need a subject pick it from the data: the
smallest key held by exactly one row (a request that applies) or by several rows (one that is
refused), so they run unchanged on any copy of the tables. Jobs that must leave files behind
(quarantines, cleaned zones, outcome logs) write them under the session's shared checkpoint
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oblivio.operators import audits, columns, sketches, subjects
from oblivio.operators.typed import typed_view
from oblivio.plans import column_binding, customers, file_zone, history, ingest, release, requests as req
from oblivio.plans.services import request_outcome
from oblivio.plans.workspace import scratch_path
from oblivio.sources import landing
from oblivio.sources.csv_files import csv_scan_typed
from oblivio.sources.schemas import SUBSCRIPTION_SCHEMA, schema_from_table
from oblivio.sources.tables import read_table

# Ids every status check includes besides the sampled ones: an impossible id, the legacy
# placeholder and a few small ids.
PROBE_IDS = (-1, 0, 2, 7, 9)
# New column names for the rename job, by position.
ENGLISH_NAMES = ("customer_id", "last_name", "first_name", "address", "subscribed_on")
PROJECTED_POSITIONS = (0, 1, 4)


def raw_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "subscriptions")


def typed_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    return typed_view(raw_subscriptions(spark, folder), SUBSCRIPTION_SCHEMA)


def request_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "privacy_requests")


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "subscription_lines")


def declared(spark: SparkSession, folder: str, form: str):
    return schema_from_table(read_table(spark, folder, "schema_columns"), form)


def sample_unique_id(typed: DataFrame) -> int:
    unique, _ = subjects.pick_subjects(typed)
    return unique if unique is not None else PROBE_IDS[0]


def sample_duplicated_id(typed: DataFrame) -> int:
    _, dup = subjects.pick_subjects(typed)
    return dup if dup is not None else PROBE_IDS[0]


# Subject checks and service transforms ------------------------------------------------------

def subject_status(spark: SparkSession, folder: str) -> DataFrame:
    """Existence and uniqueness of a few probe ids and of two ids sampled from the table."""
    typed = typed_subscriptions(spark, folder)
    unique, dup = subjects.pick_subjects(typed)
    ids = [i for i in (*PROBE_IDS, unique, dup) if i is not None]
    return subjects.subject_status(typed, ids)


def duplicate_subject_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the smallest ambiguous id, with their number, as a refused request reports them."""
    typed = typed_subscriptions(spark, folder)
    return subjects.duplicate_subject_rows(typed, sample_duplicated_id(typed))


def erase_subject(spark: SparkSession, folder: str) -> DataFrame:
    """The delete transform for the smallest id held by exactly one row."""
    typed = typed_subscriptions(spark, folder)
    return subjects.erase_subject(typed, sample_unique_id(typed))


def pseudonymize_subject(spark: SparkSession, folder: str) -> DataFrame:
    """The hasher transform for the smallest id held by exactly one row."""
    typed = typed_subscriptions(spark, folder)
    return subjects.pseudonymize_subject(typed, sample_unique_id(typed))


def select_subject(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the smallest ambiguous id, keys compared as numbers."""
    typed = typed_subscriptions(spark, folder)
    return subjects.select_subject(typed, sample_duplicated_id(typed))


def exclude_subject(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with a key other than the smallest ambiguous id; NULL keys drop out."""
    typed = typed_subscriptions(spark, folder)
    return subjects.exclude_subject(typed, sample_duplicated_id(typed))


def count_subject(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows carry the smallest ambiguous id."""
    typed = typed_subscriptions(spark, folder)
    return subjects.count_subject(typed, sample_duplicated_id(typed))


def run_request_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """The outcome a hasher run would report for the smallest unique id."""
    typed = typed_subscriptions(spark, folder)
    return request_outcome(typed, "hasher", sample_unique_id(typed))


# Column operators ---------------------------------------------------------------------------

def null_malformed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The typed view of the subscription table."""
    return typed_subscriptions(spark, folder)


def md5_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The typed table with every personal column replaced by its MD5 digest."""
    return columns.md5_columns(typed_subscriptions(spark, folder), SUBSCRIPTION_SCHEMA.personal)


def project_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """The key, family name and date columns, picked by position."""
    return columns.project_by_position(typed_subscriptions(spark, folder), PROJECTED_POSITIONS)


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The typed table with English column names, bound by position."""
    return columns.rename_columns(typed_subscriptions(spark, folder), ENGLISH_NAMES)


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of one id stacked on all other keyed rows, duplicates kept."""
    typed = typed_subscriptions(spark, folder)
    sid = sample_duplicated_id(typed)
    return columns.union_all(
        subjects.select_subject(typed, sid), subjects.exclude_subject(typed, sid)
    )


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 typed rows in key order, NULL keys last."""
    return columns.preview_rows(typed_subscriptions(spark, folder), 20, SUBSCRIPTION_SCHEMA.key)


# Sinks --------------------------------------------------------------------------------------


# Audits -------------------------------------------------------------------------------------

def null_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in all, rows with a missing key and rows with a malformed key."""
    return audits.null_key_count(raw_subscriptions(spark, folder))


def malformed_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows blanked by the typed read, written to a quarantine folder and read back."""
    out = scratch_path(spark, "quarantine_malformed")
    audits.malformed_row_report(raw_subscriptions(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Keys held by several rows, telling exact repeats from conflicting records."""
    return audits.duplicate_key_audit(typed_subscriptions(spark, folder))


def key_spelling_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric keys written in several spellings (7, +7, 007)."""
    return audits.key_spelling_conflicts(raw_subscriptions(spark, folder))


def invalid_date_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose subscription date is present but not a real dd/MM/yyyy day."""
    return audits.invalid_date_rows(typed_subscriptions(spark, folder))


def key_multiplicity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many keys occur once, twice and so on."""
    h = audits.key_multiplicity_histogram(typed_subscriptions(spark, folder))
    return h.select(F.col("rows_per_key").cast("bigint"), F.col("keys").cast("bigint"))


# Sketches -----------------------------------------------------------------------------------

def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the distinct customer keys."""
    return sketches.approx_distinct_keys(typed_subscriptions(spark, folder))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys holding at least 1% of the keyed rows, found with a frequent-items sketch."""
    return sketches.approx_hot_keys(typed_subscriptions(spark, folder), 0.01)


def approx_request_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Which requested ids the table holds."""
    return sketches.approx_presence(typed_subscriptions(spark, folder), request_log(spark, folder))


# Request log --------------------------------------------------------------------------------

def dedupe_request_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The request log with one row per request, its first arrival and delivery count."""
    return req.dedupe_deliveries(request_log(spark, folder))


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Checks every request; the invalid ones are set aside with their reason."""
    checked = req.validate_requests(request_log(spark, folder))
    aside = scratch_path(spark, "invalid_requests")
    checked.where(~F.col("valid")).write.parquet(aside)
    return checked


def subject_status_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every subject the log names, from one pass over the table."""
    return req.subject_status_batch(typed_subscriptions(spark, folder), request_log(spark, folder))


def late_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose first delivery came more than a day after submission."""
    return req.late_delivery_report(request_log(spark, folder))


def request_batch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per request, its outcome when the whole log is judged against the table."""
    return req.request_batch_outcomes(typed_subscriptions(spark, folder), request_log(spark, folder))


def _written_batch(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The table and the outcomes that applying the log leaves, written and read again."""
    typed, log = typed_subscriptions(spark, folder), request_log(spark, folder)
    out = scratch_path(spark, "request_batch")
    req.request_batch_outcomes(typed, log).write.parquet(f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    req.apply_request_batch(typed, log, outcomes=outcomes).write.parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table"), outcomes


def apply_request_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the log in one pass, writes the new table and the outcomes, returns the table."""
    return _written_batch(spark, folder)[0]


def batch_result_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that the written result holds more or less often than the table, and why."""
    table, outcomes = _written_batch(spark, folder)
    return req.batch_result_diff(typed_subscriptions(spark, folder), table, outcomes)


def hashed_value_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per hashed subject, which of its values other rows of the written result hold in clear."""
    return req.hashed_value_exposure(*_written_batch(spark, folder))


def replay_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """The table after the valid requests are applied one after another in submission order."""
    return req.replay_request_log(typed_subscriptions(spark, folder), request_log(spark, folder))


def replay_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per request, its turn and outcome in that replay."""
    return req.replay_request_outcomes(typed_subscriptions(spark, folder), request_log(spark, folder))


def batch_conflict_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The conflicting rows behind every request refused as not unique."""
    return req.batch_conflict_rows(typed_subscriptions(spark, folder), request_log(spark, folder))


def erasure_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Per applied request, rows of the batch result still carrying the subject or its clear values."""
    table, outcomes = _written_batch(spark, folder)
    return req.erasure_evidence(typed_subscriptions(spark, folder), request_log(spark, folder), table, outcomes=outcomes)


def erasure_residue(spark: SparkSession, folder: str) -> DataFrame:
    """Per applied request, copies of the subject's clear values under other or broken keys."""
    return req.erasure_residue(raw_subscriptions(spark, folder), typed_subscriptions(spark, folder),
                               request_log(spark, folder))


def daily_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid requests per submission day and service."""
    return req.daily_request_counts(request_log(spark, folder))


def merge_ambiguous_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Per id that several rows hold, which rows are one person and which of them survives."""
    return customers.merge_ambiguous_customers(typed_subscriptions(spark, folder))


def subscription_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version that the table's rows went through as the log was applied."""
    return history.subscription_history(typed_subscriptions(spark, folder), request_log(spark, folder))


def release_coarsening(spark: SparkSession, folder: str) -> DataFrame:
    """How coarse dates and addresses must be for five customers to share each combination."""
    return release.release_coarsening(typed_subscriptions(spark, folder))


# Landed files -------------------------------------------------------------------------------

def file_header_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: delimiter, and whether its header names the declared columns."""
    return ingest.file_header_report(landed_lines(spark, folder))


def csv_scan_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the landed files with the plain comma header, as text."""
    return ingest.scan_landed_raw(landed_lines(spark, folder))


def csv_scan_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Every visible landed file read as comma CSV by position, first line skipped."""
    return ingest.scan_landed_directory(landed_lines(spark, folder))


def csv_scan_json_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Comma-header landed files typed by the JSON Schema form."""
    return ingest.scan_landed_typed(landed_lines(spark, folder), declared(spark, folder, "json_schema"))


def csv_scan_column_list(spark: SparkSession, folder: str) -> DataFrame:
    """Comma-header landed files typed by the column-list form."""
    return ingest.scan_landed_typed(landed_lines(spark, folder), declared(spark, folder, "column_list"))


def csv_scan_struct(spark: SparkSession, folder: str) -> DataFrame:
    """Comma-header landed files typed by the struct form: 32-bit key, timestamp date."""
    return ingest.scan_landed_typed(landed_lines(spark, folder), declared(spark, folder, "struct_draft"))


def csv_scan_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Semicolon landed files bound by header name, typed by the record form."""
    return ingest.scan_landed_by_name(landed_lines(spark, folder), declared(spark, folder, "record_draft"))


def landing_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records, also written to a quarantine folder apart from the loaded table, together with
    the number of lines that follow a quote which is never closed."""
    lines, out = landed_lines(spark, folder), scratch_path(spark, "quarantine_landing")
    ingest.landing_reject_report(lines).write.parquet(f"{out}/rejects")
    landing.unread_lines(lines).write.parquet(f"{out}/unread_lines")
    return spark.read.parquet(f"{out}/rejects")


def landing_ingest_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded row, its landed file, first line and number of physical lines."""
    return ingest.landing_lineage(landed_lines(spark, folder), declared(spark, folder, "json_schema"))


def ingest_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the landed files: the cleaned zone and the quarantine are written in one pass."""
    return ingest.ingest_landing_files(
        landed_lines(spark, folder), declared(spark, folder, "json_schema"),
        output=scratch_path(spark, "landing_ingest"),
    )


def ingest_and_apply_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows added to the table with the request log enforced on both."""
    return ingest.ingest_and_apply_requests(
        typed_subscriptions(spark, folder), landed_lines(spark, folder), request_log(spark, folder)
    )


def bind_columns_by_content(spark: SparkSession, folder: str) -> DataFrame:
    """The column name of each position of the landed files, told from the values; the files are loaded
    under these names."""
    return column_binding.load_by_content(landed_lines(spark, folder), raw_subscriptions(spark, folder),
                                          scratch_path(spark, "bound-by-content"))


def rewrite_affected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file, what enforcing the log on its rows changed, and whether it was rewritten."""
    zone = scratch_path(spark, "file_zone")
    file_zone.add_landed_files(landed_lines(spark, folder), zone)
    return file_zone.rewrite_affected_files(spark, zone, typed_subscriptions(spark, folder), request_log(spark, folder))


def subject_access_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every record held about each requester, written out before any request changes it."""
    out = scratch_path(spark, "subject_access")
    ingest.subject_access_export(typed_subscriptions(spark, folder), landed_lines(spark, folder),
                                 request_log(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


# Streams --------------------------------------------------------------------------------------

def request_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The request log as a stream, whether the table is one file or a folder of part files."""
    from oblivio.streaming import requests as rs

    # Spark streams a path that is a single file only if a pattern matches it.
    return rs.request_stream(spark, f"{folder.rstrip('/')}/privacy_requests.[p]arquet")


def stream_request_intake(spark: SparkSession, folder: str) -> DataFrame:
    """The request log read as a stream; one row per request in the accepted table."""
    from oblivio.streaming import requests as rs

    work = scratch_path(spark, "request-intake")
    q = rs.start_request_intake(
        request_log_stream(spark, folder),
        f"{work}/accepted", f"{work}/checkpoint",
    )
    q.awaitTermination()
    return rs.accepted_requests(spark, f"{work}/accepted")


def stream_daily_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The request log read as a stream; valid requests per submission day and service."""
    from oblivio.streaming import requests as rs

    work = scratch_path(spark, "daily-counts")
    q = rs.start_request_intake(
        request_log_stream(spark, folder),
        f"{work}/accepted", f"{work}/checkpoint",
    )
    q.awaitTermination()
    return rs.daily_counts(spark, f"{work}/accepted")


def _applied_stream(spark: SparkSession, folder: str) -> str:
    """Streams the request log into the typed table and returns the folder of its results."""
    from oblivio.streaming import requests as rs

    work = scratch_path(spark, "request-apply")
    q = rs.start_request_apply(
        request_log_stream(spark, folder),
        typed_subscriptions(spark, folder), f"{work}/table", f"{work}/applied",
        f"{work}/checkpoint",
    )
    q.awaitTermination()
    rs.finish_request_apply(spark, f"{work}/table", f"{work}/checkpoint")
    return work


def stream_request_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Requests applied to the typed table as they arrive; the table after the last batch."""
    from oblivio.streaming import requests as rs

    return rs.current_table(spark, f"{_applied_stream(spark, folder)}/table")


def stream_request_apply_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per request, the arrival file that it was handled with and its outcome."""
    from oblivio.streaming import requests as rs

    return rs.applied_outcomes(spark, f"{_applied_stream(spark, folder)}/applied",
                               read_table(spark, folder, "request_files"))
