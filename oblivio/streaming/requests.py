"""The request log as a stream.

Intake merges the deliveries of each request in Spark's streaming aggregation, so one that comes late,
again or half written changes its request and adds none. Applying takes a request once, when its
service and subject are known; the outcomes of earlier batches tell which requests were taken.
Spark's checkpoint records which input files each micro-batch consumed and the state as of that batch.
Batches write under ``epoch=<batch id>`` or ``v=<batch id>`` in overwrite mode, so a batch replayed
after a stop replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from oblivio.functions.digests import md5_repeated
from oblivio.operators.joins import count_keys, left_join_unique
from oblivio.operators.subjects import APPLIED, status_of
from oblivio.plans.requests import INVALID, is_valid_request
from oblivio.plans.workspace import shared_dir
from oblivio.sources import fs
from oblivio.sources.schemas import SUBSCRIPTION_SCHEMA, DeclaredSchema

REQUEST_LOG_SCHEMA = (
    "request_id bigint, service string, subject_id bigint, input_path string, "
    "output_path string, channel string, submitted_at timestamp_ntz, "
    "received_at timestamp_ntz, comment string"
)
ACCEPTED_COLUMNS = ["request_id", "service", "subject_id", "submitted_at", "first_received_at", "valid"]


def request_stream(spark: SparkSession, folder: str, name_glob: str | None = None,
                   files_per_trigger: int | None = None) -> DataFrame:
    """The request log's Parquet files in ``folder`` (those matching ``name_glob``, if given) as
    a stream; files are taken in arrival order."""
    reader = spark.readStream.schema(REQUEST_LOG_SCHEMA)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def start_request_intake(stream: DataFrame, accepted_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep every request in ``accepted_path``, however late or often it arrives.

    Each micro-batch writes the requests that it brought or changed, as they then stand: each value
    is the earliest non-NULL one by arrival. ``accepted_requests`` reads the last state of each."""
    received = F.col("received_at")
    merged = stream.groupBy("request_id").agg(
        *[F.min_by(c, F.when(F.col(c).isNotNull(), received)).alias(c)
          for c in ("service", "subject_id", "submitted_at")],
        F.min(received).alias("first_received_at"))

    def batch(df: DataFrame, epoch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{accepted_path}/epoch={epoch_id}")

    writer = merged.writeStream.outputMode("update").foreachBatch(batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _last_states(rows: DataFrame) -> DataFrame:
    """The row of the latest epoch for each request."""
    values = [c for c in rows.columns if c not in ("request_id", "epoch")]
    return rows.groupBy("request_id").agg(F.max_by(F.struct(*values), "epoch").alias("_last")).select(
        "request_id", "_last.*")


def accepted_requests(spark: SparkSession, accepted_path: str) -> DataFrame:
    """The accepted-request table: one row per request."""
    return _last_states(spark.read.parquet(accepted_path)).withColumn("valid", is_valid_request()).select(
        *ACCEPTED_COLUMNS)


def daily_counts(spark: SparkSession, accepted_path: str) -> DataFrame:
    """Valid requests taken in so far, per submission day and service."""
    return accepted_requests(spark, accepted_path).where("valid").groupBy(
        F.to_date("submitted_at").alias("day"), "service").agg(F.count(F.lit(1)).alias("requests"))


def request_turns(stream: DataFrame) -> DataFrame:
    """``(request_id, service, subject_id, turn_at)`` of each request that a micro-batch brought or changed.

    Service and subject are each the earliest non-NULL value by arrival. ``turn_at`` is the arrival of the
    delivery by which both were known, else that of the first delivery."""
    received = F.col("received_at")
    known = {c: F.when(F.col(c).isNotNull(), received) for c in ("service", "subject_id")}
    merged = stream.groupBy("request_id").agg(
        *[F.min_by(c, at).alias(c) for c, at in known.items()], F.min(received).alias("_first"),
        *[F.min(at).alias(f"_{c}_at") for c, at in known.items()])
    return merged.select("request_id", "service", "subject_id", F.when(
        _is_complete(), F.greatest("_service_at", "_subject_id_at")).otherwise(F.col("_first")).alias("turn_at"))


def _is_complete() -> Column:
    return F.col("service").isNotNull() & F.col("subject_id").isNotNull()


def _not_handled(turns: DataFrame, applied_path: str, epoch_id: int) -> DataFrame:
    """The turns that no earlier micro-batch took. A request that lacked its service or subject then is
    taken once more when complete."""
    spark = turns.sparkSession
    epochs = [int(n.split("=", 1)[1]) for n in fs.list_names(spark, applied_path) if n.startswith("epoch=")]
    if min(epochs, default=epoch_id) >= epoch_id:
        return turns
    handled = spark.read.parquet(applied_path).where(F.col("epoch") < epoch_id).select(
        F.col("request_id").alias("_id"), _is_complete().alias("_done"))
    return turns.join(handled, F.col("request_id").eqNullSafe(F.col("_id")) & (F.col("_done") | ~_is_complete()), "left_anti")


def _versions(spark: SparkSession, table: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in fs.list_names(spark, table) if n.startswith("v="))


def _latest_version(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    """The newest complete version, optionally older than ``before``."""
    done = [
        v for v in _versions(spark, table)
        if (before is None or v < before) and fs.exists(spark, f"{table}/v={v}/_SUCCESS")
    ]
    return max(done) if done else None


def _drop_versions(spark: SparkSession, table: str, below: int) -> None:
    """Remove versions older than ``below``; they hold personal data that was since replaced.
    The version a batch read from is kept, so a replayed batch finds its input again."""
    for v in _versions(spark, table):
        if v < below:
            fs.delete(spark, f"{table}/v={v}")


def _batch_outcomes(turns: DataFrame, subjects: DataFrame) -> DataFrame:
    """Outcome of each request of a micro-batch, given per subject the rows it had before (``n``) and
    the turn of its first delete."""
    j = left_join_unique(turns, subjects.select(F.col("subject_id").alias("_s"), "n", "_first_delete"), "subject_id", "_s")
    gone = (F.col("n") == 1) & (F.struct("turn_at", "request_id") > F.col("_first_delete"))
    count = F.when(is_valid_request(), F.when(gone, 0).otherwise(F.col("n"))).cast("bigint")
    status = F.when(is_valid_request(), status_of(count, APPLIED)).otherwise(F.lit(INVALID))
    return j.select("request_id", "subject_id", "service", "turn_at", status.alias("status"), count.alias("match_count"))


def start_request_apply(stream: DataFrame, typed: DataFrame, table: str, applied_path: str,
                        checkpoint: str, schema: DeclaredSchema = SUBSCRIPTION_SCHEMA,
                        available_now: bool = True) -> StreamingQuery:
    """Apply requests to the table as they arrive, each once, in order of arrival.

    The table lives in versions ``v=<epoch>``; version -1 is the typed rows with a key. Each batch
    judges its new valid requests against the latest committed version: for a subject with
    exactly one row, any delete removes it, otherwise its hashers chain the digest once each
    (within a batch the order of a subject's requests changes nothing: hashers before a delete
    are undone by it, those after it find no row). The outcomes are recorded (see
    ``applied_outcomes``), the new version is written, and versions older than the batch's input are
    removed (a batch with nothing to apply keeps the current version); call
    ``finish_request_apply`` once the stream stops to keep only the newest."""
    spark = typed.sparkSession
    key = schema.key
    if _latest_version(spark, table) is None:
        typed.where(F.col(key).isNotNull()).write.mode("overwrite").parquet(f"{table}/v=-1")

    def batch(df: DataFrame, epoch_id: int) -> None:
        s = df.sparkSession
        turns = _not_handled(df, applied_path, epoch_id).checkpoint()
        current_v = _latest_version(s, table, before=epoch_id)
        current = s.read.parquet(f"{table}/v={current_v}")
        new = turns.where(is_valid_request())
        is_delete = F.col("service") == "delete"
        per_subject = new.groupBy("subject_id").agg(
            F.max(is_delete).alias("_drop"),
            F.count(F.when(F.col("service") == "hasher", 1)).alias("_hashes"),
            F.min(F.when(is_delete, F.struct("turn_at", "request_id"))).alias("_first_delete"),
        )
        counts, _ = count_keys(current, per_subject, key, "subject_id")
        subjects = per_subject.join(counts.withColumnRenamed("subject_id", "_k"), F.col("subject_id") == F.col("_k"), "left")
        subjects = subjects.withColumn("n", F.coalesce("n", F.lit(0))).drop("_k").checkpoint()
        _batch_outcomes(turns, subjects).write.mode("overwrite").parquet(f"{applied_path}/epoch={epoch_id}")
        actions = subjects.where("n = 1").select("subject_id", "_drop", "_hashes")
        if actions.isEmpty():
            return
        j = left_join_unique(current, actions, key, "subject_id").where(
            ~F.coalesce(F.col("_drop"), F.lit(False))
        )
        acted = F.col("subject_id").isNotNull()
        out = j.select(
            *[
                F.when(acted, md5_repeated(c, F.col("_hashes"))).otherwise(F.col(c)).alias(c)
                if c in schema.personal else F.col(c)
                for c in current.columns
            ]
        )
        out.write.mode("overwrite").parquet(f"{table}/v={epoch_id}")
        _drop_versions(s, table, below=current_v)

    shared_dir(spark)
    writer = request_turns(stream).writeStream.outputMode("update").foreachBatch(batch).option(
        "checkpointLocation", checkpoint
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def applied_outcomes(spark: SparkSession, applied_path: str, closed: DataFrame) -> DataFrame:
    """Per request, ``batch, status, match_count`` as the stream handled it.

    ``closed`` has the time ``closed_at`` at which each arrival file of the log was closed, a short
    list; a request's batch is the number of the file that its turn came with, from 1."""
    times = closed.agg(F.collect_set("closed_at")).scalar()
    handled = _last_states(spark.read.parquet(applied_path)).withColumn("_closed", times)
    return handled.select(
        "request_id", (F.size(F.filter("_closed", lambda c: c < F.col("turn_at"))) + 1).cast("bigint").alias("batch"),
        "status", "match_count")


def current_table(spark: SparkSession, table: str) -> DataFrame:
    v = _latest_version(spark, table)
    return spark.read.parquet(f"{table}/v={v}")


def finish_request_apply(spark: SparkSession, table: str, checkpoint: str) -> None:
    """After the stream has stopped: keep only the newest version of the table.

    If the stop came before the newest version's batch was committed, that batch runs again after a
    restart, so the version it reads is kept as well."""
    latest = _latest_version(spark, table)
    if latest is None:
        return
    committed = [int(n) for n in fs.list_names(spark, f"{checkpoint}/commits") if n.isdigit()]
    if latest > max(committed, default=-1):
        latest = _latest_version(spark, table, before=latest)
    if latest is not None:
        _drop_versions(spark, table, below=latest)
