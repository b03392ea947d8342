"""Streams fed in several files, stopped after the first batch and restarted."""

import collections
import datetime as dt
import hashlib
import os

from pyspark.sql import functions as F

from oblivio.plans import ingest, queries, requests as req
from oblivio.plans.queries import typed_subscriptions
from oblivio.sources.schemas import SUBSCRIPTION_SCHEMA
from oblivio.sources.tables import read_table
from oblivio.streaming import landing as ls
from oblivio.streaming import requests as rs


def chunked_log(spark, folder, target, parts=4):
    """The request log in arrival order, split into ``parts`` files written one by one."""
    log = read_table(spark, folder, "privacy_requests")
    ordered = log.withColumn("_i", F.monotonically_increasing_id()).orderBy("_i")
    n = log.count()
    step = n // parts + 1
    ranked = [r for r in ordered.collect()]
    for i in range(parts):
        chunk = ranked[i * step:(i + 1) * step]
        spark.createDataFrame(chunk, ordered.schema).drop("_i").coalesce(1).write.parquet(
            os.path.join(target, f"batch-{i:03d}"))
    return [os.path.join(target, f"batch-{i:03d}") for i in range(parts)]


def counter(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_intake_and_counts_survive_restart(spark, small, workdir):
    src = os.path.join(workdir, "log")
    os.makedirs(src)
    staged = chunked_log(spark, small, os.path.join(workdir, "staged"))
    accepted, ckpt = os.path.join(workdir, "accepted"), os.path.join(workdir, "ckpt")
    for i, part in enumerate(staged):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.rename(os.path.join(part, name), os.path.join(src, f"{i:03d}-{name}"))
        rs.start_request_intake(rs.request_stream(spark, src, files_per_trigger=1), accepted, ckpt).awaitTermination()
    log = read_table(spark, small, "privacy_requests")
    expected = req.dedupe_deliveries(log).select(
        "request_id", "service", "subject_id", "submitted_at", "first_received_at",
        req.is_valid_request().alias("valid"))
    assert counter(rs.accepted_requests(spark, accepted)) == counter(expected)
    assert counter(rs.daily_counts(spark, accepted)) == counter(req.daily_request_counts(log))


def test_apply_stream_matches_replay(spark, small, workdir):
    src = os.path.join(workdir, "log")
    os.makedirs(src)
    staged = chunked_log(spark, small, os.path.join(workdir, "staged"), parts=3)
    typed = typed_subscriptions(spark, small)
    table, applied, ckpt = (os.path.join(workdir, n) for n in ("table", "applied", "ckpt"))
    for i, part in enumerate(staged):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.rename(os.path.join(part, name), os.path.join(src, f"{i:03d}-{name}"))
        rs.start_request_apply(rs.request_stream(spark, src), typed, table, applied, ckpt).awaitTermination()
    rs.finish_request_apply(spark, table, ckpt)
    expected = req.replay_request_log(typed, read_table(spark, small, "privacy_requests"))
    assert counter(rs.current_table(spark, table)) == counter(expected)
    assert len([n for n in os.listdir(table) if n.startswith("v=")]) == 1


LOG = ("request_id bigint, service string, subject_id bigint, input_path string, output_path string, "
       "channel string, submitted_at timestamp_ntz, received_at timestamp_ntz, comment string")


def test_half_written_requests_are_completed_and_replayed_batches_agree(spark, workdir):
    """Made-up requests in three arrival files; the last batch is run again after the clean-up."""
    day = lambda n: dt.datetime(2024, 1, n)
    row = lambda i, service, subject, n: (i, service, subject, None, None, None, day(1), day(n), None)
    big = 2 ** 60 + 1
    files = [[row(1, "hasher", big, 1), row(2, "delete", None, 1), row(3, "Delete", 5, 1), row(9, None, None, 1)],
             [row(1, "hasher", big, 3), row(2, None, big, 3), row(4, "hasher", 7, 3)],
             [row(5, "hasher", big, 5), row(6, "delete", 5, 5), row(7, "hasher", 5, 6)]]
    typed = spark.createDataFrame([(k, "N", "P", None, "d") for k in (big, 5, 7, 7, None)], SUBSCRIPTION_SCHEMA.struct())
    src, table, applied, ckpt, accepted, ckpt2 = (
        os.path.join(workdir, n) for n in ("log", "table", "applied", "ckpt", "accepted", "ckpt2"))
    run = lambda: rs.start_request_apply(rs.request_stream(spark, src), typed, table, applied, ckpt).awaitTermination()
    for rows in files:
        spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(src)
        run()
        rs.start_request_intake(rs.request_stream(spark, src), accepted, ckpt2).awaitTermination()
    last = max(int(n) for n in os.listdir(f"{ckpt}/commits") if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(f"{ckpt}/commits/{name}")
    rs.finish_request_apply(spark, table, ckpt)
    run()
    rs.finish_request_apply(spark, table, ckpt)
    closed = spark.createDataFrame([(day(2),), (day(4),)], "closed_at timestamp_ntz")
    assert {r[0]: tuple(r[1:]) for r in rs.applied_outcomes(spark, applied, closed).collect()} == {
        1: (1, "applied", 1), 2: (2, "applied", 1), 3: (1, "invalid", None), 4: (2, "not_unique", 2),
        5: (3, "not_found", 0), 6: (3, "applied", 1), 7: (3, "not_found", 0), 9: (1, "invalid", None)}
    assert [r[0] for r in rs.current_table(spark, table).collect()] == [7, 7]
    assert len([n for n in os.listdir(table) if n.startswith("v=")]) == 1
    assert {tuple(r) for r in rs.daily_counts(spark, accepted).collect()} == {
        (dt.date(2024, 1, 1), "delete", 2), (dt.date(2024, 1, 1), "hasher", 4)}


def test_earliest_value_counts_though_its_delivery_comes_late(spark, workdir):
    """Made-up requests: the second file holds older deliveries than the first, and repeats one request."""
    day = lambda n: dt.datetime(2024, 1, n)
    row = lambda i, service, subject, n: (i, service, subject, None, None, None, day(1), day(n), None)
    typed = spark.createDataFrame([(k, "N", "P", None, "d") for k in (5, 6)], SUBSCRIPTION_SCHEMA.struct())
    src, table, applied, ckpt = (os.path.join(workdir, n) for n in ("log", "table", "applied", "ckpt"))
    for rows in ([row(1, "delete", None, 3), row(2, "hasher", 6, 3)], [row(1, "hasher", 5, 2), row(2, "hasher", 6, 4)]):
        spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(src)
        rs.start_request_apply(rs.request_stream(spark, src), typed, table, applied, ckpt).awaitTermination()
    once = hashlib.md5(b"N").hexdigest()
    assert {(r.IdentifiantClient, r.Nom) for r in rs.current_table(spark, table).collect()} == {(5, once), (6, once)}


def test_log_in_part_files_is_streamed_whole(spark, small, workdir):
    for name in ("subscriptions", "privacy_requests", "request_files"):
        read_table(spark, small, name).repartition(3).write.parquet(f"{workdir}/{name}.parquet")
    for job in (queries.stream_request_intake, queries.stream_daily_request_counts, queries.stream_request_apply_outcomes):
        assert counter(job(spark, workdir)) == counter(job(spark, small))


def test_landing_stream_matches_batch(spark, small, workdir):
    lines = read_table(spark, small, "subscription_lines")
    root = os.path.join(workdir, "landing")
    files = collections.defaultdict(list)
    for r in lines.collect():
        files[r.file_path].append((r.line_no, r.line))
    names = sorted(files)
    out, ckpt = os.path.join(workdir, "zones"), os.path.join(workdir, "ckpt")
    for half in (names[: len(names) // 2], names[len(names) // 2:]):
        for fp in half:
            path = os.path.join(root, fp)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w", encoding="utf-8", newline="") as fh:
                fh.write("\n".join(l for _, l in sorted(files[fp])))
        ls.start_landing_ingest(spark, root, out, ckpt, files_per_trigger=5).awaitTermination()
    assert counter(ls.cleaned_table(spark, out)) == counter(ingest.ingest_landing_files(lines))
    rejected = {(r.file_path, r.line_no, r.reason) for r in ls.quarantine_table(spark, out).collect()}
    assert rejected == {tuple(r) for r in ingest.landing_reject_report(lines).collect()}
