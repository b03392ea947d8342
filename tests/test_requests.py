"""Request batches and replays against a brute-force, one-request-at-a-time Python replay.

Request logs here are made up for the tests."""

import collections
import datetime as dt
import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oblivio.operators import subjects
from oblivio.operators.sequence import with_sequence
from oblivio.operators.typed import typed_view
from oblivio.plans import requests as req
from oblivio.sources.schemas import SUBSCRIPTION_SCHEMA

SUBS = "IdentifiantClient string, Nom string, Prenom string, Adresse string, DateDeSouscription string"
LOG = ("request_id bigint, service string, subject_id bigint, input_path string, output_path string, "
       "channel string, submitted_at timestamp_ntz, received_at timestamp_ntz, comment string")


def md5(v):
    return None if v is None else hashlib.md5(v.encode("utf-8")).hexdigest()


def replay(table, log):
    """Sequential replay: table is a list of typed rows, log a list of deduplicated requests."""
    rows = [list(r) for r in table if r[0] is not None]
    outcomes = {}
    ordered = sorted(log, key=lambda r: (r["submitted_at"], r["request_id"]))
    for seq, r in enumerate(ordered, start=1):
        valid = r["service"] in ("delete", "hasher") and r["subject_id"] is not None
        if not valid:
            outcomes[r["request_id"]] = (seq, "invalid", None)
            continue
        hits = [x for x in rows if x[0] == r["subject_id"]]
        m = len(hits)
        status = "not_found" if m == 0 else "applied" if m == 1 else "not_unique"
        outcomes[r["request_id"]] = (seq, status, m)
        if m == 1:
            if r["service"] == "delete":
                rows.remove(hits[0])
            else:
                hits[0][1:4] = [md5(v) for v in hits[0][1:4]]
    return collections.Counter(tuple(x) for x in rows), outcomes


def make(spark, subs, log):
    raw = spark.createDataFrame(subs, SUBS)
    return typed_view(raw), spark.createDataFrame(log, LOG)


def t(day, minute=0):
    return dt.datetime(2024, 1, day, 0, minute)


def log_row(rid, service, subject, sub_day, rec_day, rec_min=0):
    return (rid, service, subject, "/in", "/out", "web", t(sub_day), t(rec_day, rec_min), None)


SUBS_ROWS = [("1", "a", "b", "c", "d"), ("2", "e", "f", None, "h"), ("2", "e", "f", None, "h"),
             ("+3", "i", "j", "k", "l"), ("4", "m", "n", "o", "p"), (" 5", "x", "x", "x", "x"),
             (None, "q", "r", "s", "t"), ("0", "z", "z", "z", "z"), ("0", "y", "y", "y", "y"),
             ("6", "u", "v", "w", "x")]


def test_batch_and_replay_small(spark):
    log = [
        log_row(10, "hasher", 1, 1, 1), log_row(10, "hasher", 1, 1, 3),  # redelivered later
        log_row(11, "delete", 1, 2, 2), log_row(12, "hasher", 3, 2, 2), log_row(13, "hasher", 3, 3, 3),
        log_row(14, "delete", 2, 3, 3), log_row(15, "Delete", 4, 3, 3), log_row(16, "delete", None, 3, 3),
        log_row(17, "hasher", 99, 4, 4), log_row(18, "delete", 0, 4, 4), log_row(19, "delete", 6, 5, 5),
        log_row(20, "hasher", 6, 6, 6), log_row(21, "hasher", 4, 6, 6),
    ]
    typed, requests = make(spark, SUBS_ROWS, log)
    table = [tuple(r) for r in typed.collect()]
    dedup = {}
    for r in log:
        d = dict(zip(["request_id", "service", "subject_id", "i", "o", "c", "submitted_at", "received_at", "x"], r))
        dedup.setdefault(r[0], d)
    expected_rows, expected_out = replay(table, list(dedup.values()))
    assert collections.Counter(tuple(r) for r in req.replay_request_log(typed, requests).collect()) == expected_rows
    got_out = {r.request_id: (r.seq, r.status, r.match_count)
               for r in req.replay_request_outcomes(typed, requests).collect()}
    assert got_out == expected_out
    batch = {r.request_id: (r.status, r.match_count) for r in req.request_batch_outcomes(typed, requests).collect()}
    assert batch[11] == ("applied", 1) and batch[10] == ("applied", 1)
    assert batch[14] == ("not_unique", 2) and batch[15] == ("invalid", None) and batch[20] == ("applied", 1)
    applied = collections.Counter(tuple(r) for r in req.apply_request_batch(typed, requests).collect())
    assert (1, "a", "b", "c", "d") not in applied and (6, "u", "v", "w", "x") not in applied
    assert (3, md5("i"), md5("j"), md5("k"), "l") in applied
    assert (4, md5("m"), md5("n"), md5("o"), "p") in applied
    evidence = {r.request_id: (r.rows_left, r.clear_left) for r in req.erasure_evidence(typed, requests).collect()}
    assert evidence[11] == (0, 0) and evidence[12] == (1, 0)


requests_strategy = st.lists(
    st.tuples(st.integers(1, 12), st.sampled_from(["delete", "hasher", "hasher ", "HASHER", None]),
              st.one_of(st.none(), st.integers(0, 7)), st.integers(1, 9)),
    min_size=1, max_size=14)


@settings(max_examples=12, deadline=None)
@given(requests_strategy)
def test_replay_matches_brute_force(spark, entries):
    log, seen = [], set()
    for rid, service, subject, day in entries:
        log.append(log_row(rid, service, subject, day, day + 1))
    typed, requests = make(spark, SUBS_ROWS, log)
    table = [tuple(r) for r in typed.collect()]
    firsts = {}
    for r in log:
        firsts.setdefault(r[0], dict(request_id=r[0], service=r[1], subject_id=r[2], submitted_at=r[6]))
    # Deliveries of one request are equal in these logs; keep the first one's values.
    for rid in list(firsts):
        same = [r for r in log if r[0] == rid]
        if len({(r[1], r[2], r[6]) for r in same}) > 1:
            return
    expected_rows, expected_out = replay(table, list(firsts.values()))
    got_rows = collections.Counter(tuple(r) for r in req.replay_request_log(typed, requests).collect())
    assert got_rows == expected_rows
    got_out = {r.request_id: (r.seq, r.status, r.match_count)
               for r in req.replay_request_outcomes(typed, requests).collect()}
    assert got_out == expected_out


def test_sequence_is_dense_and_ordered(spark):
    random.seed(7)
    vals = [(random.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(vals, "a int, b int").repartition(7)
    got = sorted((r.seq, r.a, r.b) for r in with_sequence(df, ["a", "b"]).collect())
    assert [g[0] for g in got] == list(range(1, 501))
    assert [(g[1], g[2]) for g in got] == sorted(vals)


def test_validation_reasons(spark):
    log = [
        (1, "delete", 5, "/a/b", "/a/c", "web", t(1), t(1), None),
        (2, " delete", 5, "/a", "/b", "web", t(1), t(1), None),
        (3, "hasher", None, "/a", "/b", "web", t(1), t(1), None),
        (4, "hasher", 5, None, "/b", "web", t(1), t(1), None),
        (5, "hasher", 5, "hdfs://n/x/", "hdfs://n/x", "web", t(1), t(1), None),
        (6, "hasher", 5, "s3a://b/x", "s3a://b/x/y/", "web", t(1), t(1), None),
        (7, "hasher", 5, "s3a://b/x", "s3a://b/xy", "web", t(1), t(1), None),
        (8, None, 5, "/a", "/b", "web", t(1), t(1), None),
    ]
    got = {r.request_id: (r.valid, r.reason) for r in req.validate_requests(spark.createDataFrame(log, LOG)).collect()}
    assert got == {1: (True, None), 2: (False, "bad_service"), 3: (False, "missing_subject"),
                   4: (False, "missing_path"), 5: (False, "same_path"), 6: (False, "nested_path"),
                   7: (True, None), 8: (False, "bad_service")}


def test_late_delivery(spark):
    log = [
        (1, "delete", 5, "/a", "/b", "web", t(1), t(2, 1), None),
        (1, "delete", 5, "/a", "/b", "web", t(1), t(5), None),
        (2, "delete", 5, "/a", "/b", "web", t(1), t(2), None),
        (3, "delete", 5, "/a", "/b", "web", t(1), t(1, 30), None),
    ]
    got = [(r.request_id, r.delay_seconds) for r in req.late_delivery_report(spark.createDataFrame(log, LOG)).collect()]
    assert got == [(1, 86460)]


def test_erasure_residue_finds_copies_under_other_keys(spark):
    subs = [("7", "Ana", "Bo", "1 rue A", "d"), ("0", "Ana", "Bo", "1 rue A", "d"),
            ("7x", "Ana", "Bo", "1 rue A", "d"), (None, "Ana", "Bo", "1 rue A", "e"),
            ("8", "Ana", "Bo", "1 rue B", "d"), ("9", "Cy", "Di", "2 rue C", "d")]
    raw = spark.createDataFrame(subs, SUBS)
    typed = typed_view(raw)
    log = spark.createDataFrame([log_row(1, "delete", 7, 1, 1), log_row(2, "hasher", 9, 1, 1)], LOG)
    got = {r.request_id: r.residue_rows for r in req.erasure_residue(raw, typed, log).collect()}
    assert got == {1: 3, 2: 0}


def test_residue_counts_copies_with_null_values(spark):
    raw = spark.createDataFrame([("7", "Ana", None, "A", "d"), ("0", "Ana", None, "A", "e"),
                                 ("8", None, None, None, "d"), ("0", None, None, None, "d")], SUBS)
    log = spark.createDataFrame([log_row(1, "delete", 7, 1, 1), log_row(2, "delete", 8, 1, 1)], LOG)
    got = {r.request_id: r.residue_rows for r in req.erasure_residue(raw, typed_view(raw), log).collect()}
    assert got == {1: 1, 2: 0}


def test_erased_subject_that_lands_again_stays_out(spark):
    from oblivio.plans.ingest import ingest_and_apply_requests

    typed = typed_view(spark.createDataFrame([("9", "Cy", "Di", "C", "d")], SUBS))
    lines = spark.createDataFrame([
        ("x.csv", 1, "IdentifiantClient,Nom,Prenom,Adresse,DateDeSouscription"), ("x.csv", 2, "7,Ana,Bo,A,d")],
        "file_path string, line_no bigint, line string")
    log = spark.createDataFrame([log_row(1, "delete", 7, 1, 1)], LOG)
    assert [r[0] for r in ingest_and_apply_requests(typed, lines, log).collect()] == [9]


def test_ingest_of_rejects_only_is_an_empty_table(spark, workdir):
    from oblivio.plans.ingest import ingest_landing_files

    lines = spark.createDataFrame([
        ("x.csv", 1, "IdentifiantClient,Nom,Prenom,Adresse,DateDeSouscription"), ("x.csv", 2, "7x,Ana,Bo,A,d")],
        "file_path string, line_no bigint, line string")
    assert ingest_landing_files(lines, output=workdir + "/zones").count() == 0


def test_ingest_then_apply_keeps_erased_subjects_out(spark):
    from oblivio.plans.ingest import ingest_and_apply_requests

    typed = typed_view(spark.createDataFrame([("7", "Ana", "Bo", "A", "d"), ("9", "Cy", "Di", "C", "d")], SUBS))
    lines = spark.createDataFrame([
        ("landing/x.csv", 1, "IdentifiantClient,Nom,Prenom,Adresse,DateDeSouscription"),
        ("landing/x.csv", 2, "7,Ana,Bo,A,d"),
        ("landing/x.csv", 3, "9,Cy,Di,C2,d"),
        ("landing/x.csv", 4, "10,Ed,Fa,G,d"),
    ], "file_path string, line_no bigint, line string")
    log = spark.createDataFrame([log_row(1, "delete", 7, 1, 1), log_row(2, "hasher", 9, 1, 1)], LOG)
    got = collections.Counter(tuple(r) for r in ingest_and_apply_requests(typed, lines, log).collect())
    assert got == collections.Counter([
        (9, md5("Cy"), md5("Di"), md5("C"), "d"), (9, md5("Cy"), md5("Di"), md5("C2"), "d"),
        (10, "Ed", "Fa", "G", "d")])


def test_result_diff_explains_every_change(spark):
    # Made-up customers: 1 is erased, 2 and 3 hashed, 4 ambiguous, one row has no key.
    table = [(1, "A", "P", "x", "d"), (2, "B", None, "", "d"), (3, None, None, None, "d"), (4, "D", "P", "x", "d"),
             (4, "D", "P", "x", "d"), (5, "B", "Q", "", "d"), (None, None, None, None, None)]
    typed = spark.createDataFrame(table, SUBSCRIPTION_SCHEMA.struct())
    outcomes = spark.createDataFrame(
        [(1, "delete", "applied"), (1, "hasher", "applied"), (2, "hasher", "applied"), (3, "hasher", "applied"),
         (4, "delete", "not_unique")], "subject_id bigint, service string, status string").withColumn(
        "request_id", F.monotonically_increasing_id())
    after = req._apply_actions(typed, req.batch_actions(outcomes), req.KEY, req.PERSONAL)
    diff = [(r[0], r.copies_before, r.copies_after, r.cause)
            for r in req.batch_result_diff(typed, after, outcomes).collect()]
    assert sorted(diff, key=repr) == sorted(
        [(1, 1, 0, "delete"), (2, 1, 0, "hasher"), (2, 0, 1, "hasher"), (None, 1, 0, "missing_key")], key=repr)
    lost = req.batch_result_diff(typed, after.where("IdentifiantClient != 5"), outcomes)
    assert [r[0] for r in lost.where("cause = 'unexplained'").collect()] == [5]
    exposed = {r[0]: tuple(r[1:]) for r in req.hashed_value_exposure(after, outcomes).collect()}
    assert exposed == {2: (True, None, True), 3: (None, None, None)}


def test_sample_subjects_from_the_smallest_keys(spark, monkeypatch):
    monkeypatch.setattr(subjects, "FIRST_KEYS", 4)
    for keys in ([0] * 9 + [1, 2, 2], [1, 2, 3, 4, 4, 5], [1, 1, 2, 2, 3, 3, 4, 4, 5], [1, 2, 3, 4, 5, 6, 7, 8, 9, 9],
                 [None], [7], [3, 3], [1, 1, 1, 2, 2]):
        counts = {k: keys.count(k) for k in keys if k is not None}
        want = tuple(min((k for k, n in counts.items() if (n > 1) == more), default=None) for more in (False, True))
        typed = spark.createDataFrame([(k,) for k in keys], f"{subjects.KEY} bigint")
        assert subjects.pick_subjects(typed) == want
