"""The request log: deduplication, validation, and whole batches applied to the table.

Each delivery of a request is one log row; a request counts once per ``request_id``. A request is
valid when its service is exactly ``delete`` or ``hasher`` (case and spaces count, as on the
command line) and it names a subject.

Requests about different subjects never interact, so batch and replay semantics reduce to
per-subject aggregates, which Spark computes with partial aggregation:

- batch: every request is judged against the input table; a subject with exactly one row and an
  applying delete loses its row, otherwise an applying hasher hashes its personal columns once;
- replay (in submission order): for a subject with exactly one row, hashers before its first
  delete each hash again, the first delete removes the row, and later requests find nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oblivio.functions.digests import md5_repeated, md5_text
from oblivio.functions.paths import lies_inside, strip_trailing_slashes
from oblivio.operators.joins import (
    at_most,
    broadcast_rows,
    count_keys,
    left_join_unique,
    skew_safe_join,
)
from oblivio.operators.sequence import with_sequence
from oblivio.operators.subjects import (
    APPLIED,
    NOT_FOUND,
    NOT_UNIQUE,
    status_of,
)
from oblivio.sources.schemas import SUBSCRIPTION_SCHEMA

KEY = SUBSCRIPTION_SCHEMA.key
PERSONAL = SUBSCRIPTION_SCHEMA.personal
SERVICES = ("delete", "hasher")
INVALID = "invalid"
LOGGED = ["service", "subject_id", "input_path", "output_path", "channel", "submitted_at"]


def is_valid_request(service: Column | str = "service", subject: Column | str = "subject_id") -> Column:
    s = F.col(service) if isinstance(service, str) else service
    k = F.col(subject) if isinstance(subject, str) else subject
    return F.coalesce(s.isin(*SERVICES), F.lit(False)) & k.isNotNull()


def dedupe_deliveries(requests: DataFrame) -> DataFrame:
    """One row per request_id: the logged values, ``first_received_at`` and the number of
    ``deliveries`` (exact double writes included). Text is kept as logged.

    Deliveries of a request carry the same values; should one of them lack a value, each column
    takes the earliest non-NULL value, so a half-written copy cannot change the request."""
    cols = [c for c in LOGGED if c in requests.columns]
    rec = F.col("received_at")
    return requests.groupBy("request_id").agg(
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), rec)).alias(c) for c in cols],
        F.min(rec).alias("first_received_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """``request_id, valid, reason`` with the first failing check as the reason."""
    d = dedupe_deliveries(requests)
    src, dst = F.col("input_path"), F.col("output_path")
    reason = (
        F.when(~F.coalesce(F.col("service").isin(*SERVICES), F.lit(False)), F.lit("bad_service"))
        .when(F.col("subject_id").isNull(), F.lit("missing_subject"))
        .when(src.isNull() | dst.isNull(), F.lit("missing_path"))
        .when(strip_trailing_slashes(src) == strip_trailing_slashes(dst), F.lit("same_path"))
        .when(lies_inside(dst, src), F.lit("nested_path"))
    )
    return d.select("request_id", reason.isNull().alias("valid"), reason.alias("reason"))


def subject_status_batch(typed: DataFrame, requests: DataFrame, key: str = KEY) -> DataFrame:
    """Status of every subject named in the log, with the number of requests naming it.
    The table is read once; requested ids filter it map-side when they are few."""
    per_pair = (
        requests.where(F.col("subject_id").isNotNull())
        .select("subject_id", "request_id")
        .distinct()
    )
    subjects = per_pair.groupBy("subject_id").agg(F.count(F.lit(1)).alias("requests"))
    counts, bounded = count_keys(typed, subjects, key, "subject_id")
    counts = counts.withColumnRenamed("subject_id", "_s")
    if bounded:
        counts = F.broadcast(counts)
    joined = subjects.join(counts, subjects.subject_id == counts["_s"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return joined.select(
        "subject_id", n.alias("match_count"), status_of(n).alias("status"),
        F.col("requests").cast("bigint"),
    )


def _subject_counts(typed: DataFrame, subjects: DataFrame, key: str, others: bool = False) -> tuple[DataFrame, bool]:
    """``(_s, _m)``: current rows per requested subject, for subjects that occur, and whether
    the result is known to be small."""
    counts, bounded = count_keys(typed, subjects, key, "subject_id", others=others)
    return counts.select(F.col("subject_id").alias("_s"), F.col("n").alias("_m")), bounded


def count_named_subjects(typed: DataFrame, requests: DataFrame, key: str = KEY,
                         others: bool = False) -> tuple[DataFrame, bool]:
    """``(_s, _m)``: rows of each subject that the log names, and whether the result is known to be small.
    With ``others``, the rows of all other customers are counted too, under a NULL subject."""
    # Every subject the log names, valid or not: a superset that needs no deduplication, and
    # counts are only read for valid requests.
    named = requests.where(F.col("subject_id").isNotNull()).select("subject_id").distinct()
    return _subject_counts(typed, named, key, others)


def request_batch_outcomes(typed: DataFrame, requests: DataFrame, key: str = KEY,
                           counted: tuple[DataFrame, bool] | None = None) -> DataFrame:
    """Per request: ``request_id, subject_id, service, status, match_count``, every request
    judged against the input table. ``counted`` (from ``count_named_subjects``, e.g. as written) saves
    reading the table."""
    d = dedupe_deliveries(requests).withColumn("_valid", is_valid_request())
    counts, bounded = counted or count_named_subjects(typed, requests, key)
    j = left_join_unique(d, counts, "subject_id", "_s", small_is_bounded=bounded or None)
    m = F.when(F.col("_valid"), F.coalesce(F.col("_m"), F.lit(0))).cast("bigint")
    status = F.when(~F.col("_valid"), F.lit(INVALID)).otherwise(status_of(m, APPLIED))
    return j.select("request_id", "subject_id", "service", status.alias("status"),
                    m.alias("match_count"))


def batch_actions(outcomes: DataFrame) -> DataFrame:
    """``(subject_id, _drop)`` for subjects with an applying request: drop on a delete, else
    hash once. At most one row per subject."""
    return (
        outcomes.where(F.col("status") == APPLIED)
        .groupBy("subject_id")
        .agg(F.max(F.col("service") == "delete").alias("_drop"))
    )


def few_subjects(requests: DataFrame, wide: bool = False) -> bool:
    """Whether the log names few enough subjects for per-subject tables to be broadcast (fewer
    still when those tables carry personal text, ``wide``); it reads only the log, never the
    subscription table."""
    return at_most(requests.select("subject_id").distinct(), broadcast_rows(wide=wide))


def _apply_actions(typed: DataFrame, actions: DataFrame, key: str, personal: list[str],
                   hash_times: Column | None = None, bounded: bool | None = None) -> DataFrame:
    """Drop rows whose subject has ``_drop``; hash the personal columns of the others that
    have an action (``hash_times`` times, default once). Rows with a NULL key are dropped."""
    cols = typed.columns
    j = left_join_unique(typed.where(F.col(key).isNotNull()), actions, key, "subject_id",
                         small_is_bounded=bounded)
    j = j.where(~F.coalesce(F.col("_drop"), F.lit(False)))
    acted = F.col("subject_id").isNotNull()
    out = []
    for c in cols:
        if c in personal:
            hashed = md5_text(c) if hash_times is None else md5_repeated(c, hash_times)
            out.append(F.when(acted, hashed).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def apply_request_batch(typed: DataFrame, requests: DataFrame, key: str = KEY,
                        personal: list[str] = PERSONAL,
                        outcomes: DataFrame | None = None) -> DataFrame:
    """The table after all valid requests of the log, judged against the input, in one pass.
    ``outcomes`` (from ``request_batch_outcomes``, e.g. as written) saves recomputing them."""
    if outcomes is None:
        outcomes = request_batch_outcomes(typed, requests, key)
    return _apply_actions(typed, batch_actions(outcomes), key, personal,
                          bounded=few_subjects(requests) or None)


def batch_conflict_rows(typed: DataFrame, requests: DataFrame, key: str = KEY) -> DataFrame:
    """For each request refused as ``not_unique``, the typed rows of its subject."""
    refused = (
        request_batch_outcomes(typed, requests, key)
        .where(F.col("status") == NOT_UNIQUE)
        .select("request_id", F.col("subject_id").alias("_s"), "match_count")
    )
    j = skew_safe_join(typed, refused, key, "_s", "inner")
    return j.select("request_id", "match_count", *typed.columns)


def erasure_evidence(typed: DataFrame, requests: DataFrame, result: DataFrame | None = None,
                     key: str = KEY, personal: list[str] = PERSONAL,
                     outcomes: DataFrame | None = None) -> DataFrame:
    """Per applied request: rows of the result still carrying the subject's key, and how many
    of them still hold one of its original personal values in clear. ``result`` and ``outcomes`` are
    those that the batch wrote; what isn't given is computed."""
    if outcomes is None:
        outcomes = request_batch_outcomes(typed, requests, key)
    applied = outcomes.where(F.col("status") == APPLIED).select("request_id", "subject_id", "service")
    if result is None:
        result = apply_request_batch(typed, requests, key, personal, outcomes)
    subjects = applied.select(F.col("subject_id").alias("_s")).distinct()
    bounded = few_subjects(requests) or None
    original = skew_safe_join(typed, subjects, key, "_s", "left_semi",
                              small_is_bounded=bounded).select(
        F.col(key).alias("_o"), *[F.col(c).alias(f"_o_{c}") for c in personal]
    )
    left = skew_safe_join(result, subjects, key, "_s", "left_semi", small_is_bounded=bounded)
    cmp = left.join(original, left[key] == original["_o"], "left")
    clear = None
    for c in personal:
        same = F.coalesce(F.col(c) == F.col(f"_o_{c}"), F.lit(False))
        clear = same if clear is None else (clear | same)
    stats = cmp.groupBy(F.col(key).alias("_k")).agg(
        F.count(F.lit(1)).alias("_rows"), F.count(F.when(clear, 1)).alias("_clear")
    )
    j = applied.join(stats, applied.subject_id == stats["_k"], "left")
    return j.select(
        "request_id", "subject_id", "service",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("rows_left"),
        F.coalesce(F.col("_clear"), F.lit(0)).cast("bigint").alias("clear_left"),
    )


def erasure_residue(raw: DataFrame, typed: DataFrame, requests: DataFrame, key: str = KEY,
                    personal: list[str] = PERSONAL) -> DataFrame:
    """Per applied request: raw rows that still hold the subject's personal values in clear
    under another key, the placeholder id, a malformed key or no key at all.

    The services only reach rows whose key parses to the subject's id, so such copies survive
    them. A copy is a raw row with the subject's values in all personal columns, NULL equal to
    NULL, other than the subject's own row. A subject whose personal values are all NULL has none.
    Rows are counted per set of values, so a set that many rows share costs one count."""
    outcomes = request_batch_outcomes(typed, requests, key)
    applied = outcomes.where(F.col("status") == APPLIED).select("request_id", "subject_id", "service")
    subjects = applied.select(F.col("subject_id").alias("_s")).distinct()
    bounded = few_subjects(requests) or None
    originals = skew_safe_join(typed, subjects, key, "_s", "left_semi", small_is_bounded=bounded)
    originals = originals.where(" OR ".join(f"`{c}` IS NOT NULL" for c in personal)).select(
        F.col(key).alias("_o"), *[F.col(c).alias(f"_o_{c}") for c in personal])
    # The originals carry names and addresses, so they are broadcast under the tighter bound.
    side = F.broadcast(originals) if few_subjects(requests, wide=True) else originals
    held = raw.groupBy(*personal).agg(F.count(F.lit(1)).alias("_rows"))
    equal = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in personal])
    per_subject = held.join(side, equal).select("_o", (F.col("_rows") - 1).alias("_n"))
    j = applied.join(per_subject, applied.subject_id == per_subject["_o"], "left")
    return j.select(
        "request_id", "subject_id", "service",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("residue_rows"),
    )


def batch_result_diff(before: DataFrame, after: DataFrame, outcomes: DataFrame,
                      key: str = KEY) -> DataFrame:
    """Distinct rows that two states of the table hold in differing numbers, with both numbers and
    the request that explains the change.

    ``after`` is the table as written, ``outcomes`` those of the batch. NULL equals NULL. ``cause`` is
    ``missing_key``, ``delete``, ``hasher`` or ``unexplained``; a right batch has none of the last."""
    cols = before.columns
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = before.select(*cols, one.alias("_b"), none.alias("_a")).unionByName(
        after.select(*cols, none.alias("_b"), one.alias("_a")))
    changed = both.groupBy(*cols).agg(
        F.sum("_b").alias("copies_before"), F.sum("_a").alias("copies_after")).where("copies_before != copies_after")
    # Rows of one subject are few once repeats are counted, so this join has no hot key but NULL.
    j = left_join_unique(changed, batch_actions(outcomes), key, "subject_id")
    cause = (F.when(F.col(key).isNull(), "missing_key").when(F.col("_drop"), "delete")
             .when(~F.col("_drop"), "hasher").otherwise("unexplained"))
    return j.select(*cols, "copies_before", "copies_after", cause.alias("cause"))


def hashed_value_exposure(result: DataFrame, outcomes: DataFrame, key: str = KEY,
                          personal: list[str] = PERSONAL) -> DataFrame:
    """Per subject that a batch hashed, whether each personal value still stands in clear in a row of
    ``result`` that the batch did not hash: ``<column>_exposed``, NULL where the value is NULL.

    Anyone who hashes the clear values of the table can then read the digest. Values that only hashed
    subjects share are not exposed."""
    hashed = batch_actions(outcomes).where(~F.col("_drop")).select("subject_id")
    small = at_most(hashed, broadcast_rows())
    rows = left_join_unique(result, hashed, key, "subject_id", small_is_bounded=small)
    own = rows.where("subject_id IS NOT NULL").select(
        "subject_id", F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("digest"))
                                          for c in personal])).alias("v")).select("subject_id", "v.*")
    clear = rows.where("subject_id IS NULL").select(F.explode(F.array(
        *[F.struct(F.lit(c).alias("name"), md5_text(c).alias("digest")) for c in personal])).alias("v")).select("v.*")
    wanted = own.where("digest IS NOT NULL").select("name", "digest").distinct()
    if at_most(hashed, broadcast_rows(wide=True)):
        # Few digests are wanted, so hardly any clear value is shuffled.
        held = clear.join(F.broadcast(wanted), ["name", "digest"], "left_semi").distinct()
    else:
        held = clear.distinct().join(wanted, ["name", "digest"], "left_semi")
    held = held.withColumn("_held", F.lit(True))
    found = own.join(held, ["name", "digest"], "left").withColumn(
        "_seen", F.when(F.col("digest").isNotNull(), F.col("_held").isNotNull()))
    return found.groupBy(F.col("subject_id").alias(key)).agg(
        *[F.max(F.when(F.col("name") == c, F.col("_seen"))).alias(f"{c.lower()}_exposed") for c in personal])


def _replay_subjects(valid: DataFrame) -> DataFrame:
    """Per subject: whether a delete is among its valid requests, how many hashers, and the
    (submitted_at, request_id) of its first delete."""
    is_delete = F.col("service") == "delete"
    return valid.groupBy("subject_id").agg(
        F.max(is_delete).alias("_has_delete"),
        F.count(F.when(F.col("service") == "hasher", 1)).alias("_hashes"),
        F.min(F.when(is_delete, F.struct("submitted_at", "request_id"))).alias("_first_delete"),
    )


def replay_request_log(typed: DataFrame, requests: DataFrame, key: str = KEY,
                       personal: list[str] = PERSONAL, order: str = "submitted_at") -> DataFrame:
    """The table after applying the valid requests one after another.

    Only subjects with exactly one row can change. For them the final state depends only on
    whether any valid delete exists (the row goes) and, if not, on the number of hashers (the
    digests are chained that many times), so the result does not depend on the order."""
    d = dedupe_deliveries(requests).where(is_valid_request())
    per_subject = _replay_subjects(d)
    counts, _ = _subject_counts(typed, per_subject.select("subject_id"), key)
    actions = (
        per_subject.join(counts, per_subject.subject_id == counts["_s"])
        .where(F.col("_m") == 1)
        .select("subject_id", F.col("_has_delete").alias("_drop"), "_hashes")
    )
    return _apply_actions(typed, actions, key, personal, hash_times=F.col("_hashes"),
                          bounded=few_subjects(requests) or None)


def replay_request_outcomes(typed: DataFrame, requests: DataFrame, key: str = KEY,
                            order: str = "submitted_at") -> DataFrame:
    """Per request: ``request_id, seq, status, match_count`` when the log is replayed in
    ``order`` (ties by request_id)."""
    d = dedupe_deliveries(requests).withColumn("_valid", is_valid_request())
    seq = with_sequence(d, [F.col(order), F.col("request_id")])
    per_subject = _replay_subjects(
        seq.where("_valid").withColumn("submitted_at", F.col(order))
    )
    counts, _ = _subject_counts(typed, per_subject.select("subject_id"), key)
    subj = per_subject.join(counts, per_subject.subject_id == counts["_s"], "left").select(
        F.col("subject_id").alias("_subj"),
        F.coalesce(F.col("_m"), F.lit(0)).alias("_m"),
        "_first_delete",
    )
    j = left_join_unique(seq, subj, "subject_id", "_subj", small_is_bounded=few_subjects(requests) or None)
    me = F.struct(F.col(order).alias("submitted_at"), F.col("request_id"))
    gone = F.col("_first_delete").isNotNull() & (me > F.col("_first_delete"))
    m = (
        F.when(~F.col("_valid"), F.lit(None))
        .when((F.col("_m") == 1) & gone, F.lit(0))
        .otherwise(F.col("_m"))
        .cast("bigint")
    )
    status = F.when(~F.col("_valid"), F.lit(INVALID)).otherwise(status_of(m, APPLIED))
    return j.select("request_id", "seq", status.alias("status"), m.alias("match_count"))


def late_delivery_report(requests: DataFrame, lag_seconds: int = 24 * 3600) -> DataFrame:
    """Requests whose first delivery came more than ``lag_seconds`` after submission."""
    d = dedupe_deliveries(requests)
    micros = F.timestamp_diff("MICROSECOND", F.col("submitted_at"), F.col("first_received_at"))
    return d.where(micros > F.lit(lag_seconds * 1_000_000)).select(
        "request_id", "submitted_at", "first_received_at",
        F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def daily_request_counts(requests: DataFrame) -> DataFrame:
    """Valid requests per submission day and service, each request counted once."""
    d = dedupe_deliveries(requests).where(is_valid_request())
    return d.groupBy(F.to_date("submitted_at").alias("day"), "service").agg(
        F.count(F.lit(1)).alias("requests")
    )


__all__ = [
    "NOT_FOUND",
    "apply_request_batch",
    "batch_conflict_rows",
    "batch_result_diff",
    "daily_request_counts",
    "dedupe_deliveries",
    "erasure_evidence",
    "hashed_value_exposure",
    "is_valid_request",
    "late_delivery_report",
    "replay_request_log",
    "replay_request_outcomes",
    "request_batch_outcomes",
    "subject_status_batch",
    "validate_requests",
]
