"""The subscription table as it stood on any day, without the personal data that requests removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oblivio.functions.digests import md5_repeated
from oblivio.operators.joins import count_keys, left_join_unique
from oblivio.plans.requests import dedupe_deliveries, few_subjects, is_valid_request
from oblivio.sources.schemas import SUBSCRIPTION_SCHEMA

KEY = SUBSCRIPTION_SCHEMA.key
PERSONAL = SUBSCRIPTION_SCHEMA.personal


def subject_changes(typed: DataFrame, requests: DataFrame, key: str = KEY) -> DataFrame:
    """``(subject_id, times, deleted)``: when the valid requests of a subject that one row holds took
    effect, in order and up to its first delete, and whether there is one."""
    valid = dedupe_deliveries(requests).where(is_valid_request())
    counts, _ = count_keys(typed, valid.select("subject_id").distinct(), key, "subject_id")
    single = valid.join(counts.where("n = 1").select("subject_id"), "subject_id", "left_semi")
    events = F.array_sort(F.collect_list(F.struct("submitted_at", "request_id", (F.col("service") == "delete").alias("gone"))))
    ordered = single.groupBy("subject_id").agg(events.alias("events")).withColumn(
        "first", F.array_position("events.gone", True).cast("int"))
    return ordered.select(
        "subject_id", F.when(F.col("first") > 0, F.slice("events.submitted_at", F.lit(1), F.col("first"))).otherwise(
            F.col("events.submitted_at")).alias("times"), (F.col("first") > 0).alias("deleted"))


def subscription_history(typed: DataFrame, requests: DataFrame, key: str = KEY,
                         personal: list[str] = PERSONAL) -> DataFrame:
    """Every version of every row with a key: its columns, ``valid_from`` (NULL: from the start) and
    ``valid_to`` (NULL: still there).

    Requests take effect one after another, when they were submitted. A hasher request ends a version
    and starts one with digests, a delete ends it for good. Ended versions keep key and date only, and
    those that lasted no time are left out. The versions valid at a time are the table of that time."""
    changes = subject_changes(typed, requests, key).withColumnRenamed("subject_id", "_subject")
    rows = left_join_unique(typed.where(F.col(key).isNotNull()), changes, key, "_subject",
                            small_is_bounded=few_subjects(requests) or None)
    times = F.col("times")
    last = F.size(times) - F.when(F.col("deleted"), 1).otherwise(0)
    spans = F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
        i.alias("hashed"), F.when(i > 0, F.get(times, i - 1)).alias("since"), F.get(times, i).alias("until")))
    whole = F.array(F.struct(F.lit(0).alias("hashed"), F.lit(None).cast("timestamp_ntz").alias("since"),
                             F.lit(None).cast("timestamp_ntz").alias("until")))
    versions = rows.withColumn("_v", F.explode(F.when(times.isNull(), whole).otherwise(spans))).where(
        "_v.since IS NULL OR _v.until IS NULL OR _v.since != _v.until")
    return versions.select(
        *[F.when(F.col("_v.until").isNull(), md5_repeated(c, F.col("_v.hashed"))).alias(c) if c in personal else F.col(c)
          for c in typed.columns], F.col("_v.since").alias("valid_from"), F.col("_v.until").alias("valid_to"))
