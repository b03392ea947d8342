"""Cheap answers about the table's keys: how many there are, which are hot, which of some are present."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oblivio.operators.joins import count_keys
from oblivio.sources.schemas import SUBSCRIPTION_SCHEMA

KEY = SUBSCRIPTION_SCHEMA.key


def approx_distinct_keys(typed: DataFrame, key: str = KEY, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL keys (2^14 buckets: about 0.8% standard
    error). The sketch merges across tasks, so one small value per task is shuffled."""
    sketch = F.hll_sketch_agg(F.col(key), lg_config_k)
    return typed.agg(F.hll_sketch_estimate(sketch).cast("double").alias("distinct_keys"))


def approx_hot_keys(typed: DataFrame, share: float = 0.01, key: str = KEY) -> DataFrame:
    """Keys holding at least ``share`` of the non-NULL-key rows, with their share.

    Spark's frequent-items sketch (at most 2/share counters per task, merged across tasks) names
    every key above share/2, with possible extras. Only those candidates are counted, against a
    total computed as a scalar subquery, and keys below ``share`` are dropped: every key at or
    above it is listed and none below share/2 is. The sketch serves shares of 0.0002 and more;
    lower ones are refused."""
    if share < 2e-4:
        raise ValueError(f"share {share} is too low to find every key that has it")
    nonnull = typed.select(key).where(F.col(key).isNotNull())
    row = nonnull.stat.freqItems([key], share / 2).first()
    candidates = sorted(k for k in (row[0] if row else []) if k is not None)
    k = F.col(key)
    total = nonnull.agg(F.count(F.lit(1))).scalar()
    hit = k.isin(candidates) if candidates else F.lit(False)
    per_key = nonnull.filter(hit).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    est = (F.col("_n") / total).cast("double")
    return per_key.select(key, est.alias("est_share")).filter(F.col("est_share") >= F.lit(share))


def approx_presence(typed: DataFrame, subject_ids: DataFrame, key: str = KEY,
                    id_col: str = "subject_id") -> DataFrame:
    """``subject_id, maybe_present`` for every distinct non-NULL requested id.

    The requested ids filter the table's keys where they are read, and only keys that match are
    aggregated, so the answer is exact and the table isn't shuffled unless the ids are very many."""
    ids = subject_ids.select(F.col(id_col).alias("subject_id")).where("subject_id IS NOT NULL").distinct()
    held, few = count_keys(typed, ids, key, "subject_id")
    held = held.select(F.col("subject_id").alias("_held"))
    return ids.join(F.broadcast(held) if few else held, F.col("subject_id") == F.col("_held"), "left").select(
        "subject_id", F.col("_held").isNotNull().alias("maybe_present"))
