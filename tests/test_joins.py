"""The shuffle paths used when the request side is too large to broadcast give the same results
as the broadcast paths. Rows are made up for the tests."""

import collections

import pytest
from pyspark.sql import functions as F

from oblivio.operators import joins
from oblivio.plans import requests as req
from oblivio.plans.queries import request_log, typed_subscriptions


def counter(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def no_broadcast(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)


def test_salted_join_keeps_every_match(spark, no_broadcast):
    big = spark.createDataFrame(
        [(0, i) for i in range(3000)] + [(k, k) for k in range(1, 200)] + [(None, -1)], "k bigint, v bigint")
    small = spark.createDataFrame([(0, "hot")] + [(k, f"s{k}") for k in range(1, 200, 3)], "sk bigint, tag string")
    got = joins.left_join_unique(big, small, "k", "sk")
    plain = big.join(small, big.k == small.sk, "left")
    assert counter(got) == counter(plain)
    assert "_salt" not in got.columns


def test_key_counts_without_broadcast(spark, no_broadcast):
    big = spark.createDataFrame([(k % 7,) for k in range(500)] + [(None,)], "k bigint")
    keys = spark.createDataFrame([(1,), (3,), (99,), (None,)], "s bigint")
    counts, bounded = joins.count_keys(big, keys, "k", "s")
    assert not bounded
    assert counter(counts) == counter(big.where(F.col("k").isin(1, 3)).groupBy(F.col("k").alias("s")).agg(F.count(F.lit(1)).alias("n")))


@pytest.mark.parametrize("bound", [0, 1000])
def test_other_keys_are_counted_together(spark, monkeypatch, bound):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", bound)
    big = spark.createDataFrame([(k % 7,) for k in range(70)] + [(None,)] * 5, "k bigint")
    keys = spark.createDataFrame([(1,), (3,), (3,), (99,), (None,)], "s bigint")
    counts, _ = joins.count_keys(big, keys, "k", "s", others=True)
    assert sorted(map(tuple, counts.collect()), key=repr) == [(1, 10), (3, 10), (None, 50)]
    counts, _ = joins.count_keys(big, keys.limit(0), "k", "s", others=True)
    assert [tuple(r) for r in counts.collect()] == [(None, 70)]


@pytest.mark.parametrize("job", ["request_batch_outcomes", "apply_request_batch", "replay_request_log",
                                 "replay_request_outcomes", "subject_status_batch", "erasure_evidence",
                                 "batch_conflict_rows"])
def test_batch_jobs_same_without_broadcast(spark, small, monkeypatch, job):
    typed, log = typed_subscriptions(spark, small), request_log(spark, small)
    expected = counter(getattr(req, job)(typed, log))
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert counter(getattr(req, job)(typed, log)) == expected


def test_rows_without_a_key_are_spread(spark):
    big = spark.range(4000).selectExpr("id AS row", "IF(id < 3000, NULL, id) AS k")
    small = spark.range(3500, 5000).selectExpr("id AS s", "id AS v")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = joins.left_join_unique(big, small, "k", "s", rows=10).withColumn("task", F.spark_partition_id())
        tasks = joined.where("k IS NULL").groupBy("task").count().collect()
        assert joined.count() == 4000 and joined.where("v = k").count() == 500
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(t["count"] for t in tasks) == 3000 and max(t["count"] for t in tasks) < 1500
