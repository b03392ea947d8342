from pyspark.sql import functions as F

from oblivio.operators import sketches
from oblivio.plans.queries import request_log, typed_subscriptions


def test_distinct_estimate_within_bound(spark, medium):
    typed = typed_subscriptions(spark, medium)
    exact = typed.where(F.col("IdentifiantClient").isNotNull()).select("IdentifiantClient").distinct().count()
    est = sketches.approx_distinct_keys(typed).first().distinct_keys
    assert abs(est - exact) <= 0.05 * exact


def test_hot_keys(spark, medium):
    typed = typed_subscriptions(spark, medium)
    nonnull = typed.where(F.col("IdentifiantClient").isNotNull())
    total = nonnull.count()
    shares = {r.IdentifiantClient: r["count"] / total for r in nonnull.groupBy("IdentifiantClient").count().collect()}
    for s in (0.01, 0.0005):
        got = {r.IdentifiantClient: r.est_share for r in sketches.approx_hot_keys(typed, s).collect()}
        assert {k for k, v in shares.items() if v >= s} <= set(got)
        assert all(shares[k] >= s / 2 for k in got)
        assert all(abs(got[k] - shares[k]) <= 0.1 * shares[k] for k in got)


def test_presence_has_no_false_negatives(spark, medium):
    typed = typed_subscriptions(spark, medium)
    log = request_log(spark, medium)
    keys = {r[0] for r in typed.select("IdentifiantClient").distinct().collect() if r[0] is not None}
    got = {r.subject_id: r.maybe_present for r in sketches.approx_presence(typed, log).collect()}
    ids = {r[0] for r in log.select("subject_id").distinct().collect() if r[0] is not None}
    assert set(got) == ids
    assert all(got[i] for i in ids if i in keys)
    absent = [i for i in ids if i not in keys]
    assert sum(got[i] for i in absent) <= max(1, 0.01 * len(absent))
    probe = spark.range(10**6, 10**6 + 20000).select(F.col("id").alias("subject_id"))
    flagged = sketches.approx_presence(typed, probe).where("maybe_present").count()
    assert flagged <= 0.02 * 20000


def test_preview_keys_match_sorted_keys(spark, odd):
    from oblivio.plans.queries import preview_rows

    typed = typed_subscriptions(spark, odd)
    keys = [r[0] for r in typed.select("IdentifiantClient").collect()]
    expected = sorted(keys, key=lambda k: (k is None, k if k is not None else 0))[:20]
    got = [r.IdentifiantClient for r in preview_rows(spark, odd).collect()]
    assert sorted(got, key=lambda k: (k is None, k or 0)) == expected
