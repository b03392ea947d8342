"""Physical plans: the service transforms stay one scan with no shuffle and no Python."""


from oblivio.operators import subjects
from oblivio.plans.queries import typed_subscriptions


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_transforms_do_not_shuffle(spark, small):
    typed = typed_subscriptions(spark, small)
    for df in (subjects.erased(typed, 5), subjects.pseudonymized(typed, 5)):
        plan = plan_of(df)
        assert "Exchange" not in plan
        assert "Python" not in plan
        assert plan.count("FileScan") == 1


def test_key_count_prunes_columns(spark, small):
    typed = typed_subscriptions(spark, small)
    plan = plan_of(subjects.count_subject(typed, 5))
    scan = [l for l in plan.splitlines() if "FileScan" in l][0]
    assert "IdentifiantClient" in scan and "Adresse" not in scan


def test_audit_hot_key_is_combined_before_shuffle(spark, small):
    from oblivio.operators.audits import duplicate_key_audit

    plan = plan_of(duplicate_key_audit(typed_subscriptions(spark, small)))
    assert "partial_count" in plan or "partial_sum" in plan
