"""Laws of the two services on generated tables (keys and values are made up)."""

import collections
import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from oblivio.operators import subjects
from oblivio.operators.typed import typed_view

SUBS = "IdentifiantClient string, Nom string, Prenom string, Adresse string, DateDeSouscription string"

keys = st.sampled_from(["1", "2", "002", "+2", "3", " 4", "4", "x", "", None, "9223372036854775808", "-5"])
text = st.one_of(st.none(), st.text(alphabet="aéÉ ,\"\n'b", max_size=6))
rows_strategy = st.lists(st.tuples(keys, text, text, text, text), min_size=1, max_size=12)


def md5(v):
    return None if v is None else hashlib.md5(v.encode("utf-8")).hexdigest()


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows_strategy, st.sampled_from([1, 2, 3, 4, -5]))
def test_service_laws(spark, rows, subject):
    typed = typed_view(spark.createDataFrame(rows, SUBS))
    table = collections.Counter(tuple(r) for r in typed.collect())
    m = sum(n for r, n in table.items() if r[0] == subject)
    nulls = sum(n for r, n in table.items() if r[0] is None)
    status = subjects.subject_status(typed, [subject]).first()
    assert (status.match_count, status.status) == (m, "not_found" if m == 0 else "unique" if m == 1 else "not_unique")
    if m != 1:
        try:
            subjects.erase_subject(typed, subject)
            raise AssertionError("a refused request must raise")
        except subjects.SubjectRefused as err:
            assert err.match_count == m
        return
    erased = collections.Counter(tuple(r) for r in subjects.erase_subject(typed, subject).collect())
    subject_row = next(r for r in table if r[0] == subject)
    assert erased + collections.Counter({subject_row: 1}) + collections.Counter(
        {r: n for r, n in table.items() if r[0] is None}) == table
    assert sum(erased.values()) == sum(table.values()) - 1 - nulls
    after = typed_view(spark.createDataFrame([(str(r[0]),) + tuple(r[1:]) for r in erased.elements()] or [], SUBS)) \
        if erased else None
    if after is not None:
        assert subjects.subject_status(after, [subject]).first().status == "not_found"
    hashed = collections.Counter(tuple(r) for r in subjects.pseudonymize_subject(typed, subject).collect())
    others = {r: n for r, n in table.items() if r[0] is not None and r[0] != subject}
    assert {r: n for r, n in hashed.items() if r[0] != subject} == others
    (h,) = [r for r in hashed if r[0] == subject]
    assert h == (subject, md5(subject_row[1]), md5(subject_row[2]), md5(subject_row[3]), subject_row[4])
