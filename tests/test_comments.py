"""Names taken out of comments, against a plain search. All names and comments are made up."""

import datetime as dt
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from oblivio.plans import comments
from oblivio.plans.comments import folded, masked, scrub_request_comments

TYPED = "IdentifiantClient bigint, Nom string, Prenom string, Adresse string, DateDeSouscription string"


@pytest.mark.parametrize("text, name, want", [
    ("from LÉA\n  Martin.", "léa martin", "from ***."),
    ("Léa Martin", "Léa Martin", "***"),
    ("Léa Martin", "Léa Martin", "***"),
    ("Lea Martin", "Léa Martin", "Lea Martin"),
    ("Léa Martiné", "Léa Martin", "Léa Martiné"),
    ("Léa Martiné", "Léa Martine", "Léa Martiné"),
    ("xLéa Martin, Léa Martin2", "Léa Martin", "xLéa Martin, Léa Martin2"),
    ("éLéa Martin", "Léa Martin", "éLéa Martin"),
    ("a a a b", "a a", "*** b"),
    ("", "a a", ""),
])
def test_one_name(text, name, want):
    assert masked(text, [folded(name)[0]]) == want


def test_marks_in_any_order():
    assert masked("ệ x", [folded("ệ x")[0]]) == "***"


def test_comments_against_a_plain_search(spark):
    people = [(1, "De La Tour", " Jean-Paul "), (2, "Martin", "Léa"), (3, "Durand", "Bo"), (3, "Durand", "Bob"),
              (4, None, "Cy"), (5, "Petit", "Ann"), (6, "Martin", "Martin")]
    typed = spark.createDataFrame([(i, n, p, "x", None) for i, n, p in people], TYPED)
    outcomes = spark.createDataFrame(
        [(1, 1, "applied"), (2, 2, "applied"), (3, 3, "not_unique"), (4, 4, "applied"), (5, 9, "not_found"), (6, 6, "applied")],
        "request_id bigint, subject_id bigint, status string")
    texts = ["jean-paul de  la tour and Martin LÉA Martin", "Jean Paul De La Tour", "Bo Durand", "Ann Petit", None, "",
             "Martin Martin Martin!", "de la tour\tJean-Paul", "Cy", "(Léa Martin)", "(Léa Martin)", "word " * 3000 + "Léa Martin"]
    log = spark.createDataFrame([(i, dt.datetime(2024, 1, 1), t, "y") for i, t in enumerate(texts)],
                                "request_id bigint, received_at timestamp_ntz, comment string, name string")
    sought = ["Jean-Paul De La Tour", "De La Tour Jean-Paul", "Léa Martin", "Martin Léa", "Martin Martin"]

    def search(text):
        hit = set()
        for n in sought:
            pattern = r"(?<!\w)(?=(" + r"\s+".join(map(re.escape, n.split())) + r")(?!\w))"
            for m in re.finditer(pattern, text, re.IGNORECASE):
                hit |= set(range(*m.span(1)))
        return re.sub("\0+", "***", "".join("\0" if i in hit else c for i, c in enumerate(text)))

    got = {r.request_id: r.comment for r in scrub_request_comments(log, typed, outcomes).collect()}
    assert got == {i: None if t is None else search(unicodedata.normalize("NFC", t)) for i, t in enumerate(texts)}
    assert scrub_request_comments(log.limit(0), typed, outcomes).count() == 0
    assert scrub_request_comments(log, typed, outcomes.limit(0)).where("comment LIKE '%*%'").count() == 0


def test_comments_meet_only_names_that_they_hold(spark, monkeypatch):
    monkeypatch.setattr(comments, "_masked", lambda text, names: F.concat_ws("|", names))
    typed = spark.createDataFrame([(i, "De La Tour", f"Ann{i}", "x", None) for i in range(50)], TYPED)
    outcomes = typed.selectExpr("IdentifiantClient AS request_id", "IdentifiantClient AS subject_id", "'applied' AS status")
    log = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), "De La Tour Ann7")],
                                "request_id bigint, received_at timestamp_ntz, comment string")
    assert [r.comment for r in scrub_request_comments(log, typed, outcomes).collect()] == ["de la tour ann7"]
