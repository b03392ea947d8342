"""The merge plan against a plain graph search. Names and addresses are made up."""

import datetime as dt
import itertools
import random
import unicodedata

from oblivio.plans.customers import merge_ambiguous_customers

COLUMNS = "IdentifiantClient bigint, Nom string, Prenom string, Adresse string, DateDeSouscription string"


def folded(value, column):
    text = unicodedata.normalize("NFC", value or "").strip().lower()
    return None if not text or (column == 3 and text == "test") else text


def day(text):
    try:
        return dt.datetime.strptime(text or "", "%d/%m/%Y").date() if len(text or "") == 10 else None
    except ValueError:
        return None


def greatest(row):
    return [(v is not None, v or "") if not isinstance(v, dt.date) else (True, v.isoformat()) for v in (day(row[4]), *row[1:])]


def plain_plan(table):
    plan, by_key = [], {}
    for row in table:
        by_key.setdefault(row[0], []).append(row)
    for key, held in by_key.items():
        if key is None or len(held) < 2:
            continue
        person = list(range(len(held)))
        for i, j in itertools.combinations(range(len(held)), 2):
            shared = sum(folded(held[i][c], c) is not None and folded(held[i][c], c) == folded(held[j][c], c) for c in (1, 2, 3))
            if shared >= 2 or held[i] == held[j]:
                old, new = person[j], person[i]
                person = [new if p == old else p for p in person]
        for p in set(person):
            rows = [r for r, q in zip(held, person) if q == p]
            plan.append((key, len(set(person)), len(rows), *max(rows, key=greatest)[1:]))
    return sorted(plan, key=repr)


def test_persons_and_survivors(spark):
    rng = random.Random(6)
    names = ["Léa", "léa", " LÉA ", "Bo", None, "", "Cy", "Dan"]
    streets = ["1, rue A, 10000 B", "1, RUE A, 10000 b ", "test", " Test", None, "2, rue B, 20000 C", "3, rue C"]
    dates = ["01/02/2020", "31/02/2021", None, "05/01/2021", "2022-01-01"]
    table = [(rng.choice([0, 0, 0, 1, 2, 3, None, *range(10, 40)]), rng.choice(names), rng.choice(names), rng.choice(streets),
              rng.choice(dates)) for _ in range(150)]
    table += [(5, None, None, None, None)] * 2 + [(6, "a", None, None, None), (6, "a", None, None, "x")]
    got = merge_ambiguous_customers(spark.createDataFrame(table, COLUMNS))
    assert sorted(map(tuple, got.collect()), key=repr) == plain_plan(table)
    assert merge_ambiguous_customers(spark.createDataFrame([], COLUMNS)).count() == 0
