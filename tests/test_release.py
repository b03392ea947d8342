"""How coarse a released table must be, against counts made one group at a time. All rows are made up."""

import collections
import os
import random
import uuid

from pyspark.sql import functions as F

from oblivio.plans.release import _by_code, release_coarsening

COLUMNS = "IdentifiantClient bigint, Nom string, Prenom string, Adresse string, DateDeSouscription string"


def expected(table, k):
    groups = collections.defaultdict(set)
    for key, _, _, address, date in table:
        tail = (address or "").rpartition(", ")[2]
        code = tail[:5] if tail[:5].isdigit() and tail[5:6] == " " else None
        day = date if date and date != "test" else None
        dates = (day, day and day[3:], day and day[6:], None)
        places = (address, code, code and code[:2], None)
        for i, d in enumerate(dates):
            for j, p in enumerate(places):
                groups[i, j, d, p].add(key)
    found = {}
    for i in range(4):
        for j in range(4):
            held = [keys for group, keys in groups.items() if group[:2] == (i, j)]
            found[i, j] = (min(map(len, held)), len(set().union(*[keys for keys in held if len(keys) < k])))
    return found


def made_up(rng, rows):
    places = ["75001 Aville", "75002 Beville", "00400 Ceville", "Deville"]
    return [(rng.choice([0, rng.randrange(rows)]), "a", "b",
             rng.choice([None, "test", f"{rng.randrange(9)}, rue X, {rng.choice(places)}", f"{i}, rue Y, {rng.choice(places)}"]),
             rng.choice([None, "test", "31/12/1969", "01/01/2020", f"{rng.randint(1, 28):02}/0{rng.randint(1, 9)}/2021"]))
            for i in range(rows)]


def test_groups_are_counted_right(spark):
    for k, rows in ((5, 400), (2, 60), (1, 20)):
        table = made_up(random.Random(rows), rows)
        got = release_coarsening(spark.createDataFrame(table, COLUMNS), k).collect()
        assert {(r.date_level, r.address_level): (r.smallest_group, r.at_risk) for r in got} == expected(table, k)
    assert {r.smallest_group for r in release_coarsening(spark.createDataFrame([], COLUMNS)).collect()} == {None}


def test_customers_get_each_group_once_without_a_table_of_groups(spark):
    """Twelve groups a customer, looked up in a table held by the task, spilled to disk."""
    rng = random.Random(3)
    days = [None, "1969-12-31", "2020-01-01", "2020-01-02", "2020-02-01", "2021-02-01"]
    table = [(rng.choice([None, *range(40)]), rng.choice(days), rng.choice([None, 400, 75001, 75002])) for _ in range(400)]
    rows = spark.createDataFrame(table, "key bigint, day string, code int").withColumn("day", F.col("day").cast("date"))
    once = _by_code(rows.repartition("key"), "key", once=True)
    assert "Aggregate" not in once._jdf.queryExecution().executedPlan().toString()
    assert sorted(once.collect(), key=repr) == sorted(_by_code(rows, "key").distinct().collect(), key=repr)


def test_little_is_kept_on_disk(spark):
    """Sixteen groups a customer, written down one by one, took over a hundred bytes a row."""
    before = spark.sparkContext.getCheckpointDir()
    own = f"/tmp/run-{uuid.uuid4().hex[:8]}"
    spark.sparkContext.setCheckpointDir(own)
    try:
        table = spark.range(20_000).selectExpr(
            "id AS IdentifiantClient", "'a' AS Nom", "'b' AS Prenom", "id || ', rue X, 75001 Aville' AS Adresse",
            "'01/01/2020' AS DateDeSouscription")
        release_coarsening(table).collect()
    finally:
        spark.sparkContext.setCheckpointDir(before)
    assert sum(os.path.getsize(os.path.join(d, n)) for d, _, names in os.walk(own) for n in names) < 100 * 20_000
