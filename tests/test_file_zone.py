"""A request log enforced on files that lie apart. Rows are made up for the tests."""

import datetime as dt
import hashlib
import os

from oblivio.operators.typed import typed_view
from oblivio.plans import file_zone
from tests.conftest import rows

NAMES = "IdentifiantClient,Nom,Prenom,Adresse,DateDeSouscription"
FILES = {"a.csv": [NAMES, "1,a,b,c,d", "2,e,,,h", "2,,,,h", ",k,l,m,n"], "b.csv": [NAMES, "1,o,p,q,r"],
         "c.csv": [NAMES, "3,s,t,u,v", "bad,s,t,u,v"], "d.csv": [NAMES]}


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def landed(spark, files):
    return spark.createDataFrame([(f, i + 1, line) for f, text in files.items() for i, line in enumerate(text)],
                                 "file_path string, line_no bigint, line string")


def contents(zone):
    return {os.path.join(folder, name): open(os.path.join(folder, name), "rb").read()
            for folder, _, names in os.walk(zone) for name in names if name.startswith("part-")}


def test_only_affected_files_are_rewritten(spark, workdir):
    zone, day = os.path.join(workdir, "zone"), dt.datetime(2024, 1, 1)
    table = typed_view(spark.createDataFrame([(k, "x", "x", "x", "x") for k in ("2", "3", "3")], ", ".join(f"{n} string" for n in NAMES.split(","))))
    log = spark.createDataFrame([(1, "delete", 1, day), (2, "hasher", 2, day), (3, "delete", 3, day)],
                                "request_id bigint, service string, subject_id bigint, received_at timestamp_ntz")
    file_zone.add_landed_files(landed(spark, FILES), zone)
    before = contents(zone)
    first = file_zone.rewrite_affected_files(spark, zone, table, log)
    assert rows(first) == [("a.csv", 4, 1, 1, True), ("b.csv", 1, 1, 0, True), ("c.csv", 1, 0, 0, False)]
    after = contents(zone)
    want = [(2, None, None, None, "h", "a.csv", 4), (2, md5("e"), None, None, "h", "a.csv", 3), (3, "s", "t", "u", "v", "c.csv", 2),
            (None, "k", "l", "m", "n", "a.csv", 5)]
    assert rows(file_zone.zone_table(spark, zone)) == sorted(want, key=repr)
    assert len(set(before.items()) & set(after.items())) == 2  # rows and index of c.csv
    # The same log again opens nothing; a file that lands later is enforced alone.
    assert not any(r.rewritten for r in file_zone.rewrite_affected_files(spark, zone, table, log).collect())
    assert contents(zone) == after
    file_zone.add_landed_files(landed(spark, {**FILES, "e.csv": [NAMES, "2,new,n,n,n"]}), zone)
    again = file_zone.rewrite_affected_files(spark, zone, table, log)
    assert [r.file_path for r in again.where("rewritten").collect()] == ["e.csv"]
    want.append((2, *[md5(x) for x in ("new", "n", "n")], "n", "e.csv", 2))
    assert rows(file_zone.zone_table(spark, zone)) == sorted(want, key=repr)
