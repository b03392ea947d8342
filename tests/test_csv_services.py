"""Golden cases on a four-row sample table, and CSV edge cases.

The sample customers are the documented examples; all other rows are made up for the tests."""

import hashlib
import os

import pytest
from oblivio.operators.subjects import SubjectRefused, erase_subject, pseudonymize_subject
from oblivio.plans.services import RequestOutcome, run_request
from oblivio.sources.csv_files import csv_scan_directory, csv_scan_raw, csv_scan_typed
from oblivio.sources.schemas import (
    SUBSCRIPTION_SCHEMA,
    schema_from_column_list,
    schema_from_json_schema,
)
from tests.conftest import rows, write_text

HEADER = "IdentifiantClient,Nom,Prenom,Adresse,DateDeSouscription"
F1 = HEADER + "\n1,Clio,Prisca,test,12/12/2022\n2,Clio,Dan,test,12/12/2022\ntest,Clio,Dan,test,test\n3,Clio,Pet,test,12/12/2022"
F2 = HEADER + "\n1,Clio,Prisca,test,12/12/2022\n2,Clio,Dani,test,12/12/2022\n4,Clio,Dan,test,test\n3,Clio,Pet,test,12/12/2022\n"


def md5(t):
    return hashlib.md5(t.encode("utf-8")).hexdigest()


def table(workdir, text, name="in"):
    write_text(os.path.join(workdir, name, "data1.csv"), text)
    return os.path.join(workdir, name)


def test_f1_raw_and_typed(spark, workdir):
    src = table(workdir, F1)
    raw = rows(csv_scan_raw(spark, src))
    assert len(raw) == 4 and ("test", "Clio", "Dan", "test", "test") in raw
    typed = rows(csv_scan_typed(spark, src))
    assert len(typed) == 4
    assert (None, None, None, None, None) in typed
    assert (2, "Clio", "Dan", "test", "12/12/2022") in typed


def test_f1_hash_and_delete(spark, workdir):
    typed = csv_scan_typed(spark, table(workdir, F1))
    hashed = rows(pseudonymize_subject(typed, 2))
    assert hashed == sorted([
        (2, md5("Clio"), md5("Dan"), md5("test"), "12/12/2022"),
        (1, "Clio", "Prisca", "test", "12/12/2022"),
        (3, "Clio", "Pet", "test", "12/12/2022"),
    ], key=repr)
    assert rows(erase_subject(typed, 2)) == sorted(
        [(1, "Clio", "Prisca", "test", "12/12/2022"), (3, "Clio", "Pet", "test", "12/12/2022")], key=repr)
    with pytest.raises(SubjectRefused) as err:
        erase_subject(typed, 99)
    assert err.value.status == "not_found"


def test_f2_services_end_to_end(spark, workdir):
    src = table(workdir, F2)
    out = os.path.join(workdir, "out")
    o = run_request(spark, "delete", 2, src, out)
    assert (o.status, o.match_count, o.null_key_rows) == ("applied", 1, 0)
    assert sorted(r[0] for r in rows(csv_scan_typed(spark, out))) == [1, 3, 4]
    assert (4, "Clio", "Dan", "test", "test") in rows(csv_scan_typed(spark, out))
    o = run_request(spark, "hasher", 2, src, out)
    got = rows(csv_scan_typed(spark, out))
    assert (2, md5("Clio"), md5("Dani"), md5("test"), "12/12/2022") in got
    assert len(got) == 4


def test_refused_request_leaves_output(spark, workdir):
    src = table(workdir, HEADER + "\n2,A,B,C,D\n2,A,B,C,D\n1,E,F,G,H\n")
    out = os.path.join(workdir, "out")
    write_text(os.path.join(out, "keep.csv"), "previous")
    o = run_request(spark, "delete", 2, src, out)
    assert (o.status, o.match_count) == ("not_unique", 2)
    assert len(o.conflicts.collect()) == 2
    assert open(os.path.join(out, "keep.csv")).read() == "previous"
    o = run_request(spark, "hasher", 5, src, out)
    assert o.status == "not_found" and o.conflicts is None
    assert open(os.path.join(out, "keep.csv")).read() == "previous"


def test_bystander_duplicates_and_key_spellings(spark, workdir):
    src = table(workdir, HEADER + "\n1,A,B,C,D\n1,A,B,C,D\n2,X,Y,Z,W\n002,P,Q,R,S\n+3,K,L,M,N\n")
    typed = csv_scan_typed(spark, src)
    with pytest.raises(SubjectRefused) as err:
        erase_subject(typed, 2)
    assert (err.value.status, err.value.match_count) == ("not_unique", 2)
    out = rows(erase_subject(typed, 3))
    assert out.count((1, "A", "B", "C", "D")) == 2 and len(out) == 4


def test_bad_boundary_empty_and_ragged_rows(spark, workdir):
    text = (HEADER + "\n 2,a,b,c,d\n2 ,a,b,c,d\n2.0,a,b,c,d\n9223372036854775808,a,b,c,d\n"
            "0,z,z,z,z\n-1,m,m,m,m\n9223372036854775807,x,x,x,x\n,A,B,C,D\n5,short,row\n6,a,b,c,d,extra\n")
    src = table(workdir, text)
    typed = rows(csv_scan_typed(spark, src))
    assert typed.count((None, None, None, None, None)) == 4
    assert (None, "A", "B", "C", "D") in typed
    assert (5, "short", "row", None, None) in typed
    assert (6, "a", "b", "c", "d") in typed
    assert {0, -1, 9223372036854775807} <= {r[0] for r in typed}
    out = os.path.join(workdir, "out")
    o = run_request(spark, "delete", 6, src, out)
    assert o.null_key_rows == 5
    assert len(rows(csv_scan_typed(spark, out))) == len(typed) - 5 - 1


def test_null_personal_field_stays_null(spark, workdir):
    typed = csv_scan_typed(spark, table(workdir, HEADER + "\n2,A,,C,D\n"))
    assert rows(pseudonymize_subject(typed, 2)) == [(2, md5("A"), None, md5("C"), "D")]


def test_swapped_header_fails_before_write(spark, workdir):
    src = table(workdir, "IdentifiantClient,DateDeSouscription,Prenom,Adresse,Nom\n2,d,p,a,n\n")
    out = os.path.join(workdir, "out")
    write_text(os.path.join(out, "keep.csv"), "previous")
    with pytest.raises(Exception):
        run_request(spark, "hasher", 2, src, out)
    assert open(os.path.join(out, "keep.csv")).read() == "previous"


def test_values_survive_rewrite(spark, workdir):
    text = (HEADER + '\n1,"  padded  ","a ""quoted"" name","12, rue X\nline two",""\n'
            "2,Élodie,,x,y\n3,a,b,c,d\n")
    src = table(workdir, text)
    out = os.path.join(workdir, "out")
    run_request(spark, "delete", 3, src, out)
    got = rows(csv_scan_typed(spark, out))
    assert (1, "  padded  ", 'a "quoted" name', "12, rue X\nline two", "") in got
    assert (2, "Élodie", None, "x", "y") in got


def test_last_subject_gives_header_only(spark, workdir):
    src = table(workdir, HEADER + "\n1,a,b,c,d\n")
    out = os.path.join(workdir, "out")
    run_request(spark, "delete", 1, src, out)
    assert rows(csv_scan_typed(spark, out)) == []
    parts = [n for n in os.listdir(out) if n.startswith("part-")]
    assert [open(os.path.join(out, n)).read() for n in parts] == [HEADER + "\n"]


def test_repeated_request(spark, workdir):
    src = table(workdir, F2)
    first, second = os.path.join(workdir, "o1"), os.path.join(workdir, "o2")
    run_request(spark, "delete", 2, src, first)
    assert run_request(spark, "delete", 2, first, second).status == "not_found"
    run_request(spark, "hasher", 2, src, first)
    run_request(spark, "hasher", 2, first, second)
    got = [r for r in rows(csv_scan_typed(spark, second)) if r[0] == 2]
    assert got == [(2, md5(md5("Clio")), md5(md5("Dani")), md5(md5("test")), "12/12/2022")]


def test_unknown_service_raises_before_read(spark, workdir):
    with pytest.raises(ValueError):
        run_request(spark, "haser", 2, os.path.join(workdir, "missing"), os.path.join(workdir, "o"))


def test_mixed_directory(spark, workdir):
    d = os.path.join(workdir, "dir")
    write_text(os.path.join(d, "a.csv"), HEADER + "\n1,a,b,c,d\n")
    write_text(os.path.join(d, "b.csv"), HEADER + "\n2,a,b,c,d\n2,a,b,c,d\n")
    write_text(os.path.join(d, "_SUCCESS"), "")
    write_text(os.path.join(d, "extra.txt"), HEADER + "\n3,a,b,c,d\n")
    got = rows(csv_scan_directory(spark, d))
    assert sorted(r[0] for r in got) == ["1", "2", "2", "3"]


def test_schema_forms():
    doc = open(os.path.join(os.path.dirname(__file__), "data", "schema.json")).read()
    s = schema_from_json_schema(doc, "IdentifiantClient", ["Nom", "Prenom", "Adresse"])
    assert s == SUBSCRIPTION_SCHEMA
    cl = schema_from_column_list(
        '{"columns": [{"name": "IdentifiantClient", "type": "LongType"}, {"name": "Nom", "type": "StringType"}]}',
        "IdentifiantClient", ["Nom"])
    assert [(c.name, c.spark_type) for c in cl.columns] == [("IdentifiantClient", "bigint"), ("Nom", "string")]


def test_outcome_type():
    assert RequestOutcome(1, "delete", "applied", 1, 0).conflicts is None


def test_split_size_does_not_change_rows(spark, workdir):
    """Bare quotes, line breaks and CRLF inside values read alike, however small the splits."""
    text = (HEADER + '\n1,"  padded  ","a ""quoted"" name","12, rue X\r\nline two",""\n5,x,y,5" pipe,d\n6,x,y,6" pipe,d\n'
            + "\n".join(f"{i},n{i},p{i},\"a{i}\nb\",d" for i in range(7, 400)) + "\ntest,x,x,x,x\n")
    src = table(workdir, text)
    whole = rows(csv_scan_typed(spark, src))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        assert rows(csv_scan_typed(spark, src)) == whole
        assert run_request(spark, "hasher", 7, src, os.path.join(workdir, "out")).status == "applied"
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(whole) == 397 and len(rows(csv_scan_typed(spark, os.path.join(workdir, "out")))) == 396


def test_scan_by_name_binds_each_file_by_its_own_header(spark, workdir):
    from oblivio.sources.csv_files import csv_scan_by_name

    folder = table(workdir, "IdentifiantClient;Nom;Prenom;Adresse;DateDeSouscription\n1;n;p;a;d\n")
    with open(os.path.join(folder, "other.csv"), "w", encoding="utf-8") as f:
        f.write("Adresse;IdentifiantClient;Nom;Prenom;DateDeSouscription\na;2;n;p;d\n")
    assert rows(csv_scan_by_name(spark, folder, SUBSCRIPTION_SCHEMA)) == [(1, "n", "p", "a", "d"), (2, "n", "p", "a", "d")]


def test_scan_by_name_and_struct_files(spark, workdir):
    import datetime as dt

    from oblivio.sources.csv_files import csv_scan_by_name
    from oblivio.sources.schemas import DeclaredColumn, DeclaredSchema

    record = DeclaredSchema((
        DeclaredColumn("IdentifiantClient", "int", is_key=True), DeclaredColumn("Nom", "string"),
        DeclaredColumn("Prenom", "string"), DeclaredColumn("Adresse", "string"),
        DeclaredColumn("DateDeSouscription", "string")))
    semi = table(workdir, "DateDeSouscription;Adresse;Prenom;Nom;IdentifiantClient\n"
                          "12/12/2022;\"1; rue A\";Dan;Clio;2\nd;a;p;n;3000000000\n", "semi")
    got = rows(csv_scan_by_name(spark, semi, record))
    assert (2, "Clio", "Dan", "1; rue A", "12/12/2022") in got
    assert (None, None, None, None, None) in got
    struct = DeclaredSchema((
        DeclaredColumn("IdentifiantClient", "int", is_key=True), DeclaredColumn("Nom", "string"),
        DeclaredColumn("Prenom", "string"), DeclaredColumn("Adresse", "string"),
        DeclaredColumn("DateDeSouscription", "timestamp_ntz", fmt="dd/MM/yyyy")))
    got = rows(csv_scan_typed(spark, table(workdir, F2, "f2"), struct))
    assert (2, "Clio", "Dani", "test", dt.datetime(2022, 12, 12)) in got
    assert (None, None, None, None, None) in got
    assert len(got) == 4
