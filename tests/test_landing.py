import collections
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oblivio.plans import ingest
from oblivio.sources import landing
from oblivio.sources.tables import read_table
from tests import landing_reference as ref

KEY_RE = re.compile(r"[+-]?[0-9]+")


def valid_key(t):
    return t is not None and KEY_RE.fullmatch(t) is not None and -2**63 <= int(t) < 2**63


def lines_of(spark, folder):
    lines = read_table(spark, folder, "subscription_lines")
    return lines, [tuple(r) for r in lines.collect()]


@pytest.mark.parametrize("block", [landing.BLOCK_LINES, 3])
def test_records_match_python_csv(spark, small, block):
    lines, raw = lines_of(spark, small)
    expected = ref.parse(raw)
    got = landing.split_fields(landing.assemble_records(lines, block)).where(F.col("line_no") > 1)
    got = {(r.file_path, r.line_no): (list(r.fields), r.field_count_ok) for r in got.collect()}
    assert set(got) == set(expected)
    for k, (header, delim, fields) in expected.items():
        padded = (fields + [None] * 5)[:5]
        assert got[k][0] == padded, k
        assert got[k][1] == (len(fields) == 5), k


def test_odd_records_match_python_csv(spark, odd):
    lines, raw = lines_of(spark, odd)
    expected = ref.parse(raw)
    got = landing.split_fields(landing.assemble_records(lines, 7)).where(F.col("line_no") > 1)
    got = {(r.file_path, r.line_no): list(r.fields) for r in got.collect()}
    assert set(got) == set(expected)
    assert all(got[k] == (v[2] + [None] * 5)[:5] for k, v in expected.items())


def test_rejects_and_loaded_rows(spark, small):
    lines, raw = lines_of(spark, small)
    expected_rejects, expected_loaded = set(), collections.Counter()
    for (fp, no), (header, delim, fields) in ref.parse(raw).items():
        names = header.split(delim)
        if not fp.endswith(".csv") or sorted(names) != sorted(ref.NAMES):
            continue
        if len(fields) != 5:
            expected_rejects.add((fp, no, "field_count"))
            continue
        rec = dict(zip(names, fields))
        key = rec["IdentifiantClient"]
        if key not in (None, "") and not valid_key(key):
            expected_rejects.add((fp, no, "bad_key"))
            continue
        k = int(key) if key not in (None, "") else None
        expected_loaded[(k, rec["Nom"], rec["Prenom"], rec["Adresse"], rec["DateDeSouscription"], fp, no)] += 1
    got_rejects = {tuple(r) for r in ingest.landing_reject_report(lines).collect()}
    assert got_rejects == expected_rejects
    got_loaded = collections.Counter(tuple(r) for r in ingest.ingest_landing_files(lines).collect())
    assert got_loaded == expected_loaded


def test_raw_scan_selects_comma_header_files(spark, small):
    lines, raw = lines_of(spark, small)
    hdr = ",".join(ref.NAMES)
    expected = collections.Counter(
        tuple((f + [None] * 5)[:5]) for (fp, _), (h, d, f) in ref.parse(raw).items()
        if fp.endswith(".csv") and h == hdr
    )
    got = collections.Counter(tuple(r) for r in ingest.scan_landed_raw(lines).collect())
    assert got == expected


def test_directory_scan_skips_hidden_files(spark, small):
    lines, raw = lines_of(spark, small)
    expected = collections.Counter()
    for fp, ls in ref.files_of(raw).items():
        base = fp.rsplit("/", 1)[-1]
        if base.startswith(("_", ".")):
            continue
        for start, rec in ref.records(ls):
            if start > 1:
                expected[tuple((ref.fields(rec, ",") + [None] * 5)[:5])] += 1
    got = collections.Counter(tuple(r) for r in ingest.scan_landed_directory(lines).collect())
    assert got == expected


def test_by_name_binding(spark):
    # Made-up landed files: one comma file in schema order, one ';' file in another order.
    lines = spark.createDataFrame([
        ("a.csv", 1, "IdentifiantClient,Nom,Prenom,Adresse,DateDeSouscription"),
        ("a.csv", 2, "1,N,P,A,01/02/2020"),
        ("b.csv", 1, "\ufeffDateDeSouscription;Prenom;IdentifiantClient;Adresse;Nom\r"),
        ("b.csv", 2, '01/02/2020;P2;+2;"x; ""y""\r'),
        ("b.csv", 3, 'z";N2\r'),
        ("b.csv", 4, "01/02/2020;P3;99999999999;A3;N3\r"),
        ("c.txt", 1, "IdentifiantClient,Nom,Prenom,Adresse,DateDeSouscription"),
        ("c.txt", 2, "3,N,P,A,D"),
    ], "file_path string, line_no bigint, line string")
    from oblivio.sources.schemas import DeclaredColumn, DeclaredSchema
    record = DeclaredSchema((
        DeclaredColumn("IdentifiantClient", "int", is_key=True), DeclaredColumn("Nom", "string"),
        DeclaredColumn("Prenom", "string"), DeclaredColumn("Adresse", "string"),
        DeclaredColumn("DateDeSouscription", "string")))
    got = sorted((tuple(r) for r in ingest.scan_landed_by_name(lines, record).collect()), key=repr)
    assert got == sorted([(None, None, None, None, None), (2, "N2", "P2", 'x; "y"\nz', "01/02/2020")], key=repr)
    report = {r.file_path: (r.delimiter, r.names_match, r.order_match, r.data_lines)
              for r in ingest.file_header_report(lines).collect()}
    assert report == {"a.csv": (",", True, True, 1), "b.csv": (";", True, False, 3),
                      "c.txt": (",", True, True, 1)}
    loaded = sorted(tuple(r) for r in ingest.ingest_landing_files(lines).collect())
    assert loaded == [(1, "N", "P", "A", "01/02/2020", "a.csv", 2),
                      (2, "N2", "P2", 'x; "y"\nz', "01/02/2020", "b.csv", 2),
                      (99999999999, "N3", "P3", "A3", "01/02/2020", "b.csv", 4)]


def test_split_reading_gives_exact_line_numbers(spark, small, workdir):
    import os

    lines, raw = lines_of(spark, small)
    for fp, ls in ref.files_of(raw).items():
        path = os.path.join(workdir, "landing", fp)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(ls))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        got = landing.read_landed_lines(spark, os.path.join(workdir, "landing"))
        got_rows = collections.Counter(tuple(r) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    visible = collections.Counter(
        (fp, no, line) for fp, no, line in raw
        if not fp.rsplit("/", 1)[-1].startswith(("_", "."))
    )
    # A leading byte-order mark is consumed by the reader; the parser drops it either way.
    strip = lambda c: collections.Counter({(f, n, l.lstrip("\ufeff") if n == 1 else l): k for (f, n, l), k in c.items()})
    assert strip(got_rows) == strip(visible)


field = st.text(alphabet='ab ,;"\n', max_size=5)
records_strategy = st.lists(st.lists(field, min_size=5, max_size=5), min_size=1, max_size=8)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records_strategy, st.sampled_from(["\n", "\r\n"]), st.booleans(), st.integers(1, 4))
def test_generated_files_round_trip(spark, recs, ending, bom, block):
    """Made-up records written by Python's csv writer come back field for field."""
    import csv
    import io

    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator=ending)
    writer.writerow(ref.NAMES)
    writer.writerows(recs)
    text = ("\ufeff" if bom else "") + buf.getvalue()
    physical = text.split("\n")
    if physical and physical[-1] == "":
        physical = physical[:-1]
    lines = spark.createDataFrame(
        [("gen.csv", i + 1, l) for i, l in enumerate(physical)], "file_path string, line_no bigint, line string")
    got = [list(r.fields) for r in
           landing.records_after_header(lines, 5, None, block).orderBy("line_no").collect()]
    want = [[v if v != "" else None for v in r] for r in recs]
    assert got == want


def test_records_longer_than_the_parse_buffer(spark):
    # A made-up address of 20 000 characters with quotes, separators and line breaks.
    long_value = ('x"y, z\n' * 3000)[:20000]
    quoted = '"' + long_value.replace('"', '""') + '"'
    physical = ["IdentifiantClient,Nom,Prenom,Adresse,DateDeSouscription",
                *("1,a,b," + quoted + ",d").split("\n"), "2,c,d,e,f"]
    lines = spark.createDataFrame([("big.csv", i + 1, l) for i, l in enumerate(physical)],
                                  "file_path string, line_no bigint, line string")
    got = [list(r.fields) for r in
           landing.records_after_header(lines, 5, None, 100).orderBy("line_no").collect()]
    assert got == [["1", "a", "b", long_value, "d"], ["2", "c", "d", "e", "f"]]


HEADER = "IdentifiantClient,Nom,Prenom,Adresse,DateDeSouscription"


def test_lineage_counts_lines_and_open_quotes_are_rejected(spark):
    # Made-up file: a record over three lines, an empty line, and a quote that is never closed.
    physical = [HEADER, '1,"a', "", 'b",P,A,D', "", "2,N,P,A,D", '3,N,P,A,"open', "4,N,P,A,D"]
    lines = spark.createDataFrame([("a.csv", i + 1, l) for i, l in enumerate(physical)],
                                  "file_path string, line_no bigint, line string")
    assert sorted(tuple(r) for r in ingest.landing_lineage(lines).collect()) == [("a.csv", 2, 3), ("a.csv", 6, 1)]
    assert [tuple(r) for r in ingest.landing_reject_report(lines).collect()] == [("a.csv", 7, "field_count")]


def test_single_line_records_are_not_shuffled(spark, small):
    lines = read_table(spark, small, "subscription_lines")
    plan = landing.assemble_records(lines)._jdf.queryExecution().executedPlan().toString()
    single = plan[plan.index("Union"):plan.index("HashAggregate", plan.index("Union"))]
    assert "LeftAnti" in single and "SortMergeJoin" not in single


def test_more_breaks_than_can_be_sent_to_all_tasks(spark, small, monkeypatch):
    from oblivio.operators import joins

    lines = read_table(spark, small, "subscription_lines")
    want = collections.Counter(map(str, landing.assemble_records(lines).collect()))
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    assert collections.Counter(map(str, landing.assemble_records(lines).collect())) == want


def test_lines_lost_to_an_open_quote_are_counted(spark):
    # Made-up files: the second quote of the first file is never closed.
    files = {"a.csv": ['h', '"x', 'y"', 'z', '"open', 'lost', '', 'lost'], "b.csv": ['h', '"x', 'y"'], "c.csv": ['h', 'x "']}
    lines = spark.createDataFrame([(f, i, t) for f, ts in files.items() for i, t in enumerate(ts, 1)],
                                  "file_path string, line_no bigint, line string")
    for block_lines in (2, 1000):
        got = landing.unread_lines(lines, block_lines)
        assert sorted(map(tuple, got.collect())) == [("a.csv", 5, 3), ("c.csv", 2, 0)]
