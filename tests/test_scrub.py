"""Landed files without erased and hashed subjects, against a plain rewrite. Records are made up."""

import hashlib
import os
import re

from oblivio.plans import scrub
from oblivio.plans.ingest import ingest_landing_files
from oblivio.sources import fs, landing
from tests.conftest import rows, write_text
from tests.landing_reference import NAMES, fields, files_of, records

HEADER = ",".join(NAMES)
# Subject and whether its records vanish.
ACTIONS = {1: True, 2: False}


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def raw_fields(record, delimiter):
    parts, quoted = [""], False
    for char in record:
        quoted ^= char == '"'
        if char == delimiter and not quoted:
            parts.append("")
        else:
            parts[-1] += char
    return parts


def plain_scrub(lines, actions):
    """The lines of each file after its subjects' records are taken out, last record first."""
    done = {}
    for name, text in files_of(lines).items():
        header = text[0].rstrip("\r").lstrip("﻿")
        delimiter = ";" if ";" in header else ","
        names, out = header.split(delimiter), list(text)
        for start, record in reversed(records(text) if sorted(names) == sorted(NAMES) else []):
            values = fields(record, delimiter)
            at = names.index(NAMES[0])
            key = values[at] if at < len(values) else None
            if start == 1 or not re.fullmatch(r"[+-]?[0-9]+", key or "") or int(key) not in actions:
                continue
            end = start + record.count("\n")
            raw, mark = re.fullmatch(r"(?s)(.*?)(\r?)", "\n".join(text[start - 1:end])).groups()
            parts = [md5(v) if n in NAMES[1:4] and v is not None else p
                     for n, v, p in zip(names, values, raw_fields(raw, delimiter))] + raw_fields(raw, delimiter)[5:]
            out[start - 1:end] = [] if actions[int(key)] else (delimiter.join(parts) + mark).split("\n")
        done[name] = out
    return done


FILES = {
    "2024/a.csv": f'﻿{HEADER}\r\n1,a,b,c,d\r\n2,"x ""q"", y",,"1\r\n2",d\r\n3,a,b,c,d\r\n+2,a,"",c,"d\r\ne"\r\n\r\n',
    "b.txt": "Nom;IdentifiantClient;Prenom;Adresse;DateDeSouscription\nn;002;p,p;a;d\nn;2\nn;2;p;a;d;more\nn;5;p;a;d\nn;1;p;a;\"d\nd\"\n",
    "other.csv": "a,b\n1,2\n2,2\n",
    "same.csv": f"{HEADER}\n5,a,b,c,d\n6,\"1\n2\",b,c,d",
}


def landed(spark, workdir):
    root = os.path.join(workdir, "landing")
    for name, text in FILES.items():
        write_text(os.path.join(root, name), text)
    outcomes = spark.createDataFrame([(k, "delete" if d else "hasher", "applied") for k, d in ACTIONS.items()]
                                     + [(5, "delete", "not_unique")], "subject_id bigint, service string, status string")
    return root, outcomes


def test_only_the_subjects_records_change(spark, workdir):
    root, outcomes = landed(spark, workdir)
    lines = landing.read_landed_lines(spark, root)
    before = [tuple(r) for r in lines.collect()]
    assert {f: "\n".join(x) for f, x in files_of(before).items()} == {f: re.sub(r"\n\Z", "", t) for f, t in FILES.items()}
    loaded = rows(ingest_landing_files(lines).drop("line_no"))
    want = plain_scrub(before, ACTIONS)
    assert scrub.scrub_landing_files(spark, root, outcomes) == ["2024/a.csv", "b.txt"]
    after = landing.read_landed_lines(spark, root)
    assert files_of([tuple(r) for r in after.collect()]) == want
    for name in ("other.csv", "same.csv"):
        with open(os.path.join(root, name), newline="") as file:
            assert file.read() == FILES[name]
    kept = [(k, *[v if v is None or k != 2 else md5(v) for v in r], *more) for k, *r, d, f in loaded if k != 1 for more in [(d, f)]]
    assert rows(ingest_landing_files(after).drop("line_no")) == sorted(kept, key=repr)
    assert not any("scrubbed" in n for n in os.listdir(workdir))


def test_landed_files_are_read_once(spark, workdir, monkeypatch):
    root, outcomes = landed(spark, workdir)
    read, scrubbed = [], scrub.scrubbed_lines

    def watched(lines, *args):
        read.extend(lines.inputFiles())
        return scrubbed(lines, *args)

    monkeypatch.setattr(scrub, "scrubbed_lines", watched)
    assert scrub.scrub_landing_files(spark, root, outcomes) == ["2024/a.csv", "b.txt"]
    assert read and all("/_landing.scrubbed/lines/" in name for name in read)
    # The copy holds personal data, so it goes even if no file changes.
    assert scrub.scrub_landing_files(spark, root, outcomes.limit(0)) == []
    assert not any("scrubbed" in name for name in os.listdir(workdir))


def test_a_stopped_run_is_finished(spark, workdir):
    root, outcomes = landed(spark, workdir)
    staging = f"{fs.qualify(spark, workdir)}/_landing.scrubbed"
    write_text(os.path.join(workdir, "_landing.scrubbed", "files", "part-0"), "left over")
    assert scrub.scrub_landing_files(spark, root, outcomes.limit(0)) == [] and not fs.exists(spark, staging)
    done = spark.createDataFrame([("b.txt", 1, 0, "new"), ("2024/a.csv", 1, 0, "new")], "file_path string, line_no bigint, part int, line string")
    places = scrub.write_files(done, f"{staging}/files")
    fs.write_text(spark, f"{staging}/_FILES", "".join(f"{k}\t{v}\n" for k, v in places.items()))
    scrub.move_files(spark, {"b.txt": places["b.txt"]}, fs.qualify(spark, root))
    assert scrub.scrub_landing_files(spark, root, outcomes.limit(0)) == [] and not fs.exists(spark, staging)
    for name in places:
        with open(os.path.join(root, name)) as file:
            assert file.read() == "new\n"


def test_large_table(spark, small):
    lines = spark.read.parquet(f"{small}/subscription_lines.parquet").select("file_path", "line_no", "line")
    keys = [r[0] for r in ingest_landing_files(lines).select("IdentifiantClient").distinct().dropna().collect()]
    chosen = {k: k % 2 == 0 for k in sorted(keys)[::5]}
    actions = spark.createDataFrame(list(chosen.items()), "subject_id bigint, _drop boolean")
    got = {}
    for r in scrub.scrubbed_lines(lines, actions).orderBy("line_no", "part").collect():
        got.setdefault(r.file_path, []).append(r.line)
    before, want = files_of([tuple(r) for r in lines.collect()]), plain_scrub([tuple(r) for r in lines.collect()], chosen)
    assert got == {f: x for f, x in want.items() if x != before[f]} and len(got) > 10
