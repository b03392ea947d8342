"""Files read by many tasks against Spark's own reader. All rows are made up."""

import random

import pytest

from oblivio.plans.services import promote_zone, run_request
from oblivio.sources.csv_files import csv_scan_typed
from oblivio.sources.schemas import SUBSCRIPTION_SCHEMA
from oblivio.sources.split_csv import UnsplittableFileError, csv_scan_split
from tests.conftest import rows, write_text

HEADER = ",".join(SUBSCRIPTION_SCHEMA.names)


@pytest.fixture()
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def made_up_file(rng, end):
    fields = ["Léa", '"a, b"', f'"two{end}lines"', '"say ""hi"""', f'"""{end}{end}"""', "", '""', " x ", "01/02/2020"]
    lines = [",".join([rng.choice(["", "x", "+7", *map(str, range(10, 400))]), *rng.choices(fields, k=rng.choice([4, 4, 4, 2, 6]))])
             for _ in range(300)]
    return end.join([HEADER, *lines, "", HEADER, "1000,A,B,C,D"]) + rng.choice(["", end])


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_rows_equal_those_of_the_whole_file_reader(spark, workdir, small_splits, end):
    for i in range(2):
        write_text(f"{workdir}/in/{i}.csv", made_up_file(random.Random(i), end))
    got = csv_scan_split(spark, workdir + "/in", block_lines=50)
    assert rows(got) == rows(csv_scan_typed(spark, workdir + "/in"))
    assert spark.read.text(workdir + "/in").rdd.getNumPartitions() > 10


@pytest.mark.parametrize("line", ['1,5" pipe,B,C,D', '1,"open,B,C,D', '1,"a"b,B,C,D', '1, "a",B,C,D'])
def test_files_with_stray_quotes_are_refused_before_writing(spark, workdir, line):
    write_text(f"{workdir}/in/a.csv", f"{HEADER}\n2,A,B,C,D\n{line}\n3,A,B,C,D\n")
    with pytest.raises(UnsplittableFileError, match="line 3 of a.csv"):
        run_request(spark, "delete", 2, workdir + "/in", workdir + "/out", split_files=True)
    write_text(f"{workdir}/swapped/a.csv", "Nom,Prenom\n2,A\n")
    with pytest.raises(UnsplittableFileError, match="line 1"):
        csv_scan_split(spark, workdir + "/swapped")


def test_service_on_a_split_file(spark, workdir, small_splits):
    write_text(f"{workdir}/in/a.csv", made_up_file(random.Random(3), "\n"))
    for name, split in (("whole", False), ("split", True)):
        assert promote_zone(spark, "delete", 1000, workdir + "/in", f"{workdir}/{name}", split_files=split).status == "applied"
    assert rows(csv_scan_typed(spark, workdir + "/whole")) == rows(csv_scan_typed(spark, workdir + "/split"))
