"""Columns told from their values, checked with the headers that the job never reads."""

import itertools
import random

from pyspark.sql import functions as F

from oblivio.plans.column_binding import likeliest_columns, load_by_content
from oblivio.plans.ingest import ingest_landing_files
from oblivio.sources.landing import file_headers, header_names


def test_likeliest_columns_against_all_orders():
    rng = random.Random(2)
    for width in (1, 3, 5):
        scores = [[rng.random() for _ in range(width)] for _ in range(width)]
        best = max(itertools.permutations(range(width)), key=lambda p: sum(scores[i][c] for i, c in enumerate(p)))
        assert likeliest_columns(scores) == list(best)


def test_landed_files_without_their_headers(spark, medium, workdir):
    lines, table = (spark.read.parquet(f"{medium}/{n}.parquet") for n in ("subscription_lines", "subscriptions"))
    # Headers are swapped for wrong ones of the same delimiter.
    wrong = F.when(F.col("line").contains(";"), "Nom;Adresse;x;Prenom;y").otherwise("Nom,Adresse,IdentifiantClient,a,b")
    renamed = lines.withColumn("line", F.when((F.col("line_no") == 1) & (F.col("line") != ""), wrong).otherwise(F.col("line")))
    found = load_by_content(renamed, table, workdir + "/out").groupBy("file_path").agg(
        F.array_sort(F.collect_list(F.struct("position", "column_name")))["column_name"].alias("names"))
    loaded = ingest_landing_files(lines)
    headers = file_headers(lines).select("file_path", header_names(F.col("header")).alias("real"))
    sizes = loaded.groupBy("file_path").count().join(headers, "file_path").join(found, "file_path", "full")
    rows = sizes.collect()
    assert all(r["count"] and sorted(r["names"]) == sorted(r["real"]) for r in rows)
    large = [r for r in rows if r["count"] >= 50]
    assert large and sum(r["names"] != r["real"] for r in large) <= 0.02 * len(large)
    assert sum(r["names"] != r["real"] for r in rows) <= 0.1 * len(rows)
    right = [r["file_path"] for r in rows if r["names"] == r["real"]]
    columns = [*table.columns[1:], "file_path", "line_no"]
    a, b = (t.where(F.col("file_path").isin(right)).select(*columns) for t in (loaded, spark.read.parquet(workdir + "/out/loaded")))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
