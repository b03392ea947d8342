"""Landed files whose headers are wrong, bound by what their columns hold.

The subscription table shows which words each column holds. A field of a landed file is scored against
every column by the chance of its words in it, and the names are given out so that the file's fields
together are likeliest. The header's names are never read.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oblivio.functions.keys import is_malformed_key, parse_key
from oblivio.operators.joins import broadcast_if_small
from oblivio.plans.ingest import data_records
from oblivio.plans.workspace import shared_dir
from oblivio.sources.schemas import SUBSCRIPTION_SCHEMA, DeclaredSchema


def value_words(value: Column) -> Column:
    """Words of a value in lower case, each digit as 9, so that keys, dates and house numbers show their form."""
    return F.array_remove(F.split(F.regexp_replace(F.lower(value), r"\p{Nd}", "9"), r"\s+"), "")


def column_profile(table: DataFrame, names: list[str]) -> DataFrame:
    """``(word, held)``: how often each column of ``names`` holds the word."""
    words = table.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("column"), value_words(F.coalesce(F.col(n), F.lit(""))).alias("words"))
        for i, n in enumerate(names)])).alias("v")).select("v.column", F.explode("v.words").alias("word"))
    return words.groupBy("word").agg(*[F.count_if(F.col("column") == i).alias(f"n{i}") for i in range(len(names))]).select(
        "word", F.array(*[f"n{i}" for i in range(len(names))]).alias("held"))


def likeliest_columns(scores: list[list[float]]) -> list[int]:
    """The column of each position, every column once, with the greatest sum of scores."""
    best = {0: (0.0, [])}
    for row in scores:
        following = {}
        for used, (total, picked) in best.items():
            for column, score in enumerate(row):
                if not used >> column & 1:
                    now, given = used | 1 << column, (total + score, [*picked, column])
                    following[now] = max(following.get(now, given), given, key=lambda g: g[0])
        best = following
    return max(best.values(), key=lambda g: g[0])[1]


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _likeliest(scores: pd.Series) -> pd.Series:
    return scores.map(lambda s: likeliest_columns([list(row) for row in s]))


def bind_columns_by_content(records: DataFrame, table: DataFrame, names: list[str]) -> DataFrame:
    """``(file_path, names)``: the column name of each position of each file with whole records.

    ``records`` are the landed records split into fields, ``table`` is the raw table that shows what the
    columns hold. A word that a column never held counts as one of its many new words: columns that often
    bring new ones, such as addresses, are likelier to hold it."""
    width = len(names)
    profile = column_profile(table, names).checkpoint()
    # One row: per column all words and those seen once, and the number of different words.
    seen = profile.agg(F.count(F.lit(1)).alias("words"), *[F.sum(F.col("held")[i]).alias(f"all{i}") for i in range(width)],
                       *[F.count_if(F.col("held")[i] == 1).alias(f"new{i}") for i in range(width)]).first()
    fields = records.where("field_count_ok").select("file_path", F.posexplode("fields").alias("position", "value"))
    # Every position keeps a row, also one without any value.
    words = fields.select("file_path", "position", F.explode_outer(value_words(F.col("value"))).alias("word")).groupBy(
        "file_path", "position", "word").agg(F.count(F.lit(1)).alias("n"))
    chances = []
    for i in range(width):
        total = (seen[f"all{i}"] or 0) + 1
        unseen = ((seen[f"new{i}"] or 0) + 1) / total / (seen["words"] + 1)
        held = F.coalesce(F.col("held")[i], F.lit(0))
        chance = F.ln(F.when(held > 0, held / F.lit(float(total))).otherwise(F.lit(unseen)))
        chances.append(F.sum(F.when(F.col("word").isNotNull(), F.col("n") * chance).otherwise(0.0)).alias(f"s{i}"))
    scored = words.join(profile, "word", "left").groupBy("file_path", "position").agg(*chances).select(
        "file_path", F.struct("position", F.array(*[f"s{i}" for i in range(width)]).alias("scores")).alias("p"))
    per_file = scored.groupBy("file_path").agg(F.array_sort(F.collect_list("p"))["scores"].alias("scores"))
    name = F.array(*[F.lit(n) for n in names])
    return per_file.select("file_path", F.transform(_likeliest("scores"), lambda c: F.get(name, c)).alias("names"))


def load_by_content(lines: DataFrame, table: DataFrame, output: str,
                    schema: DeclaredSchema = SUBSCRIPTION_SCHEMA) -> DataFrame:
    """Load the landed .csv files under the names found and return the binding of each file that gave a row:
    ``(file_path, position, column_name)``.

    ``output/loaded`` gets the typed rows with their ``file_path`` and ``line_no``. Records with another
    number of fields, or with a key that is no number, are not loaded."""
    spark, names = lines.sparkSession, schema.names
    shared_dir(spark)
    records = data_records(lines, len(names)).where(F.col("file_path").endswith(".csv"))
    found = bind_columns_by_content(records, table, names).checkpoint()
    side, _ = broadcast_if_small(found)
    field = {n: F.get("fields", F.array_position("names", n).cast("int") - 1) for n in names}
    bound = records.where("field_count_ok").join(side, "file_path").select(
        *[field[n].alias(n) for n in names], "file_path", "line_no")
    kind = next(c.spark_type for c in schema.columns if c.is_key)
    key = F.col(schema.key)
    loaded = bound.where(key.isNull() | (key == "") | ~is_malformed_key(key, kind)).withColumn(schema.key, parse_key(key, kind))
    loaded.write.parquet(f"{output}/loaded")
    files = spark.read.parquet(f"{output}/loaded").select("file_path").distinct()
    return found.join(files, "file_path").select("file_path", F.posexplode("names").alias("position", "column_name"))
