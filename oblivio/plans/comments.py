"""Names of erased and hashed subjects, taken out of the free text of the request log.

A comment and a name meet in a join on the first words of the name, so neither the names nor the
comments ever have to fit into one task. Up to ``WORDS`` words are compared, since many names share a first
name or begin with the same two words of a longer family name. Only names that can stand in a comment are then sought in it,
letter by letter.
"""

from __future__ import annotations

import re
import unicodedata
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oblivio.operators.joins import broadcast_if_small, broadcast_rows, skew_safe_join
from oblivio.operators.subjects import APPLIED
from oblivio.plans.requests import few_subjects
from oblivio.plans.workspace import shared_dir
from oblivio.sources.schemas import SUBSCRIPTION_SCHEMA

MASK = "***"
WORDS = 5


@cache
def _letters(c: str) -> list[tuple[str, int]]:
    """A character without case and taken apart, each part with its class of marks (0: a letter)."""
    return [(d, unicodedata.combining(d)) for d in unicodedata.normalize("NFD", unicodedata.normalize("NFD", c).casefold())]


def folded(text: str) -> tuple[str, list[int]]:
    """``text`` without case, Unicode form and the length of white space, and where each of its characters
    comes from."""
    out, origin = [], []
    for i, c in enumerate(text):
        if c.isspace():
            if not out or out[-1] != " ":
                out.append(" ")
                origin.append(i)
            continue
        for d, rank in _letters(c):
            # Marks of one letter stand in a fixed order, whichever way they were typed.
            at = len(out)
            while rank and at and unicodedata.combining(out[at - 1]) > rank:
                at -= 1
            out.insert(at, d)
            origin.insert(at, i)
    return "".join(out), origin


def words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", "".join(c for c in folded(text)[0] if not unicodedata.combining(c)))


def masked(text: str, names: list[str]) -> str:
    """``text`` with each unbroken stretch that the folded ``names`` cover replaced by ``***``. A name
    counts only where no letter or digit touches it."""
    plain, origin = folded(text)
    hit = bytearray(len(text))

    def part_of_word(at: int) -> bool:
        while at > 0 and unicodedata.combining(plain[at]):
            at -= 1
        return plain[at].isalnum()

    for name in names:
        at = plain.find(name)
        while at >= 0:
            end = at + len(name)
            open_end = end == len(plain) or not (plain[end].isalnum() or unicodedata.combining(plain[end]))
            if open_end and not (at and part_of_word(at - 1)):
                last = origin[end] if end < len(plain) else len(text)
                hit[origin[at]:last] = b"\1" * (last - origin[at])
            at = plain.find(name, at + 1)
    return "".join(MASK if m.group()[0] else text[m.start():m.end()] for m in re.finditer(rb"\x01+|\x00+", bytes(hit)))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _beginnings(text: pd.Series) -> pd.Series:
    """What a name in the text can begin with: up to ``WORDS`` neighbouring words, or none."""
    def found(t: str) -> list[str]:
        w = words(t)
        return ["", *dict.fromkeys(" ".join(w[i:i + n]) for n in range(1, WORDS + 1) for i in range(len(w) - n + 1))]
    return text.map(found)


@F.pandas_udf(T.StructType([T.StructField("name", T.StringType()), T.StructField("begins", T.StringType())]))
def _name(text: pd.Series) -> pd.DataFrame:
    return pd.DataFrame({"name": text.map(lambda t: folded(t.strip())[0]),
                         "begins": text.map(lambda t: " ".join(words(t)[:WORDS]))})


@F.pandas_udf(T.StringType())
def _masked(text: pd.Series, names: pd.Series) -> pd.Series:
    return pd.Series([masked(t, list(n)) for t, n in zip(text, names)], dtype=object)


def subject_names(typed: DataFrame, outcomes: DataFrame, key: str = SUBSCRIPTION_SCHEMA.key,
                  first: str = "Prenom", last: str = "Nom") -> DataFrame:
    """``(name, begins)``: both orders of the two names of each subject with an applied request."""
    subjects = outcomes.where(F.col("status") == APPLIED).select(F.col("subject_id").alias("_s")).distinct()
    rows = skew_safe_join(typed, subjects, key, "_s", "left_semi", small_is_bounded=few_subjects(outcomes) or None)
    rows = rows.where(F.col(first).rlike(r"(?U)\S") & F.col(last).rlike(r"(?U)\S"))
    both = F.explode(F.array(F.concat_ws(" ", first, last), F.concat_ws(" ", last, first))).alias("both")
    return rows.select(both).distinct().select(_name("both").alias("n")).select("n.*").distinct()


def scrub_request_comments(requests: DataFrame, typed: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``(request_id, received_at, comment)`` per delivery, the names of subjects with an applied request
    masked in every comment, whoever wrote it; NULL comments stay NULL.

    ``outcomes`` are those of the batch, ``typed`` the table before it. Case, Unicode form and the length
    of white space don't matter. Each different comment is searched once."""
    shared_dir(requests.sparkSession)
    names, _ = broadcast_if_small(subject_names(typed, outcomes).checkpoint(), broadcast_rows(wide=True))
    texts = requests.where("comment IS NOT NULL").select("comment").distinct()
    met = texts.select(F.xxhash64("comment").alias("mark"), F.explode(_beginnings("comment")).alias("begins")).join(names, "begins")
    # A comment meets hardly any name that it doesn't hold.
    sought = met.groupBy("mark").agg(F.collect_set("name").alias("names"))
    found = texts.withColumn("mark", F.xxhash64("comment")).join(sought, "mark").select(
        F.col("comment").alias("_old"), _masked("comment", "names").alias("_new")).where("_old != _new").checkpoint()
    found, _ = broadcast_if_small(found, broadcast_rows(wide=True))
    return requests.join(found, F.col("comment") == F.col("_old"), "left").select(
        "request_id", "received_at", F.coalesce("_new", "comment").alias("comment"))
