"""A merge plan for customer ids that several rows share.

Both services refuse such an id. The plan tells which of its rows are one person, written down several
times, and which row of each person is to survive, so the refused requests can run after a merge.
"""

from __future__ import annotations

import unicodedata
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oblivio.functions.dates import day_first_date
from oblivio.operators.components import connected_components
from oblivio.sources.schemas import SUBSCRIPTION_SCHEMA

KEY = SUBSCRIPTION_SCHEMA.key
PERSONAL = SUBSCRIPTION_SCHEMA.personal
DATE = "DateDeSouscription"
# An address that many unrelated rows hold in place of a real one.
PLACEHOLDER = {"Adresse": "test"}


@F.pandas_udf(T.StringType())
def _folded(text: pd.Series) -> pd.Series:
    """Without case, outer white space and the choice between composed and decomposed letters."""
    def fold(t):
        return None if t is None else unicodedata.normalize("NFC", unicodedata.normalize("NFC", t).strip().lower()) or None
    return text.map(fold, na_action="ignore")


def merge_ambiguous_customers(typed: DataFrame, key: str = KEY, personal: list[str] = PERSONAL,
                              date: str = DATE) -> DataFrame:
    """One row per person of each key that several rows hold: the key, its number of ``persons``, this
    person's ``merged_rows`` and the other columns of the row that survives.

    Two rows are one person if they are equal or share two personal values, directly or through other
    rows. NULL, blank and placeholder values are never shared. The row with the latest real date survives,
    ties going to the greatest values. Rows are linked through the pairs of values that they share, not
    with each other, so a placeholder key with a tenth of the table makes no more links than rows."""
    others = [c for c in typed.columns if c != key]
    held = typed.where(F.col(key).isNotNull()).groupBy(*typed.columns).agg(F.count(F.lit(1)).alias("_n"))
    several = held.groupBy(F.col(key).alias("_k")).agg(F.sum("_n").alias("_rows")).where("_rows > 1")
    # The keys are joined to distinct rows, which a hot key spreads over by its values.
    rows = held.join(several, F.col(key) == F.col("_k"), "left_semi").withColumn("_row", F.xxhash64(*typed.columns))
    rows = rows.select("*", *[F.nullif(_folded(c), F.lit(PLACEHOLDER.get(c))).alias(f"_{c}") if c in PLACEHOLDER
                              else _folded(c).alias(f"_{c}") for c in personal]).checkpoint()
    shared = [F.when(F.col(f"_{a}").isNotNull() & F.col(f"_{b}").isNotNull(),
                     F.xxhash64(F.lit(f"{a} {b}"), key, f"_{a}", f"_{b}")) for a, b in combinations(personal, 2)]
    links = rows.select(F.col("_row").alias("a"), F.explode(F.array("_row", *shared)).alias("b")).where("b IS NOT NULL")
    persons = connected_components(links)
    best = F.struct(day_first_date(date).alias("_day"), *[F.col(c) for c in others])
    merged = rows.join(persons, F.col("_row") == F.col("node")).groupBy(key, "component").agg(
        F.sum("_n").alias("merged_rows"), F.max(best).alias("_best")).checkpoint()
    counts = merged.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("persons"))
    return merged.join(counts, F.col(key) == F.col("_k")).select(
        key, "persons", "merged_rows", *[F.col(f"_best.{c}").alias(c) for c in others])
