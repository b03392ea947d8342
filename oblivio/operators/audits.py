"""Audits of a subscription table: what the services would drop, refuse or misread.

Groupings that could meet a placeholder key holding a large share of the table are done in two
steps: first on (key, detail), which spreads a hot key's rows by their detail, then on the key,
where partial aggregation leaves one row per task for the hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oblivio.functions.dates import is_day_first_date
from oblivio.functions.keys import is_malformed_key, parse_key
from oblivio.sources.schemas import SUBSCRIPTION_SCHEMA

KEY = SUBSCRIPTION_SCHEMA.key
DATE = "DateDeSouscription"


def null_key_count(raw: DataFrame, key: str = KEY) -> DataFrame:
    """``total_rows, null_key_rows, malformed_key_rows`` of the raw table in one pass."""
    k = F.col(key)
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(k.isNull(), 1)).alias("null_key_rows"),
        F.count(F.when(is_malformed_key(k), 1)).alias("malformed_key_rows"),
    )


def malformed_row_report(raw: DataFrame, key: str = KEY) -> DataFrame:
    """Raw rows the typed read would blank because of their key, values unchanged."""
    return raw.filter(is_malformed_key(F.col(key)))


def duplicate_key_audit(typed: DataFrame, key: str = KEY) -> DataFrame:
    """Keys held by two rows or more, with their row count and number of distinct rows."""
    cols = typed.columns
    per_row = (
        typed.where(F.col(key).isNotNull())
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        per_row.groupBy(key)
        .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
        .select(key, F.col("row_count").cast("bigint"), F.col("distinct_rows").cast("bigint"))
    )


def key_spelling_conflicts(raw: DataFrame, key: str = KEY) -> DataFrame:
    """Numeric keys written in several texts (7, +7, 007)."""
    value = parse_key(F.col(key))
    spelled = (
        raw.select(F.col(key).alias("_raw"), value.alias(key))
        .where(F.col(key).isNotNull())
        .groupBy(key, "_raw")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        spelled.groupBy(key)
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_n").alias("row_count"))
        .filter(F.col("spellings") > 1)
        .select(key, F.col("spellings").cast("bigint"), F.col("row_count").cast("bigint"))
    )


def invalid_date_rows(typed: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    """Rows whose date is present but is not a real ``dd/MM/yyyy`` day; repeats kept."""
    d = F.col(date)
    return typed.filter(d.isNotNull() & ~is_day_first_date(d)).select(key, date)


def key_multiplicity_histogram(typed: DataFrame, key: str = KEY) -> DataFrame:
    """How many keys occur once, twice, ...: ``rows_per_key, keys``."""
    per_key = (
        typed.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows_per_key"))
    )
    return per_key.groupBy("rows_per_key").agg(F.count(F.lit(1)).alias("keys"))
