"""Column-level operators: projection and renaming by position, digests, union and preview."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oblivio.functions.digests import md5_text


def project_by_position(df: DataFrame, positions: Iterable[int]) -> DataFrame:
    cols = df.columns
    return df.select(*[F.col(cols[i]) for i in positions])


def rename_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return df.toDF(*names)


def md5_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Each chosen column replaced by the MD5 of its text; NULL stays NULL."""
    return df.withColumns({c: md5_text(c) for c in columns})


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Stack by position, duplicates kept; names come from ``a``."""
    return a.union(b)


def preview_rows(df: DataFrame, n: int = 20, order_by: str | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order with NULLs last when given. Spark plans this
    as a per-task top-n followed by a merge, not a full sort."""
    if order_by is None:
        return df.limit(n)
    return df.orderBy(F.col(order_by).asc_nulls_last()).limit(n)
