"""Join helpers that keep the big side from shuffling when they can, and keep hot keys from
landing in one task when they cannot.

A side is broadcast only after its row count has been checked against a bound; a bounded
``limit(n + 1).count()`` reads at most n + 1 rows. Beyond the bound the join shuffles, and keys
that hold a large share of the big side are salted across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold; a few narrow columns per row keeps it to tens of megabytes.
BROADCAST_ROWS = 2_000_000
# Rows a broadcast side with text columns (names, addresses) may hold.
WIDE_BROADCAST_ROWS = 200_000
# Keys whose share of rows reaches this are treated as hot and spread over SALTS tasks.
HOT_SHARE = 0.001
SALTS = 64


def at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` holds at most ``rows`` rows (reads at most ``rows + 1``)."""
    return df.limit(rows + 1).count() <= rows


def broadcast_rows(rows: int | None = None, wide: bool = False) -> int:
    """The bound in effect: ``rows`` when given, else the module's ``BROADCAST_ROWS`` (or
    ``WIDE_BROADCAST_ROWS`` for sides carrying text) as it is when called, so a job can lower
    it, e.g. to exercise the shuffle paths."""
    if rows is not None:
        return rows
    return min(WIDE_BROADCAST_ROWS, BROADCAST_ROWS) if wide else BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, rows: int | None = None) -> tuple[DataFrame, bool]:
    if at_most(df, broadcast_rows(rows)):
        return F.broadcast(df), True
    return df, False


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Candidate keys holding at least ``share`` of the non-NULL rows (no key above it is
    missed; a few below may appear). Spark's frequent-items sketch keeps at most 1/share
    counters per task, so the list has a proven bound."""
    support = max(share, 1e-4)
    row = df.select(key).where(F.col(key).isNotNull()).stat.freqItems([key], support).first()
    return [k for k in (row[0] if row else []) if k is not None]


def skew_safe_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                   how: str = "left", rows: int | None = None,
                   small_is_bounded: bool | None = None) -> DataFrame:
    """``big`` joined with ``small`` on ``big_key == small_key`` (``how`` is left, inner or
    left_semi).

    Broadcasts ``small`` when its size is known to be bounded (``small_is_bounded``) or checked.
    Otherwise both sides shuffle, with the big side's hot keys salted: each of a hot key's rows
    goes to one of ``SALTS`` tasks, and each small row for a hot key is copied once per salt, so
    every pair still meets exactly once. Rows without a key, which a left join keeps, are spread too.
    """
    if small_is_bounded is None:
        small_is_bounded = at_most(small, broadcast_rows(rows))
    if small_is_bounded:
        side = F.broadcast(small)
        return big.join(side, big[big_key] == side[small_key], how)
    hot = hot_keys(big, big_key)
    if not hot and how != "left":
        return big.join(small, big[big_key] == small[small_key], how)
    salted_big = big.withColumn(
        "_salt",
        F.when(F.col(big_key).isNull() | F.col(big_key).isin(hot), F.pmod(F.xxhash64(*big.columns), F.lit(SALTS))).otherwise(0),
    )
    salted_small = small.withColumn(
        "_salt_s",
        F.explode(
            F.when(F.col(small_key).isin(hot), F.sequence(F.lit(0), F.lit(SALTS - 1)))
            .otherwise(F.array(F.lit(0)))
        ),
    )
    joined = salted_big.join(
        salted_small,
        (salted_big[big_key] == salted_small[small_key]) & (F.col("_salt") == F.col("_salt_s")),
        how,
    )
    return joined.drop("_salt", "_salt_s")


def left_join_unique(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                     rows: int | None = None, small_is_bounded: bool | None = None) -> DataFrame:
    """``big`` left-joined with ``small``, whose keys are unique (see ``skew_safe_join``)."""
    return skew_safe_join(big, small, big_key, small_key, "left", rows, small_is_bounded)


def semi_join_keys(big: DataFrame, keys: DataFrame, big_key: str, key: str,
                   rows: int | None = None, others: bool = False) -> DataFrame | None:
    """Rows of ``big`` whose key is in ``keys``, filtered map-side when ``keys`` is small;
    ``None`` when it is not (callers aggregate first instead). With ``others``, all other rows that have
    a key stay too, and ``_k`` is the key of the wanted ones only."""
    side, small_enough = broadcast_if_small(keys.select(F.col(key).alias("_k")).distinct(), rows)
    if not small_enough:
        return None
    if others:
        return big.where(F.col(big_key).isNotNull()).join(side, F.col(big_key) == side["_k"], "left")
    return big.join(side, big[big_key] == side["_k"], "left_semi")


def count_keys(big: DataFrame, keys: DataFrame, big_key: str, key: str,
               rows: int | None = None, others: bool = False) -> tuple[DataFrame, bool]:
    """``(key, n)``: rows of ``big`` per key of ``keys`` that occurs in it, and whether that
    result is bounded by ``rows`` (it has at most one row per key of ``keys``). With ``others``, the
    rows under all other keys are counted in the same pass, as one row whose key is NULL.

    Small key sets filter ``big`` map-side first. Large ones aggregate ``big`` by key first: the
    partial aggregation counts a hot key once per task before the shuffle, so a key holding a
    third of the table costs no more than any other."""
    filtered = semi_join_keys(big, keys, big_key, key, rows, others)
    source = filtered if filtered is not None else big.where(F.col(big_key).isNotNull())
    found = "_k" if filtered is not None and others else big_key
    counts = source.groupBy(F.col(found).alias("_k")).agg(F.count(F.lit(1)).alias("n"))
    if filtered is not None:
        return counts.withColumnRenamed("_k", key), True
    wanted = keys.select(F.col(key).alias("_w")).distinct()
    if others:
        counts = counts.join(wanted, counts["_k"] == wanted["_w"], "left").groupBy("_w").agg(F.sum("n").alias("n"))
        return counts.withColumnRenamed("_w", key), False
    counts = counts.join(wanted, counts["_k"] == wanted["_w"], "left_semi")
    return counts.withColumnRenamed("_k", key), False
