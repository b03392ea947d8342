"""Subject checks and the two service transforms.

A request acts only when its customer id matches exactly one typed row. Keys compare as numbers,
so ``+7`` and ``007`` are 7. Rows with a NULL key (blank or malformed) never equal any id, so
both services drop them; ``null_key_rows`` reports how many.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oblivio.functions.digests import md5_text
from oblivio.sources.schemas import SUBSCRIPTION_SCHEMA

KEY = SUBSCRIPTION_SCHEMA.key
PERSONAL = SUBSCRIPTION_SCHEMA.personal

NOT_FOUND = "not_found"
UNIQUE = "unique"
NOT_UNIQUE = "not_unique"
APPLIED = "applied"
# Rows with the smallest keys that are looked at for sample subjects.
FIRST_KEYS = 10_000


class SubjectRefused(Exception):
    """A request whose id matches no row or several rows."""

    def __init__(self, subject_id: int, status: str, match_count: int):
        super().__init__(f"subject {subject_id} refused: {status} ({match_count} matching rows)")
        self.subject_id = subject_id
        self.status = status
        self.match_count = match_count


def status_of(count: Column, one: str = UNIQUE) -> Column:
    return (
        F.when(count == 0, F.lit(NOT_FOUND))
        .when(count == 1, F.lit(one))
        .otherwise(F.lit(NOT_UNIQUE))
    )


def select_subject(typed: DataFrame, subject_id: int, key: str = KEY) -> DataFrame:
    return typed.filter(F.col(key) == F.lit(subject_id))


def exclude_subject(typed: DataFrame, subject_id: int, key: str = KEY) -> DataFrame:
    """Rows of every other customer. A NULL key is neither equal nor unequal, so it goes too."""
    return typed.filter(F.col(key) != F.lit(subject_id))


def count_subject(typed: DataFrame, subject_id: int, key: str = KEY) -> DataFrame:
    return select_subject(typed, subject_id, key).agg(F.count(F.lit(1)).alias("match_count"))


def subject_status(typed: DataFrame, subject_ids: Iterable[int], key: str = KEY) -> DataFrame:
    """One row per distinct requested id: ``subject_id, match_count, status``."""
    ids = sorted({int(i) for i in subject_ids})
    spark = typed.sparkSession
    wanted = spark.createDataFrame([(i,) for i in ids], "subject_id bigint")
    counts = (
        typed.filter(F.col(key).isin(ids))
        .groupBy(F.col(key).alias("_k"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = wanted.join(F.broadcast(counts), wanted.subject_id == counts["_k"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return joined.select("subject_id", n.alias("match_count"), status_of(n).alias("status"))


def duplicate_subject_rows(typed: DataFrame, subject_id: int, key: str = KEY) -> DataFrame:
    """The rows of an ambiguous id with their number; empty when the id is unique or absent.
    The count is a scalar subquery, so no row is gathered in one place."""
    rows = select_subject(typed, subject_id, key)
    n = rows.agg(F.count(F.lit(1))).scalar()
    return rows.withColumn("match_count", n).filter(F.col("match_count") > 1)


def check_subject(typed: DataFrame, subject_id: int, key: str = KEY) -> tuple[int, int]:
    """``(match_count, null_key_rows)`` in one pass; only these two numbers reach the driver."""
    row = typed.agg(
        F.count(F.when(F.col(key) == F.lit(subject_id), 1)).alias("m"),
        F.count(F.when(F.col(key).isNull(), 1)).alias("z"),
    ).first()
    return int(row["m"]), int(row["z"])


def require_unique(typed: DataFrame, subject_id: int, key: str = KEY) -> None:
    m, _ = check_subject(typed, subject_id, key)
    if m != 1:
        raise SubjectRefused(subject_id, NOT_FOUND if m == 0 else NOT_UNIQUE, m)


def erased(typed: DataFrame, subject_id: int, key: str = KEY) -> DataFrame:
    """The delete transform without its check: every row with a non-NULL key other than id."""
    return exclude_subject(typed, subject_id, key)


def pseudonymized(typed: DataFrame, subject_id: int, key: str = KEY,
                  columns: Iterable[str] = PERSONAL) -> DataFrame:
    """The hasher transform without its check: one projection over one scan, no union."""
    hit = F.col(key) == F.lit(subject_id)
    columns = list(columns)
    return typed.filter(F.col(key).isNotNull()).select(
        *[
            F.when(hit, md5_text(c)).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
            for c in typed.columns
        ]
    )


def erase_subject(typed: DataFrame, subject_id: int, key: str = KEY) -> DataFrame:
    """The delete service: refuses (``SubjectRefused``) unless the id matches exactly one row."""
    require_unique(typed, subject_id, key)
    return erased(typed, subject_id, key)


def pseudonymize_subject(typed: DataFrame, subject_id: int, key: str = KEY,
                         columns: Iterable[str] = PERSONAL) -> DataFrame:
    """The hasher service: refuses unless the id matches exactly one row."""
    require_unique(typed, subject_id, key)
    return pseudonymized(typed, subject_id, key, columns)


def pick_subjects(typed: DataFrame, key: str = KEY) -> tuple[int | None, int | None]:
    """The smallest key held by exactly one row and the smallest held by several; jobs use them as
    sample subjects drawn from the data itself.

    The smallest ``FIRST_KEYS`` rows nearly always hold both. After two looks at them, the second
    above a key that fills the first, the keys beyond are counted."""
    keys = typed.where(F.col(key).isNotNull()).select(F.col(key).alias("k"))
    unique = several = None
    for _ in range(2):
        first = [r["k"] for r in keys.orderBy("k").limit(FIRST_KEYS).collect()]
        more, counts = len(first) == FIRST_KEYS, Counter(first)
        # The last key of a full look may go on beyond it.
        cut = first[-1] if more and counts[first[-1]] == 1 else None
        unique = min((k for k, n in counts.items() if n == 1 and k != cut), default=None) if unique is None else unique
        several = min((k for k, n in counts.items() if n > 1), default=None) if several is None else several
        if not more or (unique is not None and several is not None):
            return unique, several
        keys = keys.where(F.col("k") > first[-1] if cut is None else F.col("k") >= cut)
    row = keys.groupBy("k").agg(F.count(F.lit(1)).alias("n")).agg(
        F.min(F.when(F.col("n") == 1, F.col("k"))).alias("u"),
        F.min(F.when(F.col("n") > 1, F.col("k"))).alias("d")).first()
    return (row["u"] if unique is None else unique), (row["d"] if several is None else several)
