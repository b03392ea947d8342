"""Running totals over large groups without sorting a group in one task.

Rows of a group are dealt into ordered ranges. Each range's sum gives, added up, the total before
the range; a window then runs inside the range only. A group that holds most of the table is thus
spread over all its ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges that a uniform 63-bit key is cut into: enough to spread a group of 10^10 rows.
RANGE_BITS = 12


def uniform_key(*columns: Column | str) -> Column:
    """A non-negative 63-bit hash of the columns, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def key_range(key: Column | str, bits: int = RANGE_BITS) -> Column:
    """The leading bits of a ``uniform_key``: equal shares of the rows, in key order."""
    return F.shiftright(F.col(key) if isinstance(key, str) else key, 63 - bits)


def running_totals(rows: DataFrame, group: str, ranges: str, order: list[str], value: str,
                   name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over the rows before each row of its ``group``.

    ``ranges`` must rise with ``order``. Rows equal in all ``order`` columns follow one another in
    either order.
    """
    sums = rows.groupBy(group, ranges).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy(ranges).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        F.col(group).alias("_group"), F.col(ranges).alias("_range"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = (Window.partitionBy(group, ranges).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (
        rows.join(offsets, F.col(group).eqNullSafe(F.col("_group"))
                  & F.col(ranges).eqNullSafe(F.col("_range")))
        .withColumn(name, F.col("_offset") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_group", "_range", "_offset")
    )
