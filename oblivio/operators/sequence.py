"""Global 1-based positions in a total order, without gathering rows into one task.

The rows are range-partitioned and sorted by Spark, then checkpointed so partition contents are
fixed. Each partition's row count (one row per partition) gives its offset; a row's position is
its partition's offset plus its index inside the partition, which
``monotonically_increasing_id`` carries in its low 33 bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oblivio.plans.workspace import shared_dir


def with_sequence(df: DataFrame, order_by: list[Column | str], name: str = "seq") -> DataFrame:
    shared_dir(df.sparkSession)
    ordered = (
        df.orderBy(*order_by)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    offsets = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offsets = offsets.select(
        "_pid",
        F.coalesce(
            F.sum("_c").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return ordered.join(F.broadcast(offsets), "_pid").select(
        *df.columns, (F.col("_off") + local + 1).cast("bigint").alias(name)
    )
