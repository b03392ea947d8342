"""Move documents between shards until every shard has its new size, moving the fewest bytes.

How many bytes go from which shard to which is a minimum-cost flow from the old sizes to the new
capacities; it has one number per pair of shards and is solved before any document is touched. Each
flow then becomes a block of neighbouring documents of the old shard, and only shards that give or
get a block are written anew.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oblivio.llm.prefix_sums import key_range, running_totals, uniform_key
from oblivio.plans.workspace import shared_dir

# Bytes that a document takes in its shard besides its text: the length of its record.
RECORD_BYTES = 8
FILE_BYTES = 128 << 20


def minimum_cost_flow(supply: list[int], capacity: list[int], cost: np.ndarray) -> np.ndarray:
    """Bytes to send from each old shard to each new one at the least total cost.

    Successive shortest paths: a path may undo earlier flow, so each step keeps the flow cheapest.
    The capacities must hold the whole supply.
    """
    flow = np.zeros(cost.shape, dtype=np.int64)
    left, room = np.array(supply, dtype=np.int64), np.array(capacity, dtype=np.int64)
    if left.sum() > room.sum():
        raise ValueError("the new shards are too small for the documents")
    while left.any():
        near = np.where(left > 0, 0.0, np.inf)
        far = np.full(len(room), np.inf)
        back, via = np.full(len(left), -1), np.full(len(room), -1)
        shorter = near < np.inf
        while shorter.any():
            # Only strictly shorter ways replace a step, else equal ones could form a circle.
            sent = near[:, None] + cost
            closer = sent.min(axis=0) < far - 1e-9
            via[closer], far[closer] = sent.argmin(axis=0)[closer], sent.min(axis=0)[closer]
            undone = np.where(flow > 0, far[None, :] - cost, np.inf)
            shorter = undone.min(axis=1) < near - 1e-9
            back[shorter], near[shorter] = undone.argmin(axis=1)[shorter], undone.min(axis=1)[shorter]
        new = int(np.where(room > 0, far, np.inf).argmin())
        path, at = [], new
        while True:
            old = int(via[at])
            path.append((old, at, 1))
            if back[old] < 0:
                break
            at = int(back[old])
            path.append((old, at, -1))
        amount = min([left[old], room[new], *(flow[i, j] for i, j, way in path if way < 0)])
        for i, j, way in path:
            flow[i, j] += way * amount
        left[old] -= amount
        room[new] -= amount
    return flow


def stored_bytes(text: Column | str) -> Column:
    """Bytes a document takes in a shard; NULL text takes only its record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + F.lit(RECORD_BYTES)


def _order(size: Column, key: Column) -> Column:
    """Position of a document in its shard: large ones first (by powers of two), then by hash, so
    blocks that leave the end of a shard can be cut close to the wanted size."""
    smallness = F.lit(63) - F.floor(F.log2(size))
    return F.shiftleft(smallness.cast("bigint"), 57) + F.shiftright(key, 6)


def reshard(docs: DataFrame, shards: int, shard: str = "shard", doc_id: str = "doc_id",
            text: str = "text") -> tuple[DataFrame, list[int]]:
    """``docs`` with their new shard, 0 to ``shards - 1``, in the column ``shard``, and the shards
    to write anew.

    The new shards have equal capacities, so sizes differ by no more than a few documents. A
    document whose old shard is NULL or no longer exists goes where there is room. Rows equal in id
    and text stay together. NULL ids and texts are placed like others; no documents, no moves.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    old = F.coalesce(F.when(F.col(shard).between(0, shards - 1), F.col(shard)), F.lit(-1)).cast("int")
    order = _order(stored_bytes(text), uniform_key(F.col(doc_id), F.col(text)))
    rows = docs.select(old.alias("old"), order.alias("order"), stored_bytes(text).alias("size"))
    rows = rows.groupBy("old", "order").agg(F.sum("size").alias("size")).checkpoint()

    sizes = dict(rows.groupBy("old").agg(F.sum("size")).collect())
    base, more = divmod(sum(sizes.values()), shards)
    olds = [-1, *range(shards)]
    stay = np.array([[0.0 if i == j else 1.0 for j in range(shards)] for i in olds])
    flow = minimum_cost_flow([sizes.get(i, 0) for i in olds],
                             [base + (j < more) for j in range(shards)], stay)
    blocks = []
    for i, sent in zip(olds, flow.tolist()):
        start = 0
        for j in sorted(range(shards), key=lambda j: j != i):
            if sent[j]:
                blocks.append((i, j, start, start + sent[j]))
                start += sent[j]
    changed = sorted({k for i, j, *_ in blocks if i != j for k in (i, j) if k >= 0})

    plan = spark.createDataFrame(blocks, "block_old int, new int, start bigint, stop bigint")
    placed = running_totals(rows.withColumn("range", F.shiftright("order", 45)),
                            "old", "range", ["order"], "size", "before")
    middle = F.col("before") + F.shiftright("size", 1)
    firsts = placed.join(F.broadcast(plan), (F.col("old") == F.col("block_old"))
                         & (middle >= F.col("start")) & (middle < F.col("stop"))
                         ).groupBy("block_old", "new").agg(F.min("order").alias("first"))
    # One row per block: at most as many as there are old and new shards together.
    following = F.lead("first").over(Window.partitionBy("block_old").orderBy("first"))
    cuts = firsts.withColumn("next", following).checkpoint()
    packed = docs.select(F.struct("*").alias("doc"), old.alias("old"), order.alias("order"))
    moved = packed.join(F.broadcast(cuts), (F.col("old") == F.col("block_old"))
                        & (F.col("order") >= F.col("first"))
                        & (F.col("next").isNull() | (F.col("order") < F.col("next"))))
    names = [F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c != shard]
    return moved.select(*names, F.col("new").alias(shard)), changed


def write_shards(placed: DataFrame, changed: list[int], folder: str, total_bytes: int, shards: int,
                 shard: str = "shard", doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the changed shards as Parquet files under ``folder/<shard>=<n>``, a large shard as
    several files that equal texts are spread over. ``folder`` must not exist yet; other shards' files stay as they are."""
    files = max(1, math.ceil(total_bytes / shards / FILE_BYTES))
    part = F.pmod(F.xxhash64(doc_id, text, F.lit(1)), F.lit(files))
    rows = placed.where(F.col(shard).isin(changed)) if len(changed) < shards else placed
    rows.repartition(shards * files, shard, part).write.partitionBy(shard).option(
        "compression", "zstd").parquet(folder)


def with_slots(docs: DataFrame, shard: str = "shard", doc_id: str = "doc_id",
               text: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard`` and the document's ``slot``: its place among those of its
    shard, counted from 0 without gaps."""
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), stored_bytes(text).alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
        F.col(shard).alias("shard"), uniform_key(F.col(doc_id), F.col(text)).alias("key"),
        F.lit(1).alias("one"))
    return running_totals(rows.withColumn("range", key_range("key")), "shard", "range",
                          ["key"], "one", "slot").drop("key", "one", "range")
