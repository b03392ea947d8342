"""Join documents that share at least four fifths of their five-word sequences.

Each text has ``TREES`` hashes of several MinHash values each; texts that share one are candidates. A hash
covers as many values, up to ``DEPTH``, as still find pairs at the threshold with the wanted recall.
Candidates that hang together are then compared
exactly, in blocks of bounded size, so that a group with most of the corpus is spread over many tasks
and no pair is ever written out. Equal texts are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oblivio.llm.bpe import chunks
from oblivio.operators.components import connected_components
from oblivio.plans.workspace import shared_dir

SHINGLE = 5
SIMILARITY = 0.8
TREES = 24
DEPTH = 8
RECALL = 0.999
BLOCK = 256
# Columns of the 0/1 matrix that a block is compared by at a time.
WIDTH = 4096


def path_length(trees: int, depth: int, similarity: float, recall: float) -> int:
    """Levels that two texts must share in some trie: shortened from ``depth`` until a pair at
    ``similarity`` is found with a chance of ``recall``."""
    while depth > 1 and 1 - (1 - similarity ** depth) ** trees < recall:
        depth -= 1
    return depth


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def odd_numbers(count: int, seed: int) -> np.ndarray:
    """Fixed multipliers that look random."""
    return mixed(mixed(np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))) | np.uint64(1)


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, each after a line break, and per word its first byte, the number of
    its text and a 64-bit hash."""
    raw = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-8", "surrogatepass"), dtype=np.uint8)
    gap = (raw == 32) | ((raw >= 9) & (raw <= 13))
    first = np.flatnonzero(~gap[1:] & gap[:-1]) + 1
    sizes = [len(t.encode("utf-8", "surrogatepass")) + 1 for t in texts]
    text = np.searchsorted(np.cumsum(sizes), first - 1, side="right")
    if not len(first):
        return raw, first, text, np.empty(0, dtype=np.uint64)
    place = np.arange(first[0], len(raw)) - np.repeat(first, np.diff(np.append(first, len(raw))))
    letters = np.where(gap[first[0]:], 0, raw[first[0]:]).astype(np.uint64)
    letters *= odd_numbers(int(place.max()) + 1, 1)[place]
    return raw, first, text, mixed(np.add.reduceat(letters, first - first[0]))


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct five-word sequences of all texts as 64-bit hashes, sorted within each text, and
    where each text's begin, with a last end. A shorter text is one sequence; one without words has
    none."""
    _, _, text, word = hashed_words(texts)
    if not len(word):
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    counts = np.bincount(text, minlength=len(texts))
    word, owner = np.append(word, np.zeros(SHINGLE, dtype=np.uint64)), np.append(text, np.full(SHINGLE, -1))
    total = np.zeros(len(text), dtype=np.uint64)
    for k, odd in enumerate(odd_numbers(SHINGLE, 2)):
        n = len(text)
        total += np.where(owner[k:n + k] == text, word[k:n + k], np.uint64(0)) * odd
    begin = np.append(0, np.cumsum(counts))[text]
    whole = (owner[SHINGLE - 1:len(text) + SHINGLE - 1] == text) | (np.arange(len(text)) == begin)
    short = counts[text] < SHINGLE
    keep = np.where(short, np.arange(len(text)) == begin, whole & (owner[SHINGLE - 1:len(text) + SHINGLE - 1] == text))
    shingle, text = mixed(total[keep]), text[keep]
    order = np.lexsort((shingle, text))
    shingle, text = shingle[order], text[order]
    new = np.append(True, (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1]))
    return shingle[new], np.append(0, np.cumsum(np.bincount(text[new], minlength=len(texts))))


def signatures(texts: list[str], levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text two hashes of its whole set of sequences, and the node that it reaches in each trie.
    Texts without words have no nodes and are given zeros."""
    shingle, begin = shingle_sets(texts)
    some = np.flatnonzero(np.diff(begin))
    whole, nodes = np.zeros((len(texts), 2), dtype=np.uint64), np.zeros((len(texts), TREES), dtype=np.uint64)
    if len(some):
        starts = begin[some]
        for k in (0, 1):
            whole[some, k] = np.add.reduceat(mixed(shingle * odd_numbers(2, 3)[k]), starts)
        steps = odd_numbers(TREES * levels, 4).reshape(TREES, levels)
        for tree in range(TREES):
            node = np.full(len(some), tree + 1, dtype=np.uint64)
            for odd in steps[tree]:
                node = mixed(node * odd + np.minimum.reduceat(shingle * odd, starts))
            nodes[some, tree] = node
    return whole, nodes


def _sign(levels: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [signatures(some, levels) for some in chunks(batch.column("text"))]
            if done:
                whole = np.concatenate([w for w, _ in done]).view(np.int64)
                nodes = np.concatenate([n for _, n in done]).view(np.int64)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(nodes.ravel()), TREES).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("mark"), pa.array(whole[:, 0]), pa.array(whole[:, 1]), lists],
                    ["id", "mark", "set1", "set2", "nodes"])
    return run


def _shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        out = []
        for some in chunks(batch):
            shingle, begin = shingle_sets(some)
            out += [shingle[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:])]
        yield pd.Series(out, dtype=object)


def similar(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of which sets reach the threshold with which, each with itself too."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, WIDTH):
        a, b = np.searchsorted(column, [low, low + WIDTH])
        has = np.zeros((len(sets), WIDTH), dtype=np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        common += has @ has.T
    alike = common >= SIMILARITY * (size[:, None] + size[None, :] - common) - 1e-3
    np.fill_diagonal(alike, True)
    return alike


def compare(block: pd.DataFrame) -> pd.DataFrame:
    """Links within one block or between two: per text the documents that it is linked to, and
    edges that connect what is linked."""
    block = block.sort_values("id")
    alike = similar([np.frombuffer(s, dtype=np.uint64) for s in block["shingles"]])
    first, second = block["first"].iloc[0], block["second"].iloc[0]
    own = block["block"].to_numpy()
    if first != second:
        alike &= own[:, None] != own[None, :]
    np.fill_diagonal(alike, False)
    # Label passing within the block: each text takes the least label of those it is linked to.
    label = np.arange(len(alike))
    while True:
        least = np.minimum(label, np.where(alike, label[None, :], len(alike)).min(axis=1))
        if (least == label).all():
            break
        label = least[least]
    ids = block["id"].to_numpy()
    return pd.DataFrame({"a": ids, "b": ids[label], "links": alike @ block["copies"].to_numpy()})


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, class_id, n_links)`` per document: the least id of its group, and how many other
    documents it is linked to itself.

    Two documents are linked if the Jaccard similarity of their sets of five-word sequences is 0.8
    or more; a group is what links connect. Texts of fewer than five words are one sequence. Those
    without words, or NULL, are linked to none. Rows without an id are left out. Rows that repeat an
    id are one document, which is compared by one of its texts, the same in every run.
    """
    shared_dir(docs.sparkSession)
    levels = path_length(TREES, DEPTH, SIMILARITY, RECALL)
    rows = docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("mark"))
    signed = rows.mapInArrow(
        _sign(levels), "id bigint, mark bigint, set1 bigint, set2 bigint, nodes array<bigint>")
    signed = signed.groupBy("id").agg(F.min(F.struct("mark", "set1", "set2", "nodes")).alias("one")).select(
        "id", "one.*").checkpoint()
    worded = signed.where("set1 != 0 OR set2 != 0")
    sets = worded.groupBy("set1", "set2").agg(
        F.min(F.struct("id", "mark", "nodes")).alias("one"), F.count(F.lit(1)).alias("copies")).select(
        "set1", "set2", F.col("one.id").alias("rep"), F.col("one.mark").alias("rep_mark"), "one.nodes",
        "copies").checkpoint()

    reached = sets.select("rep", F.explode("nodes").alias("node"))
    hubs = reached.groupBy("node").agg(F.min("rep").alias("hub"), F.max("rep").alias("_last")).where("hub != _last")
    paths = reached.join(hubs, "node").select(F.col("rep").alias("a"), F.col("hub").alias("b"))
    groups = connected_components(paths).checkpoint()

    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = groups.join(sizes, "component").join(sets.select("rep", "rep_mark", "copies"), F.col("node") == F.col("rep"))
    placed = placed.select("rep", "rep_mark", "component", "copies", "blocks",
                           F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int").alias("block"))
    shingles = F.pandas_udf(_shingles, "binary")
    compared = rows.join(placed, (F.col("id") == F.col("rep")) & (F.col("mark") == F.col("rep_mark"))).dropDuplicates(["id"]).select(
        "id", "component", "copies", "block", "blocks", shingles("text").alias("shingles"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = compared.select("*", other).withColumns(
        {"first": F.least("block", "other"), "second": F.greatest("block", "other")}).drop("other", "blocks")
    links = pairs.groupBy("component", "first", "second").applyInPandas(
        compare, "a bigint, b bigint, links bigint").checkpoint()

    classes = connected_components(links)
    counted = links.groupBy("a").agg(F.sum("links").alias("links"))
    known = classes.join(counted, F.col("node") == F.col("a")).select("node", "component", "links")
    per_set = sets.select("set1", "set2", "rep", "copies").join(known, F.col("rep") == F.col("node"), "left").select(
        "set1", "set2", F.coalesce("component", "rep").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    alone = signed.where("set1 = 0 AND set2 = 0").select(
        F.col("id").alias("doc_id"), F.col("id").alias("class_id"), F.lit(0).cast("bigint").alias("n_links"))
    return worded.join(per_set, ["set1", "set2"]).select(
        F.col("id").alias("doc_id"), "class_id", "n_links").unionByName(alone)
