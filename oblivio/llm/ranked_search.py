"""The best documents for each of many queries, found without scoring every document.

Each document adds to a query's score by every term that they share; how much depends only on the term
and the document. In a block of documents, every term has a list of its documents in order, with a table
of the greatest such impact in any stretch of the list. Intervals of documents are taken best first: the
greatest impacts of all terms in an interval, added up, bound what any of its documents can score. The
document with the greatest impact is scored and splits its interval in two. What can't reach the best
found so far is never looked at.

Blocks are searched where their documents lie; only their best are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oblivio.llm.bpe import chunks
from oblivio.plans.workspace import scratch_path

# A block has at most so many documents, and so many postings unless one document has more.
BLOCK = 4096
BLOCK_POSTINGS = 1_000_000
# Intervals that are split at a time.
SPLITS = 128
# Terms of queries that are sent to every executor at a time; more queries take more passes.
QUERY_TERMS = 1_000_000
PARTS = 64

# ASCII other than letters and digits parts terms; only A-Z have a small form here.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order: letters, digits and all that isn't ASCII, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERMS).split()


@dataclass
class Corpus:
    """What scores need to know of all documents: how many have a term, how many terms they have in all,
    and how many documents hold each term that is asked for."""

    documents: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * n + 1)))
                         for n in self.holding.tolist()], dtype=np.int64)

    def impacts(self, weight: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term adds to the score of a document of so many terms that holds it so many times."""
        measure = 50 + 50 * length * self.documents // max(self.terms, 1)
        return weight * (1_000_000_000 * times // (1000 * times + 20 * measure))


class Block:
    """The posting lists of some documents, numbered in order from 0, and their range maxima."""

    def __init__(self, document: np.ndarray, term: np.ndarray, impact: np.ndarray, size: int, vocabulary: int):
        self.size = size
        key = term * size + document
        order = np.argsort(key)
        self.key, self.impact = key[order], impact[order]
        self.begin = np.searchsorted(self.key, np.arange(vocabulary + 1) * size)
        longest = int(np.diff(self.begin).max(initial=0))
        # Of equal impacts, that of the first document is the greatest.
        best = self.impact * size + (size - 1 - self.key % size)
        levels = [best]
        for k in range(max(longest, 1).bit_length() - 1):
            best = levels[-1].copy()
            np.maximum(best[:-(1 << k)], levels[-1][1 << k:], out=best[:-(1 << k)])
            levels.append(best)
        self.table = np.concatenate(levels)

    def greatest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Greatest impact, with its document, in each stretch of the lists; 0 where that is empty."""
        size = high - low
        some = size > 0
        level = np.frexp(np.maximum(size, 1))[1] - 1
        row = level * len(self.key)
        pick = np.where(some, row + low, 0), np.where(some, row + high - (1 << level), 0)
        return np.where(some, np.maximum(self.table[pick[0]], self.table[pick[1]]), 0)

    def search(self, query: np.ndarray, most: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``most`` best for a query's terms, without those below ``least``."""
        query = query[self.begin[query] < self.begin[query + 1]]
        documents, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        if not len(query):
            return documents, scores
        low, high = self.begin[query][None, :], self.begin[query + 1][None, :]
        peak = self.greatest(low, high)
        bound = (peak // self.size).sum(axis=1)
        while True:
            able = np.flatnonzero(bound >= max(least, 1))
            if not len(able):
                break
            if len(able) > SPLITS:
                able = able[np.argpartition(-bound[able], SPLITS - 1)]
            now, later = able[:SPLITS], able[SPLITS:]
            document = self.size - 1 - peak[now].max(axis=1) % self.size
            target = query * self.size + document[:, None]
            at = np.searchsorted(self.key, target)
            place = np.minimum(at, len(self.key) - 1)
            held = self.key[place] == target
            scores = np.append(scores, np.where(held, self.impact[place], 0).sum(axis=1))
            documents = np.append(documents, document)
            if len(scores) > most:
                best = np.lexsort((documents, -scores))[:most]
                documents, scores = documents[best], scores[best]
            if len(scores) == most:
                least = max(least, int(scores.min()))
            halves_low = np.concatenate([low[now], at + held])
            halves_high = np.concatenate([at, high[now]])
            halves = self.greatest(halves_low, halves_high)
            low, high = np.concatenate([low[later], halves_low]), np.concatenate([high[later], halves_high])
            peak = np.concatenate([peak[later], halves])
            bound = np.append(bound[later], (halves // self.size).sum(axis=1))
        good = scores >= max(least, 1)
        return documents[good], scores[good]


def _postings(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pd.Index(vocabulary.value)
        for batch in batches:
            done = 0
            for some in chunks(batch.column("text")):
                lists = [terms(t) for t in some]
                counts = np.array([len(x) for x in lists], dtype=np.int64)
                column = np.empty(counts.sum(), dtype=object)
                column[:] = [w for x in lists for w in x]
                code, distinct = pd.factorize(column)
                term = known.get_indexer(distinct)[code] if len(code) else np.empty(0, dtype=np.int64)
                owner = np.repeat(np.arange(len(some)), counts)[term >= 0]
                pair, times = np.unique(owner * len(known) + term[term >= 0], return_counts=True)
                begins = np.searchsorted(pair, np.arange(len(some) + 1) * len(known)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(begins), pa.array(x.astype(np.int32)))
                         for x in (pair % max(len(known), 1), times)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(done, len(some)), pa.array(counts), *lists],
                    ["doc_id", "length", "terms", "times"])
                done += len(some)
    return run


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows in the order of their ids, in parts that make one block each."""
    batch = batch.take(pa.compute.sort_indices(batch.column("doc_id")))
    total = np.cumsum(pa.compute.list_value_length(batch.column("terms")).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        before = total[start - 1] if start else 0
        end = min(start + BLOCK, max(start + 1, int(np.searchsorted(total, before + BLOCK_POSTINGS, side="right"))))
        yield batch.slice(start, end - start)
        start = end


def _search(asked, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, queries = asked.value
        weight = corpus.weights()
        least = np.zeros(len(queries), dtype=np.int64)
        for batch in (part for whole in batches for part in _blocks(whole)):
            lists, times = batch.column("terms"), batch.column("times").flatten().to_numpy()
            document = np.repeat(np.arange(len(batch)), pa.compute.list_value_length(lists).to_numpy())
            term = lists.flatten().to_numpy().astype(np.int64)
            length = batch.column("length").to_numpy()[document]
            block = Block(document, term, corpus.impacts(weight[term], times.astype(np.int64), length), len(batch), len(weight))
            found = []
            for i, query in enumerate(queries):
                documents, scores = block.search(query, most, int(least[i]))
                found.append((np.full(len(scores), i), documents, scores))
                if len(scores) == most:
                    least[i] = max(least[i], scores.min())
            query, document, score = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(query.astype(np.int32)), batch.column("doc_id").take(pa.array(document)), pa.array(score)],
                ["query", "doc_id", "score"])
    return run


def _passes(queries: DataFrame, query_id: str, text: str) -> Iterator[tuple[list, list[np.ndarray], list[bytes]]]:
    """Ids, term numbers and terms of the queries, so many at a time as may be sent to the executors."""
    spark = queries.sparkSession
    rows = queries.select(F.col(query_id).alias("id"), F.col(text).alias("text"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    # A term takes two characters at least, with what parts it from the next.
    count = max(1, math.ceil(chars / 2 / QUERY_TERMS))
    for k in range(count):
        found = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == k).collect()
        lists = [sorted(set(terms(r["text"]))) for r in found]
        known = sorted(set().union(*lists))
        number = {t: i for i, t in enumerate(known)}
        if known:
            yield [r["id"] for r in found], [np.array([number[t] for t in x], dtype=np.int64) for x in lists], known


def rank_documents(docs: DataFrame, queries: DataFrame, most: int = 50, doc_id: str = "doc_id", text: str = "text",
                   query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """``(query_id, rank, doc_id, score)``: the ``most`` highest-scoring documents of each query.

    A query is a set of terms. Every term that a document shares with it adds to the score, rare terms
    more, and more the oftener the document has it for its length. Only scores above 0 count; equal ones
    are ranked by document id, NULL last. Each row of ``docs`` is a document and each of ``queries`` a
    query, also where ids repeat. NULL and empty texts have no terms, so they find nothing and aren't
    found.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type, query_type = rows.schema["doc_id"].dataType.simpleString(), queries.schema[query_id].dataType.simpleString()
    best = spark.createDataFrame([], f"item {query_type}, copy int, doc_id {id_type}, score bigint")
    for ids, lists, known in _passes(queries, query_id, query_text):
        path = scratch_path(spark, "postings")
        rows.mapInArrow(_postings(spark.sparkContext.broadcast(known)),
                        f"doc_id {id_type}, length bigint, terms array<int>, times array<int>").write.parquet(path)
        postings = spark.read.parquet(path)
        total = postings.agg(F.count(F.when(F.col("length") > 0, 1)).alias("n"), F.sum("length").alias("terms")).first()
        holding = np.zeros(len(known), dtype=np.int64)
        # At most one row per term of the queries.
        for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = count
        asked = spark.sparkContext.broadcast((Corpus(total["n"], total["terms"] or 0, holding), lists))
        found = postings.where(F.size("terms") > 0).mapInArrow(
            _search(asked, most), f"query int, doc_id {id_type}, score bigint")
        names = spark.createDataFrame([(i, x) for i, x in enumerate(ids)], f"copy int, item {query_type}")
        # First within parts of each query's documents, so no task gets all that the blocks found.
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        part = Window.partitionBy("query", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).orderBy(*order)
        found = found.withColumn("place", F.row_number().over(part)).where(F.col("place") <= most)
        best = best.unionByName(found.join(F.broadcast(names), F.col("query") == F.col("copy")).select(
            "item", "copy", "doc_id", "score"))
    whole = Window.partitionBy("item", "copy").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= most)
    return ranked.select(F.col("item").alias(query_id), "rank", "doc_id", "score")
