"""Ranked documents against scoring every document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from oblivio.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_ranks(docs, queries, most):
    counts = [(i, Counter(TERM.findall((t or "").translate(SMALL)))) for i, t in docs]
    lengths = [sum(c.values()) for _, c in counts]
    n, total, ranked = sum(x > 0 for x in lengths), sum(lengths), []
    for item, text in queries:
        scores = [0] * len(docs)
        for term in set(TERM.findall((text or "").translate(SMALL))):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for _, c in counts) + 1)))
            for k, (_, c) in enumerate(counts):
                if c[term]:
                    measure = 50 + 50 * lengths[k] * n // total
                    scores[k] += weight * (10 ** 9 * c[term] // (1000 * c[term] + 20 * measure))
        best = sorted((-s, i is None, i or 0) for s, (i, _) in zip(scores, counts) if s > 0)[:most]
        ranked += [(item, k + 1, None if none else i, -s) for k, (s, none, i) in enumerate(best)]
    return sorted(ranked, key=repr)


def tables(spark, seed, count):
    rng = random.Random(seed)
    letters = ["A", "b", "C3", "é", "É", "x_y", "the", "The", "ß", "d-e", "\x85", "İ"] + [f"w{i}" for i in range(40)]
    docs = [(i, " ".join(rng.choices(letters, k=rng.randint(0, 60)))) for i in range(count)]
    docs += [(count, docs[3][1]), (count + 1, None), (count + 2, ""), (None, docs[5][1]), (7, docs[7][1]), (count + 3, "the " * 9000)]
    rng.shuffle(docs)
    queries = [(i % 9, " ".join(rng.choices(letters, k=rng.randint(1, 12)))) for i in range(10)] + [(20, None), (21, "unheard"), (None, "b")]
    return (docs, spark.createDataFrame([(i, t, 5, 6) for i, t in docs], "doc_id bigint, text string, rank int, score int").repartition(3),
            queries, spark.createDataFrame([(i, t, 7) for i, t in queries], "item_id int, text string, doc_id int"))


def test_ranks_equal_scoring_all(spark):
    docs, documents, queries, items = tables(spark, 1, 400)
    got = ranked_search.rank_documents(documents, items, 10)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=repr) == plain_ranks(docs, queries, 10)


@pytest.mark.parametrize("splits", [1, 7, 128])
def test_intervals_find_the_best_of_a_block(monkeypatch, splits):
    monkeypatch.setattr(ranked_search, "SPLITS", splits)
    rng = np.random.default_rng(splits)
    for size in (1, 2, 50, 300):
        impact = rng.integers(0, 9, (size, 12)) * (rng.random((size, 12)) < 0.3)
        document, term = np.nonzero(impact)
        block = ranked_search.Block(document, term, impact[document, term], size, 12)
        for count in (1, 3, 12):
            query = np.sort(rng.choice(12, count, replace=False))
            scores = impact[:, query].sum(axis=1)
            for least in (0, int(scores.max() // 2)):
                want = [d for d in np.lexsort((np.arange(size), -scores)) if scores[d] >= max(1, least)][:20]
                found, score = block.search(query, 20, least)
                assert sorted(found.tolist()) == sorted(want) and (scores[found] == score).all()


def test_queries_in_several_passes(spark, monkeypatch):
    docs, documents, queries, items = tables(spark, 3, 60)
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", 60)
    got = ranked_search.rank_documents(documents, items, 5)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_ranks(docs, queries, 5)


def test_nothing_to_rank(spark):
    _, documents, _, items = tables(spark, 4, 10)
    assert ranked_search.rank_documents(documents.limit(0), items).count() == 0
    assert ranked_search.rank_documents(documents, items.limit(0)).count() == 0
