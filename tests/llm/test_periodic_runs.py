"""Runs against a plain search over all periods. All texts are made up for the tests."""

import random

import numpy as np

from oblivio.llm.periodic_runs import COVER, CYCLE, CommonExtensions, collapse_runs, texts_runs


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(24, 3 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def plain_collapse(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def random_text(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        period = rng.choices("abcd"[:rng.randint(1, 4)], k=rng.choice([1, 2, 3, 5, 8, 9, 12, 40]))
        n = rng.randint(0, 160)
        words += (period * (n // len(period) + 1))[:n] if rng.random() < 0.7 else rng.choices("abcdefgh", k=n)
    return words


def test_every_difference_has_a_place_in_the_cover():
    assert {(b - a) % CYCLE for a in COVER.tolist() for b in COVER.tolist()} == set(range(CYCLE))


def test_common_extensions():
    rng = np.random.default_rng(2)
    for size in (1, 5, 40, 700):
        line = np.append(np.tile(rng.integers(0, 2, size), 3), 9)
        a, b = rng.integers(0, len(line), (2, 300))
        a, b = a[a != b], b[a != b]
        want = []
        for i, j in zip(a, b):
            want.append(next(k for k in range(len(line)) if line[i + k] != line[j + k]))
        assert CommonExtensions(line)(a, b).tolist() == want


def test_runs_equal_a_plain_search():
    rng = random.Random(4)
    for _ in range(60):
        lists = [random_text(rng) for _ in range(rng.randint(1, 8))]
        for words, (runs, left) in zip(lists, texts_runs([" ".join(x) for x in lists]), strict=True):
            want = plain_runs(words)
            assert list(zip(*(x.tolist() for x in runs))) == want
            assert left == plain_collapse(words, want)


def test_columns_and_odd_rows(spark):
    texts = ["x\x85y " * 30 + "end", None, "", " \n", "one", " a\tb c", "z " * 100_000]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id int, body string, runs string")
    got = {r.id: r for r in collapse_runs(docs, "body").collect()}
    assert collapse_runs(docs, "body").columns == ["id", "body", "runs", "collapsed"] and len(got) == len(texts)
    assert [tuple(r) for r in got[0].runs] == [(0, 30, 1)] and got[0].collapsed == "x\x85y end"
    assert [got[i].collapsed for i in range(1, 6)] == ["", "", "", "one", "a b c"]
    assert [tuple(r) for r in got[6].runs] == [(0, 100_000, 1)] and got[6].collapsed == "z"
    assert all(got[i].runs == [] for i in range(1, 6)) and collapse_runs(docs.limit(0), "body").count() == 0
