"""Find stretches of a text that repeat one period of words over and over, and collapse them.

Every run of three periods q or more holds a multiple g of q whose next q words come again q words
later. Each q is tried on its own grid of multiples, which takes n log n steps in all. How far a repeat
goes on is read from an index of common extensions: only suffixes at the places of a difference cover
are sorted, and any two positions reach such places together after a few words, which are compared one
by one. From there, a sparse table over the sorted suffixes gives the rest of the common length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from oblivio.llm.bpe import chunks, replaced, with_field
from oblivio.llm.near_duplicates import mixed, odd_numbers

LEAST_WORDS = 24
LEAST_PERIODS = 3
# Every difference modulo CYCLE is one between two numbers of the cover.
CYCLE = 31
COVER = np.array([0, 1, 3, 8, 12, 18])
# Grid points whose repeats are measured at a time.
MOST_POINTS = 1 << 20

Runs = tuple[np.ndarray, np.ndarray, np.ndarray]


class CommonExtensions:
    """How many words two positions of a sequence have in common from there on.

    The last number of the sequence must stand nowhere else in it.
    """

    def __init__(self, sequence: np.ndarray):
        self.words = np.append(sequence, np.full(CYCLE, sequence.max(initial=0) + 1))
        steps = {int((b - a) % CYCLE): int(a) for a in COVER for b in COVER}
        self.meet = np.array([steps[d] for d in range(CYCLE)])
        self.slot = np.full(CYCLE, -1)
        self.slot[COVER] = np.arange(len(COVER))
        sample = (np.arange(0, len(sequence), CYCLE)[:, None] + COVER).ravel()
        sample = sample[sample < len(sequence)]
        order, levels = self._sorted(sample)
        self.rank = np.empty(len(sample), dtype=np.int64)
        self.rank[order] = np.arange(len(sample))
        self.table = [self._neighbours(sample, order, levels)]
        while (1 << len(self.table)) <= len(self.table[0]):
            half, last = 1 << (len(self.table) - 1), self.table[-1]
            self.table.append(np.minimum(last[:-half], last[half:]))

    def _sorted(self, sample: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The sampled suffixes in order, and their ranks by the first CYCLE, 2 * CYCLE, ... words."""
        bits = int(self.words.max()).bit_length()
        several, keys = max(1, 62 // max(1, bits)), []
        for first in range(0, CYCLE, several):
            key = np.zeros(len(sample), dtype=np.int64)
            for k in range(first, min(first + several, CYCLE)):
                key = (key << bits) | self.words[sample + k]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(sample), dtype=bool)
        for key in keys:
            new[1:] |= key[order[1:]] != key[order[:-1]]
        rank = np.empty(len(sample), dtype=np.int64)
        rank[order] = np.cumsum(new) + 1
        levels, shift = [rank], len(COVER)
        while rank.max(initial=0) < len(sample):
            further = np.append(rank[shift:], np.zeros(min(shift, len(rank)), dtype=np.int64))
            rank = np.unique(rank * (len(sample) + 1) + further, return_inverse=True)[1] + 1
            levels.append(rank)
            shift *= 2
        return np.argsort(rank), levels

    def _neighbours(self, sample: np.ndarray, order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Words that each sorted suffix has in common with the next."""
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), dtype=np.int64)
        for k in reversed(range(len(levels) - 1)):
            same = levels[k][a] == levels[k][b]
            common += same * (CYCLE << k)
            a += same * (len(COVER) << k)
            b += same * (len(COVER) << k)
        return common + self._compared(sample[a], sample[b], np.full(len(a), CYCLE))

    def _compared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, counted one by one up to ``most``."""
        count, at = np.zeros(len(a), dtype=np.int64), np.flatnonzero(most > 0)
        for k in range(CYCLE):
            at = at[self.words[a[at] + k] == self.words[b[at] + k]]
            count[at] = k + 1
            at = at[most[at] > k + 1]
            if not len(at):
                break
        return count

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words from ``a[i]`` and ``b[i]`` on, for each i; the two differ."""
        ahead = (self.meet[(b - a) % CYCLE] - a) % CYCLE
        common = self._compared(a, b, ahead)
        far = np.flatnonzero(common == ahead)
        place = [self.rank[(x // CYCLE) * len(COVER) + self.slot[x % CYCLE]]
                 for x in (a[far] + ahead[far], b[far] + ahead[far])]
        low, high = np.minimum(*place), np.maximum(*place)
        level = np.frexp(high - low)[1] - 1
        for k in range(len(self.table)):
            some = np.flatnonzero(level == k)
            common[far[some]] += np.minimum(self.table[k][low[some]], self.table[k][high[some] - (1 << k)])
        return common


def _grid_points(window: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Multiples g of each period q, and q, where equal windows of words begin at g and g + q."""
    points, periods, count = [], [], 0
    for q in range(1, longest // LEAST_PERIODS + 1):
        found = (window[:-q:q] == window[q::q]).nonzero()[0]
        if len(found):
            points.append(found * q)
            periods.append(np.full(len(found), q))
            count += len(found)
            if count > MOST_POINTS:
                yield np.concatenate(points), np.concatenate(periods)
                points, periods, count = [], [], 0
    if points:
        yield np.concatenate(points), np.concatenate(periods)


def least_repeat(period: np.ndarray | int) -> np.ndarray:
    """Words that must come again one period later from the first grid point of a run on."""
    return np.maximum(LEAST_WORDS, LEAST_PERIODS * period) - 2 * period + 1


def find_runs(words: np.ndarray, text: np.ndarray) -> Runs:
    """Start, length and period of every run, by start and then period.

    ``words`` are numbers from 0 up, ``text`` rises with the text that each is from; no run spans two.
    """
    none = (np.empty(0, dtype=np.int64),) * 3
    size = int(least_repeat(np.arange(1, LEAST_WORDS)).min())
    if len(words) < LEAST_WORDS:
        return none
    begin = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    lengths = np.diff(np.append(begin, len(words)))
    spread = mixed(words.astype(np.uint64) + np.uint64(1))
    window = sum(spread[k:len(spread) - size + 1 + k] * odd for k, odd in enumerate(odd_numbers(size, 8)))
    points = list(_grid_points(window, int(lengths.max())))
    if not points:
        return none
    # The index holds only texts with a grid point, each followed by a number of its own, and after all
    # of them the same backwards.
    some = np.zeros(len(begin), dtype=bool)
    for g, _ in points:
        some[np.searchsorted(begin, g, side="right") - 1] = True
    gap = np.cumsum(some) - 1
    held = np.repeat(some, lengths)
    kept, owner = words[held], np.repeat(gap, lengths)[held]
    line = np.full(len(kept) + int(some.sum()), -1)
    line[np.arange(len(kept)) + owner] = kept
    marks = np.flatnonzero(line < 0)
    line[marks] = words.max() + 1 + np.arange(len(marks))
    last = words.max() + 1 + len(marks)
    extensions = CommonExtensions(np.concatenate([line, [last], line[::-1], [last + 1]]))
    moved = np.where(some, np.cumsum(np.where(some, lengths + 1, 0)) - lengths - 1 - begin, 0)
    shift = np.repeat(moved, lengths)
    turned = 2 * len(line)  # the word at x stands at turned - x in the backwards half

    found = []
    for g, q in points:
        own = np.searchsorted(begin, g, side="right") == np.searchsorted(begin, g + q, side="right")
        g, q = g[own], q[own]
        at = g + shift[g]
        ahead = extensions(at, at + q)
        good = ahead >= least_repeat(q)
        g, q, at, ahead = g[good], q[good], at[good], ahead[good]
        back = extensions(turned - at + 1, turned - at - q + 1)
        good = (back < q) & (ahead + back + q >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q))
        found.append((g[good] - back[good], (ahead + back + q)[good], q[good]))
    start, length, period = (np.concatenate(x) for x in zip(*found))
    # A run is also found by the multiples of its period; the least is its own.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def texts_runs(texts: list[str]) -> Iterator[tuple[Runs, str]]:
    """Per text its runs, counted in words, and its words without the repeats, joined by blanks."""
    lists = [t.encode("utf-8", "surrogatepass").split() for t in texts]  # bytes split at ASCII white space only
    counts = np.array([len(x) for x in lists], dtype=np.int64)
    column = np.empty(counts.sum(), dtype=object)
    column[:] = [w for x in lists for w in x]
    owner = np.repeat(np.arange(len(texts)), counts)
    start, length, period = find_runs(pd.factorize(column)[0].astype(np.int64), owner)
    first = np.append(0, np.cumsum(counts))
    edges = np.zeros(len(column) + 1, dtype=np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    dropped = np.cumsum(edges)[:-1] > 0
    cuts = np.searchsorted(start, first)
    for i, words in enumerate(lists):
        a, b = cuts[i], cuts[i + 1]
        if a < b:
            words = column[first[i]:first[i + 1]][~dropped[first[i]:first[i + 1]]]
        yield (start[a:b] - first[i], length[a:b], period[a:b]), b" ".join(words).decode("utf-8", "surrogatepass")


RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])


def collapse_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with the runs of each whole text and the text without their repeats.

    A run is a stretch of consecutive words, at least 24 and at least three periods long, in which words
    one period apart are equal, and which no neighbouring word carries on; its period is the smallest such.
    ``runs`` lists ``(start, length, period)`` in words, counted from 0. ``collapsed`` keeps the first
    period of every run and what no run holds, with one blank between words. NULL, empty and blank texts
    have no runs and collapse to "". Columns of the same names are replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for some in chunks(batch.column(text)):
                found, texts = zip(*texts_runs(some))
                begins = np.append(0, np.cumsum([len(f[0]) for f in found])).astype(np.int32)
                fields = [pa.array(np.concatenate([f[k] for f in found])) for k in range(3)]
                lists = pa.ListArray.from_arrays(pa.array(begins), pa.StructArray.from_arrays(fields, RUN.names))
                part = replaced(batch.slice(done, len(some)), runs, lists)
                yield replaced(part, collapsed, pa.array(texts, pa.string()))
                done += len(some)
    return docs.mapInArrow(run, with_field(with_field(docs.schema, runs, T.ArrayType(RUN)), collapsed, T.StringType()))
