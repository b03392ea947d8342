"""Score documents by labelling their lines good or bad with a linear-chain random field.

A line's evidence comes from shares of letters, signs and repeated words in it and in its
neighbours. The chain adds that neighbouring lines tend to have one label. Forward and backward
passes give each line's chance of being good, and their mean, weighted by length, is the document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oblivio.llm.bpe import chunks
from oblivio.operators.joins import broadcast_if_small

# The model is fitted on at most this many labelled documents, none longer than MOST_CHARS.
TRAINING_DOCUMENTS = 4_000
MOST_CHARS = 100_000
ROUNDS = 300
# Documents scored this high are taken as good.
GOOD = 0.7
KINDS = 7
SMALL, CAPITAL, DIGIT, SPACE, SIGN, LOUD, POINT = range(KINDS)


def _kind(char: str) -> int:
    for test, kind in ((str.isspace, SPACE), (str.isupper, CAPITAL), (str.isalpha, SMALL), (str.isdigit, DIGIT)):
        if test(char):
            return kind
    return LOUD if char in "!?" else POINT if char in ".,;:'\"()-" else SIGN


# Kind of each code point of the alphabetic planes; what lies above counts as small letters.
TABLE = np.array([_kind(chr(i)) for i in range(0x3000)] + [SMALL], dtype=np.uint8)


@dataclass
class Lines:
    """The lines with a word of some texts: features, lengths, and the text that each is from."""

    features: np.ndarray
    chars: np.ndarray
    text: np.ndarray


def read_lines(texts: list[str]) -> Lines:
    """Features of all lines; the work is done on the texts as one array of code points."""
    code = np.frombuffer("".join(t + "\n" for t in texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kind = TABLE[np.minimum(code, len(TABLE) - 1)]
    ends = np.flatnonzero(code == 10)
    line = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))
    counts = np.bincount(line * KINDS + kind, minlength=len(ends) * KINDS).reshape(-1, KINDS).astype(np.float64)
    gap = kind == SPACE
    first = np.flatnonzero(~gap & np.append(True, gap[:-1]))
    again = np.zeros(len(ends))
    words = np.bincount(line[first], minlength=len(ends)).astype(np.float64)
    if len(first):
        # A word's hash: its letters times odd numbers that depend on their place in it.
        body = slice(first[0], None)
        place = np.arange(first[0], len(code)) - np.repeat(first, np.diff(np.append(first, len(code))))
        odd = (np.arange(1, 65, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
        value = np.where(gap[body], np.uint64(0), code[body] * odd[place & 63])
        hashes = np.add.reduceat(value, first - first[0])
        same = (hashes[1:] == hashes[:-1]) & (line[first[1:]] == line[first[:-1]])
        again = np.bincount(line[first[1:]][same], minlength=len(ends)).astype(np.float64)
    text = np.repeat(np.arange(len(texts)), [t.count("\n") + 1 for t in texts])
    full = words > 0
    counts, words, again, text = counts[full], words[full], again[full], text[full]
    chars = counts.sum(axis=1) - counts[:, SPACE]
    letters = np.maximum(1, counts[:, SMALL] + counts[:, CAPITAL])
    own = np.column_stack([
        counts[:, CAPITAL] / letters, *(counts[:, k] / chars for k in (DIGIT, SIGN, LOUD, POINT)),
        again / words])
    own = np.column_stack([own, np.minimum(own * 8, 1), np.log(chars) / 10, np.minimum(chars / words / 10, 2)])
    near = text[1:] == text[:-1]
    above, below = np.zeros_like(own), np.zeros_like(own)
    above[1:][near], below[:-1][near] = own[:-1][near], own[1:][near]
    return Lines(np.column_stack([np.ones(len(own)), own, above, below]), chars, text)


class Chains:
    """The lines of many texts as chains that are passed through step by step, all texts at once."""

    def __init__(self, text: np.ndarray):
        starts = np.flatnonzero(np.append(True, text[1:] != text[:-1])) if len(text) else np.empty(0, int)
        lengths = np.diff(np.append(starts, len(text)))
        order = np.argsort(-lengths, kind="stable")
        self.starts, lengths = starts[order], lengths[order]
        longest = lengths[0] if len(lengths) else 0
        self.open = np.searchsorted(-lengths, -np.arange(longest), side="left")  # texts with a line there

    def messages(self, evidence: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds that each line gets from the lines above it and from those below."""
        passed = lambda odds: np.logaddexp(odds + stay, 0) - np.logaddexp(odds, stay)
        above, below = np.zeros_like(evidence), np.zeros_like(evidence)
        for t in range(1, len(self.open)):
            at = self.starts[:self.open[t]] + t
            above[at] = passed(above[at - 1] + evidence[at - 1])
        for t in range(len(self.open) - 1, 0, -1):
            at = self.starts[:self.open[t]] + t
            below[at - 1] = passed(below[at] + evidence[at])
        return above, below


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


@dataclass
class LineModel:
    """Weights of the features, how much equal labels of neighbours are favoured, and the score of
    a text without words: the share of good documents among those learned from."""

    weights: np.ndarray
    stay: float
    blank: float

    def score(self, texts: list[str]) -> np.ndarray:
        lines = read_lines(texts)
        evidence = lines.features @ self.weights
        above, below = Chains(lines.text).messages(evidence, self.stay)
        good = _chance(evidence + above + below)
        total = np.bincount(lines.text, lines.chars, minlength=len(texts))
        part = np.bincount(lines.text, lines.chars * good, minlength=len(texts))
        return np.where(total > 0, np.clip(part / np.maximum(total, 1), 0, 1), self.blank)


def fit(texts: list[str], good: np.ndarray) -> LineModel:
    """Maximum likelihood with a small penalty, every line having its document's label.

    Each document counts once, however many lines it has."""
    parts, before = [], 0
    for some in chunks(texts):
        part = read_lines(some)
        parts.append((part.features, part.text + before))
        before += len(some)
    features = np.concatenate([f for f, _ in parts]) if parts else read_lines([]).features
    text = np.concatenate([t for _, t in parts]) if parts else np.empty(0, dtype=np.int64)
    chains, y = Chains(text), good[text].astype(np.float64)
    share = 1 / np.bincount(text, minlength=len(texts))[text] if len(y) else y
    pair = np.flatnonzero(text[1:] == text[:-1])
    params = np.zeros(features.shape[1] + 1)
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, ROUNDS + 1):
        evidence, stay = features @ params[:-1], params[-1]
        above, below = chains.messages(evidence, stay)
        missing = (y - _chance(evidence + above + below)) * share
        up, down = (above + evidence)[pair], (below + evidence)[pair + 1]
        equal = np.logaddexp(0, up + down) + stay
        unequal = np.logaddexp(up, down)
        slope = np.append(features.T @ missing, (share[pair] * _chance(unequal - equal)).sum())
        slope = slope / max(1, len(texts)) - 1e-4 * params - np.append(np.zeros(len(params) - 1), 0.02 * stay)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        params += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(params[:-1], float(params[-1]), float(good.mean()) if len(good) else 0.5)


def held_out(doc_id: str):
    """One document in four, by checksum of its id, is never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          label: str = "quality") -> LineModel:
    """Fit on a fixed sample of labelled documents outside the held-out quarter. Without any, every
    document scores 0.5."""
    known = labels.where(F.col(label).isNotNull() & ~held_out(doc_id)).select(
        F.col(doc_id).alias("_id"), (F.col(label) == 1).alias("_good"))
    sample, _ = broadcast_if_small(known.orderBy(F.xxhash64("_id")).limit(TRAINING_DOCUMENTS))
    known = docs.select(F.col(doc_id).alias("_doc"), F.col(text).alias("text")).where(F.length("text") <= MOST_CHARS)
    rows = known.join(sample, F.col("_doc") == F.col("_id")).select("_id", "text", "_good").orderBy(
        "_id", "text").limit(TRAINING_DOCUMENTS).collect()
    return fit([r["text"] for r in rows], np.array([r["_good"] for r in rows], dtype=bool))


def score_quality(docs: DataFrame, model: LineModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the chance, 0 to 1, that the document is good. NULL, empty and blank texts get
    the share of good documents that the model was fitted on."""
    @F.pandas_udf(T.DoubleType())
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [model.score(some) for some in chunks(batch)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype=float)
    return docs.withColumn(name, scored(F.col(text)))
