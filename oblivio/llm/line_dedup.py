"""Remove passages that stand in an earlier document, found by windows of lines and of words.

Every three consecutive lines of a text make one hash, which finds passages of short lines. Passages
that lie in one or two lines, or start or end inside a line, are found by windows of 32 words: of
every 19 consecutive ones that with the least hash is taken, so two texts that share 50 words take
the same window there, wherever the passage starts. A window that occurs more than once in the corpus
stays where it comes first; elsewhere it goes, overlapping windows covering a longer passage
together.

Only hashes and the ids of their documents are shuffled to find the windows; where they stand is read
from the text again when they are removed. Of the documents read together, all but the first with a
window are known to be later at once, so a window that half the corpus holds fills no task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oblivio.llm.bpe import chunks
from oblivio.llm.near_duplicates import hashed_words, mixed, odd_numbers

WINDOW = 3
# A passage of so many words is found wherever it starts, by a window of 2 ** DOUBLINGS words.
PASSAGE = 50
DOUBLINGS = 5
SPACES = " \t\n\v\f\r"


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` consecutive values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = pick(values[:-step], values[step:])
        span += step
    return values


def _word_windows(word: np.ndarray, text: np.ndarray, line: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash, first and last word of the chosen windows in texts of ``PASSAGE`` words or more.
    Those at both ends of a text or of a line as long are chosen too, so that equal ones go whole."""
    size = 1 << DOUBLINGS
    if len(word) < PASSAGE:
        return np.empty(0, dtype=np.uint64), *(np.empty(0, dtype=np.int64),) * 2
    h = word
    for k, odd in enumerate(odd_numbers(DOUBLINGS, 5)):
        h = mixed(h[:-(1 << k)] * odd + h[1 << k:])
    width = PASSAGE - size + 1
    least = _extreme(h, width, np.minimum)
    # No choice depends on a neighbouring text.
    least = np.where(text[:len(least)] == text[PASSAGE - 1:], least, np.uint64(0))
    edge = np.zeros(width - 1, dtype=np.uint64)
    chosen = _extreme(np.concatenate([edge, least, edge]), width, np.maximum) == h
    for part in (text, line):
        begin = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        end = np.append(begin[1:], len(part))
        long = end - begin >= PASSAGE
        chosen[begin[long]] = chosen[end[long] - size] = True
    at = np.flatnonzero(chosen)
    return h[at], at, at + size - 1


def _line_windows(word: np.ndarray, text: np.ndarray, line: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash, first and last word of each window over the lines with a word."""
    begin = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
    end = np.append(begin[1:], len(line))
    place = np.arange(len(line)) - np.repeat(begin, end - begin)
    h = mixed(np.add.reduceat(word * odd_numbers(int(place.max()) + 1, 6)[place], begin))
    count = max(len(h) - WINDOW + 1, 0)
    at = np.flatnonzero(text[begin[:count]] == text[begin[len(h) - count:]])
    return mixed(sum(h[at + k] * odd for k, odd in enumerate(odd_numbers(WINDOW, 7)))), begin[at], end[at + WINDOW - 1] - 1


def windows(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Per window the number of its text, its hash, and where it starts and ends in characters."""
    raw, first, text, word = hashed_words(texts)
    if not len(word):
        return (np.empty(0, dtype=np.int64),) * 4
    line = np.cumsum(raw == 10)[first]
    found = [np.concatenate(pair) for pair in zip(_line_windows(word, text, line), _word_windows(word, text, line))]
    gap = (raw == 32) | ((raw >= 9) & (raw <= 13))
    last = np.flatnonzero(gap[1:] & ~gap[:-1]) + 1
    chars = np.cumsum((raw & 0xC0) != 0x80)
    origin = np.append(0, np.cumsum([len(t) + 1 for t in texts]))
    window, begin, end = found
    owner = text[begin]
    return owner, window.view(np.int64), chars[first[begin]] - 2 - origin[owner], chars[last[end]] - 2 - origin[owner]


def _seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of each document once, ``later`` if another document of the batch has it first."""
    for batch in batches:
        owners, hashes, done = [], [], 0
        for some in chunks(batch.column("text")):
            owner, window, *_ = windows(some)
            owners.append(owner + done)
            hashes.append(window)
            done += len(some)
        if not owners:
            continue
        order = pa.compute.sort_indices(batch.select(["id", "mark"]), [("id", "ascending"), ("mark", "ascending")]).to_numpy()
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        held = np.unique(np.rec.fromarrays([np.concatenate(hashes), place[np.concatenate(owners)]]))
        window, rows = held.f0, pa.array(order[held.f1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(rows), batch.column("mark").take(rows), pa.array(window),
             pa.array(np.append(False, window[1:] == window[:-1])[:len(window)])], ["id", "mark", "window", "later"])


def passages(texts: list[str], later: list[np.ndarray | None]) -> Iterator[list[tuple[int, int]]]:
    """Start and end of what goes of each text: windows that earlier documents have, and those that the
    text has a second time. One that overlaps its own first occurrence leaves that one whole."""
    owner, window, start, end = windows(texts)
    order = np.lexsort((start, window, owner))
    owner, window, start, end = owner[order], window[order], start[order], end[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (window[1:] != window[:-1]))[:len(owner)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(new) else np.empty(0, dtype=np.int64)
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    for a, b, known in zip(cuts[:-1], cuts[1:], later):
        gone = np.isin(window[a:b], known) if known is not None else np.zeros(b - a, dtype=bool)
        begin = np.where(gone, start[a:b], np.maximum(start[a:b], end[first[a:b]]))
        gone |= ~new[a:b]
        yield list(zip(begin[gone].tolist(), end[a:b][gone].tolist()))


def without(text: str, passages: list[tuple[int, int]]) -> tuple[str, int]:
    """``text`` without the passages, given as start and end, and the number of lines that lost
    words. A line that loses all its words goes; lines without words stay."""
    merged: list[list[int]] = []
    for start, end in sorted(passages):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    kept, changed, at, k = [], 0, 0, 0
    for line in text.split("\n"):
        stop, here, parts = at + len(line), at, []
        while k < len(merged) and merged[k][0] < stop:
            start, end = max(merged[k][0], at), min(merged[k][1], stop)
            if text[start:end].strip(SPACES):
                parts.append(text[here:start].strip(SPACES))
                here = end
            if merged[k][1] > stop:
                break
            k += 1
        if parts:
            changed += 1
            parts.append(text[here:stop].strip(SPACES))
        if not parts:
            kept.append(line)
        elif any(parts):
            kept.append(" ".join(filter(None, parts)))
        at = stop + 1
    return "\n".join(kept), changed


LEFT = T.StructType([T.StructField("text", T.StringType()), T.StructField("lines", T.IntegerType())])


@F.pandas_udf(LEFT)
def _without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, later in batches:
        left, done = [], 0
        for some in chunks(texts):
            for text, gone in zip(some, passages(some, later.iloc[done:done + len(some)].tolist())):
                # An unchanged text needn't come back.
                left.append(without(text, gone) if gone else (None, 0))
            done += len(some)
        yield pd.DataFrame(left, columns=["text", "lines"])


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          removed: str = "removed_lines") -> DataFrame:
    """``docs`` without the passages that come earlier, and the number of lines that lost words.

    A passage is three equal lines or 50 equal words, white space aside. Up to 18 words at either end
    of one that starts or ends inside a line can stay. Documents are in the order of their ids, NULL
    last; equal ids are ordered by a hash of the text, and rows equal in both count as one document.
    Lines without a word count neither as part of a window nor as a break in it. Texts of fewer than
    three other lines and 50 words, empty and NULL ones stay. Windows are compared by 64-bit hashes.
    """
    mark = F.xxhash64(text)
    schema = T.StructType([T.StructField("id", docs.schema[doc_id].dataType), T.StructField("mark", T.LongType()),
                           T.StructField("window", T.LongType()), T.StructField("later", T.BooleanType())])
    seen = docs.select(F.col(doc_id).alias("id"), mark.alias("mark"), F.col(text).alias("text")).mapInArrow(_seen, schema)
    # Rows known to be later need no comparison, so each is a group of its own.
    alike = Window.partitionBy("window", F.when(F.col("later"), F.xxhash64("id", "mark"))).orderBy(
        F.asc_nulls_last("id"), "mark")
    later = seen.withColumn("place", F.rank().over(alike)).where("later OR place > 1")
    gone = later.groupBy(F.col("id").alias("_id"), F.col("mark").alias("_mark")).agg(
        F.collect_set("window").alias("_gone"))

    packed = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), mark.alias("mark"))
    joined = packed.join(gone.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark")), "left")
    whole = F.col(f"row.`{text}`")
    joined = joined.select("row", _without(whole, "_gone").alias("_left"))
    return joined.select(
        *[F.coalesce("_left.text", whole).alias(c) if c == text else F.col(f"row.`{c}`").alias(c)
          for c in docs.columns if c != removed],
        F.col("_left.lines").alias(removed))
