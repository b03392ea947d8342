"""Turn texts into byte-pair tokens and back, many words at a time.

The distinct words of a batch lie in one flat array of symbols. Each round finds, for every word at
once, the neighbouring pair that was learned first, by binary search over the sorted pair keys, and
joins it; words without a known pair are done.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oblivio.sources.fs import read_text

# White space as Unicode defines it; Python's own class also holds four control characters.
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
CHUNK_CHARS = 250_000
DECODED_ROWS = 500


@dataclass
class Vocabulary:
    """What encoding and decoding need of a tokenizer file with word ends (``</w>``)."""

    tokens: np.ndarray       # token of each id
    first: np.ndarray        # id of each byte, 256 more ids for a byte that ends its word
    pairs: np.ndarray        # sorted keys of the pairs that can be joined
    ranks: np.ndarray        # when each pair was learned
    joined: np.ndarray       # id of each joined pair
    special: dict[str, int]  # strings that are one token wherever they stand
    words: str               # pattern of a word


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself if it is printable in Latin-1, else
    the next unused code point from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def parse_vocabulary(text: str) -> Vocabulary:
    """From the JSON text of a tokenizer file: byte-pair model, lower case, word ends."""
    file = json.loads(text)
    ids, merges = file["model"]["vocab"], file["model"]["merges"]
    special = {t["content"]: t["id"] for t in file["added_tokens"]}
    tokens = np.full(1 + max([*ids.values(), *special.values()]), "", dtype=object)
    for token, i in (ids | special).items():
        tokens[i] = token
    size = len(tokens)
    left, right = (np.array([ids[m[k]] for m in merges], dtype=np.int64) for k in (0, 1))
    keys = left * size + right
    order = np.argsort(keys)
    end = file["model"]["end_of_word_suffix"]
    return Vocabulary(
        tokens, np.array([ids[c + e] for e in ("", end) for c in byte_letters()], dtype=np.int64),
        keys[order], order, np.array([ids[a + b] for a, b in merges], dtype=np.int64)[order], special,
        file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", SPACE[1:-1]))


def encode_words(words: list[str], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in one array, and where each word's ids start, with a last end."""
    raw = [w.encode() for w in words]
    lengths = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
    symbols = np.frombuffer(b"".join(raw), dtype=np.uint8).astype(np.int64)
    symbols[np.cumsum(lengths) - 1] += 256
    symbols = v.first[symbols]
    word = np.repeat(np.arange(len(raw)), lengths)
    pair = np.full(len(symbols), -1)  # place in v.pairs of each symbol with its right neighbour
    changed = np.arange(len(symbols))
    done, done_word = [], []
    while len(symbols):
        left = changed[changed < len(symbols) - 1]
        left = left[word[left] == word[left + 1]]
        key = symbols[left] * len(v.tokens) + symbols[left + 1]
        at = np.minimum(np.searchsorted(v.pairs, key), len(v.pairs) - 1)
        pair[changed] = -1
        pair[left] = np.where(v.pairs[at] == key, at, -1)
        rank = np.append(v.ranks, len(v.ranks))[pair]
        start = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        least = np.repeat(np.minimum.reduceat(rank, start), np.diff(np.append(start, len(word))))
        unfinished = least < len(v.ranks)
        done.append(symbols[~unfinished])
        done_word.append(word[~unfinished])
        # Of overlapping equal pairs, as in "aaa", every second one is joined, from the left.
        hit = unfinished & (rank == least)
        if (hit[1:] & hit[:-1]).any():
            place = np.arange(len(hit))
            hit &= (place - np.maximum.accumulate(np.where(hit, -1, place))) % 2 == 1
        symbols[hit] = v.joined[pair[hit]]
        keep = unfinished & ~np.append(False, hit[:-1])
        symbols, word, pair, hit = symbols[keep], word[keep], pair[keep], hit[keep]
        changed = np.flatnonzero(hit | np.append(hit[1:], False))
    if not done:
        return np.empty(0, dtype=np.int64), np.zeros(1, dtype=np.int64)
    done, done_word = np.concatenate(done), np.concatenate(done_word)
    counts = np.bincount(done_word, minlength=len(raw))
    return done[np.argsort(done_word, kind="stable")], np.append(0, np.cumsum(counts))


def _take(ids: np.ndarray, starts: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists of ids numbered ``code``, one after another, and where each starts."""
    lengths = np.diff(starts)[code]
    begins = np.append(0, np.cumsum(lengths))
    return ids[np.repeat(starts[code] - begins[:-1], lengths) + np.arange(begins[-1])], begins


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.word = regex.compile(vocabulary.words)
        self.space = regex.compile(SPACE + "+")
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")")

    def split(self, text: str) -> list[str]:
        """What stands between white space, normalised; a special token keeps a leading blank."""
        pieces = []
        for k, part in enumerate(self.special.split(text) if self.v.special else [text]):
            if k % 2:
                pieces.append(" " + part)
            elif part:
                # Letter by letter, a capital sigma has one small form.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                odd = any(c in part for c in "\x1c\x1d\x1e\x1f")  # white space to str.split only
                pieces += filter(None, self.space.split(part)) if odd else part.split()
        return pieces

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids start, with a last end."""
        lists = [self.split(t) for t in texts]
        ends = np.cumsum([len(x) for x in lists], dtype=np.int64)
        pieces = np.empty(ends[-1] if len(ends) else 0, dtype=object)
        pieces[:] = [w for x in lists for w in x]
        code, distinct = pd.factorize(pieces)
        words = [["-"] if w[0] == " " else self.word.findall(w) for w in distinct]
        ids, starts = self.encode_distinct([w for x in words for w in x])
        starts = starts[np.append(0, np.cumsum([len(x) for x in words], dtype=np.int64))]
        for i, w in enumerate(distinct):
            if w[0] == " ":
                ids[starts[i]] = self.v.special[w[1:]]
        ids, begins = _take(ids, starts, code)
        return ids, begins[np.append(0, ends)]

    def encode_distinct(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode_words``, each distinct word being worked on once."""
        column = np.empty(len(words), dtype=object)
        column[:] = words
        code, distinct = pd.factorize(column)
        return _take(*encode_words(list(distinct), self.v), code)


def chunks(texts: Iterable) -> Iterator[list[str]]:
    """The texts in order, NULL as empty, in lists of about ``CHUNK_CHARS``; a longer one is alone.
    Arrow values become strings only as their list is made."""
    some, chars = [], 0
    for t in texts:
        t = (t.as_py() if isinstance(t, pa.Scalar) else t) or ""
        if some and chars + len(t) > CHUNK_CHARS:
            yield some
            some, chars = [], 0
        some.append(t)
        chars += len(t)
    if some:
        yield some


def load_vocabulary(docs: DataFrame, path: str):
    """The tokenizer file at ``path``, read once and sent to the executors. Its size is that of the
    vocabulary, whatever the number of documents."""
    found = read_text(docs.sparkSession, path)
    if found is None:
        raise FileNotFoundError(path)
    return docs.sparkSession.sparkContext.broadcast(parse_vocabulary(found))


def replaced(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    kept = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([*[batch.column(n) for n in kept], column], [*kept, name])


def with_field(schema: T.StructType, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in schema if f.name != name] + [T.StructField(name, kind)])


def encoding(vocabulary, text: str = "text", ids: str = "ids"):
    """The step of ``encode`` over Arrow batches, to be run alone or with others in one task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            done = 0
            for some in chunks(batch.column(text)):
                flat, begins = encoder.encode(some)
                lists = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(flat, pa.int32()))
                yield replaced(batch.slice(done, len(some)), ids, lists)
                done += len(some)
    return run


def decoding(vocabulary, ids: str = "ids", decoded: str = "decoded"):
    """The step of ``decode`` over Arrow batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary.value.tokens
        for batch in batches:
            for start in range(0, len(batch), DECODED_ROWS):
                part = batch.slice(start, DECODED_ROWS)
                texts = [" ".join(tokens[x.values.to_numpy(zero_copy_only=False)].tolist())
                         if x.is_valid else "" for x in part.column(ids)]
                yield replaced(part, decoded, pa.array(texts, pa.string()))
    return run


def encode(docs: DataFrame, vocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text, as the file's own library gives them without
    added special tokens. NULL and empty texts have no tokens."""
    return docs.mapInArrow(encoding(vocabulary, text, ids),
                           with_field(docs.schema, ids, T.ArrayType(T.IntegerType())))


def decode(docs: DataFrame, vocabulary, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the tokens of ``ids`` joined by blanks, special ones too; NULL gives ""."""
    return docs.mapInArrow(decoding(vocabulary, ids, decoded), with_field(docs.schema, decoded, T.StringType()))


def token_digests(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its number of tokens and the SHA-256 of its ids, as little-endian unsigned 32-bit
    integers, and of the decoded text. Ids and decoded texts don't leave the task."""
    vocabulary = load_vocabulary(docs, path)
    into, back = encoding(vocabulary), decoding(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in back(into(batches)):
            ids = [x.values.to_numpy(zero_copy_only=False).astype("<u4") for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()),
                pa.array([sha256(x.tobytes()).hexdigest() for x in ids], pa.string()),
                pa.array([sha256(t.as_py().encode()).hexdigest() for t in batch.column("decoded")], pa.string()),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    digests = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
               T.StructField("decoded_sha256", T.StringType())]
    return narrow.mapInArrow(run, T.StructType([narrow.schema["doc_id"], *digests]))
