"""Turn texts into the tokens of a byte-level vocabulary and back into their exact bytes.

The tiktoken library does the merging, given a local file of ranks. Long texts are handed to it in
parts that end where the split pattern always splits: between a character and the white space after
it. A run of white space too long for the library's pattern engine is cut as the pattern would cut it
and merged as one piece. No part of a text is left out, and memory doesn't grow with its length beyond
the text and its tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oblivio.llm.bpe import SPACE, chunks, replaced, with_field
from oblivio.sources.fs import read_text

# The pattern that the rank files were learned with: each match is merged on its own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARS = 100_000
# The library's pattern engine fails on runs of white space of about a million characters.
LONG_SPACE = regex.compile(SPACE + "{%d,}" % PART_CHARS)
BOUNDARY = regex.compile(rf"(?<=[^{SPACE[1:-1]}])(?={SPACE})")


def parse_ranks(text: str) -> dict[bytes, int]:
    """Ranks by token from lines of a token in base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(str.strip, text.splitlines()))}


def load_ranks(docs: DataFrame, path: str):
    """The rank file at ``path``, read once and sent to the executors; its size is the vocabulary's."""
    found = read_text(docs.sparkSession, path)
    if found is None:
        raise FileNotFoundError(path)
    return docs.sparkSession.sparkContext.broadcast(parse_ranks(found))


def parts(text: str) -> Iterator[tuple[str, bool]]:
    """``text`` in parts that can be encoded apart, and whether a part is one piece by itself."""
    start = 0
    for run in LONG_SPACE.finditer(text) if len(text) > PART_CHARS else ():
        yield from _cut(text, start, run.start())
        # The last blank before a word belongs to what follows.
        start = run.end() - (run.end() < len(text))
        yield text[run.start():start], True
    yield from _cut(text, start, len(text))


def _cut(text: str, start: int, end: int) -> Iterator[tuple[str, bool]]:
    while end - start > PART_CHARS and (found := BOUNDARY.search(text, start + PART_CHARS, end)):
        yield text[start:found.start()], False
        start = found.start()
    if start < end:
        yield text[start:end], False


class ByteEncoder:
    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.ranks = ranks
        self.library = self._library(pattern)

    def _library(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def unsplit(self) -> tiktoken.Encoding:
        """Takes a whole text as one piece."""
        return self._library(r"(?s:.+)")

    def encode(self, text: str) -> list[int]:
        if len(text) <= PART_CHARS:
            return self.library.encode_ordinary(text)
        ids = []
        for part, single in parts(text):
            ids += (self.unsplit if single else self.library).encode_ordinary(part)
        return ids


def encoding(ranks, text: str = "text", ids: str = "ids"):
    """The step of ``encode`` over Arrow batches, to be run alone or with others in one task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(ranks.value)
        for batch in batches:
            done = 0
            for some in chunks(batch.column(text)):
                lists = [np.array(encoder.encode(t), dtype=np.int32) for t in some]
                begins = np.append(0, np.cumsum([len(x) for x in lists])).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(begins), pa.array(np.concatenate(lists)))
                yield replaced(batch.slice(done, len(some)), ids, column)
                done += len(some)
    return run


def decoding(ranks, ids: str = "ids", decoded: str = "decoded"):
    """The step of ``decode`` over Arrow batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = ByteEncoder(ranks.value).library
        for batch in batches:
            texts = [library.decode_bytes(x.values.to_numpy(zero_copy_only=False).tolist()) if x.is_valid else b""
                     for x in batch.column(ids)]
            yield replaced(batch, decoded, pa.array(texts, pa.binary()))
    return run


def encode(docs: DataFrame, ranks, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text, in the column ``ids``, which replaces one of that
    name. NULL and empty texts have no tokens. The strings of special tokens are ordinary text."""
    return docs.mapInArrow(encoding(ranks, text, ids), with_field(docs.schema, ids, T.ArrayType(T.IntegerType())))


def decode(docs: DataFrame, ranks, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that ``ids`` stand for, which may end inside a character; NULL gives no
    bytes. An id that the vocabulary lacks is an error."""
    return docs.mapInArrow(decoding(ranks, ids, decoded), with_field(docs.schema, decoded, T.BinaryType()))


def byte_token_digests(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its number of tokens and the SHA-256 of its ids, in decimal with a blank between,
    and of the decoded bytes. Ids and decoded texts don't leave the task."""
    ranks = load_ranks(docs, path)
    into, back = encoding(ranks), decoding(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in back(into(batches)):
            ids = [x.values.to_pylist() for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()),
                pa.array([sha256(" ".join(map(str, x)).encode()).hexdigest() for x in ids], pa.string()),
                pa.array([sha256(t.as_py()).hexdigest() for t in batch.column("decoded")], pa.string()),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    digests = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
               T.StructField("decoded_sha256", T.StringType())]
    return narrow.mapInArrow(run, T.StructType([narrow.schema["doc_id"], *digests]))
