"""Byte-level tokens against the library on whole texts. All texts are made up for the tests."""

import os
import random
from hashlib import sha256

import pytest
import tiktoken

from oblivio.llm import byte_bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks(path):
    with open(path) as file:
        return byte_bpe.parse_ranks(file.read())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def random_texts(count):
    rng, letters = random.Random(5), list("aaabc    !!'#sdtrelvm019éΣß\n\n\t한\x1f\x85\xa0 🙂") + ["<|endoftext|>", "   \n"]
    return ["".join(rng.choices(letters, k=rng.randint(0, 300))) for _ in range(count)]


def test_tokens_and_bytes_come_back(spark, path, library):
    texts = [*random_texts(300), None, "", " ", "a b " * 60_000, "x" * 250_000, "x" + " " * 150_000 + "y\n"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    ranks = byte_bpe.load_ranks(docs, path)
    done = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    assert done.columns == ["doc_id", "text", "ids", "decoded"]
    for r in done.collect():
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text) and r.decoded == text.encode()
    assert byte_bpe.encode(docs.limit(0), ranks).count() == 0


def test_parts_never_change_the_tokens(library, ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "PART_CHARS", 7)
    monkeypatch.setattr(byte_bpe, "LONG_SPACE", byte_bpe.regex.compile(byte_bpe.SPACE + "{7,}"))
    encoder = byte_bpe.ByteEncoder(ranks)
    for text in [*random_texts(3000), "a" + " " * 9, " " * 9 + "a", " " * 9, "b" + "\n" * 8 + "c", " \n" * 9 + " d"]:
        assert "".join(part for part, _ in byte_bpe.parts(text)) == text
        assert encoder.encode(text) == library.encode_ordinary(text)


def test_white_space_beyond_the_pattern_engine(library, ranks):
    text = "x" + " " * 2_000_000 + "y"
    encoder = byte_bpe.ByteEncoder(ranks)
    assert library.decode(encoder.encode(text)) == text


def test_digests(spark, path, library):
    docs = spark.createDataFrame([(7, "two words", None), (8, None, None)], "id bigint, body string, text string")
    got = {r.doc_id: r for r in byte_bpe.byte_token_digests(docs, path, "id", "body").collect()}
    ids = library.encode_ordinary("two words")
    assert got[7].n_tokens == len(ids) and got[7].ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert got[7].decoded_sha256 == sha256(b"two words").hexdigest()
    assert (got[8].n_tokens, got[8].ids_sha256, got[8].decoded_sha256) == (0, *[sha256(b"").hexdigest()] * 2)
