"""Byte-pair encoding: the ids of the tiktoken library, and an exact round trip."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from corpus import documents, sentence
from loglens.llm import byte_bpe
from loglens.llm.byte_bpe import BytePairs, decoded_documents, encoded_documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def pairs():
    return BytePairs(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(pairs):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})


def ids_of(pairs, texts):
    return [np.frombuffer(ids, "<i4").tolist() for some in pairs.encode(texts) for ids in some]


def test_every_character_and_mixed_signs(pairs, library):
    rng = random.Random(3)
    pool = "aZzß éÉéΣςİ漢字1٣²½_-'’«…,.<|>\t\n\x1c\x85\xa0​😀" + "stredlvm''  "
    texts = ["".join(rng.choices(pool, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += ["", " ", "it's we'll 'tis  x\n\n ", "<|endoftext|>"]
    every = [chr(n) for n in (*range(0xD800), *range(0xE000, 0x110000))]
    texts += ["a ".join(every[n : n + 4096]) for n in range(0, len(every), 4096)]
    assert ids_of(pairs, texts) == [library.encode_ordinary(t) for t in texts]


def test_long_words_and_texts(pairs, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "PART_CHARS", 500)
    monkeypatch.setattr(byte_bpe, "QUERY_ROWS", 20_000)
    monkeypatch.setattr(byte_bpe, "REMEMBERED_WORDS", 100)
    rng = random.Random(5)
    texts = ["x" * 5000, "ÃÂ" * 900, "日本" * 700, "abc" * 999, "".join(rng.choices("abcdefghij", k=3000)), " " * 3001 + "x"]
    texts += [sentence(rng, 800), "\n".join(sentence(rng, 3) for _ in range(200)), "", "end"]
    assert ids_of(pairs, texts) == [library.encode_ordinary(t) for t in texts]


def test_documents_come_back(spark):
    texts = [None, "", "Grüße, 世界 👋", "a" * 500, "same", "same"]
    docs = documents(spark, texts, doc_id=[1, 1, None, 4, 5, 5]).selectExpr("*", "'old' AS ids", "1 AS decoded", "2 AS extra")
    encoded = encoded_documents(docs)
    assert encoded.columns == ["doc_id", "lang", "source", "n_chars", "extra", "ids"]
    back = decoded_documents(encoded)
    assert sorted(bytes(r.decoded).decode() for r in back.collect()) == sorted(t or "" for t in texts)
    both = encoded_documents(docs, decoded=True).collect()
    assert sorted(bytes(r.decoded).decode() for r in both) == sorted(t or "" for t in texts)
    assert encoded_documents(documents(spark, [])).collect() == []
    odd = spark.sql("SELECT CAST(NULL AS array<int>) AS ids UNION ALL SELECT array(0, NULL, 99999999)")
    assert sorted(bytes(r.decoded) for r in decoded_documents(odd).collect()) == [b"", b"!"]
