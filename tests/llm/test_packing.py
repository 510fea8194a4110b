"""Packing: an exact round trip from sequences back to the tokenizer's ids, and little padding."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from corpus import documents, sentence
from loglens.llm import packing
from loglens.llm.packing import WordTokens, packed_documents, packing_patterns


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_sequences_hold_every_id_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_ROWS", 7)
    rng = random.Random(4)
    texts = [sentence(rng, rng.choice([1, 3, 9, 30, 200, 700])) for _ in range(120)]
    texts += [None, "", " ", "Ünïcödé x ́a İstanbul ΑΣ’s it's 1234", "a<|endoftext|>b <|endoftext|>", "x" * 5000, texts[0], texts[0]]
    rows = packed_documents(documents(spark, texts), sequence_tokens=256).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    docs, packs = defaultdict(dict), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        docs[r.doc_id][r.start] = ids
        packs[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [x for _, ids in sorted(docs[i].items()) for x in ids] == want
    for parts in packs.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    assert set(packs) == set(range(len(packs)))


def test_patterns_place_everything_with_little_padding():
    rng = random.Random(0)
    histogram = Counter(min(2048, int(rng.expovariate(1 / 500)) + 1) for _ in range(50_000))
    patterns = packing_patterns(histogram, 2048)
    placed = Counter()
    for pattern, packs in patterns:
        assert sum(length * times for length, times in pattern) <= 2048
        for length, times in pattern:
            placed[length] += times * packs
    assert placed == histogram
    assert sum(k * n for k, n in histogram.items()) / (2048 * sum(p for _, p in patterns)) > 0.98
    assert packing_patterns({1: 5000}, 2048) and packing_patterns({}, 2048) == []


def test_parts_give_the_ids_of_the_whole_text(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_PARTS", 50)  # forgetting does no harm
    words = WordTokens(tokenizer_file())
    rng = random.Random(9)
    pool = "aZzß éÉe\u0301Σσςİıñ漢字1٣²½_-'’«…,.<|>\t\n\x1c\x85\xa0\u200b😀" + "stredlvm'' "
    texts = ["".join(rng.choices(pool, k=rng.randint(0, 40))) for _ in range(5000)]
    texts += ["it's I'LL 'tis 1's ''s x,'s o'clock'd d'", "ΟΔΥΣΣΕΥΣ ΑΣ.", "A<|endoftext|>b"]
    for text in texts:
        assert np.frombuffer(words.ids(text), "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_every_character_has_the_ids_of_the_whole_text():
    words = WordTokens(tokenizer_file())
    every = [chr(n) for n in (*range(0xD800), *range(0xE000, 0x110000))]
    for n in range(0, len(every), 64):
        text = "a ".join(every[n : n + 64]) + "b"
        assert np.frombuffer(words.ids(text), "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids, hex(n)


def test_copies_are_spread_over_the_sequences(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["stone", "river", "light", "paper"], k=20)) for _ in range(150)] * 4  # as mixing repeats documents
    rows = packed_documents(documents(spark, texts, doc_id=[n % 150 for n in range(600)]), sequence_tokens=256).collect()
    together = Counter((r.doc_id, r.sequence_id) for r in rows)
    # Of 900 pairs of copies, 17 should meet in one of the 50 sequences.
    assert sum(n - 1 for n in together.values()) < 50


def test_empty_table_and_rows_without_ids(spark):
    assert packed_documents(documents(spark, [])).collect() == []
    assert len(packed_documents(documents(spark, ["a", "a", "a"], doc_id=[1, 1, None])).collect()) == 3
