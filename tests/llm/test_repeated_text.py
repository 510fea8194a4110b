"""Removal of repeated passages, held against a plain search over all windows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from corpus import documents, sentence
from loglens.llm.repeated_text import longest_previous_factor, previous_smaller, remove_repeated_text


def expected(texts, n):
    seen, out = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - n + 1):
            if data[s : s + n] in seen:
                gone[s : s + n] = True
            seen.add(data[s : s + n])
        edge = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0])))).tolist()
        out[i] = (bytes(np.frombuffer(data, np.uint8)[~gone]), [list(p) for p in zip(edge[::2], edge[1::2])])
    return out


def corpus():
    rng = random.Random(5)
    passage, line = sentence(rng, 40), sentence(rng, 14)
    texts = [sentence(rng, rng.randint(1, 60)) for _ in range(40)]
    texts += [sentence(rng, 20) + passage[k : k + 130 + k] + sentence(rng, 9) for k in range(20)]
    texts += [sentence(rng, 8) + line + sentence(rng, 8) for _ in range(30)]  # a line in many surroundings
    texts += [texts[3]] * 5 + [None, "", "é" * 300, "a" * 900, "a" * 99, "a" * 100, passage * 3, "ab" * 200]
    return texts


@pytest.mark.parametrize(("n", "block_bytes", "crowded"), [(100, 1 << 22, 1000), (100, 3000, 1000), (100, 3000, 3), (40, 2000, 5)])
def test_equals_search_over_all_windows(spark, n, block_bytes, crowded):
    texts = corpus()
    got = remove_repeated_text(documents(spark, texts), n, block_bytes, crowded).collect()
    want = expected(texts, n)
    assert len(got) == len(texts)
    for r in got:
        assert (bytes(r.text), r.spans) == want[r.doc_id]
        assert r.n_bytes - r.n_removed == len(r.text)


@pytest.mark.parametrize("copies", [1, 3])
@pytest.mark.parametrize("text", ["-" * 200, "-" * 101, "The same line of fifty bytes, five times in a row\n" * 5, "ab" * 5000])
def test_text_that_repeats_only_itself(spark, text, copies):
    texts = [text] * copies
    got = remove_repeated_text(documents(spark, texts), block_bytes=300).collect()
    assert {r.doc_id: (bytes(r.text), r.spans) for r in got} == expected(texts, 100)
    assert min(r.n_removed for r in got) > 0


@pytest.mark.parametrize("block_bytes", [1 << 22, 100])
def test_every_row_comes_back(spark, block_bytes):
    assert remove_repeated_text(documents(spark, [])).collect() == []
    rng = random.Random(8)
    one, two, three = (sentence(rng, 30) for _ in range(3))
    texts, ids = [one, two, "c", None, one, three, three, two], [7, 7, None, None, None, None, None, 3]
    rows = remove_repeated_text(documents(spark, texts, doc_id=ids), block_bytes=block_bytes).collect()
    got = sorted((r.doc_id or 0, r.n_bytes, bytes(r.text).decode()) for r in rows)
    left = [one, "", "c", "", "", three, "", two]  # ids in order, then rows without one
    assert got == sorted((i or 0, len(t or ""), k) for i, t, k in zip(ids, texts, left))


def test_previous_factor_lengths():
    rng = np.random.default_rng(1)
    data = rng.integers(97, 99, 300).astype(np.uint8)
    at = np.arange(280)
    text = data.tobytes()
    want = [max([k for k in range(21) if any(text[j : j + k] == text[i : i + k] for j in range(i))], default=0) for i in at]
    assert longest_previous_factor(data, at, at, 20).tolist() == want
    x = rng.integers(0, 50, 200)
    assert previous_smaller(x).tolist() == [max([j for j in range(i) if x[j] < x[i]], default=-1) for i in range(200)]
