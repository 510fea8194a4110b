"""Cross-entropy difference, held against the same models written with dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from corpus import documents, sentence
from loglens.llm.lm_scoring import SMOOTHING, cross_entropy_difference


def plain(texts, target):
    def grams(t):
        t = "\0\0\0" + "".join(c if ord(c) < 0xFFFF else "￿" for c in (t or "").lower())
        return [t[i - 3 : i + 1] for i in range(3, len(t))]

    def model(chosen):
        n = Counter(g for t in chosen for g in grams(t))
        context, token = Counter(), Counter()
        for g, k in n.items():
            context[g[:3]] += k
            token[g[3]] += k
        return n, context, token

    background, wanted = model(texts), model([texts[i] for i in target])
    words = len(background[2])

    def loss(m, g):
        n, context, token = m
        return -math.log((n[g] + SMOOTHING * (token[g[3]] + 1) / (token.total() + words)) / (context[g[:3]] + SMOOTHING))

    score = lambda gs: sum(loss(wanted, g) - loss(background, g) for g in gs) / len(gs) if gs else None
    return [score(grams(t)) for t in texts]


@pytest.mark.parametrize("block_bytes", [1 << 24, 1500])
def test_equals_models_in_dictionaries(spark, block_bytes):
    rng = random.Random(6)
    texts = [sentence(rng, rng.randint(1, 40)) for _ in range(50)] + [f"{i} {i * 7} {i * i}" for i in range(20)]
    texts += [None, "", "Ünï 😀 😀😀", "the", "the"]
    target = [50, 51, 52, 53, 54, 55]
    ids = spark.createDataFrame([(i, 1) for i in [*target, 50, 9999, None]], "doc_id long, text int")
    rows = sorted(cross_entropy_difference(documents(spark, texts), ids, block_bytes).collect())
    want = plain(texts, target)
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    assert [r.score for r in rows] == [w if w is None else pytest.approx(w, abs=1e-9) for w in want]
    assert max(r.score for r in rows[56:70]) < min(r.score for r in rows[:50])  # held-out numbers read like the target


@pytest.mark.parametrize("block_bytes", [1 << 24, 4])
def test_rows_without_an_id_or_with_a_shared_one(spark, block_bytes):
    texts, ids = ["the river", "a stone", "the light", "paper", None], [1, 1, None, None, None]
    chosen = spark.createDataFrame([(1,), (None,)], "doc_id long")
    rows = cross_entropy_difference(documents(spark, texts, doc_id=ids), chosen, block_bytes).collect()
    got = sorted((r.doc_id or 0, r.tokens, r.score or 0.0) for r in rows)
    want = sorted((i or 0, len(t or ""), w or 0.0) for i, t, w in zip(ids, texts, plain(texts, [0, 1])))
    assert got == [(i, n, pytest.approx(w, abs=1e-9)) for i, n, w in want]


def test_no_target_and_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long")
    assert len(cross_entropy_difference(documents(spark, ["abc", "b"], doc_id=[1, None]), none).collect()) == 2
    assert cross_entropy_difference(documents(spark, []), none).collect() == []
