"""Small corpora that the tests make up, odd rows included."""

from __future__ import annotations

import random

WORDS = "the of and river stone light over under morning paper quiet signal harbour window garden letter".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ly", "ing"]) for _ in range(n))


def documents(spark, texts, **columns):
    """A table like the documents table, one row per text, with made-up values in the other columns."""
    n = len(texts)
    lang, source = columns.get("lang", ["en"] * n), columns.get("source", ["src0"] * n)
    ids = columns.get("doc_id", range(n))
    rows = [(i, t, a, s, None if t is None else len(t)) for i, t, a, s in zip(ids, texts, lang, source, strict=True)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
