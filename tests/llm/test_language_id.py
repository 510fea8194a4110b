"""Language identification: held-out accuracy, and defined answers for odd texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus import documents, sentence
from loglens.llm import language_id
from loglens.llm.language_id import identify_languages, ngram_counts, train


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_languages(docs.where(held_out), train(docs.where(~held_out)))
    known = found.where("lang_pred != 'und'")
    assert known.where("lang_pred = lang").count() / known.count() > 0.97
    assert found.where("score < 0 OR score > 1 OR score IS NULL").isEmpty()


def test_odd_texts_and_columns(spark):
    docs = documents(
        spark, ["the the the", "der die das", None, "", "12 !?", "the", "A", "der", None], lang=["en", "de", "en", None, "fr", None, None, None, "de"])
    model = train(docs)
    assert model.languages == ["de", "en", "fr"]
    rows = identify_languages(docs.withColumn("score", F.lit("old")), model).collect()
    got = {r.doc_id: r.lang_pred for r in rows}
    assert rows[0].score > 0.5
    assert [got[i] for i in (0, 1, 2, 3, 4, 5, 7)] == ["en", "de", "und", "und", "und", "en", "de"]


def test_no_labels_and_empty_tables(spark):
    docs = documents(spark, ["the river"], lang=[None])
    assert [tuple(r)[-2:] for r in identify_languages(docs, train(docs)).collect()] == [("und", 0.0)]
    assert identify_languages(documents(spark, []), train(docs)).collect() == []


def test_training_is_bounded(spark):
    docs = documents(spark, [f"text number {'x' * i}" for i in range(200)])
    assert len(train(docs, max_documents=50).languages) == 1
    with pytest.raises(ValueError):
        train(documents(spark, ["a", "b"], lang=["x", "y"]), max_languages=1)


def test_rare_languages_stay_in_a_bounded_sample(spark):
    rare = {"de": "der die das", "fr": "le la les", "it": "gli uno", "pl": "przez jest", "sv": "och att"}
    texts = [f"the text {'x' * i}" for i in range(400)] + list(rare.values())
    model = train(documents(spark, texts, lang=["en"] * 400 + list(rare)), max_documents=60)
    assert model.languages == sorted(["en", *rare])
    assert [lang for lang, _ in model.predict(rare.values())] == list(rare)
    assert np.exp(model.prior) == pytest.approx([1 / 405, 400 / 405] + [1 / 405] * 4)


def test_pieces_of_a_long_text_add_up(monkeypatch):
    text = "the quiet river, and the morning light " * 20
    whole = ngram_counts(text)
    monkeypatch.setattr(language_id, "PIECE_CHARS", 100)
    _, pieces = ngram_counts(text)
    assert abs(pieces.sum() - whole[1].sum()) <= 2 * len(text) // 100
    assert np.all(whole[1] > 0)


def test_batches_equal_plain_naive_bayes(spark, monkeypatch):
    monkeypatch.setattr(language_id, "BATCH_COUNTS", 100)  # so that several products are needed
    rng = random.Random(5)
    texts = [sentence(rng, 12)[::step] for _ in range(30) for step in (1, -1)]
    langs = ["forth", "back"] * 30
    model = train(documents(spark, texts[:40], lang=langs[:40]))

    grams = lambda text: Counter(dict(zip(*(x.tolist() for x in ngram_counts(text)), strict=True)))
    seen = {lang: sum((grams(t) for t, x in zip(texts[:40], langs) if x == lang), Counter()) for lang in ("back", "forth")}
    mixed = [t[:15] + u[:15] for t, u in zip(texts[40:], texts[41:])]
    odd = [None, "", "12 !?"]
    for text, (lang, score) in zip([*mixed, *odd], model.predict([*mixed, *odd]), strict=True):
        if text in odd:
            assert (lang, score) == ("und", 0.0)
            continue
        log = {
            x: math.log(0.5) + sum(k * math.log((c[g] + 0.5) / (c.total() + 0.5 * language_id.BUCKETS)) for g, k in grams(text).items())
            for x, c in seen.items()
        }
        assert lang == max(log, key=log.get)
        assert score == pytest.approx(1 / sum(math.exp(v - log[lang]) for v in log.values()))
