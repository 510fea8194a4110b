"""The pipeline's stages on small corpora: what goes, what stays, and odd rows."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from corpus import documents, sentence


def test_stages_keep_clean_documents_and_drop_the_others(spark):
    rng = random.Random(3)
    texts = [sentence(rng, 60) for _ in range(30)]
    copies = [texts[0], texts[1].replace(" ", "  "), texts[0]]
    odd = [None, "", "12 34 !!", texts[2]]
    docs = documents(spark, [*texts, *copies, *odd], doc_id=[*range(36), None]).withColumn("_key", F.lit("own"))
    docs = docs.unionByName(docs.where("doc_id = 5"))  # a repeated row
    known = pipeline.keep_identified(spark, docs, "")
    assert sorted(r.doc_id for r in known.collect() if r.doc_id is not None) == sorted([*range(33), 5])
    unique = pipeline.drop_exact_copies(spark, known.drop("_key"), "")
    assert sorted(r.doc_id for r in unique.collect()) == list(range(30))
    near = pipeline.drop_near_copies(spark, known.drop("_key"), "")
    assert sorted(r.doc_id for r in near.collect()) == list(range(30))
    mixed = pipeline.mix_to_weights(spark, near, "")
    assert mixed.columns == near.columns and mixed.count() > 10
    assert pipeline.pack_sequences(spark, mixed, "").count() >= mixed.count()


def test_different_texts_stay_whatever_their_ids(spark):
    rng = random.Random(4)
    texts = [sentence(rng, 60) for _ in range(4)]
    docs = documents(spark, [*texts, texts[0], texts[3]], doc_id=[1, 1, None, None, 2, None])
    for stage in (pipeline.drop_exact_copies, pipeline.drop_near_copies):
        assert sorted(r.text for r in stage(spark, docs, "").collect()) == sorted(texts)


def test_empty_table_passes_all_stages(spark):
    docs = documents(spark, [])
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.collect() == []


@pytest.mark.parametrize("name", ["language", "exact copies", "near copies", "packing"])
def test_workers_get_few_megabytes_of_text_at_a_time(spark, name):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(key)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    try:
        dict(pipeline.STAGES)[name](spark, documents(spark, ["a few words", "some other words"]), "")
        texts = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("word "), 20_000).alias("text"))  # 30 MB
        found = [r["size"] for r in texts.mapInArrow(sizes, "size long").collect()]
        assert sum(found) >= 30_000_000 and max(found) < 5_000_000
    finally:
        spark.conf.unset(key)
