"""Mixing: the drawn numbers equal a plain inversion, and shares meet their targets."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from corpus import documents
from loglens.llm.mixing import mix_sources, repetition_rates


def inverse(u, mean):
    k, p = 0, math.exp(-mean)
    total = p
    while total <= u:
        k += 1
        p *= mean / k
        total += p
    return k


def test_counts_equal_plain_inversion(spark):
    docs = documents(spark, ["t"] * 900, source=["a", "b", None] * 300)
    rates = spark.createDataFrame([("a", 0.3), ("b", 2.5), (None, 20.0)], "source string, rate double")
    got = {r.doc_id: r["count"] for r in mix_sources(docs, rates, seed=9).groupBy("doc_id").count().collect()}
    hashes = docs.select("doc_id", F.xxhash64(F.lit(9), F.lit(1), "doc_id", F.lit(None).cast("string")).alias("h")).collect()
    for r in hashes:
        u = ((r.h & (1 << 64) - 1) >> 11) / 2**53
        assert got.get(r.doc_id, 0) == inverse(u, (0.3, 2.5, 20.0)[r.doc_id % 3])


def test_shares_meet_target_weights(spark):
    docs = documents(spark, ["t"] * 20_000, source=["big"] * 17_000 + ["mid"] * 2_950 + ["tiny"] * 50)
    weights = spark.createDataFrame([("big", 1.0), ("mid", 2.0), ("tiny", 1.0), ("none", 5.0)], "source string, weight double")
    got = {r.source: r["count"] for r in mix_sources(docs, repetition_rates(docs, weights)).groupBy("source").count().collect()}
    assert got == {"big": pytest.approx(5000, rel=0.05), "mid": pytest.approx(10_000, rel=0.05), "tiny": pytest.approx(5000, rel=0.05)}


def test_weights_by_size(spark):
    docs = documents(spark, ["t"] * 100, source=["a"] * 90 + ["b"] * 10)
    assert {round(r.rate, 9) for r in repetition_rates(docs, power=1).collect()} == {1.0}
    assert {r.source: round(r.rate * (90 if r.source == "a" else 10)) for r in repetition_rates(docs, power=0).collect()} == {"a": 50, "b": 50}


def test_odd_rows_and_columns(spark):
    docs = documents(spark, ["x", "x", None, "", "y"], doc_id=[1, 1, None, None, 2]).withColumn("repetition", F.lit("old"))
    rates = spark.createDataFrame([("src0", 40.0), ("other", -1.0)], "source string, rate double")
    rows = mix_sources(docs, rates).collect()
    assert {(r.doc_id, r.text) for r in rows} == {(1, "x"), (None, None), (None, ""), (2, "y")}
    assert set(rows[0].asDict()) == {"doc_id", "text", "lang", "source", "n_chars", "repetition"}
    empty = documents(spark, [])
    assert mix_sources(empty, repetition_rates(empty)).collect() == []
