"""Syncmer anchors, held against a plain loop over all runs of words."""

from __future__ import annotations

import random
from itertools import accumulate

from pyspark.sql import functions as F

from corpus import documents, sentence
from loglens.llm.syncmers import anchor_marks, anchors, fingerprint_documents, likeness, shared_passages


def test_anchors_are_runs_with_their_smallest_inner_run_at_an_edge(spark):
    rng = random.Random(1)
    texts = [sentence(rng, n) for n in (1, 2, 4, 5, 5, 5, 6, 7, 60, 300)] + ["a " * 40]
    pairs = {(a, b) for t in texts for a, b in zip(t.split(), t.split()[1:])}
    table = spark.createDataFrame(sorted(pairs), "a string, b string")
    hashed = {(r.a, r.b): r.h for r in table.select("a", "b", F.xxhash64(F.xxhash64("a"), F.xxhash64("b")).alias("h")).collect()}
    for r in documents(spark, texts).select("text", anchors(F.col("text")).alias("found"), anchor_marks(F.col("text")).alias("marks")).collect():
        words = r.text.split()
        runs = [hashed[p] for p in zip(words, words[1:])]
        want = [i for i in range(len(words) - 4) if min(runs[i : i + 4]) in (runs[i], runs[i + 3])]
        assert [a.at for a in r.found] == (want or [0])
        # Distances fit in the lower bits of the marks and lead back to every position.
        assert list(accumulate(m & 3 for m in r.marks)) == [a.at for a in r.found]


def test_anchors_of_a_passage_do_not_depend_on_its_surroundings(spark):
    rng = random.Random(2)
    passage = sentence(rng, 50)
    rows = documents(spark, [passage, f"a b c d e {passage} f g"]).select(anchors(F.col("text")).alias("found")).collect()
    inner = [(a.at, a.hash) for a in rows[0].found]
    assert inner and set(inner) <= {(a.at - 5, a.hash) for a in rows[1].found}


def test_likeness_of_edited_equal_and_other_texts(spark):
    rng = random.Random(3)
    text = " ".join(f"{rng.randrange(10**6)}" for _ in range(2000)).split()
    edited, other = " ".join(text[:1500] + [f"x{w}" for w in text[1500:]]), " ".join(f"y{w}" for w in text)
    docs = fingerprint_documents(documents(spark, [" ".join(text), edited, other, " ".join(text)]))
    rows = {r.doc_id: r for r in docs.collect()}
    assert rows[0].fingerprint == rows[3].fingerprint
    pairs = docs.alias("a").crossJoin(docs.alias("b")).select(
        F.col("a.doc_id"), F.col("b.doc_id"), likeness(F.col("a.marks"), F.col("b.marks"))).collect()
    near = {(a, b): x for a, b, x in pairs}
    assert abs(near[0, 1] - 0.6) < 0.05 and near[0, 2] == 0 and near[0, 3] == 1.0


def test_odd_texts(spark):
    docs = documents(spark, [None, "", " \n", "漢字かな交じり", "one"]).withColumn("Fingerprint", F.lit("old"))
    rows = {r.doc_id: r.fingerprint for r in fingerprint_documents(docs).collect()}
    assert [rows[i] for i in range(3)] == [""] * 3 and len(rows[3]) % 8 == 0 and len(rows[4]) == 8
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_a_passage_that_two_long_texts_share_is_found_with_its_place(spark):
    rng = random.Random(4)
    text = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    passage = text(60)
    left, right = f"{text(12_000)} {passage} {text(8_000)}", f"{text(3_000)} {passage} {text(17_000)}"
    rows = {r.doc_id: r.marks for r in fingerprint_documents(documents(spark, [left, right, text(20_000), None])).collect()}
    pairs = [(0, rows[0], 1, rows[1]), (0, rows[0], 2, rows[2]), (None, rows[0], None, rows[1]), (0, rows[0], 3, rows[3])]
    table = spark.createDataFrame(pairs, "left_id long, left_marks array<int>, right_id long, right_marks array<int>")
    found = shared_passages(table).collect()
    assert {(r.left_id, r.right_id) for r in found} == {(0, 1), (None, None)} and len(found) == 2
    for r in found:
        assert 12_000 <= r.left_start <= 12_003 and r.left_start - r.right_start == 9_000 and 54 <= r.words <= 60
    assert table.select(likeness(F.col("left_marks"), F.col("right_marks"))).first()[0] > 0
    assert shared_passages(table.limit(0)).collect() == []
