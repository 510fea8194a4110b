"""Exact duplicates, held against grouping by the normalised text itself."""

from __future__ import annotations

import hashlib
import random
import re

from corpus import documents, sentence
from loglens.llm import exact_dedup
from loglens.llm.exact_dedup import chunk_fingerprint, combined, exact_duplicates, fingerprint


def plain(texts):
    seen, out = {}, []
    for i, t in enumerate(texts):
        key = re.sub("[\x20\x09-\x0d]+", " ", t or "")
        seen.setdefault(key, []).append(i)
        out.append(key)
    return [(i, seen[k][0], len(seen[k]), seen[k][0] == i, hashlib.sha256(k.encode()).hexdigest()) for i, k in enumerate(out)]


def corpus():
    rng = random.Random(2)
    base = [sentence(rng, rng.randint(1, 30)) for _ in range(30)]
    long = sentence(rng, 30_000)
    return [*base, base[4].replace(" ", "\n\t "), base[4], base[5].upper(), None, "", " ", " ", "\t\r\n", long, long + "x", long, *[base[1]] * 20]


def test_equals_grouping_by_text(spark):
    texts = corpus()
    assert sorted(tuple(r) for r in exact_duplicates(documents(spark, texts)).collect()) == plain(texts)


def test_texts_with_one_fingerprint_are_still_told_apart(spark, monkeypatch):
    marks = exact_dedup._mark

    def colliding(batches):
        import pyarrow as pa

        for b in marks(batches):
            zero = pa.array([0] * b.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays([b[0], b[1], zero, zero, zero], names=b.schema.names)

    monkeypatch.setattr(exact_dedup, "_mark", colliding)
    texts = corpus()
    assert sorted(tuple(r) for r in exact_duplicates(documents(spark, texts)).collect()) == plain(texts)


def test_fingerprints_compose():
    data = random.Random(0).randbytes(200_000)
    for cut in (0, 1, 65_536, 150_000, 200_000):
        assert combined(fingerprint(data[:cut]), fingerprint(data[cut:]), 200_000 - cut) == fingerprint(data)
    assert chunk_fingerprint(b"ab") != chunk_fingerprint(b"ba")


def test_empty_table_repeated_rows_and_missing_ids(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []
    rows = exact_duplicates(documents(spark, ["a", "a", "b", "b", "c"], doc_id=[3, 3, None, None, None])).collect()
    assert [(r.doc_id, r.keep_id, r.group_size) for r in rows if r.kept and r.doc_id] == [(3, 3, 2)]
    assert sum(r.kept for r in rows) == 3
