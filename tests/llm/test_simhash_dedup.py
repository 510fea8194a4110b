"""SimHash groups, held against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from corpus import documents, sentence
from loglens.llm.simhash_dedup import _forest, _keys, fingerprints, golay_indices, near_duplicates


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(bits, most=3):
    label = list(range(len(bits)))
    changed = True
    while changed:
        changed = False
        for i in range(len(bits)):
            for j in range(len(bits)):
                if bin(bits[i] ^ bits[j]).count("1") <= most and label[j] > label[i]:
                    label[j], changed = label[i], True
    return label


def test_equals_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    texts = [sentence(rng, rng.randint(1, 90)) for _ in range(40)]
    long = sentence(rng, 800).split(" ")
    for _ in range(40):  # near copies with one or two words changed
        copy = list(long)
        for _ in range(rng.randint(0, 2)):
            copy[rng.randrange(800)] = rng.choice(["rock", "Éé", "tree"])
        texts.append(" ".join(copy))
    texts += [None, "", " \t\n", "one", "One", "a b", texts[0], texts[0].upper(), "x y z w", "Ünder ÄÖ b c"]
    got = near_duplicates(documents(spark, texts)).collect()
    assert len(got) == len(texts)
    bits = [plain_fingerprint(t) for t in texts]
    assert {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in got} == dict(enumerate(bits))
    assert [r.component_id for r in sorted(got)] == groups(bits)


def test_every_pair_within_three_bits_meets():
    import pyarrow as pa

    rng = random.Random(8)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(1, 3)):
            b ^= 1 << bit
        batch = pa.RecordBatch.from_arrays(
            [pa.array(np.array([a, b], np.uint64).view(np.int64))], names=["fingerprint"])
        keys = next(_keys(iter([batch]))).to_pandas()
        first, second = (set(keys.key[keys.fingerprint == x]) for x in batch["fingerprint"].to_pylist())
        assert first & second


def test_golay_neighbours_share_an_index():
    words = np.random.default_rng(0).integers(0, 1 << 23, 2000)
    nearest, _ = golay_indices(words)
    for bit in range(23):
        _, near = golay_indices(words ^ (1 << bit))
        assert (near == nearest[:, None]).any(axis=1).all()


def test_forest_keeps_groups_of_a_chain():
    bits = np.array([0, 0b111, 0b111111, 0xFFFF << 40, 0b111111111], np.uint64)
    a, b = _forest(bits, 3)
    assert len(a) == 3 and set(a) | set(b) == {0, 1, 2, 4}


def test_empty_table_and_odd_rows(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
    rows = near_duplicates(documents(spark, ["same text here", "same text here", "same text here"], doc_id=[4, 4, None])).collect()
    assert sorted(((r.doc_id, r.component_id) for r in rows), key=str) == [(4, 4), (4, 4), (None, 4)]
    with pytest.raises(ValueError):
        near_duplicates(documents(spark, ["a"]), most_bits=4)
    assert fingerprints(documents(spark, ["a"])).columns == ["doc_id", "text_hash", "fingerprint"]


def test_rows_without_an_id_or_with_a_shared_one_are_told_apart(spark):
    rng = random.Random(11)
    a, b, c = (sentence(rng, 50) for _ in range(3))
    rows = near_duplicates(documents(spark, [a, b, c, a, c, None], doc_id=[7, 7, None, None, None, None])).collect()
    found = sorted(((r.doc_id, r.component_id, r.kept) for r in rows), key=str)
    assert found == sorted([(7, 7, True), (7, 7, True), (None, None, True), (None, 7, False), (None, None, True), (None, None, True)], key=str)
