"""Near duplicates by SimHash fingerprints, found with Golay-code fuzzy hashing.

A fingerprint is 64 bits.  Comparing all pairs is out of the question, so each
fingerprint is cut into three segments of at most 23 bits, and each segment is
decoded with the binary Golay code: every 23-bit word lies within 3 bits of
exactly one codeword.  A word and any neighbour at distance 1 share a codeword
when one of them lists the codewords of all words within one bit (one to six).

Two fingerprints that differ in at most 3 bits have at least two segments that
differ in at most one bit each (pigeonhole), so they meet under the codeword
indices of some pair of segments.  Fingerprints that meet are verified on all
64 bits, and links join into components.

Copies never multiply the work: equal fingerprints become one node before
anything is compared, and a bucket returns a spanning forest of its links, not
its pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.components import connected_components
from loglens.session import cut_lineage, hand_over_few_texts

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, a generator of the (23, 12) Golay code.
GENERATOR = 0b101011100011
#: Offset and width of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: The pigeonhole argument above holds up to this many differing bits.
MOST_BITS = 3
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
UPPER_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def simhash(text: bytes, shingle: int) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of all word shingles of UTF-8 text; 0 without words."""
    words = WORD.findall(text.translate(UPPER_TO_LOWER))
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(line, 42)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-shingle] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], 42) for a, b in zip(starts.tolist(), ends[shingle - 1 :].tolist(), strict=True)]
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[k : k + (1 << 16)], ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def text_hash(text: Column) -> Column:
    """Tells texts apart that share a document id, or have none; null text counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Columns doc_id, text_hash, fingerprint (the 64 bits as a signed long), for every row; null text counts as empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [simhash(t.as_buffer().to_pybytes(), shingle) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(np.array(bits, np.uint64).view(np.int64))],
                names=["doc_id", "text_hash", "fingerprint"])

    hand_over_few_texts(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_hash(F.col("text")).alias("text_hash"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(scan, "doc_id long, text_hash long, fingerprint long")


def _remainder(word: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words, as polynomials over GF(2), by the generator."""
    for bit in range(22, 10, -1):
        word = np.where(word >> bit & 1, word ^ (GENERATOR << (bit - 11)), word)
    return word


@lru_cache(maxsize=1)
def _errors() -> np.ndarray:
    """By remainder: the error patterns to the nearest codewords of a word and of its 23 neighbours (six, repeats included)."""
    patterns = np.array([sum(1 << b for b in c) for n in range(4) for c in combinations(range(23), n)])
    nearest = np.zeros(2048, np.int64)
    nearest[_remainder(patterns)] = patterns  # a perfect code: each remainder has exactly one pattern
    flips = np.concatenate(([0], 1 << np.arange(23)))
    table = nearest[np.arange(2048)[:, None] ^ _remainder(flips)] ^ flips
    return np.array([np.resize(np.unique(row), 6) for row in table])


def _nearest_errors() -> np.ndarray:
    """By remainder: the error pattern to the one nearest codeword, which has the fewest bits."""
    errors = _errors()
    return errors[np.arange(len(errors)), np.bitwise_count(errors).argmin(axis=1)]


def golay_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of 23-bit words: the 12-bit index of the nearest codeword, and those of all words within one bit (n x 6)."""
    rest = _remainder(words)
    return (words ^ _nearest_errors()[rest]) >> 11, (words[:, None] ^ _errors()[rest]) >> 11


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket keys of each fingerprint: for a pair of segments, near indices of one with the nearest of the other."""
    for batch in batches:
        for part in (batch.slice(k, 20_000) for k in range(0, batch.num_rows, 20_000)):
            bits = part["fingerprint"].to_numpy().view(np.uint64)
            codes = [
                golay_indices((bits >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64)) for at, width in SEGMENTS
            ]
            keys, row = [], []
            for pair, (i, j) in enumerate(combinations(range(3), 2)):
                # One side lists near indices of segment i, the other those of segment j: both sides are in each bucket.
                for near, exact, shift in ((codes[i][1], codes[j][0], 0), (codes[j][1], codes[i][0], 12)):
                    keys.append((pair << 24 | near << shift | exact[:, None] << (12 - shift)).ravel())
                    row.append(np.repeat(np.arange(len(bits)), near.shape[1]))
            both = np.unique(np.concatenate(keys) << 20 | np.concatenate(row))
            yield pa.RecordBatch.from_arrays(
                [pa.array(both >> 20), part["fingerprint"].take(pa.array(both & 0xFFFFF))], names=["key", "fingerprint"])


def _forest(bits: np.ndarray, most: int) -> tuple[list[int], list[int]]:
    """Links of a spanning forest over fingerprints that differ in at most ``most`` bits."""
    a, b = [], []
    left = np.arange(len(bits))
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            near = np.bitwise_count(bits[left] ^ bits[at]) <= most
            if near.any():
                found = left[near]
                a += [at] * len(found)
                b += found.tolist()
                front += found.tolist()
                left = left[~near]
    return a, b


def _links(most: int):
    """Over rows sorted by key: verified links inside each bucket."""

    def links_of(key: np.ndarray, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
        edges = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key))
        size = np.diff(edges)
        pairs = [np.zeros((2, 0), np.uint64)]
        two = edges[:-1][size == 2]  # most buckets with anything in common hold two
        two = two[np.bitwise_count(bits[two] ^ bits[two + 1]) <= most]
        pairs.append(np.stack([bits[two], bits[two + 1]]))
        for at, n in zip(edges[:-1][size > 2], size[size > 2], strict=True):
            a, b = _forest(bits[at : at + n], most)
            pairs.append(np.stack([bits[at + np.array(a, int)], bits[at + np.array(b, int)]]))
        found = np.concatenate(pairs, axis=1).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["a", "b"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def columns() -> list[np.ndarray]:
            t = pa.Table.from_batches(waiting)
            return [t["key"].to_numpy(), t["fingerprint"].to_numpy().view(np.uint64)]

        for batch in batches:
            if not batch.num_rows:
                continue
            key = batch["key"].to_numpy()
            cut = int(np.searchsorted(key, key[-1]))  # the last bucket may go on in the next batch
            if cut or (waiting and waiting[-1]["key"][-1].as_py() != key[-1]):
                waiting.append(batch.slice(0, cut))
                yield from links_of(*columns())
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield from links_of(*columns())

    return scan


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """Each document's fingerprint and the group of near duplicates it belongs to.

    Columns: doc_id, text_hash, fingerprint (signed long), component_id (the smallest
    doc_id reachable over fingerprints that differ in at most ``most_bits`` bits, 3 at
    most), kept (true for the document that stays of its group: the one with that id,
    and of several the one with the smallest text_hash; rows repeated in full are all
    marked).  A text with fewer words than a shingle is hashed whole; null and empty
    texts and texts of white space have fingerprint 0 and are linked like any other.
    Every row comes back.  Rows without an id are linked as well and come after all
    ids: a group of such rows alone has a null component_id, and one text of it stays.
    An empty table gives an empty result.  Other columns are ignored.

    A bucket holds different fingerprints only, 8 bytes each, so its size follows the
    variety of near copies, not their number.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be 0 to {MOST_BITS}")
    marks = cut_lineage(fingerprints(docs, shingle))
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    nodes = marks.groupBy("fingerprint").agg(F.min(own).alias("_first"))
    links = (
        nodes.select("fingerprint")
        .mapInArrow(_keys, "key long, fingerprint long")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_links(most_bits), "a long, b long")
    )
    linked = connected_components(links, "a", "b")
    named = nodes.join(linked, nodes["fingerprint"] == linked["node"], "left").select(
        F.col("fingerprint").alias("_bits"), F.coalesce("component", "fingerprint").alias("_group"), "_first")
    firsts = named.groupBy("_group").agg(F.min("_first").alias("_first"))
    groups = named.drop("_first").join(firsts, "_group")
    return marks.join(groups, marks["fingerprint"] == groups["_bits"]).select(
        "doc_id", "text_hash", "fingerprint", F.col("_first.doc_id").alias("component_id"), (own == F.col("_first")).alias("kept"))
