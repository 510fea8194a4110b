"""Exact duplicates by composable polynomial fingerprints, confirmed byte by byte.

The fingerprint of a text is its bytes read as a polynomial at four points
modulo the prime 2**31 - 1 (124 bits), with its length.  Fingerprints compose:
those of two neighbouring chunks give that of the whole by one shift and one
addition, so a huge document is hashed in chunks, in any order or place.

Texts with equal fingerprints are then compared chunk by chunk.  A chunk is the
same in a whole group when its smallest and largest value agree, a question
that Spark answers by partial aggregates: however many copies a group has, no
task sees them together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import cut_lineage, hand_over_few_texts

PRIME = (1 << 31) - 1
#: The points at which texts are evaluated.
POINTS = (1_103_515_245, 1_664_525_013, 22_695_477, 134_775_813)
#: Bytes hashed or compared at a time.
CHUNK_BYTES = 1 << 16
MARK = ["high", "low", "n_bytes"]


def normalised(text: Column) -> Column:
    """Text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


@lru_cache(maxsize=1)
def _descending_powers() -> np.ndarray:
    """Powers of each point, the highest first, for one chunk."""
    out = np.ones((len(POINTS), CHUNK_BYTES), np.uint64)
    for row, point in zip(out, POINTS, strict=True):
        for k in range(1, CHUNK_BYTES):
            row[k] = int(row[k - 1]) * point % PRIME
    return np.ascontiguousarray(out[:, ::-1])


def chunk_fingerprint(chunk: bytes | memoryview) -> tuple[int, ...]:
    """Values of at most ``CHUNK_BYTES`` bytes as a polynomial at the four points."""
    if not len(chunk):
        return (0,) * len(POINTS)
    data = np.frombuffer(chunk, np.uint8).astype(np.uint64)
    # 2**16 products of 39 bits at most: the sums fit in 64 bits.
    return tuple(int(x) % PRIME for x in _descending_powers()[:, CHUNK_BYTES - len(data) :] @ data)


def combined(left: tuple[int, ...], right: tuple[int, ...], right_bytes: int) -> tuple[int, ...]:
    """The fingerprint of two neighbouring ranges of bytes, from theirs and the length of the right one."""
    return tuple((a * pow(p, right_bytes, PRIME) + b) % PRIME for a, b, p in zip(left, right, POINTS, strict=True))


def fingerprint(text: bytes | memoryview) -> tuple[int, ...]:
    """The fingerprint of a text of any length."""
    whole = chunk_fingerprint(text[:CHUNK_BYTES])
    for at in range(CHUNK_BYTES, len(text), CHUNK_BYTES):
        chunk = text[at : at + CHUNK_BYTES]
        whole = combined(whole, chunk_fingerprint(chunk), len(chunk))
    return whole


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [memoryview(t.as_buffer()) for t in batch["text"]]
        points = [fingerprint(t) for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_sha256"], pa.array([a << 31 | b for a, b, _, _ in points], pa.int64()),
             pa.array([c << 31 | d for _, _, c, d in points], pa.int64()), pa.array(map(len, texts), pa.int64())],
            names=["doc_id", "text_sha256", *MARK])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts as rows of one chunk each, under their fingerprint."""
    for batch in batches:
        for row in range(batch.num_rows):  # one text at a time, so that memory holds little more than the longest
            text = batch["text"][row].as_buffer()
            nth = range(0, text.size, CHUNK_BYTES)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([batch[c][row].as_py()] * len(nth), pa.int64()) for c in MARK), pa.array(nth, pa.int64()),
                 pa.array([text.slice(k, min(CHUNK_BYTES, text.size - k)).to_pybytes() for k in nth], pa.binary())],
                names=[*MARK, "at", "chunk"])


def unequal_groups(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """Fingerprints that belong to more than one text, by comparing the texts chunk by chunk; columns as in ``MARK``."""
    shared = marks.groupBy(*MARK).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    again = marks.join(shared, MARK, "left_semi").select(F.col("doc_id").alias("_id"), "text_sha256", *MARK).distinct()
    suspects = texts.join(again, texts["doc_id"].eqNullSafe(again["_id"]) & (texts["text_sha256"] == again["text_sha256"]))
    return (
        suspects.select(*MARK, "text")
        .mapInArrow(_chunks, "high long, low long, n_bytes long, at long, chunk binary")
        .groupBy(*MARK, "at")
        .agg(F.min("chunk").alias("_least"), F.max("chunk").alias("_most"))
        .where("_least != _most")
        .select(*MARK)
        .distinct()
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every row, the document that stays for its text.

    Texts are equal when they are identical after every run of ASCII white space
    became one space; null counts as empty, and empty texts equal each other.
    Columns: doc_id, keep_id (the smallest doc_id of the equal texts), group_size
    (rows with that text), kept (true for one row of each group), text_sha256 (of
    the normalised text).  Rows that repeat a doc_id are rows of their own: of those
    that also share the text, one is kept.  Rows without an id come after all ids,
    so one stays, with a null keep_id, only where no row with an id has the text.
    An empty table gives an empty result.  Other columns are ignored.

    Should texts with one fingerprint ever differ, their group is split by SHA-256.
    """
    hand_over_few_texts(docs.sparkSession)
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised(F.col("text")).alias("text"))
    texts = text.select("doc_id", F.sha2("text", 256).alias("text_sha256"), F.col("text").cast("binary").alias("text"))
    marks = cut_lineage(texts.mapInArrow(_mark, "doc_id long, text_sha256 string, high long, low long, n_bytes long"))
    unequal = unequal_groups(texts, marks).withColumn("_unequal", F.lit(True))
    keyed = marks.join(unequal, MARK, "left").withColumn(
        "_part", F.when(F.col("_unequal"), F.col("text_sha256")).otherwise("")).drop("_unequal")
    groups = keyed.groupBy(*MARK, "_part").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    first = F.row_number().over(Window.partitionBy("doc_id", *MARK, "_part").orderBy("text_sha256")) == 1
    named = keyed.join(groups, [*MARK, "_part"]).withColumn("_own", F.col("doc_id").eqNullSafe(F.col("keep_id")))
    return named.withColumn("kept", F.col("_own") & first).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
