"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models are trained alike: same order, smoothing and vocabulary, one
on the target documents, one on the whole corpus as background.  A document's
score is its mean loss per token under the target model minus that under the
background model: the lower, the more it reads like the target.

Tokens are characters, so the vocabulary is the Basic Multilingual Plane (other
characters share one code) and four tokens fit a 64-bit number exactly.  Counts
cover every document.  They are combined per block of documents before they are
shuffled, the models stay distributed tables, and each block gets back the loss
differences of just the n-grams it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.blocks import block_count, block_of, place_of, text_blocks
from loglens.session import cut_lineage

#: Text bytes per block: n-grams are shuffled once per block that has them.
BLOCK_BYTES = 16 << 20
#: Characters counted or scored at a time.
PIECE_CHARS = 1 << 20
#: Weight, in tokens, of the single-token model that smooths each context.
SMOOTHING = 20.0


def _pieces(texts: Iterator[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """4-grams ending at each character (three starts before a text), and which text they are of, piece by piece."""
    grams, of, waiting = [], [], 0
    for i, text in enumerate(texts):
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
        codes = np.concatenate((np.zeros(3, np.uint64), np.minimum(codes, 0xFFFF).astype(np.uint64)))
        grams.append(codes[:-3] << 48 | codes[1:-2] << 32 | codes[2:-1] << 16 | codes[3:])
        of.append(np.full(len(codes) - 3, i))
        waiting += len(codes)
        if waiting > PIECE_CHARS:
            yield np.concatenate(grams), np.concatenate(of)
            grams, of, waiting = [], [], 0
    if grams:
        yield np.concatenate(grams), np.concatenate(of)


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the counts of equal keys."""
    if not keys:
        return np.zeros(0, np.uint64), np.zeros((0, 2), np.int64)
    unique, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros((len(unique), 2), np.int64)
    np.add.at(total, at, np.concatenate(counts))
    return unique, total


def _count(texts: pa.Table, target: pa.Table) -> pa.Table:
    """N-grams of a block, with their counts in all its documents and in its target documents."""
    wanted = set(target["doc_id"].to_pylist()) if target.num_rows else set()
    inside = np.array([d in wanted for d in texts["doc_id"].to_pylist()], bool) if texts.num_rows else np.zeros(0, bool)
    keys, counts = [], []
    for grams, of in _pieces(t.as_py().decode() for t in texts["text"]) if texts.num_rows else ():
        for column, part in enumerate((grams, grams[inside[of]])):
            unique, n = np.unique(part, return_counts=True)
            both = np.zeros((len(unique), 2), np.int64)
            both[:, column] = n
            keys.append(unique)
            counts.append(both)
    key, total = _merged(keys, counts)
    block = texts["block"][0].as_py() if texts.num_rows else 0
    return pa.table({
        "block": pa.array(np.full(len(key), block, np.int32)), "gram": pa.array(key.view(np.int64)),
        "n": pa.array(total[:, 0]), "n_target": pa.array(total[:, 1])})


def _score(texts: pa.Table, known: pa.Table) -> pa.Table:
    """Mean loss difference of each document of a block."""
    n = texts.num_rows
    total, tokens = np.zeros(n), np.zeros(n, np.int64)
    if n and known.num_rows:
        order = np.argsort(known["gram"].to_numpy().view(np.uint64))
        gram, difference = known["gram"].to_numpy().view(np.uint64)[order], known["difference"].to_numpy()[order]
        for grams, of in _pieces(t.as_py().decode() for t in texts["text"]):
            total += np.bincount(of, difference[np.searchsorted(gram, grams)], n)
            tokens += np.bincount(of, minlength=n)
    ids = texts["doc_id"] if n else pa.array([], pa.int64())
    score = [t / k if k else None for t, k in zip(total.tolist(), tokens.tolist(), strict=True)]
    return pa.table({"doc_id": ids, "tokens": pa.array(tokens), "score": pa.array(score, pa.float64())})


def loss_differences(counts: DataFrame) -> DataFrame:
    """Loss of each n-gram's last token under the target model less that under the background model; columns gram, difference."""
    grams = counts.groupBy("gram").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target"))
    grams = grams.withColumn("context", F.shiftrightunsigned("gram", 16)).withColumn("token", F.col("gram").bitwiseAND(0xFFFF))
    contexts = grams.groupBy("context").agg(F.sum("n").alias("c"), F.sum("n_target").alias("c_target"))
    single = grams.groupBy("token").agg(F.sum("n").alias("t"), F.sum("n_target").alias("t_target"))
    size = single.agg(F.count(F.lit(1)).alias("words"), F.sum("t").alias("t"), F.sum("t_target").alias("t_target")).first()

    def loss(gram: str, context: str, token: str) -> Column:
        alone = (F.col(token) + 1) / F.lit((size[token] or 0) + size["words"])
        return -F.log((F.col(gram) + SMOOTHING * alone) / (F.col(context) + SMOOTHING))

    # At most 65,536 tokens: the vocabulary is that large.
    return grams.join(contexts, "context").join(F.broadcast(single), "token").select(
        "gram", (loss("n_target", "c_target", "t_target") - loss("n", "c", "t")).alias("difference"))


def cross_entropy_difference(docs: DataFrame, target: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every document of ``docs`` against the documents whose doc_id is in ``target``.

    Columns: doc_id, tokens, score (mean loss difference per token in nats; the
    lower, the closer to the target).  Null and empty texts have no token and a null
    score.  Every row is counted and scored, also without an id or with a repeated one.  Ids of ``target`` that ``docs`` lacks, null ids and repeated ids do no
    harm; without any target document the target model is uniform.  An empty table
    gives an empty result.  Other columns are ignored.
    """
    blocks = block_count(docs, block_bytes)
    texts = text_blocks(docs, blocks, by_id=True).drop("place")
    chosen = target.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    chosen = chosen.withColumn("block", block_of(place_of("doc_id"), blocks))
    counts = cut_lineage(
        texts.groupBy("block").cogroup(chosen.groupBy("block")).applyInArrow(_count, "block int, gram long, n long, n_target long"))
    known = counts.select("block", "gram").join(loss_differences(counts), "gram")
    return texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_score, "doc_id long, tokens long, score double")
