"""Pack tokenised documents into training sequences with little padding.

Shortest-pack-first histogram packing (Krell et al., "Efficient Sequence
Packing without Cross-contamination", 2021): only the histogram of lengths is
packed, longest lengths first, each into the shortest packs so far.  The result
is a list of patterns with their counts.  Its size depends on the sequence
length, not on the number of documents, so it is computed in one place and
joined back to the documents by their rank among those of equal length.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import hand_over_few_texts, stored

SEQUENCE_TOKENS = 2048
#: Parts of texts whose token ids a worker remembers (about 150 bytes each); beyond that it forgets those not seen lately.
REMEMBERED_PARTS = 400_000
#: Rows of one length that are ranked together; more are dealt into several parts.
RANKED_ROWS = 50_000
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


#: Runs of letters (with what an apostrophe adds), digits, and runs of other signs.
PART = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)*|'[^\W\d_]+|\d|(?:[^\w\s]|_)+")
#: Separators that white space in ``PART`` covers and a tokenizer's may not.
CONTROL = re.compile("[\x1c-\x1f]")


#: Characters above U+FFFF, which few texts have.
HIGH = re.compile("[\U00010000-\U0010ffff]")


def _unassigned(top: int) -> Iterator[str]:
    """Ranges of the code points up to ``top`` that Python knows no character for."""
    for unknown, points in groupby(range(top + 1), lambda n: unicodedata.category(chr(n)) == "Cn"):
        if unknown:
            first, *_, last = [*points] * 2
            yield f"{chr(first)}-{chr(last)}"


class WordTokens:
    """Token ids of texts under a lower-casing tokenizer that splits words from digits and signs.

    Such a tokenizer gives a text the ids of its parts in turn, so each part is
    encoded once and looked up afterwards.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.splitter = self.tokenizer.model, self.tokenizer.pre_tokenizer
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join([CONTROL.pattern, *map(re.escape, added)]))
        # Characters newer than Python's tables, which the tokenizer may know: those up to U+FFFF, and all.
        self.unknown = [re.compile(f"[{''.join(_unassigned(top))}]") for top in (0xFFFF, 0x10FFFF)]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, part: str) -> bytes:
        plain = part.isascii() and part.isalpha()
        words = [part] if plain else [w for w, _ in self.splitter.pre_tokenize_str(part)]
        return np.array([t.id for w in words for t in self.model.tokenize(w)], "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        """Ids of a text, as little-endian unsigned 32-bit numbers."""
        if self.special.search(text) or (not text.isascii() and self.unknown[bool(HIGH.search(text))].search(text)):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        text = unicodedata.normalize("NFC", text)
        # Python alone writes a sigma at the end of a word in another way.
        text = text.replace("Σ", "σ").lower()
        parts = PART.findall(text)
        known = self.known
        try:
            return b"".join([known[p] for p in parts])
        except KeyError:
            pass
        different = set(parts)
        if len(known) + len(different) > REMEMBERED_PARTS // 2:
            self.older, self.known = known, {}
            known = self.known
        older = self.older
        known.update((p, older.get(p) or self._encode(p)) for p in different.difference(known))
        return b"".join([known[p] for p in parts])


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """The tokenizer of a file, loaded once per worker."""
    return WordTokens(path)


def token_pieces(
    docs: DataFrame, tokenizer: str | None = None, end_id: int = 1, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Token ids of every document, cut into pieces that fit a sequence.

    ``tokenizer`` is a file of the ``tokenizers`` library of the kind that
    ``WordTokens`` describes (by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names
    in each task).  Columns: doc_id, start (ids before the piece), length, doc_tokens
    (ids of the document with ``end_id`` after the last), ids (little-endian unsigned
    32-bit numbers).  A null or empty text is the end id alone.  Every row counts,
    repeated rows and rows without an id too.  Other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), map(str, batch["text"]), strict=True):
                ids = words.ids(text) + end
                total = len(ids) // 4
                for start in range(0, total, sequence_tokens):
                    piece = ids[4 * start : 4 * (start + sequence_tokens)]
                    rows.append((doc_id, start, len(piece) // 4, total, piece))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["doc_id", "start", "length", "doc_tokens", "ids"])

    hand_over_few_texts(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return texts.mapInArrow(cut, PIECES)


def packing_patterns(histogram: dict[int, int], size: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Patterns of shortest-pack-first packing: ([(length, times), ...], number of packs).

    Lengths are placed longest first, each into the shortest packs so far that have
    room; only when the shortest pack has none, new packs are opened.
    """
    by_height: dict[int, list[tuple[list[tuple[int, int]], int]]] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            shortest = min(by_height, default=size)
            if shortest + length > size:
                fits = size // length
                packs, times = (left // fits, fits) if left >= fits else (1, left)
                by_height.setdefault(times * length, []).append(([(length, times)], packs))
                left -= packs * times
                continue
            pattern, packs = by_height[shortest].pop()
            if not by_height[shortest]:
                del by_height[shortest]
            taken = min(packs, left)
            if taken < packs:
                by_height.setdefault(shortest, []).append((pattern, packs - taken))
            by_height.setdefault(shortest + length, []).append((pattern + [(length, 1)], taken))
            left -= taken
    return [p for group in by_height.values() for p in group]


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id and offset: where each piece lies, gapless from offset 0.

    Needs column length (1 to ``sequence_tokens``); all others are carried along, so leave
    wide ones out that are not wanted.  Pieces of equal length are dealt to the sequences at
    random, so copies of a document share one no more often than other documents.  No piece, no sequence.
    """
    # Stored with their random numbers: the pieces are read several times and must keep their order.
    pieces = stored(pieces.withColumn("_random", F.rand()), "token-pieces")
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots, used, base = [], dict.fromkeys(histogram, 0), 0
    for pattern, packs in packing_patterns(histogram, sequence_tokens):
        at = 0
        for length, times in pattern:
            slots.append((length, used[length], used[length] + packs * times, times, base, at))
            used[length] += packs * times
            at += length * times
        base += packs
    spark = pieces.sparkSession
    columns = np.array(slots, np.int64).reshape(-1, 6).T
    # As an Arrow table, which executors read without Python workers of their own for it.
    places = spark.createDataFrame(pa.table([*columns], names=["_length", "_from", "_to", "_times", "_base", "_at"]))

    # Rank among pieces of equal length: a common length is dealt into parts, each ranked after those before it.
    parts = -(-max(histogram.values(), default=1) // RANKED_ROWS)
    dealt = pieces.withColumn("_part", F.floor(F.col("_random") * parts))
    sizes = dealt.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select(
        "length", "_part",
        (F.sum("_n").over(Window.partitionBy("length").orderBy("_part")) - F.col("_n")).alias("_before"))
    nth = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_random")) - 1
    ranked = dealt.withColumn("_nth", nth).join(before, ["length", "_part"]).withColumn("_rank", F.col("_before") + F.col("_nth"))
    # The slots number a few thousand at most, as the histogram has one row per length.
    placed = ranked.join(
        F.broadcast(places),
        (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    inside = F.col("_rank") - F.col("_from")
    return placed.select(
        *(F.col(c) for c in pieces.columns if c != "_random"),
        (F.col("_base") + F.floor(inside / F.col("_times"))).cast("long").alias("sequence_id"),
        (F.col("_at") + inside % F.col("_times") * F.col("length")).cast("long").alias("offset"),
    )


def packed_documents(docs: DataFrame, tokenizer: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack: the columns of ``token_pieces`` with sequence_id and offset."""
    return pack(token_pieces(docs, tokenizer, sequence_tokens=sequence_tokens), sequence_tokens)
