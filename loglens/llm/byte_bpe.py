"""Byte-level byte-pair encoding and decoding by DuckDB queries inside Spark's tasks.

A vocabulary file in tiktoken's format lists byte strings with their ranks, which
are also their ids.  A text is split into words by a pattern.  Each task keeps a
DuckDB database with the table of possible merges; a recursive query joins the
tokens of all new words with it and contracts in each word the leftmost pair of
lowest rank, until no pair is left.  Decoding joins token positions with the
vocabulary and puts the bytes in order by an ordered aggregation.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

#: Words whose token ids a task remembers (about 200 bytes each); beyond that it starts afresh.
REMEMBERED_WORDS = 600_000
#: Characters of text that are split into words and encoded at a time.
PART_CHARS = 1_000_000
#: Rows that one recursive query may build up; it stops at this size and is started again from there.
QUERY_ROWS = 2_000_000
#: Tokens that are decoded by one query.
DECODED_TOKENS = 500_000
#: A word of more than twice as many bytes is encoded in overlapping pieces that start so far apart.
#: A multiple of many small numbers, so that pieces of a repeating word repeat as well.
PIECE_STEP = 96

#: Adds the leftmost pair of lowest rank to each word's tokens, step by step.  The rank, the position and the size
#: of the left token are packed into one number, so that a plain minimum finds the pair.
CONTRACT_PAIRS = """
WITH RECURSIVE steps AS (
    SELECT word, pos, token, 0 AS step FROM parts
    UNION ALL
    (WITH lowest AS (
        SELECT word, min((rank << 44) | (pos << 10) | size) AS pair
        FROM (SELECT word, pos, token, lead(token) OVER places AS next, lead(word) OVER places AS owner FROM steps WINDOW places AS (ORDER BY pos))
        JOIN merges USING (token, next)
        WHERE word = owner
        GROUP BY word)
    SELECT word, pos, CASE WHEN pos = (pair >> 10) & 17179869183 THEN pair >> 44 ELSE token END::INTEGER, step + 1
    FROM steps JOIN lowest USING (word)
    WHERE pos <> ((pair >> 10) & 17179869183) + (pair & 1023) AND step < $most)
)
SELECT word, pos, token, step
FROM steps JOIN (SELECT word, max(step) AS step FROM steps GROUP BY word) USING (word, step)
ORDER BY word, pos
"""
JOIN_BYTES = """
SELECT text, unhex(array_to_string(list(hex ORDER BY pos), '')) AS bytes
FROM tokens JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""


def _class_ranges(pattern: str) -> list[tuple[int, int]]:
    """Ranges of the code points that one-character ``pattern`` matches in the tokenizer library.

    Its Unicode tables differ from Python's in thousands of characters, so it is asked itself:
    an encoding drops what its pattern does not match.
    """
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    engine = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    points = np.frombuffer(bytes(engine.encode_ordinary(every)).decode().encode("utf-32-le"), "<u4")
    cuts = np.flatnonzero(np.diff(points) > 1)
    return list(zip(points[np.r_[0, cuts + 1]].tolist(), points[np.r_[cuts, len(points) - 1]].tolist(), strict=True))


class Splitter:
    """Splits texts into the words that are encoded apart from one another.

    These are English contractions, and runs of letters, digits or other signs with a
    space before them; of white space before a word, the last character is that word's.
    """

    def __init__(self) -> None:
        classes = [_class_ranges(p) for p in (r"\p{L}", r"\p{N}", r"\s")]
        # Python looks characters up quickly in sets that stay below U+10000, which most texts do.
        self.common, self.full = (self._pattern(classes, top) for top in (0xFFFF, 0x10FFFF))
        self.high = re.compile("[\U00010000-\U0010ffff]")
        space = self._set(classes[2], 0xFFFF)
        self.gap = re.compile(f"(?<=[^{space}])[{space}]")

    @staticmethod
    def _set(ranges: list[tuple[int, int]], top: int) -> str:
        return "".join(f"\\U{a:08x}-\\U{min(b, top):08x}" for a, b in ranges if a <= top)

    def _pattern(self, classes: list[list[tuple[int, int]]], top: int) -> re.Pattern:
        letter, digit, space = (self._set(c, top) for c in classes)
        return re.compile(
            f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+|[{space}]+(?![^{space}])|[{space}]+")

    def words(self, text: str) -> Iterator[list[str]]:
        """The words of a text, in lists of a bounded size: no word goes on at white space after another character."""
        pattern = self.full if self.high.search(text) else self.common
        start = 0
        while len(text) - start > PART_CHARS and (gap := self.gap.search(text, start + PART_CHARS)):
            yield pattern.findall(text[start : gap.start()])
            start = gap.start()
        yield pattern.findall(text[start:] if start else text)


class BytePairs:
    """A vocabulary with its merges in a DuckDB database, and the token ids of the words seen so far."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        if max(self.ranks.values()) >= 1 << 19 or max(map(len, self.ranks)) >= 1 << 10:
            raise ValueError(f"{path}: more than 2**19 tokens, or one of 1,024 bytes")
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}
        # Spark runs one task per core already, and a task's memory is bounded by the sizes above.
        self.database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._store("vocabulary", pa.table({"token": pa.array(self.ranks.values(), pa.int32()), "hex": [t.hex() for t in self.ranks]}))

    @cached_property
    def splitter(self) -> Splitter:
        """What encoding needs beside the vocabulary: the table of merges, stored here, and the splitter."""
        pairs = [
            (self.ranks[token[:i]], self.ranks[token[i:]], rank, i)
            for token, rank in self.ranks.items() for i in range(1, len(token)) if token[:i] in self.ranks and token[i:] in self.ranks]
        token, following, rank, size = np.array(pairs, np.int64).reshape(-1, 4).T
        self._store("merges", pa.table({"token": token.astype(np.int32), "next": following.astype(np.int32), "rank": rank, "size": size}))
        return Splitter()

    def _store(self, name: str, rows: pa.Table) -> None:
        self.database.register("rows", rows)
        self.database.execute(f"CREATE TABLE {name} AS SELECT * FROM rows")
        self.database.unregister("rows")

    def _contracted(self, words: list[bytes]) -> Iterator[bytes]:
        """Token ids of each of ``words``, none of them empty, by one recursive query or a few."""
        sizes = np.array([len(w) for w in words])
        word, pos = np.repeat(np.arange(len(words), dtype=np.int32), sizes), np.arange(sizes.sum(), dtype=np.int32)
        token = self.single[np.frombuffer(b"".join(words), np.uint8)]
        while True:
            most = max(1, QUERY_ROWS // len(word))
            self.database.register("parts", pa.table({"word": word, "pos": pos, "token": token}))
            found = self.database.execute(CONTRACT_PAIRS, {"most": most}).fetchnumpy()
            word, pos, token = (np.asarray(found[c], np.int32) for c in ("word", "pos", "token"))
            if found["step"].max() < most:
                break
        ids, ends = token.astype("<i4").tobytes(), (4 * np.flatnonzero(np.diff(word, append=-1)) + 4).tolist()
        return (ids[a:b] for a, b in pairwise([0, *ends]))

    def _encoded(self, words: list[bytes]) -> Iterator[bytes]:
        """Token ids of words, as many in one query as its bounds allow."""
        start = rows = 0
        for i, word in enumerate(words):
            # A word of n bytes has n rows less one for every step, and about as many steps.
            cost = len(word) * min(len(word), 64)
            if rows + cost > QUERY_ROWS and i > start:
                yield from self._contracted(words[start:i])
                start, rows = i, 0
            rows += cost
        if len(words) > start:
            yield from self._contracted(words[start:])

    def _encoded_long(self, word: bytes, step: int = PIECE_STEP) -> bytes:
        """Token ids of a long word, from those of overlapping pieces.

        Tokens are the encoding of a text exactly when any two neighbours are the encoding of
        their own bytes.  Pieces are therefore joined at a token that both have at the same place.
        """
        if len(word) <= 2 * step:
            return next(self._encoded([word]))
        starts = range(0, len(word) - step, step)
        pieces = [word[s : s + 2 * step] for s in starts]
        different = {p: i for i, p in enumerate(dict.fromkeys(pieces))}
        encoded = list(self._encoded(list(different)))
        length = np.zeros(max(self.ranks.values()) + 1, np.int64)
        length[list(self.ranks.values())] = [len(t) for t in self.ranks]
        placed = []
        for start, piece in zip(starts, pieces, strict=True):
            ids = np.frombuffer(encoded[different[piece]], "<i4").astype(np.int64)
            placed.append((start + np.cumsum(length[ids]) - length[ids], ids))
        joined, begin = [], 0
        for (at, ids), (next_at, next_ids) in pairwise(placed):
            _, here, there = np.intersect1d(at << 19 | ids, next_at << 19 | next_ids, return_indices=True)
            if not len(here):
                return self._encoded_long(word, 4 * step)
            joined.append(ids[begin : here[0]])
            begin = there[0]
        return np.concatenate([*joined, placed[-1][1][begin:]]).astype("<i4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Remember the token ids of new words."""
        short = []
        for word in words:
            raw = word.encode()
            if raw in self.ranks:
                self.known[word] = np.array([self.ranks[raw]], "<i4").tobytes()
            elif len(raw) > 2 * PIECE_STEP:
                self.known[word] = self._encoded_long(raw)
            else:
                short.append(word)
        self.known.update(zip(short, self._encoded([w.encode() for w in short]), strict=True))

    def _ids(self, texts: list[list[str]]) -> list[bytes]:
        """Token ids of texts that are split into words; their new words are encoded together."""
        words = set().union(*texts)
        new = words.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = words
        self._learn(new)
        return [b"".join(map(self.known.__getitem__, t)) for t in texts]

    def encode(self, texts: Iterable[str]) -> Iterator[list[bytes]]:
        """Token ids of each text as little-endian 32-bit numbers, in lists for several texts in turn."""
        waiting, chars, started = [], 0, b""
        for text in texts:
            *parts, rest = self.splitter.words(text)
            for part in parts:  # of a long text
                started += self._ids([part])[0]
            if started:
                waiting, done = [], self._ids(waiting)
                yield [*done, started + self._ids([rest])[0]]
                chars, started = 0, b""
                continue
            waiting.append(rest)
            chars += len(text)
            if chars >= PART_CHARS:
                yield self._ids(waiting)
                waiting, chars = [], 0
        yield self._ids(waiting)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Bytes of each text; ``ids`` lists the tokens of all in order, and text n starts at the nth of ``offsets``."""
        parts: list[list[bytes]] = [[] for _ in offsets[1:]]
        for start in range(0, len(ids), DECODED_TOKENS):
            token = ids[start : start + DECODED_TOKENS]
            pos = np.arange(len(token), dtype=np.int32)
            text = np.searchsorted(offsets, start + pos, side="right").astype(np.int32) - 1
            self.database.register("tokens", pa.table({"text": text, "pos": pos, "token": token}))
            for number, raw in self.database.execute(JOIN_BYTES).fetchall():
                parts[number].append(raw)
        return [b"".join(p) for p in parts]


@lru_cache(maxsize=1)
def byte_pairs(path: str) -> BytePairs:
    """The vocabulary of a file, loaded once per worker."""
    return BytePairs(path)


def _file(ranks: str | None) -> str:
    return ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoded_documents(docs: DataFrame, ranks: str | None = None, decoded: bool = False) -> DataFrame:
    """``docs`` with column ids (array<int>) in place of text: the token ids that tiktoken gives without special tokens.

    ``ranks`` is a vocabulary file in tiktoken's format that every machine has (by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names in each task).  A null or
    empty text has no ids.  With ``decoded``, that column holds the bytes that the ids give back.
    All rows and other columns come back; columns called ids or decoded are replaced.  Memory for
    a text is about 15 times its size.
    """
    own = [c for c in docs.columns if c.lower() not in ("text", "ids", "decoded")]
    kept = docs.select(*own).schema
    schema = StructType([*kept.fields, *_fields(decoded)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(_file(ranks))
        for batch in batches:
            start = 0
            for rows in pairs.encode(map(str, batch["text"])):
                offsets = np.cumsum([0, *(len(r) // 4 for r in rows)])
                ids = np.frombuffer(b"".join(rows), "<i4")
                new = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))]
                if decoded:
                    new.append(pa.array(pairs.decode(ids, offsets), pa.binary()))
                columns = [batch[c].slice(start, len(rows)) for c in own]
                yield pa.RecordBatch.from_arrays([*columns, *new], names=schema.names)
                start += len(rows)

    return docs.select(*own, F.coalesce(F.col("text"), F.lit("")).alias("text")).mapInArrow(encode, schema)


def decoded_documents(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``docs`` with column decoded in place of ids: the bytes that the ids stand for, which need not be whole characters.

    Null ids give no bytes; an id that the vocabulary lacks, or a null among the ids, stands for nothing.
    """
    own = [c for c in docs.columns if c.lower() not in ("ids", "decoded")]
    schema = StructType([*docs.select(*own).schema.fields, _fields(True)[1]])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(_file(ranks))
        for batch in batches:
            offsets = batch["ids"].offsets.to_numpy()
            ids = batch["ids"].flatten().fill_null(-1).to_numpy()
            texts = pa.array(pairs.decode(ids, offsets - offsets[0]), pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in own), texts], names=schema.names)

    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array().cast("array<int>"))
    return docs.select(*own, ids.alias("ids")).mapInArrow(decode, schema)


def _fields(decoded: bool) -> list[StructField]:
    fields = [StructField("ids", ArrayType(IntegerType())), StructField("decoded", BinaryType())]
    return fields if decoded else fields[:1]
