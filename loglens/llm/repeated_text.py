"""Remove later copies of long repeated passages, byte-exactly, with longest-previous-factor arrays.

A byte is removed when a string of ``min_length`` bytes that covers it also
starts earlier in the corpus (in a document with a smaller id, or earlier in
the same document).  The first copy of every passage stays.  Documents with the
same id follow each other in an order that their texts decide, and documents
without an id come last.

One suffix array over a whole corpus does not fit anywhere, so the windows of
``min_length`` bytes are dealt out by content.  A window's *anchor* is the
smallest hash of its short substrings: equal windows have equal anchors, and
neighbouring windows mostly share theirs, so a run of them travels as one
string.  A run ends where its anchor's first place in the window moves on, so no
run has two equal windows, however short the period of a text is.  Steps:

1. per block of documents, list the anchors; keep those seen more than once;
2. per block, send each distinct run under such an anchor to the anchor's task;
3. per anchor, drop runs that equal an earlier one, sort the suffixes of the
   others, and take from the previous and next smaller positions in suffix
   order how much of each suffix occurred before;
4. per block, remove what the windows found cover.

Runs that repeat inside a block are settled there, so a passage copied a
million times sends one row per block.  An anchor with more than
``crowded`` different runs (a short line in many different surroundings) has
its runs cut into single windows that are dealt out by their own hash: no task
receives an unbounded set of different strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.blocks import BLOCK_BYTES, block_count, text_blocks
from loglens.llm.bytehash import RangeHash

#: Bytes of text hashed at a time in a task.
PIECE_BYTES = 1 << 20
#: Stands for a missing id in comparisons; rows tell documents apart.
LAST_ID = (1 << 63) - 1
RUNS = "key long, digest long, settled boolean, doc_id long, row long, start long, windows int, content binary"


def _documents(table: pa.Table) -> tuple[list[int | None], list[memoryview]]:
    """Ids and texts of a block, in the order of the corpus; a document's number here is the lower half of its row."""
    texts = [memoryview(x.as_buffer()) for x in table["text"]]
    ids, places = table["doc_id"].to_pylist(), table["place"].to_pylist()
    order = sorted(range(len(ids)), key=lambda i: (_in_order(ids[i]), places[i]))
    return [ids[i] for i in order], [texts[i] for i in order]


def _in_order(doc_id: int | None) -> int:
    """A number to sort an id by: no id comes last."""
    return LAST_ID if doc_id is None else doc_id


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of ``width`` values from each position on."""
    span = 1
    out = x
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def _runs(table: pa.Table, min_length: int) -> Iterator[dict]:
    """Runs of windows with one anchor at one place, for pieces of about ``PIECE_BYTES`` of whole documents."""
    ids, texts = _documents(table)
    ids = np.array([_in_order(i) for i in ids], np.int64)
    rows = (table["block"][0].as_py() << 32) + np.arange(len(ids))
    sizes = np.array([len(t) for t in texts], np.int64)
    piece = np.cumsum(sizes) // PIECE_BYTES
    inner = max(1, min_length // 4)
    for p in np.unique(piece):
        mine = np.flatnonzero((piece == p) & (sizes >= min_length))
        if not len(mine):
            continue
        data = np.frombuffer(b"".join(texts[i] for i in mine), np.uint8)
        begin = np.concatenate(([0], np.cumsum(sizes[mine])))
        doc = np.repeat(np.arange(len(mine), dtype=np.int32), sizes[mine])
        hashes = RangeHash(data)
        short = hashes.all_of(inner)
        anchor = _sliding_min(short, min_length - inner + 1)
        inside = doc[: len(anchor)] == doc[min_length - 1 :]
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1 : len(anchor)] != doc[: len(anchor) - 1]) | ~inside[:-1]
        new[1:] |= short[: len(anchor) - 1] == anchor[:-1]  # the anchor is left behind; an equal one follows
        start = np.flatnonzero(new & inside)
        stop = np.flatnonzero(np.append(new | ~inside, True)[1:]) + 1  # ends of runs, and single windows outside
        stop = stop[np.searchsorted(stop, start, side="right")]
        yield {
            "data": data, "hashes": hashes, "at": start, "windows": stop - start, "key": anchor[start],
            "digest": hashes.of(start, stop + min_length - 1),
            "doc_id": ids[mine][doc[start]], "row": rows[mine][doc[start]], "start": start - begin[doc[start]],
        }


def _first(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stable order by the columns, and which rows of that order are the first with their values."""
    order = np.lexsort(columns[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[order[1:]] != c[order[:-1]] for c in columns], axis=0)
    return order, new


def _joined(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Rows whose windows follow each other in a document as one row, with the other values of the first."""
    order = np.lexsort((rows["start"], rows["row"]))
    rows = {c: v[order] for c, v in rows.items()}
    end = rows["start"] + rows["windows"]
    apart = (rows["row"][1:] != rows["row"][:-1]) | (rows["start"][1:] != end[:-1])
    first = np.flatnonzero(np.append(True, apart)[: len(order)])
    windows = np.add.reduceat(rows["windows"], first) if len(first) else rows["windows"]
    return {c: v[first] for c, v in rows.items()} | {"windows": windows}


def _anchors(min_length: int):
    """Per block: each anchor with its number of different runs, and whether one of them repeats here."""

    def list_anchors(table: pa.Table) -> pa.Table:
        found = list(_runs(table, min_length))
        key = np.concatenate([np.zeros(0, np.uint64), *(r["key"] for r in found)])
        digest = np.concatenate([np.zeros(0, np.uint64), *(r["digest"] for r in found)])
        order, new = _first(key, digest)
        key = key[order]
        at = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        runs = np.add.reduceat(new.astype(np.int32), at) if len(at) else np.zeros(0, np.int32)
        total = np.diff(np.append(at, len(key)))
        block = table["block"][0].as_py()
        return pa.table({
            "block": pa.array(np.full(len(at), block, np.int32)), "key": pa.array(key[at].view(np.int64)),
            "runs": pa.array(runs.astype(np.int32)), "repeats": pa.array(total > runs),
        })

    return list_anchors


def _send_runs(min_length: int):
    """Per block: the runs under repeated anchors; copies of a run of the same block are settled at once."""

    def send(texts: pa.Table, wanted: pa.Table) -> pa.Table:
        empty = {n: [] for n in ("key", "digest", "settled", "doc_id", "row", "start", "windows", "content")}
        if not texts.num_rows or not wanted.num_rows:
            return _run_table(empty)
        keys = wanted["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys = keys[order]
        alone, crowded = (wanted[c].to_numpy(zero_copy_only=False)[order] for c in ("alone", "crowded"))
        pieces = []
        for r in _runs(texts, min_length):
            at = np.minimum(np.searchsorted(keys, r["key"]), len(keys) - 1)
            hit = keys[at] == r["key"]
            one = {n: r[n][hit] for n in ("at", "windows", "key", "digest", "doc_id", "row", "start")}
            one["alone"], single = alone[at[hit]], crowded[at[hit]]
            one["whole"] = one["alone"]  # equal to another run or not: no run has two equal windows to compare
            one["piece"] = np.full(hit.sum(), len(pieces))
            if single.any():  # cut these runs into their windows, each under its own hash
                n = one["windows"][single]
                nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                cut = {c: np.repeat(v[single], n) for c, v in one.items()}
                cut["at"], cut["start"] = cut["at"] + nth, cut["start"] + nth
                cut["windows"] = np.ones_like(nth)
                cut["key"] = r["hashes"].of(cut["at"], cut["at"] + min_length)
                cut["digest"] = RangeHash(r["data"], seed=1).of(cut["at"], cut["at"] + min_length)
                cut["whole"] = np.ones(len(nth), bool)
                one = {c: np.concatenate((v[~single], cut[c])) for c, v in one.items()}
            pieces.append((r["data"], one))
        every = {c: np.concatenate([p[c] for _, p in pieces]) for c in pieces[0][1]} if pieces else None
        if every is None or not len(every["key"]):
            return _run_table(empty)
        order, new = _first(every["key"], every["digest"])  # stable: documents are in order
        sent = ~(new & every["alone"][order])  # the first of copies that only this block has stays as it is
        order, new = order[sent], new[sent]
        settled = _joined({c: v[order[~new]] for c, v in every.items()})
        every = {c: np.concatenate((v[order[new]], settled[c])) for c, v in every.items()}
        new = np.arange(len(every["key"])) < new.sum()
        content = [
            pieces[p][0][a : a + w + min_length - 1].tobytes() if send_it else None
            for p, a, w, send_it in zip(every["piece"], every["at"], every["windows"], new & ~every["whole"], strict=True)
        ]
        # Settled rows only pass through the next step: spread them instead of loading their anchor's task.
        key = np.where(new, every["key"], every["key"] ^ (every["start"] + every["row"] * 31).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        return _run_table(every | {"key": key, "settled": ~new, "content": content})

    return send


def _run_table(c: dict) -> pa.Table:
    signed = lambda x: pa.array(np.asarray(x, np.uint64).view(np.int64))
    return pa.table({
        "key": signed(c["key"]), "digest": signed(c["digest"]), "settled": pa.array(np.asarray(c["settled"], bool)),
        "doc_id": pa.array(np.asarray(c["doc_id"], np.int64)), "row": pa.array(np.asarray(c["row"], np.int64)),
        "start": pa.array(np.asarray(c["start"], np.int64)),
        "windows": pa.array(np.asarray(c["windows"], np.int32)), "content": pa.array(c["content"], pa.binary()),
    })


def suffix_ranks(data: np.ndarray, longest: int) -> list[tuple[int, np.ndarray]]:
    """Ranks of all suffixes by their first 1, 2, 4, ... and ``longest`` bytes, by prefix doubling."""
    rank = data.astype(np.int64) + 1
    levels, size = [(1, rank)], 1
    while size < longest:
        step = min(size, longest - size)
        later = np.zeros(len(rank), np.int64)
        later[: len(rank) - step] = rank[step:]
        _, rank = np.unique(rank * (rank.max() + later.max() + 1) + later, return_inverse=True)
        rank += 1
        size += step
        levels.append((size, rank))
    return levels


def previous_smaller(x: np.ndarray) -> np.ndarray:
    """Index of the nearest earlier value that is smaller, or -1 (binary search over range minima)."""
    minima, span = [x], 1
    while span * 2 <= len(x):
        minima.append(np.minimum(minima[-1][:-span], minima[-1][span:]))
        span *= 2
    end = np.arange(len(x))
    for level in range(len(minima) - 1, -1, -1):
        begin = end - (1 << level)
        skip = (begin >= 0) & (minima[level][np.maximum(begin, 0)] >= x)
        end = np.where(skip, begin, end)
    return end - 1


def longest_previous_factor(data: np.ndarray, at: np.ndarray, position: np.ndarray, longest: int) -> np.ndarray:
    """For suffixes starting ``at``: how many bytes, up to ``longest``, also start at a smaller ``position``.

    In suffix order, the best earlier match of a suffix is its nearest neighbour
    with a smaller position, on one side or the other.
    """
    levels = suffix_ranks(data, longest)
    order = np.lexsort((position, levels[-1][1][at]))
    at, place = at[order], position[order]
    best = np.zeros(len(at), np.int64)
    n = len(at)
    for near in (previous_smaller(place), n - 1 - previous_smaller(place[::-1])[::-1]):
        known = (near >= 0) & (near < n)
        a, b = at[known], at[near[known]]
        common = np.where(levels[-1][1][a] == levels[-1][1][b], longest, 0)
        shared = np.zeros(len(a), np.int64)
        for size, rank in reversed(levels[:-1]):
            i, j = a + shared, b + shared
            fits = (i < len(data)) & (j < len(data)) & (shared + size <= longest)
            same = fits & (rank[np.minimum(i, len(data) - 1)] == rank[np.minimum(j, len(data) - 1)])
            shared += np.where(same, size, 0)
        best[known] = np.maximum(best[known], np.maximum(common, shared))
    out = np.empty(n, np.int64)
    out[order] = best
    return out


def _earlier_windows(rows: dict[str, np.ndarray], content: list[bytes], min_length: int) -> Iterator[tuple]:
    """Windows of different runs (row, start, windows) that occur earlier in another run of the same anchor."""
    data = np.frombuffer(b"".join(content), np.uint8)
    begin = np.cumsum([0, *map(len, content[:-1])])
    n = rows["windows"].astype(np.int64)
    row = np.repeat(np.arange(len(n)), n)
    nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    start = rows["start"][row] + nth
    position = np.empty(len(row), np.int64)
    position[np.lexsort((start, rows["row"][row], rows["doc_id"][row]))] = np.arange(len(row))
    old = longest_previous_factor(data, begin[row] + nth, position, min_length) >= min_length
    edge = np.flatnonzero(np.diff(np.concatenate(([0], old, [0]))) | np.append(nth == 0, True))
    for a, b in zip(edge[:-1], edge[1:], strict=True):
        if old[a]:
            yield int(rows["row"][row[a]]), int(start[a]), int(b - a)


def _settle(min_length: int):
    """Over rows sorted by (key, digest, doc_id, row, start): which windows occurred before."""
    spans = pa.schema([("row", pa.int64()), ("start", pa.int64()), ("windows", pa.int64())])

    def answer(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(spans.names, r, strict=True)) for r in rows], schema=spans)

    def compare(group: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Different runs of whole keys, in portions whose suffixes fit in memory."""
        table = pa.Table.from_batches(group)
        key = table["key"].to_numpy()
        edges = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key))
        size = np.cumsum(table["windows"].to_numpy().astype(np.int64) + min_length)
        several = np.repeat(np.diff(edges) > 1, np.diff(edges))
        portion = np.repeat(size[edges[:-1]] // (PIECE_BYTES // 2), np.diff(edges))
        for p in np.unique(portion[several]):
            part = table.filter(pa.array(several & (portion == p)))
            rows = {c: part[c].to_numpy() for c in ("doc_id", "row", "start", "windows")}
            yield answer(list(_earlier_windows(rows, part["content"].to_pylist(), min_length)))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, waiting = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            pair = np.stack([batch["key"].to_numpy(), batch["digest"].to_numpy()])
            before = np.column_stack([last if last is not None else ~pair[:, :1], pair[:, :-1]])
            settled = batch["settled"].to_numpy(zero_copy_only=False)
            # A settled row's key is made up; it is no copy to compare the next row with.
            again = (pair == before).all(axis=0)
            last = pair[:, -1:]
            done = settled | again
            yield pa.RecordBatch.from_arrays(
                [batch[c].filter(pa.array(done)).cast(pa.int64()) for c in spans.names], schema=spans)
            keep = batch.filter(pa.array(~done & batch["content"].is_valid().to_numpy(zero_copy_only=False)))
            if not keep.num_rows:
                continue
            key = keep["key"].to_numpy()
            cut = int(np.searchsorted(key, key[-1]))  # the last key may go on in the next batch
            if cut or (waiting and waiting[-1]["key"][-1].as_py() != key[-1]):
                waiting.append(keep.slice(0, cut))
                yield from compare([w for w in waiting if w.num_rows])
                waiting = []
            waiting.append(keep.slice(cut))
        if waiting:
            yield from compare(waiting)

    return settle


def _remove(min_length: int):
    """Per block: texts without the bytes that the windows found cover."""

    def remove(texts: pa.Table, windows: pa.Table) -> pa.Table:
        out: dict[str, list] = {n: [] for n in ("doc_id", "text", "n_bytes", "n_removed", "spans")}
        found = sorted(zip(*(windows[c].to_pylist() for c in ("row", "start", "windows")), strict=True))
        at = 0
        if texts.num_rows:
            first = texts["block"][0].as_py() << 32
            for row, (doc_id, text) in enumerate(zip(*_documents(texts), strict=True), first):
                spans: list[list[int]] = []
                while at < len(found) and found[at][0] <= row:
                    _, start, n = found[at]
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], start + n + min_length - 1)
                    else:
                        spans.append([start, start + n + min_length - 1])
                    at += 1
                edges = [0, *(x for s in spans for x in s), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                for name, value in zip(out, (doc_id, kept, len(text), len(text) - len(kept), spans), strict=True):
                    out[name].append(value)
        return pa.table({
            "doc_id": pa.array(out["doc_id"], pa.int64()), "text": pa.array(out["text"], pa.binary()),
            "n_bytes": pa.array(out["n_bytes"], pa.int64()), "n_removed": pa.array(out["n_removed"], pa.int64()),
            "spans": pa.array(out["spans"], pa.list_(pa.list_(pa.int64()))),
        })

    return remove


def remove_repeated_text(
    docs: DataFrame, min_length: int = 100, block_bytes: int = BLOCK_BYTES, crowded: int = 1000
) -> DataFrame:
    """Documents without the bytes that repeat an earlier string of ``min_length`` bytes.

    Columns: doc_id, text (the remaining bytes; a cut may fall inside a character),
    n_bytes (before), n_removed, spans (removed [start, end) pairs, maximal and in order).
    Null and empty texts come back empty.  Every row comes back, also without an id or
    with a repeated one.  An empty table gives an empty result.  Other columns of ``docs`` are ignored.
    """
    blocks = block_count(docs, block_bytes)
    texts = text_blocks(docs, blocks)
    anchors = texts.groupBy("block").applyInArrow(
        _anchors(min_length), "block int, key long, runs int, repeats boolean")
    # An anchor has at most one row per block, so these windows stay small and can spill.
    same = Window.partitionBy("key")
    wanted = (
        anchors.withColumn("total", F.sum("runs").over(same))
        .withColumn("again", F.max("repeats").over(same))
        .where((F.col("total") > 1) | F.col("again"))
        .select("block", "key", (F.col("total") == 1).alias("alone"), (F.col("total") > crowded).alias("crowded"))
    )
    runs = texts.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(_send_runs(min_length), RUNS)
    earlier = (
        runs.repartition("key")
        .sortWithinPartitions("key", "digest", "doc_id", "row", "start")
        .mapInArrow(_settle(min_length), "row long, start long, windows long")
        .withColumn("block", F.shiftright("row", 32).cast("int"))
    )
    return texts.groupBy("block").cogroup(earlier.groupBy("block")).applyInArrow(
        _remove(min_length), "doc_id long, text binary, n_bytes long, n_removed long, spans array<array<long>>")
