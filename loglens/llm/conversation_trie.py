"""The trie of shared beginnings of conversations, and what training on each beginning once would save.

A node of the trie is a distinct sequence of first turns.  Sums over subtrees come from an Euler tour (Tarjan and
Vishkin, "An efficient parallel biconnectivity algorithm", 1985): every node has an arc that enters it and one that
leaves it, and the tour passes through all arcs in depth-first order.  Ranking this linked list gives each arc its
position, and a subtree's total is the difference of prefix sums at its two arcs.  Nothing walks the trie level by
level, so its depth does not matter; groups that can be large are cut into blocks throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.numbering import numbered
from loglens.session import stored

#: Rows of one group that a task handles together.
BLOCK = 1 << 17
NODE = ["depth", "high", "low"]


def turn_keys(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) with a 128-bit key of role and text in place of them.

    Columns: conv_id, turn, turn_high, turn_low, chars (code points of the text).  A null role or text
    counts as empty.  Rows without a conv_id are left out.
    """
    said = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    return turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.xxhash64(F.lit(1), *said).alias("turn_high"), F.xxhash64(F.lit(2), *said).alias("turn_low"),
        F.char_length(said[1]).cast("long").alias("chars"))


def placed_turns(keys: DataFrame, block: int = BLOCK) -> DataFrame:
    """The rows of ``turn_keys`` with the columns place (0 for a conversation's first turn) and turns (their number).

    Turns are in the order of ``turn``, null first; equal ones follow each other by their keys.
    One conversation may hold any share of all rows.
    """
    order = [F.col("conv_id").asc(), F.col("turn").asc_nulls_first(), F.col("turn_high").asc(), F.col("turn_low").asc()]
    rows = numbered(keys, order).withColumn("block", F.floor(F.col("number") / block))
    spans = rows.groupBy("conv_id").agg(F.min("number").alias("first"), F.max("number").alias("last"))
    blocks = F.explode(F.sequence(F.floor(F.col("first") / block), F.floor(F.col("last") / block))).alias("block")
    return rows.join(spans.select("conv_id", "first", "last", blocks), ["conv_id", "block"]).select(
        "conv_id", "turn", "turn_high", "turn_low", "chars", "block",
        (F.col("number") - F.col("first")).alias("place"), (F.col("last") - F.col("first") + 1).alias("turns"))


def _prefixes(placed: DataFrame) -> DataFrame:
    """The sequence that each turn completes: its key and that of the sequence before; both are zero for no turns.

    A key combines those of all turns so far, each with its place, by exclusive or, which can be done in blocks.
    """
    so_far = Window.partitionBy("conv_id", "block").orderBy("place")
    keyed = placed.select("conv_id", "block", "place", "turns", "chars", *(
        F.xxhash64("place", "turn_high", "turn_low", F.lit(n)).alias(k) for n, k in enumerate(("own_high", "own_low"))))
    totals = keyed.groupBy("conv_id", "block").agg(*(F.bit_xor(f"own_{k}").alias(f"all_{k}") for k in ("high", "low")))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("conv_id", "block", *(
        F.coalesce(F.bit_xor(f"all_{k}").over(before), F.lit(0)).alias(f"before_{k}") for k in ("high", "low")))
    rows = keyed.join(carried, ["conv_id", "block"]).select("*", *(
        F.bit_xor(f"own_{k}").over(so_far).bitwiseXOR(F.col(f"before_{k}")).alias(k) for k in ("high", "low")))
    return rows.select(
        "conv_id", (F.col("place") + 1).alias("depth"), "high", "low", "chars", (F.col("place") + 1 == F.col("turns")).alias("ends"),
        *(F.col(k).bitwiseXOR(F.col(f"own_{k}")).alias(f"parent_{k}") for k in ("high", "low")))


def _ends_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending conv_ids of each node, joined by commas.

    A hash has to read its input in order, so the ids of one node pass through one task, but they
    are sorted by Spark and never held together.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            keys = np.stack([batch[c].to_numpy() for c in NODE])
            starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), len(batch)]
            ids = batch["conv_id"].to_pylist()
            for a, b in zip(starts, starts[1:], strict=False):
                if a == b:
                    continue
                here, text = tuple(keys[:, a].tolist()), ",".join(map(str, ids[a:b]))
                if here == node:
                    state.update(b"," + text.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = here, hashlib.sha256(text.encode())
            yield _table(done)
        if node:
            yield _table([(*node, state.hexdigest())])

    def _table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        kinds = [pa.int64()] * 3 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[*NODE, "ends_sha256"])

    ordered = ends.select(*(F.col(c).cast("long").alias(c) for c in NODE), "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return ordered.mapInArrow(digest, "depth long, high long, low long, ends_sha256 string")


def _linked(nodes: DataFrame, block: int) -> DataFrame:
    """``nodes`` with their neighbours: child (number of the first), n_children, parent, parent_conv_id and sibling (the next).

    A node may have any number of children: they are linked inside blocks, and the blocks to one another.
    """
    above = ["p_depth", "p_high", "p_low"]
    nodes = nodes.select(
        "*", (F.col("depth") - 1).alias("p_depth"), F.col("parent_high").alias("p_high"), F.col("parent_low").alias("p_low"),
        F.floor(F.col("number") / block).alias("block")).drop("parent_high", "parent_low")
    blocks = nodes.where("depth > 0").groupBy(*above, "block").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n"))
    following = blocks.withColumn("after", F.lead("first").over(Window.partitionBy(*above).orderBy("block")))
    parents = nodes.select(F.col("number").alias("parent"), F.col("conv_id").alias("parent_conv_id"), *(
        F.col(c).alias(p) for c, p in zip(NODE, above, strict=True)))
    named = following.join(parents, above).select(*above, "block", "after", "parent", "parent_conv_id")
    inside = F.lead("number").over(Window.partitionBy(*above, "block").orderBy("number"))
    placed = nodes.join(named, [*above, "block"], "left").withColumn("sibling", F.coalesce(inside, "after")).drop(*above, "block", "after")
    families = blocks.groupBy(*(F.col(p).alias(c) for c, p in zip(NODE, above, strict=True))).agg(
        F.min("first").alias("child"), F.sum("n").alias("n_children"))
    return placed.join(families, NODE, "left")


def _tour(nodes: DataFrame) -> DataFrame:
    """Links of the Euler tour: arc (twice a node's number to enter it, one more to leave it) and next (null at the end).

    Also carries what prefix sums add up: leaves and saved, on arcs that enter a node.
    """
    enter, leave = F.col("number") * 2, F.col("number") * 2 + 1
    nothing = F.lit(0).cast("long")
    arcs = F.array(
        F.struct(
            enter.alias("arc"), F.coalesce(F.col("child") * 2, leave).alias("next"),
            F.col("child").isNull().cast("long").alias("leaves"), F.col("saved").alias("saved")),
        F.struct(
            leave.alias("arc"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1).alias("next"),
            nothing.alias("leaves"), nothing.alias("saved")))
    return nodes.select(F.inline(arcs))


def _runs(key: tuple, links: pa.Table) -> pa.Table:
    """The stretches of the tour that lie inside a block of arcs: each arc's first arc of its stretch, and its place there."""
    arc = links["arc"].to_numpy()
    order = np.argsort(arc)
    links, arc = links.take(pa.array(order)), arc[order]
    following = links["next"].fill_null(-1).to_numpy()
    at = np.minimum(np.searchsorted(arc, following), len(arc) - 1)
    inside = arc[at] == following
    # Each arc points to the one before it; pointers double their reach until all point to the start.
    start, steps = np.arange(len(arc)), np.zeros(len(arc), np.int64)
    start[at[inside]] = np.flatnonzero(inside)
    steps[at[inside]] = 1
    while steps[start].any():
        steps, start = steps + steps[start], start[start]
    leaving = pa.array(following, mask=inside | (following < 0))
    return pa.table({
        "arc": arc, "leaves": links["leaves"], "saved": links["saved"], "run": arc[start], "steps": steps,
        "last": ~inside, "next": leaving})


def ranked(links: DataFrame, block: int = BLOCK) -> DataFrame:
    """Position of every arc in a linked list of arcs (arc, next, leaves, saved): 0 for the first.

    Stretches inside a block of arcs are joined to one link each.  The shorter list is ranked by
    pointer jumping: every link learns the distance to where its successor points, which doubles
    its reach, so the rounds grow with the logarithm of the length.
    """
    arcs = stored(
        links.groupBy(F.floor(F.col("arc") / block).alias("block")).applyInArrow(
            _runs, "arc long, leaves long, saved long, run long, steps long, last boolean, next long"), "tour-runs")
    jumps = stored(arcs.where("last").select("run", "next", (F.col("steps") + 1).alias("distance")), "tour-jumps")
    while not (open_ := jumps.where("next IS NOT NULL")).isEmpty():
        target = jumps.select(F.col("run").alias("next"), F.col("next").alias("beyond"), F.col("distance").alias("further"))
        moved = open_.join(target, "next").select("run", F.col("beyond").alias("next"), (F.col("distance") + F.col("further")).alias("distance"))
        jumps = stored(moved.unionByName(jumps.where("next IS NULL")), "tour-jumps")
    length = F.lit(arcs.count())
    return arcs.join(jumps.select("run", "distance"), "run").select(
        "arc", "leaves", "saved", (length - F.col("distance") + F.col("steps")).alias("position"))


def _subtree_sums(arcs: DataFrame, block: int) -> DataFrame:
    """Leaves and savings in the subtree of each node, its own included: number, n_leaves, saved_tokens."""
    sums = ["leaves", "saved"]
    rows = arcs.withColumn("block", F.floor(F.col("position") / block))
    totals = rows.groupBy("block").agg(*(F.sum(c).alias(f"all_{c}") for c in sums))  # one row for each block
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("block", *(F.coalesce(F.sum(f"all_{c}").over(before), F.lit(0)).alias(f"before_{c}") for c in sums))
    so_far = Window.partitionBy("block").orderBy("position")
    prefix = rows.join(carried, "block").select("arc", *(
        (F.sum(c).over(so_far) + F.col(f"before_{c}")).alias(f"to_{c}") for c in sums), *sums)
    # From just before the arc that enters a node to the one that leaves it.
    part = lambda c: F.sum(F.when(F.col("arc") % 2 == 1, F.col(f"to_{c}")).otherwise(F.col(c) - F.col(f"to_{c}")))
    return prefix.groupBy(F.floor(F.col("arc") / 2).alias("number")).agg(part("leaves").alias("n_leaves"), part("saved").alias("saved_tokens"))


def prefix_trie(keys: DataFrame, conversations: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one (the root) included.

    ``keys`` are rows of ``turn_keys``.  ``conversations`` lists every conv_id, so that those
    without turns count at the root; ids that repeat or are null change nothing.  Columns, all long but the last:

    - conv_id: the smallest of the conversations that start so, and depth, the number of turns;
      together they name the node
    - parent_conv_id: conv_id of the sequence with one turn less; null for the root
    - n_convs, n_children; n_leaves: sequences in the subtree that nothing follows
    - saved_tokens: characters that are read once instead of once for each conversation, in the whole subtree
    - ends_sha256: digest of the conversations that end here, as ascending decimal ids with commas between them

    Without conversations there are no rows.
    """
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
    turns = stored(_prefixes(placed_turns(keys, block)), "conversation-prefixes")
    ids = ids.unionByName(turns.select("conv_id")).distinct()
    sequences = turns.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"),
        F.max("parent_high").alias("parent_high"), F.max("parent_low").alias("parent_low"))
    nothing = [F.lit(0).cast("long").alias(c) for c in ("depth", "high", "low")]
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        *nothing, "conv_id", "n_convs", *(F.lit(0).cast("long").alias(c) for c in ("chars", "parent_high", "parent_low")))
    saved = ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")
    # Conversation by conversation, so that most steps of the tour stay inside a block.
    nodes = numbered(sequences.unionByName(root).select("*", saved), [F.col("conv_id").asc(), F.col("depth").asc()])
    nodes = stored(_linked(nodes, block), "conversation-nodes")
    sums = _subtree_sums(ranked(_tour(nodes), block), block)

    last = turns.where("ends").select(*NODE, "conv_id")
    silent = ids.join(last.select("conv_id"), "conv_id", "left_anti").select(*nothing, "conv_id")
    digests = _ends_digests(last.unionByName(silent))
    return nodes.join(sums, "number").join(digests, NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def conversation_trie(turns: DataFrame) -> DataFrame:
    """``prefix_trie`` of a table of turns: conv_id, turn, role, text; other columns are ignored."""
    return prefix_trie(turn_keys(turns), turns)
