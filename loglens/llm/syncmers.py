"""Document fingerprints from closed syncmers, with DataFrame functions only.

A run of words is an anchor when the smallest hash among its shorter inner runs
stands at its first or last place (closed syncmers, Edgar 2021).  The choice
looks at the run alone: whatever surrounds a passage, its anchors stay the same
and stand at the same distances, so shared passages can be aligned by them.

A fingerprint keeps every anchor of a text with its distance to the anchor
before.  Two texts are as alike as the share of these marks that both have, and
passages that they share are found where equal anchors stand at equal distances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words of an anchor, and of its inner runs.
ANCHOR_WORDS, INNER_WORDS = 5, 2
#: Lower bits of a mark, which hold the distance: neighbouring anchors start at most ANCHOR_WORDS - INNER_WORDS words apart.
DISTANCE_BITS = 2
#: Characters of scripts that put spaces between words.
_SPACED = r"[\p{L}\p{M}\p{N}&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]]"
#: Words, single characters of other scripts, and single symbols. ASCII comes first, as it is quick to test.
WORD = rf"[a-zA-Z0-9]++{_SPACED}*+|{_SPACED}++|\S"


def anchors(text: Column) -> Column:
    """Anchors of a text in order: array of structs with ``at`` (position in words, from 0) and ``hash``.

    A text too short to have one is an anchor as a whole; null texts and texts
    without a word have none.
    """
    inner = ANCHOR_WORDS - INNER_WORDS + 1
    words = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    # Each step is bound to a name by a one-element transform, so that it is computed once.
    bind = lambda value, then: F.transform(F.array(value), then)[0]

    def choose(runs: Column) -> Column:
        def anchor(first: Column, i: Column) -> Column:
            others = [F.get(runs, i + k) for k in range(1, inner)]
            edge = F.least(first, others[-1]) == F.least(first, *others)
            full = i <= F.size(runs) - inner
            return F.when(full & edge, F.struct(i.alias("at"), F.xxhash64(first, *others).alias("hash")))

        return F.filter(F.transform(runs, anchor), lambda a: a.isNotNull())

    def runs(w: Column) -> Column:
        whole = F.array(F.struct(F.lit(0).alias("at"), F.xxhash64(w).alias("hash")))
        pairs = F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - INNER_WORDS + 1, F.lit(0))),
            lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, INNER_WORDS))))
        chosen = bind(bind(pairs, choose), lambda found: F.when(F.size(found) > 0, found).otherwise(whole))
        return F.when(F.size(w) > 0, chosen).otherwise(F.slice(whole, 1, 0))

    return bind(words, runs)


def anchor_marks(text: Column) -> Column:
    """All anchors of a text in order, each as a 31-bit number: 29 bits of its hash, then its distance in words.

    The distance is that to the start of the anchor before, and of the first to the
    start of the text, so their running sum gives every anchor's position.
    """

    def marks(found: Column) -> Column:
        def mark(a: Column, i: Column) -> Column:
            distance = a["at"] - F.when(i > 0, F.get(found, i - 1)["at"]).otherwise(0)
            hashed = F.shiftrightunsigned(a["hash"], 33 + DISTANCE_BITS).cast("int")
            return F.shiftleft(hashed, DISTANCE_BITS).bitwiseOR(distance)

        return F.transform(found, mark)

    return F.transform(F.array(anchors(text)), marks)[0]


def fingerprint_text(marks: Column) -> Column:
    """A fingerprint as a string: eight hex digits per anchor; empty for a text without words."""
    return F.lower(F.array_join(F.transform(marks, lambda m: F.lpad(F.hex(m), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Share (0 to 1) of the different marks of two texts that both have; two texts without words are alike."""
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.greatest(every, F.lit(1)))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with fingerprint (a string) and marks (the same as numbers, for ``likeness`` and ``shared_passages``).

    Equal texts have equal fingerprints.  Null, empty and blank texts have an empty
    one.  Every row comes back, repeated ones too; columns with the names of the new
    ones are replaced.  A fingerprint grows with its text: one anchor for two words.
    """
    own = [c for c in docs.columns if c.lower() not in ("fingerprint", "marks")]
    found = docs.select(*own, anchor_marks(F.col("text")).alias("marks"))
    return found.withColumn("fingerprint", fingerprint_text(F.col("marks")))


def shared_passages(pairs: DataFrame, least_words: int = 50) -> DataFrame:
    """Where pairs of texts share passages, by equal anchors at equal distances.

    ``pairs`` has columns left_id, left_marks, right_id, right_marks, one row per pair.
    Columns: left_id, right_id, left_start, right_start, words.  Positions count words
    from 0.  A single changed word does not end a passage, and a few words at its edges may lie
    outside all anchors, so passages are reported from ``least_words`` less two anchors on.
    Of a passage that the right text repeats, its first place is given.  Pairs without a shared
    passage have no row; null ids are ids like any other.
    """
    mask = (1 << DISTANCE_BITS) - 1
    # One column, in which nulls are equal, names the pair.
    pair = F.struct("left_id", "right_id").alias("pair")

    def places(side: str) -> DataFrame:
        marks = pairs.select(pair, F.posexplode(f"{side}_marks").alias("nth", "mark"))
        so_far = Window.partitionBy("pair").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
        return marks.select(
            "pair", F.shiftright("mark", DISTANCE_BITS).alias("hash"), F.sum(F.col("mark").bitwiseAND(F.lit(mask))).over(so_far).alias(side))

    # Each anchor of the left text meets one place at most, however often words repeat.
    met = places("left").join(places("right").groupBy("pair", "hash").agg(F.min("right").alias("right")), ["pair", "hash"])
    line = Window.partitionBy("pair", "shift").orderBy("left")
    hole = F.col("left") - F.lag("left").over(line) > 2 * ANCHOR_WORDS
    return (
        met.withColumn("shift", F.col("right") - F.col("left"))
        .withColumn("new", F.coalesce(hole, F.lit(False)).cast("int"))
        .withColumn("passage", F.sum("new").over(line))
        .groupBy("pair", "shift", "passage")
        .agg(F.min("left").alias("left_start"), F.min("right").alias("right_start"),
             (F.max("left") - F.min("left") + ANCHOR_WORDS).alias("words"))
        .where(F.col("words") >= least_words - 2 * ANCHOR_WORDS)
        .select("pair.left_id", "pair.right_id", "left_start", "right_start", "words")
    )
