"""Point-in-range lookups of IPv4 address numbers (geolocation and floor positions).

Spark has no range join: a bare ``BETWEEN`` join plans as a nested loop.  Both
lookups here first turn the range table into *disjoint* segments, each carrying
the answer for every address it covers, and cut them at address prefixes (/16,
or /24 inside a /16 crowded with segments).  The probe is then an equi-join on
the prefix with the ``BETWEEN`` as a residual condition: each address meets at
most one segment, so a left join keeps the row count of its input exactly and
no per-row deduplication (and no shuffle of the probe side) is needed.

All preparation runs on the range table, never on the requests, and needs no
global sort: orders are taken within a prefix bucket, and the only cross-bucket
step runs over one row per bucket (at most ``2**(32 - bucket_bits)`` rows).
Overlaps are resolved through aligned power-of-two blocks, so the work stays
linear in the table size however deeply ranges nest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import MAX_IPV4
from loglens.session import broadcast_if_small, cached_lookup

DEFAULT_BUCKET_BITS = 16
# Prefixes holding more segments than this are indexed at the finer prefix instead.
DENSE_SEGMENTS = 64
FINE_BUCKET_BITS = 8
# Above this many index rows the probe falls back from a broadcast to a shuffle join.
MAX_BROADCAST_INDEX_ROWS = 2_000_000

REGION_FIELDS = ("region_id", "country", "state", "city")


# Block sizes of the dyadic decomposition: 2**0 .. 2**32 addresses.
LEVELS = 33
# The largest block sizes, which few blocks have: at most 2**18 of them in all.
TOP_LEVELS = 17


def block_levels(ranges: DataFrame) -> int:
    """How many block sizes the bounds of ``ranges`` need: ``LEVELS``, or more where some lie outside the address space."""
    lo, hi = ranges.agg(F.min("lo"), F.max("hi")).first()
    return max(MAX_IPV4, abs(lo or 0), abs(hi or 0) + 1).bit_length() + 1


def _block(number: Column, level: Column) -> Column:
    """The block of 2**level numbers that holds ``number``."""
    return F.call_function("shiftright", number.cast("bigint"), level)


def explode_dyadic_blocks(df: DataFrame, lo: str, hi: str, levels: int = LEVELS) -> DataFrame:
    """One row per canonical aligned block covering [lo, hi], with columns ``level`` and ``block``.

    Block ``k`` at level ``l`` is addresses [k * 2**l, (k + 1) * 2**l).  A block is
    in the cover when it lies inside the range and its parent does not, which
    leaves at most two per level (one at each edge), so a range has at most 66.
    Every address of the range lies in exactly one of them.  Levels are rows,
    so the arithmetic stays in generated code.
    """
    per_level = df.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))))
    first = _block(F.col(lo) - 1, F.col("level")) + 1
    stop = _block(F.col(hi) + 1, F.col("level"))
    left = F.when((F.pmod(first, F.lit(2)) == 1) & (first + 1 <= stop), first)
    right = F.when((F.pmod(stop - 1, F.lit(2)) == 0) & (stop - 1 >= first), stop - 1)
    return per_level.withColumn("block", F.explode(F.array(left, right))).where(F.col("block").isNotNull())


def explode_ancestor_blocks(df: DataFrame, point: str, levels: int = LEVELS) -> DataFrame:
    """One row per aligned block containing ``point``, one per level: columns ``level``, ``block``."""
    per_level = df.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))))
    return per_level.withColumn("block", _block(F.col(point), F.col("level")))


def _next_value(values: DataFrame, col: str, bits: int) -> DataFrame:
    """Add ``_next``: the next larger value of ``col`` over the whole (distinct) column, or null.

    Ordered within prefix buckets; the step across buckets runs over one row
    per bucket, so no global sort of the values is needed.
    """
    keyed = values.withColumn("_b", F.shiftright(col, bits))
    firsts = keyed.groupBy("_b").agg(F.min(col).alias("_first"))
    across = Window.orderBy("_b")
    firsts = firsts.select("_b", F.lead("_first").over(across).alias("_next_first"))
    within = Window.partitionBy("_b").orderBy(col)
    return keyed.join(firsts, "_b").select(
        *values.columns, F.coalesce(F.lead(col).over(within), F.col("_next_first")).alias("_next")
    )


def bucket_segments(
    segments: DataFrame,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    fine_bits: int = FINE_BUCKET_BITS,
    dense_segments: int = DENSE_SEGMENTS,
) -> DataFrame:
    """Key disjoint segments ``_ix_lo.._ix_hi`` by address prefix for the probe's equi-join.

    A segment gets one index row per prefix bucket it touches (``_ix_level`` 0,
    ``_ix_key`` = address >> ``bucket_bits``).  A bucket holding more than
    ``dense_segments`` segments would make every probe into it compare that
    many rows, so its segments are keyed by the finer prefix instead
    (``_ix_level`` 1, key = address >> ``fine_bits``), which bounds the
    comparisons by the size of a fine bucket.  The number of buckets, and
    hence of dense ones, is bounded by the address space.
    """
    coarse = segments.withColumn(
        "_ix_b", F.explode(F.sequence(F.shiftright("_ix_lo", bucket_bits), F.shiftright("_ix_hi", bucket_bits)))
    )
    dense = F.broadcast(
        coarse.groupBy("_ix_b").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > dense_segments).select("_ix_b")
    )
    payload = [c for c in segments.columns if not c.startswith("_ix_")]
    sparse_rows = coarse.join(dense, "_ix_b", "left_anti").select(
        F.lit(0).alias("_ix_level"), F.col("_ix_b").alias("_ix_key"), "_ix_lo", "_ix_hi", *payload
    )
    bstart = F.shiftleft(F.col("_ix_b"), bucket_bits)
    bend = bstart + ((1 << bucket_bits) - 1)
    fine_rows = coarse.join(dense, "_ix_b", "left_semi").select(
        F.lit(1).alias("_ix_level"),
        F.explode(
            F.sequence(
                F.shiftright(F.greatest(F.col("_ix_lo"), bstart), fine_bits),
                F.shiftright(F.least(F.col("_ix_hi"), bend), fine_bits),
            )
        ).alias("_ix_key"),
        "_ix_lo",
        "_ix_hi",
        *payload,
    )
    return sparse_rows.unionByName(fine_rows)


def valid_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that cover at least one IPv4 address, with bounds clipped to the address space."""
    return ranges.where(
        F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi"))
        & (F.col("hi") >= 0) & (F.col("lo") <= MAX_IPV4)
    ).withColumns({"_clo": F.greatest(F.col("lo"), F.lit(0)), "_chi": F.least(F.col("hi"), F.lit(MAX_IPV4))})


def disjoint_segments(ranges: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Disjoint segments of ``ranges``, each labelled with the range that wins there.

    Where ranges overlap, the winner is the one with the largest ``lo``, then the
    smallest ``region_id``.  ``_clo`` and ``_chi`` bound what a range covers.

    Segment boundaries are the range boundaries (``lo`` and ``hi + 1``), and
    coverage is constant on a segment, so the winner at its first address holds
    throughout.  That winner is found without comparing ranges with each other:
    each range is split into aligned power-of-two blocks (:func:`explode_dyadic_blocks`)
    and only the best range per block is kept; a point then meets the at most 33
    blocks containing it by an equi-join.  Work grows with the table size times
    the address width, whatever the overlap or nesting.
    Columns: ``_ix_lo, _ix_hi, region_id, country, state, city``.
    """
    order = F.struct(
        F.col("lo").alias("lo"), (-F.col("region_id")).alias("neg_id"), *[F.col(c).alias(c) for c in REGION_FIELDS]
    )
    best_per_block = (
        explode_dyadic_blocks(ranges.select("_clo", "_chi", order.alias("w")), "_clo", "_chi", levels)
        .groupBy("level", "block")
        .agg(F.max("w").alias("w"))
    )
    points = ranges.select(F.explode(F.array(F.col("_clo"), F.col("_chi") + 1)).alias("_p")).distinct()
    at_point = explode_ancestor_blocks(points, "_p", levels)
    # Every point has an ancestor in each top level, so those few blocks would be hot
    # keys of a shuffle join.  Their number is bounded, with one best range each, so
    # they are broadcast; the lower levels shuffle.
    high = F.col("level") >= levels - TOP_LEVELS
    matched_high = at_point.where(high).join(F.broadcast(best_per_block.where(high)), ["level", "block"])
    matched_low = at_point.where(~high).join(best_per_block.where(~high), ["level", "block"])
    winners = matched_high.unionByName(matched_low).groupBy("_p").agg(F.max("w").alias("w"))
    # What a range covers ends at a later point, so every point with a winner has a next one.
    return _next_value(points, "_p", levels - TOP_LEVELS).join(winners, "_p").select(
        F.col("_p").alias("_ix_lo"), (F.col("_next") - 1).alias("_ix_hi"), *[F.col(f"w.{c}").alias(c) for c in REGION_FIELDS])


def region_index(
    ranges: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS, dense_segments: int = DENSE_SEGMENTS
) -> DataFrame:
    """The range table as disjoint segments (see :func:`disjoint_segments`), keyed for lookups of addresses.

    Ranges with inverted or missing bounds cover nothing.
    Columns: ``_ix_level, _ix_key, _ix_lo, _ix_hi, region_id, country, state, city``.
    """
    return bucket_segments(disjoint_segments(valid_ranges(ranges)), bucket_bits, dense_segments=dense_segments)


def resolved_ranges(ranges: DataFrame) -> DataFrame:
    """The range table without overlaps: every covered number lies in one row, the one of the range that wins there.

    Rows are as long as possible.  Inverted ranges are left out.  Columns: lo, hi,
    region_id, country, state, city.
    """
    upright = ranges.where("lo <= hi").withColumns({"_clo": F.col("lo"), "_chi": F.col("hi")})
    segments = disjoint_segments(upright, block_levels(upright))
    along = Window.partitionBy("region_id").orderBy("_ix_lo")
    goes_on = F.coalesce(F.lag("_ix_hi").over(along) + 1 == F.col("_ix_lo"), F.lit(False))
    runs = segments.withColumn("_opens", F.when(~goes_on, F.col("_ix_lo"))).withColumn("_run", F.max("_opens").over(along))
    return (
        runs.groupBy(F.col("_run").alias("lo"), *REGION_FIELDS)
        .agg(F.max("_ix_hi").alias("hi"))
        .select("lo", "hi", *REGION_FIELDS)
    )


def floor_index(
    ranges: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS, dense_segments: int = DENSE_SEGMENTS
) -> DataFrame:
    """Segments for the floor lookup over lower bounds only (upper bounds are ignored).

    Each distinct ``lo`` owns the addresses up to the next larger ``lo``; the last
    one owns everything above it.  ``position`` is the number of rows whose ``lo``
    is smaller, so repeated bounds share a position.
    Columns: ``_ix_level, _ix_key, _ix_lo, _ix_hi, position``.
    """
    bits = bucket_bits
    bounds = (
        ranges.where(F.col("lo").isNotNull())
        .groupBy("lo")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_b", F.shiftright("lo", bits))
    )
    per_bucket = bounds.groupBy("_b").agg(F.sum("_n").alias("_bn"), F.min("lo").alias("_first"))
    # One row per bucket: bounded by the address space, independent of the table size.
    across = Window.orderBy("_b")
    per_bucket = per_bucket.select(
        "_b",
        F.coalesce(F.sum("_bn").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lead("_first").over(across).alias("_next_first"),
    )
    within = Window.partitionBy("_b").orderBy("lo")
    positioned = bounds.join(per_bucket, "_b").select(
        F.col("lo").alias("_seg_lo"),
        (
            F.col("_offset")
            + F.coalesce(F.sum("_n").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        ).alias("position"),
        F.coalesce(F.lead("lo").over(within), F.col("_next_first")).alias("_next"),
    )
    segments = positioned.select(
        F.greatest(F.col("_seg_lo"), F.lit(0)).alias("_ix_lo"),
        F.coalesce(F.col("_next") - 1, F.lit(MAX_IPV4)).alias("_ix_hi"),
        "position",
    ).where((F.col("_ix_lo") <= F.col("_ix_hi")) & (F.col("_ix_lo") <= MAX_IPV4))
    segments = segments.withColumn("_ix_hi", F.least(F.col("_ix_hi"), F.lit(MAX_IPV4)))
    return bucket_segments(segments, bits, dense_segments=dense_segments)


@dataclass(frozen=True)
class PreparedIndex:
    """A range index made ready for many probes: rows (broadcast when small enough)
    and its dense prefixes found once, or ``None`` when there are none."""

    rows: DataFrame
    dense: DataFrame | None
    cached: tuple[DataFrame, ...] = ()

    def release(self) -> None:
        """Drop whatever was cached for this index."""
        for frame in self.cached:
            frame.unpersist()


def _dense_prefixes(index: DataFrame, bucket_bits: int, fine_bits: int) -> DataFrame:
    return (
        index.where(F.col("_ix_level") == 1)
        .select(F.shiftright("_ix_key", bucket_bits - fine_bits).alias("_dense_b"))
        .distinct()
    )


def prepare_index(
    index: DataFrame,
    max_broadcast_rows: int | None = MAX_BROADCAST_INDEX_ROWS,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    fine_bits: int = FINE_BUCKET_BITS,
    cache: bool = True,
) -> PreparedIndex:
    """Check the index's size for broadcast and find its dense prefixes, once.

    With ``cache`` the index and its dense prefixes are kept in memory for many
    probes (call :meth:`PreparedIndex.release` when done); without it they are
    recomputed from the range table by each probe.  ``max_broadcast_rows=None``
    takes the index as given (already size-checked and hinted).
    """
    cached: list[DataFrame] = []
    if max_broadcast_rows is None:
        rows = index
    elif cache:
        lookup = cached_lookup(index, max_broadcast_rows)
        rows = lookup.frame
        cached.append(lookup.cached)
    else:
        rows = broadcast_if_small(index, max_broadcast_rows)
    dense = _dense_prefixes(rows, bucket_bits, fine_bits)
    if cache:
        dense = dense.cache()
        cached.append(dense)
    if dense.isEmpty():
        return PreparedIndex(rows, None, tuple(cached))
    # At most one row per coarse prefix: bounded by the address space.
    return PreparedIndex(rows, F.broadcast(dense), tuple(cached))


def join_index(
    df: DataFrame,
    ip_num: Column | str,
    index: DataFrame | PreparedIndex,
    how: str = "left",
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    max_broadcast_rows: int | None = MAX_BROADCAST_INDEX_ROWS,
    fine_bits: int = FINE_BUCKET_BITS,
) -> DataFrame:
    """Attach the payload of the segment containing ``ip_num`` (null payload when none).

    ``how='left'`` keeps every input row exactly once; ``how='inner'`` keeps only
    rows whose address falls in a segment.  A plain index DataFrame is prepared
    first (see :func:`prepare_index`, with ``max_broadcast_rows``); pass a
    :class:`PreparedIndex` to reuse that work across jobs or micro-batches.  When
    the index has dense prefixes (see :func:`bucket_segments`), each probe first
    learns from the small set of dense prefixes which key to use.
    """
    if not isinstance(index, PreparedIndex):
        index = prepare_index(index, max_broadcast_rows, bucket_bits, fine_bits, cache=False)
    key = F.col(ip_num) if isinstance(ip_num, str) else ip_num
    if how == "inner":
        # No segment holds -1.  With a key that may be null, Spark puts filters for it before the
        # join, and these work the number out from its text again for every mention of a part.
        key = F.coalesce(key, F.lit(-1))
    coarse_key = F.shiftright(key, bucket_bits)
    if index.dense is None:
        probe = df.withColumns({"_probe_level": F.lit(0), "_probe_key": coarse_key})
    else:
        probe = df.join(index.dense, coarse_key == F.col("_dense_b"), "left")
        is_dense = F.col("_dense_b").isNotNull()
        probe = probe.withColumns(
            {
                "_probe_level": F.when(is_dense, F.lit(1)).otherwise(F.lit(0)),
                "_probe_key": F.when(is_dense, F.shiftright(key, fine_bits)).otherwise(coarse_key),
            }
        ).drop("_dense_b")
    probe = probe.alias("_probe")
    idx = index.rows.alias("_idx")
    cond = (
        (F.col("_probe._probe_level") == F.col("_idx._ix_level"))
        & (F.col("_probe._probe_key") == F.col("_idx._ix_key"))
        & key.between(F.col("_idx._ix_lo"), F.col("_idx._ix_hi"))
    )
    payload = [c for c in index.rows.columns if not c.startswith("_ix_")]
    joined = probe.join(idx, cond, how)
    return joined.select(*[F.col(f"_probe.`{c}`") for c in df.columns], *[F.col(f"_idx.{c}") for c in payload])


def geolocate(
    df: DataFrame,
    index: DataFrame | PreparedIndex,
    ip_num: str = "ip_num",
    how: str = "left",
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    max_broadcast_rows: int | None = MAX_BROADCAST_INDEX_ROWS,
) -> DataFrame:
    """Add region_id, country, state and city of the range containing ``ip_num``.

    ``index`` comes from :func:`region_index`.  With ``how='inner'`` rows whose
    address lies in no range are dropped (the located requests only).
    """
    return join_index(df, ip_num, index, how=how, bucket_bits=bucket_bits, max_broadcast_rows=max_broadcast_rows)


def lookup_region_id(
    df: DataFrame, index: DataFrame | PreparedIndex, ip_num: str = "ip_num", bucket_bits: int = DEFAULT_BUCKET_BITS
) -> DataFrame:
    """Add ``position``: that of the largest lower bound not above ``ip_num`` (see :func:`floor_index`)."""
    return join_index(df, ip_num, index, how="left", bucket_bits=bucket_bits)
