"""Integrity reports: declared keys and not-null rules, and the range table's shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.lookup import TOP_LEVELS, block_levels, explode_ancestor_blocks, explode_dyadic_blocks


def key_violations(df: DataFrame, key: list[str], required: list[str]) -> DataFrame:
    """Rows per key breaking the declared primary key or not-null rules.

    One row per (key..., rule) with n_rows > 0: 'duplicate_key' when a key has
    more than one row (n_rows = its rows), and 'null_<column>' for each required
    column (n_rows = that key's rows where it is null).  Null key parts group
    together.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in required]
    per_key = df.groupBy(*key).agg(*aggs)
    rules = [F.struct(F.lit("duplicate_key").alias("rule"), F.when(F.col("_rows") > 1, F.col("_rows")).alias("n"))]
    rules += [F.struct(F.lit(f"null_{c}").alias("rule"), F.col(f"_null_{c}").alias("n")) for c in required]
    exploded = per_key.select(*key, F.explode(F.array(*rules)).alias("r"))
    return exploded.where(F.col("r.n") > 0).select(
        *key, F.col("r.rule").alias("rule"), F.col("r.n").cast("bigint").alias("n_rows")
    )


def validate_ip_ranges(ranges: DataFrame) -> DataFrame:
    """Problems of the range table: inverted bounds and overlapping pairs.

    An overlapping pair (A, B) is reported once, with A ordered first by (lo,
    region_id).  With that order the two overlap exactly when A covers B.lo, so
    each range is split into aligned power-of-two blocks and each B.lo meets the
    blocks containing it by an equi-join: every covering A is found exactly
    once and no other pair is ever formed.
    """
    inverted = ranges.where(F.col("lo") > F.col("hi")).select(
        "region_id", F.lit("inverted").alias("rule"), F.lit(None).cast("bigint").alias("other_region_id")
    )
    upright = ranges.where("lo <= hi")
    levels = block_levels(upright)
    covers = explode_dyadic_blocks(
        upright.select(F.col("region_id").alias("a_id"), F.col("lo").alias("a_lo"), "hi"), "a_lo", "hi", levels
    ).select("a_id", "a_lo", "level", "block")
    starts = explode_ancestor_blocks(
        upright.select(F.col("region_id").alias("b_id"), F.col("lo").alias("b_lo")), "b_lo", levels)
    # Every start lies in some block of each top level.  Only those that a range covers are
    # shuffled, and each of those starts gives a pair; the blocks are few enough to broadcast.
    top = F.col("level") >= levels - TOP_LEVELS
    covered = F.broadcast(covers.where(top).select("level", "block").distinct())
    starts = starts.where(~top).unionByName(starts.where(top).join(covered, ["level", "block"], "left_semi"))
    before = (F.col("a_lo") < F.col("b_lo")) | ((F.col("a_lo") == F.col("b_lo")) & (F.col("a_id") < F.col("b_id")))
    overlaps = covers.join(starts, ["level", "block"]).where(before).select(
        F.col("a_id").alias("region_id"), F.lit("overlap").alias("rule"), F.col("b_id").alias("other_region_id")
    )
    return inverted.unionByName(overlaps)


class InvalidRanges(ValueError):
    """The range table failed its load checks."""


def checked_ranges(ranges: DataFrame, keep_going: bool = False, problems: DataFrame | None = None) -> DataFrame:
    """Return ``ranges`` after validation; raise :class:`InvalidRanges` on problems unless ``keep_going``.

    ``problems`` is the report of :func:`validate_ip_ranges`, if it is at hand.
    """
    if not keep_going:
        sample = (validate_ip_ranges(ranges) if problems is None else problems).limit(5).collect()
        if sample:
            raise InvalidRanges(f"range table has problems, e.g. {[tuple(r) for r in sample]}")
    return ranges
