"""Consecutive numbers for the rows of a table in sorted order, without one task seeing them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import stored


def numbered(df: DataFrame, order: list[Column], name: str = "number") -> DataFrame:
    """``df`` with column ``name``: 0, 1, ... in ``order``; the result is a stored table.

    Rows are dealt into sorted ranges, which even a frequent value shares if ``order`` goes
    on behind it.  A row's number is its place in the range plus the sizes of the ranges before,
    of which there are as many as partitions.  Rows equal in ``order`` get numbers in any order.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The identifier is the number of the partition in its upper bits and the row's place there in the lower 33.
    rows = stored(ranged.withColumn("_at", F.monotonically_increasing_id()), "numbered-rows")
    rows = rows.withColumn("_range", F.shiftright("_at", 33))
    sizes = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(F.broadcast(starts), "_range").withColumn(name, F.col("_start") + place).drop("_at", "_range", "_start")
