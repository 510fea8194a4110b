"""Which networks the requests come from: those heavy on their own, and those that return.

``requests`` are typed events with the masked address (ip) and its number (ip_num).
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import cut_lineage

#: Days that one activity bitmap covers, with room in 63 bits for the days after them.
BITMAP_DAYS = 56
MOST_DAYS_LATER = 6


def _dotted(number: Column) -> Column:
    return F.concat_ws(".", *(F.shiftright(number, bits).bitwiseAND(F.lit(255)).cast("string") for bits in (24, 16, 8, 0)))


def heavy_networks(requests: DataFrame, min_share: Decimal = Decimal("0.01")) -> DataFrame:
    """Networks that make at least ``min_share`` of all requests beyond what heavy networks inside them make.

    /24 networks are judged first, then /16 and /8, each without the requests of heavy
    networks inside.  Every row with a valid address counts.  Columns: prefix, network,
    req_count (all its requests), own_count (those in no heavy network of a longer prefix).
    """
    inner = requests.groupBy(F.col("ip_num").alias("number")).agg(F.count(F.lit(1)).alias("req_count"))
    # Rows without an address go after the count: a filter before it would work out every address number twice.
    level = cut_lineage(inner.withColumn("own_count", F.col("req_count"))).where("number IS NOT NULL")
    total = level.agg(F.sum("req_count")).first()[0] or 0
    enough = F.col("own_count") >= max(1, math.ceil(min_share * total))
    found = []
    for prefix in (24, 16, 8):
        found.append(level.where(enough).select(
            F.lit(prefix).alias("prefix"), _dotted(F.col("number")).alias("network"), "req_count", "own_count"))
        outside = F.when(~enough, F.col("own_count")).otherwise(0)
        around = F.shiftleft(F.shiftright("number", 40 - prefix), 40 - prefix)
        level = level.groupBy(around.alias("number")).agg(F.sum("req_count").alias("req_count"), F.sum(outside).alias("own_count"))
    return found[0].unionByName(found[1]).unionByName(found[2])


def returning_networks(requests: DataFrame) -> DataFrame:
    """How many networks active on a day are active again 1 to 6 days later.

    Columns: day, days_later, n_networks (active on the day), n_returned.  Days after the
    last active one are left out, as are rows without address or time.

    A network's days are bits of a number for each eight weeks, put together by a bitwise or, so
    repeated requests change nothing and a busy network ships one number per task.
    """
    day = F.unix_date(F.to_date("ts"))
    active = requests.where("ip IS NOT NULL AND ts IS NOT NULL").select("ip", F.floor(day / BITMAP_DAYS).alias("block"), F.pmod(day, F.lit(BITMAP_DAYS)).alias("bit"))
    # The first days of a block are also the days after the end of the block before.
    places = F.array(F.struct("block", "bit"), F.struct((F.col("block") - 1).alias("block"), (F.col("bit") + BITMAP_DAYS).alias("bit")))
    near = F.filter(places, lambda p: p["bit"] < BITMAP_DAYS + MOST_DAYS_LATER)
    bits = active.select("ip", F.inline(near)).groupBy("ip", "block").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("days"))
    alike = bits.groupBy("block", "days").agg(F.count(F.lit(1)).alias("n"))
    is_set = lambda place: F.getbit("days", place) == 1
    each_day = alike.select("*", F.explode(F.sequence(F.lit(0), F.lit(BITMAP_DAYS - 1))).alias("bit")).where(is_set(F.col("bit")))
    returned = each_day.select(
        F.date_from_unix_date((F.col("block") * BITMAP_DAYS + F.col("bit")).cast("int")).alias("day"), "days", "bit", "n",
        F.explode(F.sequence(F.lit(1), F.lit(MOST_DAYS_LATER))).alias("days_later"))
    counted = returned.groupBy("day", "days_later").agg(
        F.sum("n").alias("n_networks"), F.sum(F.when(is_set(F.col("bit") + F.col("days_later")), F.col("n")).otherwise(0)).alias("n_returned"))
    last = F.max("day").over(Window.partitionBy())  # over six rows for each day
    return counted.withColumn("last", last).where(F.date_add("day", F.col("days_later")) <= F.col("last")).drop("last")


def traffic_cube(located: DataFrame, weight: str) -> DataFrame:
    """Requests by day, country and status class with all subtotals.

    ``located`` has day, country, code and the number of requests, ``weight``.  A column that a row
    sums over is null and its flag (all_days, all_countries, all_classes) true, which tells a
    subtotal from an unknown country.  Codes outside 200 to 599 and null ones are of class other.
    """
    by_hundreds = F.concat(F.floor(F.col("code") / 100).cast("string"), F.lit("xx"))
    status_class = F.when(F.col("code").between(200, 599), by_hundreds).otherwise("other")
    keys = {"day": "all_days", "country": "all_countries", "status_class": "all_classes"}
    # Each combination is counted once before it is spread over the eight kinds of totals.
    cells = located.withColumn("status_class", status_class).groupBy(*keys).agg(F.sum(weight).alias("n"))
    totals = cells.cube(*keys).agg(*((F.grouping(k) == 1).alias(flag) for k, flag in keys.items()), F.sum("n").alias("req_count"))
    return totals.select(*keys, *keys.values(), "req_count")
