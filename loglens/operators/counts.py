"""Request counts in event-time windows, per location, and reading the appended counts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def window_request_counts(events: DataFrame, size: str = "1 second", keys: tuple[str, ...] = ("ip", "cik"), n_events: bool = False) -> DataFrame:
    """Requests per key and tumbling window: non-null status codes are counted.

    A window whose rows all lack a code reports 0; rows without a timestamp
    belong to no window.  Null keys form groups of their own.
    Columns: keys..., start, req_count; with ``n_events`` also that, the number of all rows.
    """
    counted = (
        events.where(F.col("ts").isNotNull())
        .groupBy(*keys, F.window("ts", size).alias("w"))
        .agg(F.count("code").alias("req_count"), *([F.count(F.lit(1)).alias("n_events")] if n_events else []))
    )
    return counted.select(*keys, F.col("w.start").alias("start"), *counted.columns[len(keys) + 1 :])


def sliding_ip_activity(events: DataFrame, size: str = "20 seconds", slide: str = "10 seconds") -> DataFrame:
    """Requests and crawler requests per address in sliding windows (each instant lies in size/slide windows).

    Columns: ip, start, end, req_count (non-null codes), cra_count (crawler rows).
    """
    counted = (
        events.where(F.col("ts").isNotNull())
        .groupBy("ip", F.window("ts", size, slide).alias("w"))
        .agg(F.count("code").alias("req_count"), F.count_if(F.col("crawler")).alias("cra_count"))
    )
    return counted.select("ip", F.col("w.start").alias("start"), F.col("w.end").alias("end"), "req_count", "cra_count")


def filter_suspicious_ips(activity: DataFrame, threshold: int = 1000) -> DataFrame:
    """Windows whose request count is strictly above ``threshold``; the address is named suspicious_ip."""
    return activity.where(F.col("req_count") > threshold).select(
        F.col("ip").alias("suspicious_ip"), "start", "end", "req_count", "cra_count"
    )


def busiest_seconds(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` seconds with the most requests, and how many each address made in them.

    Every row with a timestamp counts.  Ties go to the earlier second.
    Columns: position (from 1), start, ip, total_count, req_count.
    """
    per_ip = events.where(F.col("ts").isNotNull()).groupBy(F.col("ts").alias("start"), "ip").agg(F.count(F.lit(1)).alias("req_count"))
    first = [F.desc("total_count"), F.asc("start")]
    top = per_ip.groupBy("start").agg(F.sum("req_count").alias("total_count")).orderBy(*first).limit(k)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*first)))
    return per_ip.join(F.broadcast(ranked), "start").select("position", "start", "ip", "total_count", "req_count")


def status_mix(events: DataFrame) -> DataFrame:
    """Requests per company and day by status class: day, cik, req_count, n_2xx to n_5xx, n_other (codes that are null too)."""
    of_class = lambda n: F.count_if(F.col("code").between(n * 100, n * 100 + 99))
    counted = events.where(F.col("ts").isNotNull()).groupBy(F.col("date").alias("day"), "cik").agg(
        F.count(F.lit(1)).alias("req_count"), *(of_class(n).alias(f"n_{n}xx") for n in range(2, 6)))
    known = sum((F.col(f"n_{n}xx") for n in range(3, 6)), F.col("n_2xx"))
    return counted.withColumn("n_other", F.col("req_count") - known)


def count_by_location(located: DataFrame, keys: tuple[str, ...] = ("country", "state"), weight: str | None = None) -> DataFrame:
    """Requests per location key, every row counted (or ``weight`` summed when rows are pre-counted)."""
    measure = F.sum(weight) if weight else F.count(F.lit(1))
    return located.groupBy(*keys).agg(measure.cast("bigint").alias("req_count"))


def latest_rows(
    df: DataFrame, keys: list[str], order: list[str], carry: list[str] | None = None
) -> DataFrame:
    """One row per key: the one greatest in ``order`` (nulls lowest), carrying ``carry`` columns along.

    A grouped ``max`` of a struct, so it combines map-side like any aggregate
    instead of sorting whole groups.
    """
    carry = carry or []
    best = df.groupBy(*keys).agg(F.max(F.struct(*order, *carry)).alias("_m"))
    return best.select(*keys, *[F.col(f"_m.{c}").alias(c) for c in order + carry])


def latest_window_counts(counts: DataFrame) -> DataFrame:
    """Keep the last running total written for each (ip, cik, start).

    A streaming job in update mode appends a new running total for a window every
    time it changes; the last one (highest batch_id, then largest req_count, then
    largest region_id, nulls lowest) is the window's count.  Replayed batches
    collapse into one row.  This is a plain aggregation, so it is combined
    map-side before the shuffle.
    """
    latest = counts.groupBy("ip", "cik", "start").agg(
        F.max(F.struct("batch_id", "req_count", "region_id")).alias("m")
    )
    return latest.select(
        "ip", "cik", "start",
        F.col("m.req_count").alias("req_count"),
        F.col("m.region_id").alias("region_id"),
        F.col("m.batch_id").alias("batch_id"),
    )
