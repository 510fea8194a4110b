"""Per-address history: rollups per second and per day, archiving, audit and orphaned regions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import is_dotted_quad, utc_instant
from loglens.session import broadcast_if_small

MAX_BROADCAST_REGION_IDS = 5_000_000


def rollup_requests(requests: DataFrame, grain: str) -> DataFrame:
    """Requests per address number and time grain ('second' or 'day').

    req_count counts non-null codes (0 when none), code is the largest code.
    Rows without an address number or timestamp are left out, tested on the
    address pattern: a filter does not share work with the projection, and the
    pattern is the cheap half of the number.  The region is attached
    afterwards, once per group rather than once per request.
    """
    if grain == "second":
        bucket = F.date_trunc("second", F.col("ts")).alias("start")
    elif grain == "day":
        bucket = F.to_date(F.col("ts")).alias("day")
    else:
        raise ValueError(f"unknown grain {grain!r}")
    has_ip = is_dotted_quad("ip") if "ip" in requests.columns else F.col("ip_num").isNotNull()
    return (
        requests.where(has_ip & F.col("ts").isNotNull())
        .groupBy("ip_num", bucket)
        .agg(F.count("code").alias("req_count"), F.max("code").alias("code"))
    )


def rollup_ip_day(days: DataFrame) -> DataFrame:
    """Per-second history to one row per (ip_num, day): summed counts, largest code and region."""
    return days.groupBy("ip_num", F.to_date("start").alias("day")).agg(
        F.sum("req_count").cast("bigint").alias("req_count"),
        F.max("code").alias("code"),
        F.max("region_id").alias("region_id"),
    )


def expired_rows(days: DataFrame, cutoff: dt.date) -> DataFrame:
    """Recent-history rows whose start lies before the cutoff date."""
    return days.where(F.col("start") < utc_instant(cutoff))


def archive_expired(days: DataFrame, weeks: DataFrame, cutoff: dt.date) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Move recent history older than ``cutoff`` into per-day history, replacing whole days.

    Returns ``(remaining_days, moved_weeks, new_weeks)``: the recent rows that
    stay, the summed rows for every moved day, and the whole new per-day history
    (untouched days with their repeats kept, plus the moved days).
    """
    expired = expired_rows(days, cutoff)
    moved = rollup_ip_day(expired)
    moved_days = moved.select("day").distinct()
    kept_weeks = weeks.join(broadcast_if_small(moved_days, 100_000), "day", "left_anti")
    cols = ["ip_num", "day", "req_count", "code", "region_id"]
    new_weeks = kept_weeks.select(*cols).unionByName(moved.select(*cols))
    remaining = days.where(F.col("start") >= utc_instant(cutoff))
    return remaining, moved.select(*cols), new_weeks


def audit_deleted_rows(days: DataFrame, cutoff: dt.date, at: dt.datetime, actor: str) -> DataFrame:
    """One audit record ('D', at, actor, row...) per recent-history row removed by archiving."""
    return expired_rows(days, cutoff).select(
        F.lit("D").alias("op"),
        utc_instant(at).alias("at"),
        F.lit(actor).alias("actor"),
        "ip_num", "start", "req_count", "code", "region_id",
    )


def _known_regions(ranges: DataFrame) -> DataFrame:
    ids = ranges.select(F.col("region_id").alias("_known_id")).where(F.col("_known_id").isNotNull()).distinct()
    return broadcast_if_small(ids, MAX_BROADCAST_REGION_IDS)


def null_orphan_regions(facts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Set region_id to null where no range has it (the foreign key's ON DELETE SET NULL)."""
    joined = facts.join(_known_regions(ranges), F.col("region_id") == F.col("_known_id"), "left")
    return joined.withColumn("region_id", F.col("_known_id")).drop("_known_id").select(*facts.columns)


def list_orphan_regions(facts: DataFrame, ranges: DataFrame, source: str) -> DataFrame:
    """Region ids used by ``facts`` that no range has, with how many rows use them."""
    used = facts.where(F.col("region_id").isNotNull()).groupBy("region_id").agg(F.count(F.lit(1)).alias("n_rows"))
    orphans = used.join(_known_regions(ranges), F.col("region_id") == F.col("_known_id"), "left_anti")
    return orphans.select(F.lit(source).alias("source"), "region_id", "n_rows")
