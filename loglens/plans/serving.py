"""Jobs over the stored window counts: latest totals, rankings and live locations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import counts, ranking
from loglens.plans import common
from loglens.session import broadcast_if_small, read_table

MAX_BROADCAST_REGIONS = 5_000_000


def _latest(spark: SparkSession, root: str) -> DataFrame:
    common.start(spark)
    return counts.latest_window_counts(read_table(spark, root, "request_counts"))


def _region_labels(spark: SparkSession, root: str) -> DataFrame:
    labels = read_table(spark, root, "ip_ranges").select(
        F.col("region_id").alias("_rid"), "country", "state"
    )
    return broadcast_if_small(labels, MAX_BROADCAST_REGIONS)


def latest_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """The last running total written for each address, company and window."""
    return _latest(spark, root)


def join_region_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each latest window count with the country and state of its region id."""
    latest = _latest(spark, root)
    joined = latest.join(_region_labels(spark, root), F.col("region_id") == F.col("_rid"), "left")
    return joined.select("ip", "cik", "start", "req_count", "region_id", "country", "state")


def region_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Total requests per country, state and one-second window: where requests come from now."""
    latest = _latest(spark, root)
    joined = latest.join(_region_labels(spark, root), F.col("region_id") == F.col("_rid"), "left")
    return joined.groupBy("start", "country", "state").agg(F.sum("req_count").cast("bigint").alias("req_count"))


def ip_totals(
    spark: SparkSession, root: str, start_from: dt.datetime | None = None, start_to: dt.datetime | None = None
) -> DataFrame:
    """Total requests per address over the latest window counts, optionally for one period."""
    return ranking.ip_totals(_latest(spark, root), start_from, start_to)


def top_ips(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most active addresses."""
    return ranking.top_ips(ranking.ip_totals(_latest(spark, root)), k)


def page_ips(spark: SparkSession, root: str, page: int = 0, size: int = 10) -> DataFrame:
    """One page of the address ranking."""
    return ranking.page_ips(ranking.ip_totals(_latest(spark, root)), page, size)


def split_page_panels(spark: SparkSession, root: str, page: int = 0) -> DataFrame:
    """One ranking page as two five-row panels of names and float values."""
    rows = ranking.page_ips(ranking.ip_totals(_latest(spark, root)), page, 10)
    return ranking.split_page_panels(rows, page, 10)


def ip_ranking_page(spark: SparkSession, root: str, page: int = 0) -> DataFrame:
    """The ranking panel: one ten-row page split into two halves."""
    return split_page_panels(spark, root, page)


def count_result_rows(spark: SparkSession, root: str, page_size: int = 10) -> DataFrame:
    """How many addresses are ranked and how many pages they fill."""
    return ranking.count_result_rows(ranking.ip_totals(_latest(spark, root)), page_size)
