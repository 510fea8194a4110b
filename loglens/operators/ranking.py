"""The client ranking: totals per address, top-k, pages and two-panel pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import utc_instant


def ip_totals(latest: DataFrame, start_from: dt.datetime | None = None, start_to: dt.datetime | None = None) -> DataFrame:
    """Total requests per address (null a value of its own), optionally for starts in [from, to)."""
    rows = latest
    if start_from is not None:
        rows = rows.where(F.col("start") >= utc_instant(start_from))
    if start_to is not None:
        rows = rows.where(F.col("start") < utc_instant(start_to))
    return rows.groupBy("ip").agg(F.sum("req_count").cast("bigint").alias("req_count"))


def _ranked_prefix(totals: DataFrame, n: int) -> DataFrame:
    """The first ``n`` addresses by total descending, then ip, numbered from 1.

    ``orderBy().limit(n)`` plans as a distributed top-n (each task keeps n rows),
    so only n rows ever reach the single numbering task.
    """
    top = totals.where(F.col("ip").isNotNull()).orderBy(F.desc("req_count"), F.asc("ip")).limit(n)
    order = Window.orderBy(F.desc("req_count"), F.asc("ip"))
    return top.select(F.row_number().over(order).alias("position"), "ip", "req_count")


def top_ips(totals: DataFrame, k: int = 10) -> DataFrame:
    """The k most active addresses. Columns: position, ip, req_count."""
    return _ranked_prefix(totals, k)


def page_ips(totals: DataFrame, page: int = 0, size: int = 10) -> DataFrame:
    """Positions page*size+1 .. page*size+size of the ranking; short or empty at the end."""
    first = page * size
    return _ranked_prefix(totals, first + size).where(F.col("position") > first)


def split_page_panels(page_rows: DataFrame, page: int = 0, size: int = 10) -> DataFrame:
    """One row: names and float values of the page's first and second halves, in position order."""
    half = size // 2
    local = F.col("position") - page * size
    items = F.sort_array(F.collect_list(F.struct(local.alias("k"), "ip", F.col("req_count").cast("double").alias("v"))))
    agg = page_rows.agg(items.alias("items"))
    first = F.filter("items", lambda x: x["k"] <= half)
    second = F.filter("items", lambda x: x["k"] > half)
    return agg.select(
        F.lit(page).cast("int").alias("page"),
        F.transform(first, lambda x: x["ip"]).alias("name1"),
        F.transform(first, lambda x: x["v"]).alias("value1"),
        F.transform(second, lambda x: x["ip"]).alias("name2"),
        F.transform(second, lambda x: x["v"]).alias("value2"),
    )


def count_result_rows(totals: DataFrame, page_size: int = 10) -> DataFrame:
    """How many addresses are ranked and how many pages they fill. One row."""
    n = F.count_distinct("ip").cast("bigint")
    return totals.agg(n.alias("n_rows")).select(
        "n_rows", F.ceil(F.col("n_rows") / F.lit(page_size)).cast("bigint").alias("n_pages")
    )
