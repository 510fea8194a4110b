"""Shared plan steps: reading tables, preparing lookups once per job."""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from loglens.operators.enrich import prepared_company_lookup
from loglens.operators.events import typed_requests
from loglens.operators.lookup import PreparedIndex, floor_index, prepare_index, region_index
from loglens.session import Lookup, read_table, use_utc

T = TypeVar("T")


def start(spark: SparkSession) -> None:
    """Per-job session settings: instants and dates are UTC."""
    use_utc(spark)


def requests(spark: SparkSession, root: str) -> DataFrame:
    """Typed requests of the access log (header rows skipped)."""
    return typed_requests(read_table(spark, root, "access_log"))


# Lookups prepared in this application, most recently used last.
_PREPARED: OrderedDict[tuple, PreparedIndex | Lookup] = OrderedDict()
# How many prepared lookups stay in memory; older ones are released.
MAX_PREPARED = 4


def _reuse(spark: SparkSession, kind: str, table: DataFrame, build: Callable[[DataFrame], T]) -> T:
    """Build a derived lookup once per application and table version, keeping a few in memory.

    The key holds the table's files with their sizes and times of change, so a table
    that was replaced under the same name is never served from an older build.  The
    least recently used lookups beyond ``MAX_PREPARED`` are released.
    """
    app = spark.sparkContext.applicationId
    for stale in [k for k in _PREPARED if k[0] != app]:
        # Built by an application that has ended: its cache went with it.
        del _PREPARED[stale]
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    versions = tuple(sorted(tuple(f) for f in files.collect()))
    key = (app, kind, tuple(sorted(table.inputFiles())), versions)
    for old in [k for k in _PREPARED if k[:3] == key[:3] and k != key]:
        # Spark takes a table of the same path for the same table, so what it cached has to go first.
        _PREPARED.pop(old).release()
    if key in _PREPARED:
        _PREPARED.move_to_end(key)
    else:
        _PREPARED[key] = build(table)
        while len(_PREPARED) > MAX_PREPARED:
            _, old = _PREPARED.popitem(last=False)
            old.release()
    return _PREPARED[key]


def prepared_region_index(spark: SparkSession, root: str) -> PreparedIndex:
    """The geolocation index of the range table: built, cached and size-checked once."""
    ranges = read_table(spark, root, "ip_ranges")
    return _reuse(spark, "region_index", ranges, lambda t: prepare_index(region_index(t)))


def prepared_floor_index(spark: SparkSession, root: str) -> PreparedIndex:
    """The lower-bound (floor) index of the range table: built, cached and size-checked once."""
    ranges = read_table(spark, root, "ip_ranges")
    return _reuse(spark, "floor_index", ranges, lambda t: prepare_index(floor_index(t)))


def companies(spark: SparkSession, root: str) -> DataFrame:
    """One name per company id, cached and size-checked for broadcast once."""
    return _reuse(spark, "companies", read_table(spark, root, "companies"), prepared_company_lookup).frame
