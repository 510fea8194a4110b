"""Jobs over the lookup tables: companies, ranges, branches, archives and address keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.functions import archive_member_name as member_name
from loglens.functions import ip_sort_key as sort_key
from loglens.operators import branches, quality
from loglens.operators.lookup import resolved_ranges
from loglens.plans import common
from loglens.session import new_run_folder, read_table
from loglens.sources import sinks, tables


def scan_companies(spark: SparkSession, root: str) -> DataFrame:
    """One name per company id."""
    common.start(spark)
    return tables.scan_companies(read_table(spark, root, "companies"))


def scan_ip_ranges(spark: SparkSession, root: str) -> DataFrame:
    """The range table with numeric bounds and labels."""
    common.start(spark)
    return tables.scan_ip_ranges(read_table(spark, root, "ip_ranges"))


def validate_ip_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping and inverted ranges of the range table."""
    common.start(spark)
    return quality.validate_ip_ranges(read_table(spark, root, "ip_ranges"))


def load_ip_ranges(spark: SparkSession, root: str, target: str | None = None, keep_going: bool = True) -> DataFrame:
    """Store the range table as a lookup in which every address has one region, and return it.

    Problems are reported in ``target/problems``.  Without ``keep_going`` any problem
    refuses the load, and the lookup stored before stays as it was.
    """
    common.start(spark)
    target = target or new_run_folder(spark, "ranges")
    ranges = read_table(spark, root, "ip_ranges")
    sinks.write_table(quality.validate_ip_ranges(ranges), f"{target}/problems")
    checked = quality.checked_ranges(ranges, keep_going, spark.read.parquet(f"{target}/problems"))
    sinks.write_table(resolved_ranges(checked), f"{target}/ranges")
    return spark.read.parquet(f"{target}/ranges")


def branches_by_state(spark: SparkSession, root: str, company: str | None = None) -> DataFrame:
    """Distinct branches per company and state."""
    common.start(spark)
    return branches.branches_by_state(read_table(spark, root, "branches"), company)


def archive_member_name(spark: SparkSession, root: str) -> DataFrame:
    """The CSV member name inside each listed archive."""
    common.start(spark)
    return read_table(spark, root, "log_archives").select("url", member_name("url").alias("member"))


def ip_sort_key(spark: SparkSession, root: str) -> DataFrame:
    """Address numbers of the recent history as ten-digit sortable text."""
    common.start(spark)
    return read_table(spark, root, "day_history").select("ip_num", sort_key("ip_num").alias("sort_key"))
