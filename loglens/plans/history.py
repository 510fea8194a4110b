"""History jobs: per-second and per-day rollups, archiving, audit, orphans and serving tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.operators import history, quality
from loglens.operators.lookup import geolocate as locate
from loglens.plans import common
from loglens.session import new_run_folder, read_table
from loglens.sources import sinks

DEFAULT_CUTOFF = dt.date(2017, 6, 24)

DAYS_SCHEMA = T.StructType(
    [
        T.StructField("ip_num", T.LongType()),
        T.StructField("start", T.TimestampType()),
        T.StructField("req_count", T.LongType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("region_id", T.LongType()),
    ]
)
WEEKS_SCHEMA = T.StructType(
    [
        T.StructField("ip_num", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("req_count", T.LongType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("region_id", T.LongType()),
    ]
)
# The stored recent table is partitioned by the date of its start.
STORED_DAYS_SCHEMA = T.StructType(DAYS_SCHEMA.fields + [T.StructField("date", T.DateType())])
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("op", T.StringType()),
        T.StructField("at", T.TimestampType()),
        T.StructField("actor", T.StringType()),
    ]
    + DAYS_SCHEMA.fields
)

DAY_COLUMNS = [f.name for f in DAYS_SCHEMA.fields]
WEEK_COLUMNS = [f.name for f in WEEKS_SCHEMA.fields]


def _located_rollup(spark: SparkSession, root: str, grain: str) -> DataFrame:
    common.start(spark)
    rolled = history.rollup_requests(common.requests(spark, root), grain)
    return locate(rolled, common.prepared_region_index(spark, root))


def rollup_ip_second(spark: SparkSession, root: str) -> DataFrame:
    """Requests per address number and second with count, largest status and region."""
    return _located_rollup(spark, root, "second").select(*DAY_COLUMNS)


def rollup_ip_day(spark: SparkSession, root: str) -> DataFrame:
    """The recent per-second history rolled up to one row per address number and day."""
    common.start(spark)
    return history.rollup_ip_day(read_table(spark, root, "day_history")).select(*WEEK_COLUMNS)


def write_days(days: DataFrame, target: str) -> None:
    """Store per-second history partitioned by date; a rerun replaces the dates it covers."""
    (
        days.select(*DAY_COLUMNS, F.to_date("start").alias("date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(target)
    )


def write_weeks(weeks: DataFrame, target: str) -> None:
    """Store per-day history partitioned by day; a rerun replaces the days it covers."""
    (
        weeks.select(*WEEK_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(target)
    )


def read_days(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_DAYS_SCHEMA).parquet(path).select(*DAY_COLUMNS)


def read_weeks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WEEKS_SCHEMA).parquet(path).select(*WEEK_COLUMNS)


def build_history(spark: SparkSession, root: str, days_path: str, weeks_path: str) -> None:
    """Write the per-second and per-day history of the access log, both partitioned by date."""
    write_days(_located_rollup(spark, root, "second").select(*DAY_COLUMNS), days_path)
    write_weeks(_located_rollup(spark, root, "day").select(*WEEK_COLUMNS), weeks_path)


def daily_history_rollup(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build per-address history from the access log and return the stored per-day table."""
    target = target or new_run_folder(spark, "history")
    build_history(spark, root, f"{target}/days", f"{target}/weeks")
    return read_weeks(spark, f"{target}/weeks")


def archive_job(spark: SparkSession, days_path: str, weeks_path: str, cutoff: dt.date = DEFAULT_CUTOFF) -> None:
    """Move stored recent history older than ``cutoff`` into the per-day table.

    The per-day table is written first (whole days replaced, so a rerun changes
    nothing); only then are the expired dates of the recent table emptied.  Other
    dates are neither read nor written.
    """
    stored = spark.read.schema(STORED_DAYS_SCHEMA).parquet(days_path)
    expired = stored.where(F.col("date") < F.lit(cutoff))
    dates = [row["date"] for row in expired.select("date").distinct().collect()]  # one per day that the table holds
    write_weeks(history.rollup_ip_day(expired), weeks_path)
    for date in dates:
        spark.createDataFrame([], DAYS_SCHEMA).write.mode("overwrite").parquet(f"{days_path}/date={date}")


def stage_history(spark: SparkSession, root: str, target: str) -> tuple[str, str]:
    """Load the recent and per-day history tables into stored, date-partitioned form."""
    days_path, weeks_path = f"{target}/days", f"{target}/weeks"
    write_days(read_table(spark, root, "day_history"), days_path)
    write_weeks(read_table(spark, root, "week_history"), weeks_path)
    return days_path, weeks_path


def archive_expired(spark: SparkSession, root: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Archive recent history before ``cutoff`` into per-day history and return the new per-day table."""
    common.start(spark)
    days_path, weeks_path = stage_history(spark, root, new_run_folder(spark, "archive"))
    archive_job(spark, days_path, weeks_path, cutoff)
    return read_weeks(spark, weeks_path)


def append_audit(days: DataFrame, audit_path: str, cutoff: dt.date, at: dt.datetime, actor: str) -> None:
    """Append one 'D' record per recent-history row removed by archiving to the audit table."""
    sinks.sink_table_append(history.audit_deleted_rows(days, cutoff, at, actor), audit_path)


def audit_deleted_rows(
    spark: SparkSession,
    root: str,
    cutoff: dt.date = DEFAULT_CUTOFF,
    at: dt.datetime = dt.datetime(2017, 6, 24),
    actor: str = "archiver",
) -> DataFrame:
    """Audit records for every recent-history row the archive step deletes, read back from the audit table."""
    common.start(spark)
    audit_path = f"{new_run_folder(spark, 'audit')}/audit"
    append_audit(read_table(spark, root, "day_history"), audit_path, cutoff, at, actor)
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit_path)


def null_orphan_regions(spark: SparkSession, root: str) -> DataFrame:
    """Recent history with region ids that no longer exist set to null."""
    common.start(spark)
    days = read_table(spark, root, "day_history")
    return history.null_orphan_regions(days, read_table(spark, root, "ip_ranges")).select(*DAY_COLUMNS)


def list_orphan_regions(spark: SparkSession, root: str) -> DataFrame:
    """Region ids used by either history table that no range has, with their row counts."""
    common.start(spark)
    ranges = read_table(spark, root, "ip_ranges")
    day = history.list_orphan_regions(read_table(spark, root, "day_history"), ranges, "day_history")
    week = history.list_orphan_regions(read_table(spark, root, "week_history"), ranges, "week_history")
    return day.unionByName(week)


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Recent-history keys breaking the declared primary key (ip_num, start) or not-null rules."""
    common.start(spark)
    days = read_table(spark, root, "day_history")
    return quality.key_violations(days, ["ip_num", "start"], ["ip_num", "start", "req_count"])


# Declared key and required columns of each serving table.
SERVING_KEYS = {
    "ip_ranges": (["region_id"], ["region_id", "lo", "hi"]),
    "branches": (["bname"], ["bname"]),
    "companies": (["cik"], ["cik"]),
    "day_history": (["ip_num", "start"], ["ip_num", "start", "req_count"]),
    "week_history": (["ip_num", "day"], ["ip_num", "day", "req_count"]),
}


def serving_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Key and not-null violations of each serving table: table, key (as JSON), rule, n_rows."""
    reports = []
    for name, df in tables.items():
        key, required = SERVING_KEYS[name]
        found = quality.key_violations(df, key, required)
        reports.append(
            found.select(F.lit(name).alias("table"), F.to_json(F.struct(*key)).alias("key"), "rule", "n_rows")
        )
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result


def serving_table_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key and not-null violations of every serving table, in one report."""
    common.start(spark)
    return serving_violations({name: read_table(spark, root, name) for name in SERVING_KEYS})


def load_serving_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Create or replace the serving tables and report how many rows each received.

    The key and not-null report of the loaded tables is stored beside them as
    ``violations``.
    """
    common.start(spark)
    target = target or new_run_folder(spark, "serving")
    tables = {name: read_table(spark, root, name) for name in SERVING_KEYS}
    report = sinks.load_serving_tables(spark, tables, target)
    stored = {name: spark.read.schema(df.schema).parquet(f"{target}/{name}") for name, df in tables.items()}
    sinks.write_table(serving_violations(stored), f"{target}/violations")
    return report
