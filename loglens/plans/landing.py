"""Jobs that land data: cleaned events, replayed messages, unpacked archives and stored counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions import ip_to_number, mask_ip, parse_event_time
from loglens.operators import counts, events
from loglens.operators.lookup import geolocate
from loglens.plans import common
from loglens.session import new_run_folder, read_table
from loglens.sources import archives, sinks, topic
from loglens.sources.tables import LOG_COLUMNS

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("ip_num", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("cik", T.StringType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("crawler", T.BooleanType()),
    ]
)
LANDED_SCHEMA = T.StructType(
    [T.StructField("url", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in LOG_COLUMNS]
    + [T.StructField("archive", T.StringType()), T.StructField("day", T.StringType())]
)


def write_clean_events(raw: DataFrame, target: str) -> None:
    """Clean events partitioned by date under ``target/events``; unusable rows under ``target/quarantine``.

    Dates are replaced whole, so rerunning for the same days never duplicates.
    """
    clean, quarantine = events.clean_access_log(raw)
    (
        clean.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(f"{target}/events")
    )
    # By the raw date, so that a rerun replaces its days and keeps what other days left.
    (
        quarantine.withColumn("day", F.coalesce("date", F.lit("none")))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(f"{target}/quarantine")
    )


def clean_access_log(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Typed, clean request events of the access log, read back from the date-partitioned store."""
    common.start(spark)
    target = target or new_run_folder(spark, "clean")
    write_clean_events(read_table(spark, root, "access_log"), target)
    return spark.read.schema(CLEAN_SCHEMA).parquet(f"{target}/events").select(*CLEAN_SCHEMA.fieldNames())


def replay_log_to_topic(
    spark: SparkSession, root: str, target: str | None = None, sink_format: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """Publish one JSON message per request; offline the topic is a folder, read back here."""
    common.start(spark)
    target = target or f"{new_run_folder(spark, 'topic')}/messages"
    messages = events.to_wire_messages(read_table(spark, root, "access_log"))
    topic.publish_events(messages, target, sink_format, options)
    if sink_format == "kafka":
        return messages
    return spark.read.format(sink_format).load(target).select("value")


def ingest_log_archives(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Unpack the listed zip archives, land their rows by date and return the landed rows.

    Archives that could not be read, or lack their member, are listed in
    ``target/problems``.
    """
    common.start(spark)
    target = target or new_run_folder(spark, "archives")
    listing = read_table(spark, root, "log_archives")
    with archives.one_archive_per_batch(spark):
        archives.land_log_rows(archives.unpack_log_archives(listing), f"{target}/rows")
        archives.archive_problems(listing).write.mode("overwrite").parquet(f"{target}/problems")
    landed = spark.read.schema(LANDED_SCHEMA).parquet(f"{target}/rows")
    return landed.select("url", *LOG_COLUMNS)


def backfill_geo_counts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Requests per day, country and state from zipped log archives, for the map's location counts.

    Each archive's counts are stored under ``target/counts`` in a partition of their own,
    so reading it again replaces them; the result adds up what is stored.  Archives
    without readable rows are listed in ``target/problems``.
    """
    common.start(spark)
    target = target or new_run_folder(spark, "geo-counts")
    listing = archives.newest_per_url(read_table(spark, root, "log_archives"))
    with archives.one_archive_per_batch(spark):
        day = F.to_date(parse_event_time("date", F.lit("00:00:00"))).alias("day")
        lines = archives.unpack_log_archives(listing).select(
            F.md5("url").alias("archive"), day, ip_to_number(mask_ip("ip")).alias("ip_num"))
        # Counted before they are located: an address is looked up once per archive and day.
        per_address = lines.where("day IS NOT NULL").groupBy("archive", "day", "ip_num").agg(F.count(F.lit(1)).alias("n"))
        located = geolocate(per_address, common.prepared_region_index(spark, root))
        (
            counts.count_by_location(located, ("archive", "day", "country", "state"), "n")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("archive")
            .parquet(f"{target}/counts")
        )
        sinks.write_table(archives.archive_problems(listing), f"{target}/problems")
    stored = spark.read.schema("day date, country string, state string, req_count bigint, archive string").parquet(f"{target}/counts")
    return counts.count_by_location(stored, ("day", "country", "state"), "req_count")


def sink_table_append(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append the counts table to a new stored table and read it back."""
    common.start(spark)
    target = target or f"{new_run_folder(spark, 'append')}/counts"
    rows = read_table(spark, root, "request_counts")
    sinks.sink_table_append(rows, target)
    return spark.read.schema(rows.schema).parquet(target)


def sink_stream_batches(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the counts micro-batches keyed by batch id (replays replace) and read the latest counts."""
    common.start(spark)
    target = target or f"{new_run_folder(spark, 'batches')}/counts"
    sinks.store_batches(read_table(spark, root, "request_counts"), target)
    stored = sinks.read_stored_batches(spark, target, sinks.COUNTS_SCHEMA)
    return counts.latest_window_counts(stored)

