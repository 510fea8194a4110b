"""Streaming jobs run over a folder holding captured topic messages (``wire_events.parquet``).

Each function starts its job with an ``availableNow`` trigger, so it processes
everything present and stops, then returns what the job stored.  Live
deployments call the ``run_*`` functions of :mod:`loglens.streaming.jobs` with
a Kafka source and a processing-time trigger instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.operators.events import decode_events
from loglens.plans import common
from loglens.session import new_run_folder, read_table
from loglens.sources.tables import ACCESS_LOG_SCHEMA
from loglens.sources.topic import read_event_stream
from loglens.streaming import clients, jobs

AVAILABLE_NOW = {"availableNow": True}
CAPTURED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def captured_topic(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None, table: str = "wire_events.parquet"
) -> DataFrame:
    """The captured messages of a table under ``root`` as a stream; the table is a file or a folder of part files."""
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    # Written as a pattern, the path may name either: a plain path has to be a folder.
    return read_event_stream(spark, "parquet", path=f"{root.rstrip('/')}/{{{table}}}", options=options)


def access_log_stream(spark: SparkSession, root: str) -> DataFrame:
    """The raw access log under ``root``, a file or a folder of part files, as a stream."""
    return spark.readStream.schema(ACCESS_LOG_SCHEMA).parquet(f"{root.rstrip('/')}/{{access_log.parquet}}")


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    run = new_run_folder(spark, job)
    return f"{run}/out", f"{run}/checkpoint"


def read_event_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Capture every message of the topic exactly once and read the capture back."""
    common.start(spark)
    out, checkpoint = _folders(spark, "capture")
    jobs.await_completion(jobs.run_capture(captured_topic(spark, root), out, checkpoint, AVAILABLE_NOW))
    return spark.read.schema(CAPTURED_SCHEMA).parquet(out)


def stream_request_counts(spark: SparkSession, root: str) -> DataFrame:
    """The main streaming job; returns the stored counts read as latest per key."""
    common.start(spark)
    out, checkpoint = _folders(spark, "request-counts")
    query = jobs.run_request_counts(
        captured_topic(spark, root),
        common.companies(spark, root),
        common.prepared_region_index(spark, root),
        out,
        checkpoint,
        trigger=AVAILABLE_NOW,
    )
    jobs.await_completion(query)
    return jobs.request_counts_result(spark, out)


def stream_count_updates(spark: SparkSession, root: str) -> DataFrame:
    """The main job's change log: each changed window's new running total, per batch."""
    common.start(spark)
    out, checkpoint = _folders(spark, "count-updates")
    query = jobs.run_request_counts(
        captured_topic(spark, root),
        common.companies(spark, root),
        common.prepared_region_index(spark, root),
        out,
        checkpoint,
        trigger=AVAILABLE_NOW,
        name="count_updates",
    )
    jobs.await_completion(query)
    return jobs.request_count_updates(spark, out)


def in_order_of_arrival(spark: SparkSession, root: str, table: str, span: dt.timedelta) -> DataFrame:
    """Captured messages as a stream that delivers those of one ``span`` of arrival times per batch, earliest first.

    A stream reads files by their age, so the spans are written one after the other.
    """
    folder = f"{new_run_folder(spark, 'arrivals')}/messages"
    messages = read_table(spark, root, table)
    seconds = int(span.total_seconds())
    arrived = F.floor(F.unix_seconds("timestamp") / seconds) * seconds
    for row in messages.select(arrived.alias("start")).distinct().orderBy("start").collect():
        # Plain comparisons, so that a scan skips what arrived at other times.
        start, end = (F.timestamp_seconds(F.lit(s)) for s in (row["start"], row["start"] + seconds))
        inside = messages.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
        inside.coalesce(1).write.mode("append").parquet(folder)
    return read_event_stream(spark, "parquet", path=folder, options={"maxFilesPerTrigger": "1"})


def _counted_with_delays(spark: SparkSession, root: str, span: dt.timedelta) -> str:
    """Run the counting stream over messages that arrive late after outages; returns the folder of stored counts."""
    common.start(spark)
    out, checkpoint = _folders(spark, "delayed-counts")
    stream = in_order_of_arrival(spark, root, "delayed_events", span)
    index = common.prepared_region_index(spark, root)
    jobs.await_completion(jobs.run_request_counts(
        stream, common.companies(spark, root), index, out, checkpoint, trigger=AVAILABLE_NOW, name="delayed_counts"))
    return out


def stream_late_data(spark: SparkSession, root: str, span: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """How many messages the counting stream drops as late after producers' outages, by minute of the event."""
    out = _counted_with_delays(spark, root, span)
    return jobs.late_events(spark, out, decode_events(read_table(spark, root, "delayed_events"), keep=()))


def repair_late_counts(spark: SparkSession, root: str, span: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """The stored window counts after what the counting stream dropped as late was added: ip, cik, start, req_count."""
    out = _counted_with_delays(spark, root, span)
    events = decode_events(read_table(spark, root, "delayed_events"), keep=())
    jobs.repair_late_counts(spark, out, events, common.prepared_region_index(spark, root), common.companies(spark, root))
    return jobs.request_counts_result(spark, out).select("ip", "cik", "start", "req_count")


def stream_unique_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each request on the topic once, although several producers replay it."""
    common.start(spark)
    out, checkpoint = _folders(spark, "unique-requests")
    jobs.await_completion(clients.run_unique_requests(captured_topic(spark, root), out, checkpoint, trigger=AVAILABLE_NOW))
    return spark.read.schema(clients.UNIQUE_REQUESTS_SCHEMA).parquet(out)


def stream_recovered_failures(spark: SparkSession, root: str) -> DataFrame:
    """Failed requests that the same client repeated with success within a minute."""
    common.start(spark)
    out, checkpoint = _folders(spark, "recovered-failures")
    jobs.await_completion(clients.run_recovered_failures(access_log_stream(spark, root), out, checkpoint, trigger=AVAILABLE_NOW))
    return clients.recovered_failures_result(spark, out)


def stream_silent_clients(spark: SparkSession, root: str) -> DataFrame:
    """Busy clients that made no request for ten minutes: ip, last_seen, req_count."""
    common.start(spark)
    out, checkpoint = _folders(spark, "silent-clients")
    jobs.await_completion(clients.run_silent_clients(access_log_stream(spark, root), out, checkpoint, trigger=AVAILABLE_NOW))
    return clients.silent_clients_result(spark, out)


def stream_location_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-batch message counts per country and state."""
    common.start(spark)
    out, checkpoint = _folders(spark, "location-counts")
    query = jobs.run_location_counts(
        captured_topic(spark, root), common.prepared_region_index(spark, root), out, checkpoint, AVAILABLE_NOW
    )
    jobs.await_completion(query)
    return jobs.location_counts_result(spark, out)


def stream_suspicious_ips(spark: SparkSession, root: str, threshold: int = 1000) -> DataFrame:
    """Sliding-window alerts for addresses above the threshold."""
    common.start(spark)
    out, checkpoint = _folders(spark, "suspicious-ips")
    query = jobs.run_suspicious_ips(captured_topic(spark, root), out, checkpoint, threshold, trigger=AVAILABLE_NOW)
    jobs.await_completion(query)
    return jobs.suspicious_ips_result(spark, out)


def stream_ip_totals(spark: SparkSession, root: str) -> DataFrame:
    """Live running totals per address, as stored after the whole topic is read."""
    common.start(spark)
    out, checkpoint = _folders(spark, "ip-totals")
    jobs.await_completion(jobs.run_ip_totals(captured_topic(spark, root), out, checkpoint, AVAILABLE_NOW))
    return jobs.ip_totals_result(spark, out)
