"""Streaming jobs over the event topic.

Every job reads the topic with :func:`loglens.sources.topic.read_event_stream`,
keeps its state in a checkpoint, and stores each micro-batch under its batch id
(:func:`loglens.sources.sinks.store_batch`).  A batch replayed after a failure
overwrites its own earlier copy, so restarts never inflate totals; readers take
the latest batch per key.  The ``run_*`` functions start a query; the
``*_result`` functions read what it stored.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loglens.functions import ip_to_number, parse_event_time, parse_flag, parse_status_code
from loglens.operators import counts, events
from loglens.operators.lookup import PreparedIndex, geolocate, prepare_index
from loglens.session import cut_lineage
from loglens.sources import sinks

REQUEST_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("cik", T.StringType()),
        T.StructField("start", T.TimestampType()),
        T.StructField("req_count", T.LongType()),
        T.StructField("region_id", T.LongType()),
        T.StructField("company", T.StringType()),
        T.StructField("n_events", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
LOCATION_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("req_count", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
ALERTS_SCHEMA = T.StructType(
    [
        T.StructField("suspicious_ip", T.StringType()),
        T.StructField("start", T.TimestampType()),
        T.StructField("end", T.TimestampType()),
        T.StructField("req_count", T.LongType()),
        T.StructField("cra_count", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
IP_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("req_count", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
# Processing-time trigger of the live jobs.
DEFAULT_TRIGGER = {"processingTime": "5 seconds"}


def start_query(
    writer: DataStreamWriter, checkpoint: str, name: str, trigger: dict | None
) -> StreamingQuery:
    """Start a query with its checkpoint, by default with the live jobs' trigger."""
    return (
        writer.option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def store_batches_of(target: str, shape: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A sink that stores what ``shape`` makes of each micro-batch, under the batch's id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.store_batch(shape(batch), batch_id, target)

    return handle


def run_request_counts(
    stream: DataFrame,
    companies: DataFrame,
    region_index: DataFrame | PreparedIndex,
    target: str,
    checkpoint: str,
    watermark: str = "1 second",
    trigger: dict | None = None,
    name: str = "request_counts",
) -> StreamingQuery:
    """The main job: requests per address, company and second, with company name and region.

    State is kept per one-second window until the watermark passes it; each
    trigger emits the new running total of every changed window (update mode),
    which is located and named once per window and stored under the batch id.
    ``companies`` is the one-name-per-id lookup; both lookups are prepared once.
    """
    decoded = events.decode_events(stream, keep=()).withWatermark("ts", watermark)
    windowed = counts.window_request_counts(decoded, n_events=True)
    index = region_index if isinstance(region_index, PreparedIndex) else prepare_index(region_index)

    def shape(batch: DataFrame) -> DataFrame:
        with_num = batch.withColumn("ip_num", ip_to_number("ip"))
        located = geolocate(with_num, index)
        named = located.join(companies, "cik", "left")
        return named.select("ip", "cik", "start", "req_count", "region_id", "company", "n_events")

    writer = windowed.writeStream.outputMode("update").foreachBatch(store_batches_of(target, shape))
    return start_query(writer, checkpoint, name, trigger)


def _latest_counts(stored: DataFrame) -> DataFrame:
    """The last stored row of each (ip, cik, start)."""
    return counts.latest_rows(
        stored, ["ip", "cik", "start"], ["batch_id", "req_count", "region_id"], ["company", "n_events"])


def request_counts_result(spark: SparkSession, target: str, since: date | None = None) -> DataFrame:
    """The stored counts read correctly: the latest running total per (ip, cik, start), from day ``since`` on."""
    stored = sinks.read_compacted_batches(spark, target, REQUEST_COUNTS_SCHEMA, since)
    return _latest_counts(stored).select("ip", "cik", "start", "req_count", "region_id", "company")


def compact_request_counts(spark: SparkSession, target: str) -> int | None:
    """Gather the latest counts in one table by day, which readers then use in place of the batches in it.

    It may run beside the stream, say once a day; windows that are still open go on in later batches.
    Repairs stay outside.  Returns the last batch gathered, null if there was nothing new.
    """
    return sinks.compact_batches(spark, target, REQUEST_COUNTS_SCHEMA, _latest_counts, FIRST_REPAIR)


def request_count_updates(spark: SparkSession, target: str) -> DataFrame:
    """The change log as stored: every running total emitted, with the batch that emitted it."""
    return sinks.read_batches(spark, target, REQUEST_COUNTS_SCHEMA).drop("n_events")


def _with_late_events(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Every window of ``events`` with all its events, next to what was stored of it last (null if nothing was)."""
    keys = ["ip", "cik", "start"]
    latest = counts.latest_rows(stored, keys, ["batch_id", "n_events"], ["region_id", "company"])
    known = latest.select(*(F.col(k).alias(f"known_{k}") for k in keys), F.col("n_events").alias("counted"), "region_id", "company")
    whole = counts.window_request_counts(events, n_events=True)
    same = [F.col(k).eqNullSafe(F.col(f"known_{k}")) for k in keys]
    return whole.join(known, same, "left").drop(*(f"known_{k}" for k in keys))


def late_events(spark: SparkSession, target: str, events: DataFrame) -> DataFrame:
    """How many events the counting stream dropped as late, by the minute in which they happened.

    ``events`` are the decoded messages that the stream has read.  Those of a window that the
    latest stored count does not hold were dropped; events without a valid time are in no window.
    Columns: minute, events, dropped.
    """
    windows = _with_late_events(sinks.read_compacted_batches(spark, target, REQUEST_COUNTS_SCHEMA), events)
    return windows.groupBy(F.date_trunc("minute", "start").alias("minute")).agg(
        F.sum("n_events").alias("events"), F.sum(F.col("n_events") - F.coalesce("counted", F.lit(0))).alias("dropped"))


#: Repairs of stored counts have batch ids from here on, so that they are later than any batch of the stream.
FIRST_REPAIR = 1 << 62


def repair_late_counts(spark: SparkSession, target: str, events: DataFrame, region_index: DataFrame | PreparedIndex, companies: DataFrame) -> int:
    """Add to the stored counts what the counting stream dropped as late; returns the number of windows repaired.

    ``events`` are the decoded messages that the stream has read.  Only windows with events
    missing are written, with their full counts and as one more batch.  The watermark has passed them, so the
    stream does not write them again.  Where nothing is missing, as after a repair, nothing is written.
    """
    stored = sinks.read_compacted_batches(spark, target, REQUEST_COUNTS_SCHEMA)
    lacking = _with_late_events(stored, events).where("n_events > coalesce(counted, 0)").select("ip", "cik", "start", "req_count", "n_events")
    located = geolocate(lacking.withColumn("ip_num", ip_to_number("ip")), region_index)
    repaired = cut_lineage(located.join(companies, "cik", "left").select(
        "ip", "cik", "start", "req_count", "region_id", "company", "n_events"))
    n = repaired.count()
    if n:
        last = stored.agg(F.max("batch_id")).first()[0]
        sinks.store_batch(repaired, max(FIRST_REPAIR, (last or 0) + 1), target)
    return n


def run_location_counts(
    stream: DataFrame,
    region_index: DataFrame | PreparedIndex,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str = "location_counts",
) -> StreamingQuery:
    """Messages per country and state within each micro-batch; no state is carried between batches.

    Every message counts, bad ones included.  Each batch is counted per address
    first and located once per address.
    """
    fields = events.message_fields(stream, keep=())
    index = region_index if isinstance(region_index, PreparedIndex) else prepare_index(region_index)

    def shape(batch: DataFrame) -> DataFrame:
        per_address = batch.groupBy(ip_to_number("ip").alias("ip_num")).agg(F.count(F.lit(1)).alias("n"))
        located = geolocate(per_address, index)
        return counts.count_by_location(located, weight="n")

    writer = fields.writeStream.outputMode("append").foreachBatch(store_batches_of(target, shape))
    return start_query(writer, checkpoint, name, trigger)


def location_counts_result(spark: SparkSession, target: str) -> DataFrame:
    """Stored per-batch location counts: batch_id, country, state, req_count."""
    stored = sinks.read_batches(spark, target, LOCATION_COUNTS_SCHEMA)
    return stored.select("batch_id", "country", "state", "req_count")


def run_suspicious_ips(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    threshold: int = 1000,
    size: str = "20 seconds",
    slide: str = "10 seconds",
    watermark: str = "20 seconds",
    trigger: dict | None = None,
    name: str = "suspicious_ips",
) -> StreamingQuery:
    """Alerts for addresses above ``threshold`` requests in a sliding window, with crawler counts.

    A request counts when its status reads as an integer code; a crawler request when
    its flag reads as 1.  Alerts are stored per batch; a window's latest alert
    carries its running counts.
    """
    fields = events.message_fields(stream, keep=())
    typed = fields.select(
        "ip",
        parse_event_time("date", "time").alias("ts"),
        parse_status_code("code").alias("code"),
        parse_flag("crawler").alias("crawler"),
    ).withWatermark("ts", watermark)
    activity = counts.sliding_ip_activity(typed, size, slide)

    def shape(batch: DataFrame) -> DataFrame:
        return counts.filter_suspicious_ips(batch, threshold)

    writer = activity.writeStream.outputMode("update").foreachBatch(store_batches_of(target, shape))
    return start_query(writer, checkpoint, name, trigger)


def suspicious_ips_result(spark: SparkSession, target: str) -> DataFrame:
    """The latest alert per (suspicious_ip, start)."""
    stored = sinks.read_batches(spark, target, ALERTS_SCHEMA)
    latest = counts.latest_rows(
        stored, ["suspicious_ip", "start"], ["batch_id", "req_count"], ["end", "cra_count"]
    )
    return latest.select("suspicious_ip", "start", "end", "req_count", "cra_count")


def run_ip_totals(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None, name: str = "ip_totals"
) -> StreamingQuery:
    """A live running request total per address (messages with a readable status count).

    Time plays no part and nothing is dropped; the totals live in checkpointed
    state, so a restart resumes them.
    """
    decoded = events.decode_events(stream, keep=())
    totals = decoded.groupBy("ip").agg(F.count("code").alias("req_count"))
    writer = totals.writeStream.outputMode("update").foreachBatch(store_batches_of(target, lambda b: b))
    return start_query(writer, checkpoint, name, trigger)


def ip_totals_result(spark: SparkSession, target: str) -> DataFrame:
    """The latest total per address."""
    stored = sinks.read_batches(spark, target, IP_TOTALS_SCHEMA)
    return counts.latest_rows(stored, ["ip"], ["batch_id", "req_count"]).select("ip", "req_count")


def run_capture(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None, name: str = "capture"
) -> StreamingQuery:
    """Copy every message (topic, partition, offset, timestamp, value) to a folder, exactly once.

    The file sink commits each batch in its log, so a stop and restart from the
    checkpoint neither loses nor repeats messages.
    """
    writer = (
        stream.select("topic", "partition", "offset", "timestamp", "value")
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", target)
    )
    return start_query(writer, checkpoint, name, trigger)


def await_completion(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an ``availableNow`` trigger; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")
    return query
