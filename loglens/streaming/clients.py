"""Streams that follow single clients: requests landed once, failures that passed, and clients that fall silent.

Like the jobs of :mod:`loglens.streaming.jobs`, each keeps its state in a checkpoint
and stores its result so that a restart neither loses nor repeats anything.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loglens.functions import normalize_cik, parse_event_time, parse_status_code
from loglens.operators.events import decode_events, drop_header_rows
from loglens.sources import sinks
from loglens.streaming.jobs import start_query, store_batches_of

UNIQUE_REQUESTS_SCHEMA = T.StructType().add("ip", "string").add("cik", "string").add("ts", "timestamp").add("code", "integer")
RECOVERED_SCHEMA = T.StructType().add("ip", "string").add("cik", "string").add("failed_at", "timestamp").add("recovered_at", "timestamp")
SILENCES_SCHEMA = T.StructType().add("ip", "string").add("last_seen", "timestamp").add("req_count", "long")


def _interval(length: dt.timedelta) -> str:
    """A length of time as watermarks take it."""
    return f"{length // dt.timedelta(milliseconds=1)} milliseconds"


def client_requests(log: DataFrame) -> DataFrame:
    """Requests of the raw log by client (the address as given): ip, cik, ts, code; header rows are skipped."""
    return drop_header_rows(log).select(
        "ip", normalize_cik("cik").alias("cik"), parse_event_time("date", "time").alias("ts"), parse_status_code("code").alias("code"))


def run_unique_requests(
    stream: DataFrame, target: str, checkpoint: str, delay: dt.timedelta = dt.timedelta(minutes=15),
    trigger: dict | None = None, name: str = "unique_requests",
) -> StreamingQuery:
    """Append each request of the topic to a stored table once, however many producers replay it.

    Messages equal in ip, cik, ts and code are one request.  A request is remembered until
    the watermark, ``delay`` behind the latest event time, has passed it; later copies are
    dropped as late.  Messages without a valid time are left out.
    """
    requests = decode_events(stream, keep=()).where("ts IS NOT NULL").select("ip", "cik", "ts", "code")
    unique = requests.withWatermark("ts", _interval(delay)).dropDuplicates(["ip", "cik", "ts", "code"])
    # The file sink commits each batch in its log, so a batch that runs again adds nothing.
    writer = unique.writeStream.outputMode("append").format("parquet").option("path", target)
    return start_query(writer, checkpoint, name, trigger)


def run_recovered_failures(
    log: DataFrame, target: str, checkpoint: str, bound: dt.timedelta = dt.timedelta(seconds=60),
    delay: dt.timedelta = dt.timedelta(minutes=15), trigger: dict | None = None, name: str = "recovered_failures",
) -> StreamingQuery:
    """Find failed requests (status 4xx or 5xx) that the client repeated with success (2xx) within ``bound``.

    Two streams of the same log meet on client and company.  Both sides forget a request
    once the watermark, ``delay`` behind the latest time, has passed it by ``bound``.  Each
    second counts once on either side, so a busy client adds at most one pair for each second of the bound.
    They also meet on the span of time, as long as the bound, that the success lies in: a failure
    is compared with two spans and not with all that the client ever requested of the company.
    """
    requests = client_requests(log).where("ip IS NOT NULL AND cik IS NOT NULL AND ts IS NOT NULL").withWatermark("ts", _interval(delay))

    def seconds(condition: str, at: str, *keys: str) -> DataFrame:
        # The condition names the time, or it would be applied before the watermark, which all requests should move on.
        chosen = requests.where(F.when(F.expr(condition), F.col("ts")).isNotNull())
        return chosen.select(F.col("ip").alias(keys[0]), F.col("cik").alias(keys[1]), F.col("ts").alias(at)).dropDuplicates([*keys, at])

    failed = seconds("code BETWEEN 400 AND 599", "failed_at", "ip", "cik")
    passed = seconds("code BETWEEN 200 AND 299", "recovered_at", "ip_after", "cik_after")

    def span(at: str) -> Column:
        return F.floor(F.unix_millis(at) / max(1, bound // dt.timedelta(milliseconds=1)))

    failed = failed.withColumn("span", F.explode(F.array(span("failed_at"), span("failed_at") + 1)))
    pairs = failed.join(
        passed.withColumn("span_after", span("recovered_at")),
        (F.col("ip") == F.col("ip_after")) & (F.col("cik") == F.col("cik_after")) & (F.col("span") == F.col("span_after"))
        & (F.col("recovered_at") > F.col("failed_at")) & (F.col("recovered_at") <= F.col("failed_at") + F.lit(bound)))

    def earliest(batch: DataFrame) -> DataFrame:
        return batch.groupBy("ip", "cik", "failed_at").agg(F.min("recovered_at").alias("recovered_at"))

    writer = pairs.writeStream.outputMode("append").foreachBatch(store_batches_of(target, earliest))
    return start_query(writer, checkpoint, name, trigger)


def recovered_failures_result(spark: SparkSession, target: str) -> DataFrame:
    """Each recovered failure with its earliest success: ip, cik, failed_at, recovered_at."""
    stored = sinks.read_batches(spark, target, RECOVERED_SCHEMA)
    return stored.groupBy("ip", "cik", "failed_at").agg(F.min("recovered_at").alias("recovered_at"))


def _by_client_and_second(parts: list[pd.DataFrame]) -> pd.DataFrame:
    """One row for each client and second, in order, with the sums of n and done."""
    return pd.concat(parts).groupby(["ip", "second"], as_index=False)[["n", "done"]].sum()


def _follow_clients(pause: int, busy: int, delay: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """What happens to one group of clients in a batch, or when the time of one is up; all lengths are in seconds.

    The state holds the seconds of the clients' recent requests with their numbers, and after which
    of them a silence was dealt with.  A call for each client would take far longer than its work,
    so those of one group are handled together.
    """

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        watermark = state.getCurrentWatermarkMs()
        known = state.get if state.exists else ([], [], [], [])
        parts = [pd.DataFrame({"ip": np.array(known[0], object)} | {c: np.array(x, np.int64) for c, x in zip(("second", "n", "done"), known[1:], strict=True)})]
        size, most = 0, 1 << 20
        for rows in () if state.hasTimedOut else batches:
            rows = rows[rows["second"] * 1000 >= watermark] if watermark > 0 else rows
            parts.append(_by_client_and_second([rows[["ip", "second"]].assign(n=1, done=0)]))
            size += len(parts[-1])
            if size > most:  # a busy client's rows come in many parts that share their seconds
                parts = [_by_client_and_second(parts)]
                size, most = 0, max(most, len(parts[0]))
        table = _by_client_and_second(parts)
        if not table.empty:
            second, number, done = (table[c].to_numpy(np.int64) for c in ("second", "n", "done"))
            client = pd.factorize(table["ip"])[0]
            is_last = np.r_[client[1:] != client[:-1], True]
            # The latest time known of any client: the watermark lies ``delay`` before that of earlier batches.
            latest = max(int(second.max()), -(-watermark // 1000) + delay if watermark > 0 else int(second.max()))
            silent = np.where(is_last, latest, np.r_[second[1:], 0]) - second > pause
            # The clients' times are laid end to end, so that one search finds where each request's pause begins.
            start = int(second.min()) - pause
            line = client * (int(second.max()) - start + 1) + second - start
            up_to = np.r_[0, np.cumsum(number)]
            requests = up_to[1:] - up_to[np.searchsorted(line, line - pause)]
            alert = silent & (done == 0) & (requests >= busy)
            if alert.any():
                yield pd.DataFrame({"ip": table["ip"][alert], "second": second[alert], "req_count": requests[alert]})
            done = (silent | (done > 0)).astype(np.int64)
            # What is still to come is at most ``delay`` older than the latest time.
            last, waits = second[is_last], done[is_last] == 0
            needed = np.where(waits, np.minimum(last, latest - delay), latest - delay) - pause
            recent = second >= needed[client]
            if recent.any():
                state.update((table["ip"][recent].tolist(), *(x[recent].tolist() for x in (second, number, done))))
                due = (last + pause - np.where(waits, delay, 0))[np.unique(client[recent])].min()
                state.setTimeoutTimestamp(max(int(due) * 1000, watermark + 1))
                return
        if state.exists:
            state.remove()

    return follow


def run_silent_clients(
    log: DataFrame, target: str, checkpoint: str, pause: dt.timedelta = dt.timedelta(minutes=10), busy: int = 20,
    delay: dt.timedelta = dt.timedelta(minutes=1), trigger: dict | None = None, name: str = "silent_clients", groups: int = 1024,
) -> StreamingQuery:
    """Alert once when a client with at least ``busy`` requests makes none for longer than ``pause``.

    The alert comes from a timer as soon as other clients' requests show that the time is
    over, not at the client's next request.  ``pause`` is in whole seconds.  Rows may come up to ``delay``
    late, which is less than ``pause``; older ones are dropped.  Clients are dealt into ``groups``
    by their address; a checkpoint goes on with the number that it began with.
    """
    requests = client_requests(log).where("ip IS NOT NULL AND ts IS NOT NULL").select(
        "ip", "ts", F.unix_seconds("ts").alias("second"), F.pmod(F.xxhash64("ip"), F.lit(groups)).alias("group"))
    follow = _follow_clients(*(int(x.total_seconds()) if isinstance(x, dt.timedelta) else x for x in (pause, busy, delay)))
    alerts = requests.withWatermark("ts", _interval(delay)).groupBy("group").applyInPandasWithState(
        follow, "ip string, second long, req_count long", "ips array<string>, seconds array<long>, numbers array<long>, done array<long>",
        "append", GroupStateTimeout.EventTimeTimeout)

    def shape(batch: DataFrame) -> DataFrame:
        return batch.select("ip", F.timestamp_seconds("second").alias("last_seen"), "req_count")

    writer = alerts.writeStream.outputMode("append").foreachBatch(store_batches_of(target, shape))
    return start_query(writer, checkpoint, name, trigger)


def silent_clients_result(spark: SparkSession, target: str) -> DataFrame:
    """All alerts so far: ip, last_seen, req_count (requests in the pause's length up to last_seen)."""
    return sinks.read_batches(spark, target, SILENCES_SCHEMA)
