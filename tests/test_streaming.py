"""Streaming jobs on scripted message files: late data, running totals, restarts and replays."""

from __future__ import annotations

import datetime as dt
import json
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from loglens.operators.enrich import prepared_company_lookup
from loglens.operators.events import decode_events
from loglens.operators.lookup import region_index
from loglens.sources import sinks
from loglens.sources.topic import read_event_stream
from loglens.streaming import jobs

AVAILABLE_NOW = {"availableNow": True}
BASE = dt.datetime(2017, 6, 24, 0, 0, 0)
ARROW_WIRE = pa.schema(
    [("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
     ("timestamp", pa.timestamp("us", tz="UTC")), ("timestamp_type", pa.int32()),
     ("key", pa.binary()), ("value", pa.binary())]
)
# Seconds of event time per file, one micro-batch each: the late row is the 0 in batch 4.
SCRIPT = [[0, 0], [0, 1], [10], [11], [0, 11], [30], []]


def message(second: int) -> bytes:
    t = BASE + dt.timedelta(seconds=second)
    body = {"ip": "10.0.0.0", "date": t.strftime("%Y-%m-%d"), "time": t.strftime("%H:%M:%S"), "cik": "7", "code": "200.0"}
    return json.dumps(body).encode()


def write_batches(folder: Path, batches, first_offset: int = 0, first_file: int = 0) -> int:
    folder.mkdir(parents=True, exist_ok=True)
    offset = first_offset
    for i, seconds in enumerate(batches):
        rows = []
        for s in seconds:
            rows.append(("log", 0, offset, BASE + dt.timedelta(seconds=s), 0, None, message(s)))
            offset += 1
        table = pa.Table.from_pylist([dict(zip(ARROW_WIRE.names, r)) for r in rows], schema=ARROW_WIRE)
        path = folder / f"part-{first_file + i:03d}.parquet"
        pq.write_table(table, path)
        stamp = 1_600_000_000 + first_file + i
        os.utime(path, (stamp, stamp))
    return offset


def lookups(spark):
    ranges = spark.createDataFrame([(1, 167772160, 167772415, "X", None, None)],
                                   "region_id bigint, lo bigint, hi bigint, country string, state string, city string")
    companies = spark.createDataFrame([("7", "SEVEN BANK"), ("7", "SEVEN BANK ")], "cik string, name string")
    return prepared_company_lookup(companies).frame, region_index(ranges)


def run_counts(spark, source: Path, out: Path, checkpoint: Path):
    stream = read_event_stream(spark, "parquet", str(source), {"maxFilesPerTrigger": "1"})
    companies, index = lookups(spark)
    query = jobs.run_request_counts(stream, companies, index, str(out), str(checkpoint), trigger=AVAILABLE_NOW)
    return jobs.await_completion(query)


def test_late_rows_are_dropped_and_latest_totals_are_right(spark, scratch):
    write_batches(scratch / "in", SCRIPT)
    run_counts(spark, scratch / "in", scratch / "out", scratch / "cp")
    assert late(spark, scratch) == [(BASE, 9, 1)]
    latest = jobs.request_counts_result(spark, str(scratch / "out"))
    assert latest.agg(F.sum("req_count")).first()[0] == 8
    updates = jobs.request_count_updates(spark, str(scratch / "out"))
    assert updates.agg(F.sum("req_count")).first()[0] == 11
    row = latest.where(F.col("start") == BASE).first()
    assert (row.req_count, row.region_id, row.company) == (3, 1, "SEVEN BANK")


def late(spark, scratch):
    events = decode_events(spark.read.parquet(str(scratch / "in")), keep=())
    return [tuple(r) for r in jobs.late_events(spark, str(scratch / "out"), events).orderBy("minute").collect()]


def test_a_watermark_drops_late_rows_one_batch_later(spark, scratch):
    # The second and third file have a row 50 seconds late; only the third is read with a watermark beyond it.
    write_batches(scratch / "in", [[100], [101, 50], [102, 50], [103, 100]])
    run_counts(spark, scratch / "in", scratch / "out", scratch / "cp")
    assert sum(dropped for _, _, dropped in late(spark, scratch)) == 1


def test_repairing_late_counts_once_is_enough(spark, scratch):
    write_batches(scratch / "in", [[100], [101, 50], [102, 50, 40], [103, 100]])
    run_counts(spark, scratch / "in", scratch / "out", scratch / "cp")
    events = decode_events(spark.read.parquet(str(scratch / "in")), keep=())
    companies, index = lookups(spark)
    assert [jobs.repair_late_counts(spark, str(scratch / "out"), events, index, companies) for _ in range(2)] == [2, 0]
    counts = {(r.start - BASE).seconds: (r.req_count, r.region_id, r.company) for r in jobs.request_counts_result(spark, str(scratch / "out")).collect()}
    assert counts == {s: (n, 1, "SEVEN BANK") for s, n in {40: 1, 50: 2, 100: 2, 101: 1, 102: 1, 103: 1}.items()}
    assert sum(dropped for _, _, dropped in late(spark, scratch)) == 0


def test_restart_from_checkpoint_neither_loses_nor_repeats(spark, scratch):
    write_batches(scratch / "all", SCRIPT)
    run_counts(spark, scratch / "all", scratch / "out_all", scratch / "cp_all")
    expected = sorted(tuple(r) for r in jobs.request_counts_result(spark, str(scratch / "out_all")).collect())

    offset = write_batches(scratch / "split", SCRIPT[:3])
    run_counts(spark, scratch / "split", scratch / "out_split", scratch / "cp_split")
    write_batches(scratch / "split", SCRIPT[3:], first_offset=offset, first_file=3)
    run_counts(spark, scratch / "split", scratch / "out_split", scratch / "cp_split")
    got = sorted(tuple(r) for r in jobs.request_counts_result(spark, str(scratch / "out_split")).collect())
    assert got == expected


def test_gathering_batches_changes_no_count(spark, scratch):
    out = str(scratch / "out")
    read = lambda **since: sorted(tuple(r) for r in jobs.request_counts_result(spark, out, **since).collect())
    day = 86_400
    offset = write_batches(scratch / "in", [[0, 0], [0, 1], [day], [day, day + 1]])
    run_counts(spark, scratch / "in", scratch / "out", scratch / "cp")
    before = read()
    assert jobs.compact_request_counts(spark, out) is not None and read() == before
    # The newest batch stays outside, so there is nothing new to gather until the stream goes on.
    assert jobs.compact_request_counts(spark, out) is None
    tomorrow = (BASE + dt.timedelta(days=1)).date()
    assert read(since=tomorrow) == [r for r in before if r[2].date() >= tomorrow] != before

    write_batches(scratch / "in", [[day + 1, 50], [day + 2], [day + 2]], first_offset=offset, first_file=4)
    run_counts(spark, scratch / "in", scratch / "out", scratch / "cp")
    after = read()
    assert {r[2]: r[3] for r in after}[BASE + dt.timedelta(seconds=day + 1)] == 2
    # A repair made before the next gathering still counts after it.
    events = decode_events(spark.read.parquet(str(scratch / "in")), keep=())
    companies, index = lookups(spark)
    assert jobs.repair_late_counts(spark, out, events, index, companies) == 1
    repaired = read()
    assert len(repaired) == len(after) + 1
    assert jobs.compact_request_counts(spark, out) is not None and read() == repaired


def test_replayed_batch_replaces_itself(spark, scratch):
    batch = spark.createDataFrame([("a", "1", BASE, 2, None, None)], "ip string, cik string, start timestamp, req_count bigint, region_id bigint, batch_id bigint")
    sinks.store_batch(batch, 3, str(scratch / "store"))
    sinks.store_batch(batch, 3, str(scratch / "store"))
    assert sinks.read_batches(spark, str(scratch / "store"), sinks.COUNTS_SCHEMA).count() == 1


def test_ip_totals_and_capture_survive_restart(spark, scratch):
    offset = write_batches(scratch / "in", SCRIPT[:2])
    for first in (True, False):
        if not first:
            write_batches(scratch / "in", SCRIPT[2:], first_offset=offset, first_file=2)
        stream = read_event_stream(spark, "parquet", str(scratch / "in"), {"maxFilesPerTrigger": "2"})
        jobs.await_completion(jobs.run_ip_totals(stream, str(scratch / "tot"), str(scratch / "cp_tot"), AVAILABLE_NOW))
        stream = read_event_stream(spark, "parquet", str(scratch / "in"))
        jobs.await_completion(jobs.run_capture(stream, str(scratch / "cap"), str(scratch / "cp_cap"), AVAILABLE_NOW))
    totals = jobs.ip_totals_result(spark, str(scratch / "tot")).collect()
    assert [(r.ip, r.req_count) for r in totals] == [("10.0.0.0", 9)]
    captured = spark.read.parquet(str(scratch / "cap"))
    assert captured.count() == 9 and captured.select("offset").distinct().count() == 9


def test_alerts_and_location_counts(spark, scratch):
    write_batches(scratch / "in", [[0] * 6 + [5] * 3])
    stream = read_event_stream(spark, "parquet", str(scratch / "in"))
    jobs.await_completion(jobs.run_suspicious_ips(stream, str(scratch / "al"), str(scratch / "cp_al"), threshold=5, trigger=AVAILABLE_NOW))
    alerts = sorted((r.start, r.req_count) for r in jobs.suspicious_ips_result(spark, str(scratch / "al")).collect())
    assert alerts == [(BASE - dt.timedelta(seconds=10), 9), (BASE, 9)]
    _, index = lookups(spark)
    stream = read_event_stream(spark, "parquet", str(scratch / "in"))
    jobs.await_completion(jobs.run_location_counts(stream, index, str(scratch / "loc"), str(scratch / "cp_loc"), AVAILABLE_NOW))
    rows = [tuple(r) for r in jobs.location_counts_result(spark, str(scratch / "loc")).collect()]
    assert rows == [(0, "X", None, 9)]
