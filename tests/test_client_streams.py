"""Streams that follow clients, on scripted files of made-up requests: restarts, late rows, copies and timers."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loglens.sources.tables import ACCESS_LOG_SCHEMA
from loglens.sources.topic import read_event_stream
from loglens.streaming import clients
from loglens.streaming.jobs import await_completion
from test_streaming import BASE, write_batches

NOW = {"availableNow": True}


def add_file(folder, number, requests):
    """A file of log rows (ip, second, cik, code) that a stream reads as its ``number``th."""
    folder.mkdir(exist_ok=True)
    rows = []
    for ip, second, cik, code in requests:
        at = BASE + dt.timedelta(seconds=second)
        rows.append({"ip": ip, "date": f"{at:%Y-%m-%d}", "time": f"{at:%H:%M:%S}", "cik": cik, "code": code})
    schema = pa.schema([(c, pa.string()) for c in ACCESS_LOG_SCHEMA.names])
    path = folder / f"part-{number}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    os.utime(path, (1_600_000_000 + number,) * 2)


def after_each_file(spark, scratch, run, result, files):
    """What is stored after each file; the stream stops and starts again in between."""
    found = []
    for number, requests in enumerate(files):
        add_file(scratch / "in", number, requests)
        log = spark.readStream.schema(ACCESS_LOG_SCHEMA).parquet(str(scratch / "in"))
        await_completion(run(log, str(scratch / "out"), str(scratch / "cp")))
        found.append(sorted(tuple((x - BASE).total_seconds() if isinstance(x, dt.datetime) else x for x in r) for r in result(spark, str(scratch / "out")).collect()))
    return found


def test_unique_requests_over_restarts(spark, scratch):
    offset = write_batches(scratch / "in", [[0, 0, 5], [5, 0, 9]])
    for _ in range(2):
        stream = read_event_stream(spark, "parquet", str(scratch / "in"), {"maxFilesPerTrigger": "1"})
        await_completion(clients.run_unique_requests(stream, str(scratch / "out"), str(scratch / "cp"), trigger=NOW))
        offset = write_batches(scratch / "in", [[9, 12]], first_offset=offset, first_file=2)
    stored = spark.read.schema(clients.UNIQUE_REQUESTS_SCHEMA).parquet(str(scratch / "out"))
    assert sorted((r.ts - BASE).seconds for r in stored.collect()) == [0, 5, 9, 12]


def test_recovered_failures(spark, scratch):
    files = [
        [("a", 0, "7.0", "404.0"), ("a", 0, "7", "404.0"), ("a", 0, "7", "200.0"), ("a", 30, "8", "200"), ("ip", 1, "cik", "code"), (None, 0, "7", "500")],
        [("a", 60, "7", "200.0"), ("a", 60, "7", "200.0"), ("b", 70, "7", "503")],
        [("a", 20, "7", "201"), ("a", 61, "7", "200"), ("b", 131, "7", "200"), ("b", 71, "7", "304")],
    ]
    run = lambda log, out, cp: clients.run_recovered_failures(log, out, cp, trigger=NOW)
    found = after_each_file(spark, scratch, run, clients.recovered_failures_result, files)
    assert found == [[], [("a", "7", 0, 60)], [("a", "7", 0, 20)]]


def test_requests_are_forgotten_after_the_bound(spark, scratch):
    files = [[("a", 0, "7", "404")], [("c", 5000, "7", "200")], [("c", 5001, "7", "200")]]
    states = []

    def run(log, out, cp):
        query = clients.run_recovered_failures(log, out, cp, delay=dt.timedelta(seconds=10), trigger=NOW)
        query.awaitTermination()
        states.append(sum(op.numRowsTotal for op in query.lastProgress.stateOperators))
        return query

    assert after_each_file(spark, scratch, run, clients.recovered_failures_result, files)[-1] == []
    # Only the two latest requests are left, in the search for copies and in the join.
    assert states[-1] == 2 * 2


def test_a_failure_meets_only_successes_of_its_time(spark, scratch):
    plans = []

    def run(log, out, cp):
        query = clients.run_recovered_failures(log, out, cp, trigger=NOW)
        query.awaitTermination()
        plans.append(query._jsq.explainInternal(False))
        return query

    minutes = range(0, 6000, 60)
    files = [[("a", s, "7", "404") for s in minutes] + [("a", s + 59 + s // 60 % 2, "7", "200") for s in minutes]]
    # A success in the second of a failure does not count for it, but for the failure before.
    found = after_each_file(spark, scratch, run, clients.recovered_failures_result, files)[-1]
    assert found == [("a", "7", s, s + 59 + s // 60 % 2) for s in minutes]
    keys = re.search(r"StreamingSymmetricHashJoin \[(.*?)\]", plans[-1])[1]
    assert "span" in keys


@pytest.mark.parametrize("delay", [0, 30])
def test_silences_are_reported_while_they_last(spark, scratch, delay):
    busy = [("a", s, "7", "200") for s in (0, 50, 50, 100)]
    files = [
        [*busy, ("b", 100, "7", "200")],
        [("b", 200, "7", "200")],  # exactly the pause: not silent yet
        [("b", 201, "7", "200")],  # now a is silent, and b was not busy
        [("b", 290, "7", "200")],  # no second alert
        [("a", 291, "7", "200"), ("a", 295, "7", "200"), ("a", 299, "7", "200"), ("b", 600, "7", "200")],
    ]
    run = lambda log, out, cp: clients.run_silent_clients(
        log, out, cp, pause=dt.timedelta(seconds=100), busy=3, delay=dt.timedelta(seconds=delay), trigger=NOW)
    found = after_each_file(spark, scratch, run, clients.silent_clients_result, files)
    first = [("a", 100, 4)]
    assert found == [[], [], first, first, [*first, ("a", 299, 3), ("b", 290, 3)]]


def test_clients_are_followed_in_groups(spark, scratch):
    names = [f"c{n}" for n in range(3000)]
    files = [
        [(ip, second, "7", "200") for ip in names for second in (0, 5)] + [("late", 300, "7", "200")],
        [(ip, 310, "7", "200") for ip in names],
    ]
    states = []

    def run(log, out, cp):
        query = clients.run_silent_clients(log, out, cp, pause=dt.timedelta(seconds=100), busy=2, delay=dt.timedelta(0), trigger=NOW)
        query.awaitTermination()
        states.append(query.lastProgress.stateOperators[0].numRowsTotal)
        return query

    found = after_each_file(spark, scratch, run, clients.silent_clients_result, files)
    assert found == [sorted((ip, 5, 2) for ip in names)] * 2
    assert states[-1] <= 1024
