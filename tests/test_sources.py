"""Sources and sinks: raw CSV logs, the topic folder, appends and batch-keyed stores."""

from __future__ import annotations

import datetime as dt

from loglens.operators.events import to_wire_messages
from loglens.session import broadcast_if_small
from loglens.sources import sinks
from loglens.sources.tables import LOG_COLUMNS, read_access_log_csv, scan_access_log
from loglens.sources.topic import publish_events

HEADER = ",".join(LOG_COLUMNS)
# Made-up log lines in the raw log's shape, one with a quote character and one with a missing field.
LINES = [
    "1.2.3.abc,2017-06-24,00:00:01,0.0,1200.0,0001-17-000001,-index.htm,200.0,10.0,1.0,0.0,0.0,9.0,0.0,",
    '4.5.6.xyz,2017-06-24,00:00:02,0.0,77.0,0001-17-000002,"odd.htm,404.0,,0.0,0.0,0.0,,1.0,',
]


def test_csv_log_reads_every_column_as_text(spark, scratch):
    path = scratch / "log.csv"
    path.write_text("\n".join([HEADER, *LINES, HEADER]) + "\n")
    rows = scan_access_log(read_access_log_csv(spark, str(path))).collect()
    assert len(rows) == 2
    assert rows[1].extention == '"odd.htm' and rows[1].size is None and rows[1].crawler == "1.0"
    assert all(isinstance(v, (str, type(None))) for r in rows for v in r)


def test_published_messages_read_back(spark, scratch):
    raw = spark.createDataFrame([tuple(line.split(",")[:15]) for line in LINES[:1]], ",".join(f"{c} string" for c in LOG_COLUMNS))
    publish_events(to_wire_messages(raw), str(scratch / "topic"), "parquet")
    value = spark.read.parquet(str(scratch / "topic")).first().value
    assert bytes(value).decode() == '{"ip":"1.2.3.0","date":"2017-06-24","time":"00:00:01","cik":"1200","code":"200.0"}'


def test_append_keeps_every_row_and_batches_replace(spark, scratch):
    rows = [("a", "1", dt.datetime(2017, 6, 24), 1, None, 5), ("a", "1", dt.datetime(2017, 6, 24), 1, None, 5)]
    df = spark.createDataFrame(rows, sinks.COUNTS_SCHEMA)
    sinks.sink_table_append(df, str(scratch / "t"))
    sinks.sink_table_append(df, str(scratch / "t"))
    assert spark.read.parquet(str(scratch / "t")).count() == 4
    sinks.store_batches(df, str(scratch / "b"))
    sinks.store_batches(df, str(scratch / "b"))
    assert sinks.read_stored_batches(spark, str(scratch / "b"), sinks.COUNTS_SCHEMA).count() == 1


def test_lookups_are_broadcast_within_rows_and_bytes_only(spark):
    names = spark.createDataFrame([(str(i), "x" * 1000) for i in range(100)], "cik string, name string")
    hinted = lambda *bounds: "broadcast" in broadcast_if_small(names, *bounds)._jdf.queryExecution().logical().toString().lower()
    assert hinted(100) and hinted(100, 200_000)
    assert not hinted(99) and not hinted(100, 50_000)
    assert broadcast_if_small(names.limit(0), 0, 0).count() == 0
