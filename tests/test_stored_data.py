"""Nothing that was stored or read gets lost: replays, archives, odd rows, part files and replaced lookups."""

from __future__ import annotations

import datetime as dt
import io
import json
import time
import zipfile

from pyspark.sql import functions as F

from loglens.functions import parse_event_json, parse_status_code
from loglens.operators.events import clean_access_log
from loglens.operators.history import expired_rows
from loglens.plans import common
from loglens.sources import archives, sinks
from loglens.sources.tables import LOG_COLUMNS
from loglens.sources.topic import WIRE_SCHEMA, read_event_stream
from loglens.streaming import jobs
from loglens.streaming import queries as streaming


def test_replaying_one_batch_keeps_the_others(spark, scratch):
    rows = [("a", "1", dt.datetime(2017, 6, 24), n, None, n) for n in range(1, 6)]
    batches = spark.createDataFrame(rows, sinks.COUNTS_SCHEMA)
    target = str(scratch / "batches")
    sinks.store_batches(batches, target)
    sinks.store_batches(batches.where("batch_id = 3").withColumn("req_count", F.lit(30).cast("long")), target)
    stored = sinks.read_stored_batches(spark, target, sinks.COUNTS_SCHEMA).collect()
    assert sorted((r.batch_id, r.req_count) for r in stored) == [(1, 1), (2, 2), (3, 30), (4, 4), (5, 5)]


def test_archives_of_one_date_are_both_kept(spark, scratch):
    schema = "url string, " + ", ".join(f"{c} string" for c in LOG_COLUMNS)
    for url in ("a", "b", "a"):
        row = (url, "1.2.3.abc", "2017-06-24", *[None] * (len(LOG_COLUMNS) - 2))
        archives.land_log_rows(spark.createDataFrame([row], schema), str(scratch / "rows"))
    assert sorted(r.url for r in spark.read.parquet(str(scratch / "rows")).collect()) == ["a", "b"]


def test_damage_inside_a_member_is_reported_and_yields_nothing(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("log1.csv", "ip,date\n" + "\n".join(f"1.2.3.{i},2017-06-24" for i in range(5000)))
    content = bytearray(buffer.getvalue())
    content[len(content) // 2] ^= 0xFF  # corrupted on purpose
    listing = spark.createDataFrame([("http://x/log1.zip", "p", bytes(content))], "url string, path string, content binary")
    assert archives.unpack_log_archives(listing).collect() == []
    assert [r.problem for r in archives.archive_problems(listing).collect()] == ["unreadable_archive"]


def test_clean_and_quarantined_rows_are_all_rows(spark, data_dir):
    raw = spark.read.parquet(str(data_dir / "sf0.01" / "access_log.parquet"))
    clean, quarantine = clean_access_log(raw)
    assert clean.count() + quarantine.count() == raw.where("ip IS NULL OR ip != 'ip'").count()
    assert not quarantine.where("ip IS NULL").isEmpty()


def test_cutoffs_are_utc_wherever_the_driver_runs(spark, monkeypatch):
    days = spark.sql("SELECT timestamp'2017-06-24 02:00:00+00:00' AS start UNION ALL SELECT timestamp'2017-06-23 23:00:00+00:00'")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert expired_rows(days, dt.date(2017, 6, 24)).count() == 1
    finally:
        monkeypatch.setenv("TZ", "UTC")
        time.tzset()


def test_streams_read_a_table_of_part_files(spark, data_dir, scratch):
    whole = spark.read.parquet(str(data_dir / "sf0.001" / "wire_events.parquet"))
    whole.repartition(3).write.parquet(str(scratch / "parts" / "wire_events.parquet"))
    whole.limit(0).write.parquet(str(scratch / "none" / "wire_events.parquet"))
    one, parts = (streaming.read_event_stream_job(spark, str(p)) for p in (data_dir / "sf0.001", scratch / "parts"))
    assert one.count() == parts.count() == whole.count()
    totals = [sorted(streaming.stream_ip_totals(spark, str(p)).collect(), key=str) for p in (data_dir / "sf0.001", scratch / "parts")]
    assert totals[0] == totals[1] and totals[0]
    assert streaming.stream_ip_totals(spark, str(scratch / "none")).collect() == []


def test_a_replaced_lookup_is_read_again(spark, scratch):
    names = []
    for name in ("OLD BANK", "NEW BANK"):
        spark.createDataFrame([("7", name)], "cik string, name string").toPandas().to_parquet(scratch / "companies.parquet")
        names.append([r.company for r in common.companies(spark, str(scratch)).collect()])
        time.sleep(0.05)
    assert names == [["OLD BANK"], ["NEW BANK"]]


def test_only_decimal_numbers_and_valid_json_are_read(spark):
    codes = {"200.0": 200, "200": 200, " 4e2 ": 400, "200d": None, "200f": None, "0x1p3": None, "NaN": None, "": None, None: None}
    rows = spark.createDataFrame([(c,) for c in codes], "code string").select("code", parse_status_code("code").alias("n")).collect()
    assert {r.code: r.n for r in rows} == codes
    values = {
        '{"ip": "a"}': "a", "{'ip': 'a'}": None, '{"ip": "a"} x': None, '{"ip": "a", "code": NaN}': None, '{"ip": "a"': None,
        '{"ip": "a"}]': None, '{"ip": "a"}] x': None, '{"ip": "a"},{"ip": "b"}': None, '{"ip": 1.50}': "1.50", '{"ip":-1e3,"code":2}': "-1e3",
        '{"ip": 01}': None, '{"ip": true}': "true", '{"ip": {"a": [1, 2]}, "code": 7.0}': '{"a":[1,2]}', '{"ip": "x: 5, y", "code": 7}': "x: 5, y"}
    rows = spark.createDataFrame([(v,) for v in values], "value string").select("value", parse_event_json("value")["ip"].alias("ip")).collect()
    assert {r.value: r.ip for r in rows} == values


def test_alerts_count_integer_codes_only(spark, scratch):
    # Made-up messages: of these codes, only the first reads as a status.
    messages = [json.dumps({"ip": "a", "date": "2017-06-24", "time": "00:00:01", "code": c}).encode() for c in ("200.0", "1e12", "200d", "NaN")]
    wire = spark.createDataFrame([("log", 0, n, None, 0, None, m) for n, m in enumerate(messages)], WIRE_SCHEMA)
    wire.write.parquet(str(scratch / "in"))
    stream = read_event_stream(spark, "parquet", str(scratch / "in"))
    jobs.await_completion(jobs.run_suspicious_ips(stream, str(scratch / "out"), str(scratch / "cp"), threshold=0, trigger={"availableNow": True}))
    assert {r.req_count for r in jobs.suspicious_ips_result(spark, str(scratch / "out")).collect()} == {1}
