"""Visits, steps between companies, the map page's document, archive counts and the range load; rows are made up."""

from __future__ import annotations

import io
import json
import zipfile

import pytest

from loglens.operators import quality, visits
from loglens.operators.geo import attach_coordinates, live_map_payload, load_gazetteer, map_page_json, resolve_place
from loglens.operators.lookup import resolved_ranges
from loglens.plans.landing import backfill_geo_counts
from loglens.plans.lookups import load_ip_ranges

RANGES = "region_id bigint, lo bigint, hi bigint, country string, state string, city string"


def requests(spark, rows):
    return spark.createDataFrame(rows, "client string, at string, cik string, crawler boolean").selectExpr(
        "client", "cast(at AS timestamp) AS ts", "cik", "crawler")


def test_sessions_split_after_the_pause_only(spark):
    rows = [("a", "2017-06-24 23:50:00", "1", None), ("a", "2017-06-25 00:20:00", "2", None), ("a", "2017-06-25 00:20:00", "2", None),
            ("a", "2017-06-25 00:50:01", None, None), ("b", "2017-06-25 00:00:00", "1", None), (None, "2017-06-25 00:00:00", "1", None),
            ("b", None, "1", None)]
    got = sorted((r.ip, str(r.start), str(r.end), r.req_count, r.n_companies) for r in visits.client_sessions(requests(spark, rows)).collect())
    assert got == [
        ("a", "2017-06-24 23:50:00", "2017-06-25 00:20:00", 3, 2), ("a", "2017-06-25 00:50:01", "2017-06-25 00:50:01", 1, 0),
        ("b", "2017-06-25 00:00:00", "2017-06-25 00:00:00", 1, 1)]


def test_click_paths_cross_hours_and_ignore_crawlers(spark):
    rows = [("a", "2017-06-24 10:59:00", "1", None), ("a", "2017-06-24 11:01:00", "2", False), ("a", "2017-06-24 11:01:00", "2", False),
            ("a", "2017-06-24 11:02:00", "1", None), ("a", "2017-06-24 13:00:00", "2", None), ("b", "2017-06-24 11:00:00", "2", None),
            ("b", "2017-06-24 11:00:00", "1", None), ("c", "2017-06-24 11:00:00", "1", True), ("c", "2017-06-24 11:00:01", "2", True)]
    got = sorted(map(tuple, visits.company_click_paths(requests(spark, rows)).collect()))
    assert got == [("1", "2", 2, 2), ("2", "1", 1, 1)]


def test_map_page_document(spark):
    counts = spark.createDataFrame(
        [("2017-06-24", "France", None, 5), ("2017-06-24", "United States of America", None, 7), ("2017-06-25", "Nowhere", None, 1)],
        "day string, country string, state string, req_count bigint")
    places = spark.createDataFrame([(1, "country", "France", 0.0, 0.0), (2, "country", "France", 2.5, 46.0)], "seq int, level string, name string, lon double, lat double")
    payload = live_map_payload(attach_coordinates(resolve_place(counts), load_gazetteer(places)))
    found = {r.day: json.loads(r.payload) for r in map_page_json(payload).collect()}
    hub, unknown = [-73.343806, 45.013027], [-95.712891, 37.09024]
    line = lambda name, at: {"fromName": name, "toName": "New York", "coords": [at, hub]}

    def page(lines, size, markers):
        return {"data": [
            {"type": "lines", "data": lines},
            {"type": "effectScatter", "coordinateSystem": "geo", "symbolSize": size, "data": markers},
            {"type": "scatter", "coordinateSystem": "geo", "data": [{"name": "New York", "value": hub}]}]}

    usa = "United States of America"
    assert found == {
        "2017-06-24": page([line("France", [2.5, 46.0]), line(usa, unknown)], 10, [{"name": "France", "value": [2.5, 46.0]}]),
        "2017-06-25": page([line(usa, unknown)], None, [])}


def test_ranges_are_resolved_and_joined(spark):
    rows = [(1, 0, 100, "A", None, None), (2, 10, 20, "B", None, None), (3, -50, 3, "C", None, None), (4, 9, 5, "D", None, None),
            (5, 1 << 40, (1 << 40) + 9, "E", None, None), (6, (1 << 40) + 9, (1 << 40) + 9, "F", None, None)]
    ranges = spark.createDataFrame(rows, RANGES)
    far = 1 << 40
    assert sorted((r.lo, r.hi, r.region_id) for r in resolved_ranges(ranges).collect()) == [
        (-50, -1, 3), (0, 9, 1), (10, 20, 2), (21, 100, 1), (far, far + 8, 5), (far + 9, far + 9, 6)]
    problems = sorted((r.region_id, r.rule, r.other_region_id or 0) for r in quality.validate_ip_ranges(ranges).collect())
    assert problems == [(1, "overlap", 2), (3, "overlap", 1), (4, "inverted", 0), (5, "overlap", 6)]


def test_a_refused_load_keeps_the_stored_ranges(spark, scratch):
    for name, rows in (("good", [(1, 0, 9, "A", None, None)]), ("bad", [(1, 0, 9, "A", None, None), (2, 5, 6, "B", None, None)])):
        spark.createDataFrame(rows, RANGES).write.parquet(f"{scratch}/{name}/ip_ranges.parquet")
    target = f"{scratch}/stored"
    assert load_ip_ranges(spark, f"{scratch}/good", target, keep_going=False).count() == 1
    with pytest.raises(quality.InvalidRanges):
        load_ip_ranges(spark, f"{scratch}/bad", target, keep_going=False)
    assert spark.read.parquet(f"{target}/ranges").count() == 1
    assert spark.read.parquet(f"{target}/problems").count() == 1
    assert load_ip_ranges(spark, f"{scratch}/bad", target).count() == 3


def test_archive_counts_are_the_same_after_a_rerun(spark, scratch):
    def zipped(lines):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as z:
            z.writestr("day.csv", "\n".join(["ip,date,time", *lines]))
        return out.getvalue()

    new = zipped(["1.2.3.abc,2017-06-24,x", "ip,date,time", "1.2.3.abd,2017-06-24,x", "9.9.9.9,2017-06-24,", "1.2.3.4,2017-02-30,", ",2017-06-25,"])
    rows = [("h/day.zip", "p2", "2017-06-25", zipped(["1.2.3.abc,2017-06-20,"])), ("h/day.zip", "p1", "2017-06-26", new),
            ("g/day.zip", "p3", "2017-06-25", zipped(["1.2.3.4,2017-06-24,"])), ("h/bad.zip", "p4", "2017-06-25", b"no zip")]
    listing = spark.createDataFrame(rows, "url string, path string, at string, content binary")
    listing.selectExpr("url", "path", "cast(at AS timestamp) AS modification_time", "content").write.parquet(f"{scratch}/log_archives.parquet")
    spark.createDataFrame([(7, 0x01020000, 0x0102FFFF, "A", "S", None)], RANGES).write.parquet(f"{scratch}/ip_ranges.parquet")
    for _ in range(2):
        found = backfill_geo_counts(spark, str(scratch), f"{scratch}/out").collect()
        assert sorted((str(r.day), r.country or "", r.state or "", r.req_count) for r in found) == [
            ("2017-06-24", "", "", 1), ("2017-06-24", "A", "S", 3), ("2017-06-25", "", "", 1)]
    assert [r.url for r in spark.read.parquet(f"{scratch}/out/problems").collect()] == ["h/bad.zip"]
