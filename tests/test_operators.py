"""Operators on small hand-built rows: counting rules, joins, the ranking and the maps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loglens.operators import counts, enrich, geo, history, quality, ranking
from loglens.operators.branches import branches_by_state

T0 = dt.datetime(2017, 6, 24, 0, 0, 0)


def events(spark, rows):
    return spark.createDataFrame(rows, "ip string, cik string, ts timestamp, code int, crawler boolean")


def test_window_counts_count_codes_and_skip_missing_times(spark):
    df = events(spark, [
        ("1.2.3.0", "1", T0, None, False),
        ("1.2.3.0", "1", T0, None, False),
        ("1.2.3.0", "1", T0 + dt.timedelta(seconds=1), 200, False),
        ("1.2.3.0", "1", T0 + dt.timedelta(seconds=1), 200, False),
        ("1.2.3.0", "1", None, 200, False),
        (None, None, T0, 404, True),
    ])
    got = sorted((r.ip, r.start, r.req_count) for r in counts.window_request_counts(df).collect() if r.ip)
    assert got == [("1.2.3.0", T0, 0), ("1.2.3.0", T0 + dt.timedelta(seconds=1), 2)]
    assert counts.window_request_counts(df).where(F.col("ip").isNull()).count() == 1


def test_sliding_windows_count_each_event_twice_and_threshold_is_strict(spark):
    rows = [("9.9.9.0", "1", T0 + dt.timedelta(seconds=s % 7), 200, s % 2 == 0) for s in range(1001)]
    df = events(spark, rows)
    activity = counts.sliding_ip_activity(df)
    assert activity.agg(F.sum("req_count")).first()[0] == 2 * 1001
    assert all(r.end - r.start == dt.timedelta(seconds=20) for r in activity.collect())
    flagged = counts.filter_suspicious_ips(activity, threshold=1000).collect()
    assert {r.req_count for r in flagged} == {1001}
    assert counts.filter_suspicious_ips(activity, threshold=1001).count() == 0


def test_latest_window_counts_prefers_last_batch_then_largest(spark):
    df = spark.createDataFrame(
        [("a", "1", T0, 1, None, 1), ("a", "1", T0, 3, 7, 2), ("a", "1", T0, 3, 7, 2), ("a", "1", T0, 2, 9, 2),
         (None, "1", T0, 5, None, 1)],
        "ip string, cik string, start timestamp, req_count bigint, region_id bigint, batch_id bigint",
    )
    got = sorted(counts.latest_window_counts(df).collect(), key=lambda r: str(r.ip))
    assert [(r.ip, r.req_count, r.region_id, r.batch_id) for r in got] == [(None, 5, None, 1), ("a", 3, 7, 2)]


def test_company_join_dedupes_by_default(spark):
    reqs = spark.createDataFrame([("x", "1"), ("y", "2"), ("z", None)], "ip string, cik string")
    comps = spark.createDataFrame([("1", "B BANK"), ("1", "A BANK"), ("1", None), ("2", None)], "cik string, name string")
    deduped = sorted((r.ip, r.company) for r in enrich.enrich_company(reqs, comps).collect())
    assert deduped == [("x", "A BANK"), ("y", None), ("z", None)]
    assert enrich.enrich_company(reqs, comps, dedupe=False).count() == 5


def test_ranking_pages_and_panels(spark):
    totals = spark.createDataFrame([(f"10.0.0.{i}", 100 - i) for i in range(13)] + [(None, 1000)], "ip string, req_count bigint")
    assert [r.position for r in ranking.page_ips(totals, 0).collect()] == list(range(1, 11))
    assert [r.position for r in ranking.page_ips(totals, 1).collect()] == [11, 12, 13]
    assert ranking.page_ips(totals, 2).count() == 0
    panel = ranking.split_page_panels(ranking.page_ips(totals, 1), 1).first()
    assert panel.name1 == ["10.0.0.10", "10.0.0.11", "10.0.0.12"] and panel.name2 == []
    assert panel.value1 == [90.0, 89.0, 88.0]
    empty = ranking.split_page_panels(ranking.page_ips(totals, 5), 5).first()
    assert (empty.page, empty.name1, empty.value2) == (5, [], [])
    assert tuple(ranking.count_result_rows(totals).first()) == (13, 2)


def test_ranking_ties_break_on_ip(spark):
    totals = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7)], "ip string, req_count bigint")
    assert [r.ip for r in ranking.top_ips(totals, 2).collect()] == ["c", "a"]


def test_map_places_and_misses(spark):
    geo_counts = spark.createDataFrame(
        [
            (dt.date(2017, 6, 24), "Georgia", None, 1),
            (dt.date(2017, 6, 24), "United States of America", "Georgia", 2),
            (dt.date(2017, 6, 24), "United States of America", "Georgia", 3),
            (dt.date(2017, 6, 24), "Atlantis", None, 10),
            (dt.date(2017, 6, 24), "United States of America", None, 99),
            (dt.date(2017, 6, 25), "Atlantis", None, 4),
        ],
        "day date, country string, state string, req_count bigint",
    )
    places = spark.createDataFrame(
        [(1, "country", "Georgia", 40.0, 42.0), (2, "state", "Georgia", -83.0, 32.0), (3, "state", "Georgia", -84.0, 33.0)],
        "seq bigint, level string, name string, lon double, lat double",
    )
    located = geo.attach_coordinates(geo.resolve_place(geo_counts), geo.load_gazetteer(places))
    points = {(r.level, r.place): (r.lon, r.lat) for r in located.where("matched").collect()}
    assert points == {("country", "Georgia"): (40.0, 42.0), ("state", "Georgia"): (-84.0, 33.0)}
    lines = geo.flow_lines(located).where(F.col("from_name") == geo.HOME_COUNTRY).collect()
    assert {tuple(map(tuple, r.coords))[0] for r in lines} == {(-95.712891, 37.09024)}
    assert geo.origin_markers(located).count() == 3
    sizes = {r.day: r.symbol_size for r in geo.median_marker_size(located).collect()}
    assert sizes == {dt.date(2017, 6, 24): 4.0, dt.date(2017, 6, 25): None}
    heat = geo.heatmap_points(geo.place_totals(geo.resolve_place(geo_counts)), geo.load_gazetteer(places))
    atlantis = heat.where(F.col("place") == "Atlantis").first()
    assert (atlantis.name, atlantis.value) == (geo.HOME_COUNTRY, [-73.343806, 45.013027, 14.0])


def test_median_of_even_count_is_mean_of_middle(spark):
    located = spark.createDataFrame(
        [(dt.date(2017, 6, 24), v, m) for v, m in [(1, True), (2, True), (3, True), (10, True), (99, False)]],
        "day date, req_count bigint, matched boolean",
    )
    assert geo.median_marker_size(located).first().symbol_size == 5.0


def test_history_rollups_preserve_totals_and_archive_replaces_days(spark):
    days = spark.createDataFrame(
        [(1, T0 - dt.timedelta(days=1), 3, 200, 5), (1, T0 - dt.timedelta(days=1), 3, 200, 5),
         (1, T0 - dt.timedelta(days=1, seconds=-1), 2, 404, None), (2, T0, 7, None, None)],
        "ip_num bigint, start timestamp, req_count bigint, code int, region_id bigint",
    )
    weeks = spark.createDataFrame(
        [(1, dt.date(2017, 6, 23), 100, 200, 1), (9, dt.date(2017, 6, 22), 4, 200, 1), (9, dt.date(2017, 6, 22), 4, 200, 1)],
        "ip_num bigint, day date, req_count bigint, code int, region_id bigint",
    )
    rolled = history.rollup_ip_day(days)
    assert rolled.agg(F.sum("req_count")).first()[0] == 15
    remaining, moved, new_weeks = history.archive_expired(days, weeks, dt.date(2017, 6, 24))
    assert remaining.count() == 1
    assert sorted(tuple(r) for r in moved.collect()) == [(1, dt.date(2017, 6, 23), 8, 404, 5)]
    assert new_weeks.count() == 3
    audit = history.audit_deleted_rows(days, dt.date(2017, 6, 24), T0, "test")
    assert audit.count() == 3 and {r.op for r in audit.collect()} == {"D"}


def test_key_violations_and_orphans(spark):
    days = spark.createDataFrame(
        [(1, T0, 1, 200, 5), (1, T0, 1, 200, 5), (2, T0, None, 200, 77), (None, T0, 1, 200, None)],
        "ip_num bigint, start timestamp, req_count bigint, code int, region_id bigint",
    )
    got = sorted((r.ip_num or -1, r.rule, r.n_rows) for r in quality.key_violations(days, ["ip_num", "start"], ["ip_num", "start", "req_count"]).collect())
    assert got == [(-1, "null_ip_num", 1), (1, "duplicate_key", 2), (2, "null_req_count", 1)]
    ranges = spark.createDataFrame([(5, 0, 10, "c", None, None)], "region_id bigint, lo bigint, hi bigint, country string, state string, city string")
    assert [r.region_id for r in history.null_orphan_regions(days, ranges).collect()].count(None) == 2
    assert [(r.region_id, r.n_rows) for r in history.list_orphan_regions(days, ranges, "d").collect()] == [(77, 1)]


def test_validate_ranges_reports_each_pair_once(spark):
    ranges = spark.createDataFrame(
        [(1, 0, 70000, "a", None, None), (2, 65536, 65600, "b", None, None), (3, 65600, 65700, "c", None, None),
         (4, 9, 3, "d", None, None)],
        "region_id bigint, lo bigint, hi bigint, country string, state string, city string",
    )
    got = sorted((r.region_id, r.rule, r.other_region_id or 0) for r in quality.validate_ip_ranges(ranges).collect())
    assert got == [(1, "overlap", 2), (1, "overlap", 3), (2, "overlap", 3), (4, "inverted", 0)]


def test_branches_ignore_case_and_spaces(spark):
    rows = [("b1", "ABC BANK", "Ohio"), ("b1", "abc bank ", " OHIO"), ("b2", "ABC BANK\t", "ohio\n"), ("b3", None, None)]
    df = spark.createDataFrame(rows, "bname string, company string, state string")
    got = sorted((r.company or "", r.state or "", r.n_branches) for r in branches_by_state(df).collect())
    assert got == [("", "", 1), ("ABC BANK", "OHIO", 2)]
    assert branches_by_state(df, company=" abc bank").count() == 1


def test_map_json_round_trips_the_payload(spark):
    import json

    geo_counts = spark.createDataFrame(
        [(dt.date(2017, 6, 24), "Chile", None, 3), (dt.date(2017, 6, 24), "Atlantis", None, 1)],
        "day date, country string, state string, req_count bigint",
    )
    places = spark.createDataFrame([(1, "country", "Chile", -70.0, -30.0)], "seq bigint, level string, name string, lon double, lat double")
    payload = geo.live_map_payload(geo.attach_coordinates(geo.resolve_place(geo_counts), geo.load_gazetteer(places)))
    doc = json.loads(geo.map_payload_json(payload).first().json)
    assert [m["name"] for m in doc["markers"]] == ["Chile"]
    assert [line["from_name"] for line in doc["lines"]] == ["Chile", geo.HOME_COUNTRY]
    assert doc["symbol_size"] == 6.0 and doc["hub"]["name"] == "New York"


def test_serving_violations_cover_every_table(spark):
    from loglens.plans.history import serving_violations

    ranges = spark.createDataFrame([(1, 0, 5), (1, 6, 9)], "region_id bigint, lo bigint, hi bigint")
    companies = spark.createDataFrame([("1", "A"), (None, "B")], "cik string, name string")
    report = serving_violations({"ip_ranges": ranges, "companies": companies})
    got = sorted((r.table, r.key, r.rule, r.n_rows) for r in report.collect())
    assert got == [("companies", "{}", "null_cik", 1), ("ip_ranges", '{"region_id":1}', "duplicate_key", 2)]


def test_quarantine_reasons(spark):
    from loglens.operators.events import quarantine_bad_events

    # Made-up topic messages: broken JSON, a non-object, an empty object, a bad time and a good one.
    values = ["{bad", "[1]", "{}", '{"ip": "1.2.3.0", "date": "2017-06-24", "time": "25:00:00"}',
              '{"ip": "1.2.3.0", "date": "2017-06-24", "time": "01:00:00"}', None]
    wire = spark.createDataFrame(
        [("t", 0, i, v.encode() if v else None) for i, v in enumerate(values)],
        "topic string, partition int, offset bigint, value binary",
    )
    got = {r.offset: r.reason for r in quarantine_bad_events(wire).collect()}
    assert got == {0: "unparseable", 1: "unparseable", 2: "missing_field", 3: "bad_time", 5: "unparseable"}


def test_range_load_is_rejected_on_problems_unless_told_to_keep_going(spark):
    import pytest

    from loglens.operators.quality import InvalidRanges, checked_ranges

    schema = "region_id bigint, lo bigint, hi bigint, country string, state string, city string"
    clean = spark.createDataFrame([(1, 0, 9, "a", None, None), (2, 10, 19, "b", None, None)], schema)
    assert checked_ranges(clean).count() == 2
    bad = spark.createDataFrame([(1, 0, 9, "a", None, None), (2, 5, 19, "b", None, None)], schema)
    with pytest.raises(InvalidRanges):
        checked_ranges(bad)
    assert checked_ranges(bad, keep_going=True).count() == 2
