"""Column expressions on edge-case values."""

from __future__ import annotations

import datetime as dt
import ipaddress

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.functions import (
    archive_member_name,
    encode_event_json,
    ip_sort_key,
    ip_to_number,
    mask_ip,
    normalize_cik,
    parse_event_json,
    parse_event_time,
    parse_flag,
    parse_status_code,
)


def one_col(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_mask_ip(spark):
    got = one_col(spark, ["10.2.3.abc", "10.2.3.4", "1.2.3", "nodot", None, " 1.2.3.x", "1.2.3."], mask_ip)
    assert got == ["10.2.3.0", "10.2.3.0", "1.2.0", "nodot", None, " 1.2.3.0", "1.2.3.0"]


def test_normalize_cik(spark):
    got = one_col(spark, ["1200.0", "1200", "-", None, "12.0.0"], normalize_cik)
    assert got == ["1200", "1200", "-", None, "12.0"]


def test_ip_to_number_edges(spark):
    values = ["0.0.0.0", "128.0.0.0", "255.255.255.255", "1.2.3", "1.2.3.abc", "1.2.3.999", "1.2.3.4.5", "::1",
              " 1.2.3.4", "1.2.3.4\n", "", None, "01.002.3.4"]
    got = one_col(spark, values, ip_to_number)
    assert got == [0, 2147483648, 4294967295, None, None, None, None, None, None, None, None, None, 16909060]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**32 - 1), min_size=1, max_size=20))
def test_ip_to_number_agrees_with_ipaddress(spark, numbers):
    texts = [str(ipaddress.IPv4Address(n)) for n in numbers]
    assert one_col(spark, texts, ip_to_number) == numbers


def test_ip_sort_key_orders_like_numbers(spark):
    nums = [16777216, 5, 4294967295, 100]
    keys = one_col(spark, nums, ip_sort_key, "bigint")
    assert keys[0] == "0016777216"
    assert sorted(keys) == [k for _, k in sorted(zip(nums, keys))]


def test_parse_event_time(spark):
    df = spark.createDataFrame(
        [("2017-06-24", "23:59:59"), ("2017-06-25", "00:00:00"), ("date", "time"), (None, "00:00:00"),
         ("2017-02-30", "00:00:00"), ("2017-06-24", "24:00:00")],
        "d string, t string",
    )
    got = [r[0] for r in df.select(parse_event_time("d", "t")).collect()]
    assert got[0] == dt.datetime(2017, 6, 24, 23, 59, 59)
    assert (got[1] - got[0]).total_seconds() == 1
    assert got[2:] == [None, None, None, None]


def test_parse_status_code(spark):
    got = one_col(spark, ["200.0", "200", "code", "", None, "-3.7", "99999999999", "NaN"], parse_status_code)
    assert got == [200, 200, None, None, None, -3, None, None]


def test_parse_flag(spark):
    assert one_col(spark, ["1.0", "0.0", "1", "x", None, "2"], parse_flag) == [True, False, True, None, None, None]


def test_archive_member_name(spark):
    got = one_col(spark, ["https://example.test/logs/log20170630.zip", "s3://b/x.y.zip"], archive_member_name)
    assert got == ["log20170630.csv", "x.csv"]


def test_event_json_round_trip(spark):
    df = spark.createDataFrame([("1.2.3.0", "2017-06-24", "00:00:01", "1200", None)], "ip string, date string, time string, cik string, code string")
    encoded = df.select(encode_event_json(*[F.col(c) for c in df.columns]).alias("v"))
    assert encoded.first().v == '{"ip":"1.2.3.0","date":"2017-06-24","time":"00:00:01","cik":"1200"}'
    parsed = encoded.select(parse_event_json(F.encode("v", "UTF-8")).alias("m")).select("m.*").first()
    assert (parsed.ip, parsed.cik, parsed.code, parsed.crawler) == ("1.2.3.0", "1200", None, None)


def test_parse_event_json_bad_input(spark):
    # Made-up message bodies: broken JSON, a non-object, a number where text is expected.
    values = ["{bad", "[1,2]", '{"ip": 17}', None]
    df = spark.createDataFrame([(v.encode() if v else None,) for v in values], "value binary")
    got = [(r.ip, r.date) for r in df.select(parse_event_json("value").alias("m")).select("m.*").collect()]
    assert got == [(None, None), (None, None), ("17", None), (None, None)]
