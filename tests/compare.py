"""Row comparison between Spark results and DuckDB reference SQL, as multisets."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = [
    "access_log", "wire_events", "request_counts", "day_history", "week_history", "geo_counts",
    "branches", "companies", "ip_ranges", "places", "log_archives", "delayed_events",
]
# Queries whose text values are JSON documents, compared as parsed documents.
JSON_VALUES = {"encode_event_json", "replay_log_to_topic"}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def json_doc(v):
    if v is None:
        return None
    text = v.decode("utf-8") if isinstance(v, (bytes, bytearray)) else v
    return tuple(json.loads(text).items())


def sort_key(row):
    return repr(row)


def spark_rows(df: DataFrame, name: str = "") -> list[tuple]:
    rows = [tuple(norm(x) for x in r) for r in df.collect()]
    if name in JSON_VALUES:
        rows = [tuple(json_doc(x) for x in r) for r in rows]
    return sorted(rows, key=sort_key)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, name: str = "") -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(norm(x) for x in r) for r in cur.fetchall()]
    if name in JSON_VALUES:
        rows = [tuple(json_doc(x) for x in r) for r in rows]
    return cols, sorted(rows, key=sort_key)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"{len(a)} vs {len(b)} rows; only in Spark: {only_a}; only in SQL: {only_b}"
