"""From raw log rows and topic messages to typed request events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import (
    WIRE_FIELDS,
    encode_event_json,
    json_document,
    ip_to_number,
    is_dotted_quad,
    mask_ip,
    normalize_cik,
    parse_event_json,
    parse_event_time,
    parse_flag,
    parse_status_code,
)

HEADER_IP = "ip"


def drop_header_rows(raw: DataFrame) -> DataFrame:
    """Drop copies of the CSV header line that replays mix into the log (ip exactly 'ip').

    Rows with a null ip are kept; they are requests with a missing address.
    """
    return raw.where(~F.col("ip").eqNullSafe(F.lit(HEADER_IP)))


def project_log_fields(raw: DataFrame) -> DataFrame:
    """The five fields the jobs use: masked ip, date, time, normalised cik and code (text)."""
    return drop_header_rows(raw).select(
        mask_ip("ip").alias("ip"),
        F.col("date"),
        F.col("time"),
        normalize_cik("cik").alias("cik"),
        F.col("code"),
    )


def typed_requests(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed request events from raw log rows (header rows skipped, every other row kept).

    Columns: ip (masked), ip_num, date, ts, cik (normalised), code, crawler, plus
    any raw columns named in ``keep``.
    """
    ip = mask_ip("ip")
    ts = parse_event_time("date", "time")
    return drop_header_rows(raw).select(
        *[F.col(c).alias(f"raw_{c}") for c in keep],
        ip.alias("ip"),
        ip_to_number(ip).alias("ip_num"),
        F.to_date(ts).alias("date"),
        ts.alias("ts"),
        normalize_cik("cik").alias("cik"),
        parse_status_code("code").alias("code"),
        parse_flag("crawler").alias("crawler"),
    )


def clean_access_log(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split typed requests into clean events and a quarantine of unusable rows.

    A row is clean when both its address number and its timestamp exist.  The
    quarantine keeps the raw ip, date and time with the first reason that applies
    ('bad_ip' or 'bad_time'), so bad input is inspected instead of vanishing.
    """
    typed = typed_requests(raw, keep=("ip", "date", "time"))
    # Validity of the address is tested by its pattern alone: filters are not
    # shared with the projection, and the pattern is the cheap half of the number.
    has_ip = F.coalesce(is_dotted_quad("ip"), F.lit(False))
    clean = typed.where(has_ip & F.col("ts").isNotNull()).select(
        "ip", "ip_num", "date", "ts", "cik", "code", "crawler"
    )
    reason = F.when(~has_ip, F.lit("bad_ip")).when(F.col("ts").isNull(), F.lit("bad_time"))
    quarantine = typed.where(reason.isNotNull()).select(
        F.col("raw_ip").alias("ip"), F.col("raw_date").alias("date"), F.col("raw_time").alias("time"),
        reason.alias("reason"),
    )
    return clean, quarantine


def to_wire_messages(raw: DataFrame) -> DataFrame:
    """One JSON message per request (value as UTF-8 bytes, no key), as the log replay publishes."""
    fields = project_log_fields(raw)
    json = encode_event_json(*[F.col(c) for c in WIRE_FIELDS])
    return fields.select(F.encode(json, "UTF-8").alias("value"))


def message_fields(wire: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Parse each message value into its text fields (ip, date, time, cik, code, crawler)."""
    parsed = parse_event_json("value").alias("m")
    return wire.select(*keep, parsed).select(*keep, "m.*")


def decode_events(wire: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Typed request events from topic messages, one per message, never failing on bad input."""
    fields = message_fields(wire, keep)
    ts = parse_event_time("date", "time")
    return fields.select(
        *keep,
        F.col("ip"),
        F.to_date(ts).alias("date"),
        F.col("cik"),
        ts.alias("ts"),
        parse_status_code("code").alias("code"),
        parse_flag("crawler").alias("crawler"),
    )


def quarantine_bad_events(wire: DataFrame) -> DataFrame:
    """Messages that cannot become events, with the first reason that applies.

    'unparseable': the value is not a JSON object; 'missing_field': ip, date or
    time is absent or null; 'bad_time': date and time do not form a timestamp.
    """
    keep = ("topic", "partition", "offset", "value")
    fields = message_fields(wire, keep)
    is_object = json_document("value", "map<string,string>").isNotNull()
    reason = (
        F.when(~is_object, F.lit("unparseable"))
        .when(F.col("ip").isNull() | F.col("date").isNull() | F.col("time").isNull(), F.lit("missing_field"))
        .when(parse_event_time("date", "time").isNull(), F.lit("bad_time"))
    )
    return fields.select(
        "topic", "partition", "offset", F.col("value").cast("string").alias("value"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())
