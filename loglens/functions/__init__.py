"""Column expressions shared by batch and streaming jobs; all run inside the JVM."""

from loglens.functions.ip import MAX_IPV4, ip_sort_key, ip_to_number, is_dotted_quad, mask_ip
from loglens.functions.parse import (
    MESSAGE_FIELDS,
    MESSAGE_SCHEMA,
    WIRE_FIELDS,
    encode_event_json,
    json_document,
    parse_event_json,
    parse_event_time,
    parse_flag,
    parse_status_code,
    utc_instant,
)
from loglens.functions.text import archive_member_name, normalize_cik

__all__ = [
    "MAX_IPV4",
    "MESSAGE_FIELDS",
    "MESSAGE_SCHEMA",
    "WIRE_FIELDS",
    "archive_member_name",
    "encode_event_json",
    "ip_sort_key",
    "ip_to_number",
    "is_dotted_quad",
    "json_document",
    "mask_ip",
    "normalize_cik",
    "parse_event_json",
    "parse_event_time",
    "parse_flag",
    "parse_status_code",
    "utc_instant",
]
