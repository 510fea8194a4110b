"""Parsing and serialising the fields of a log line or topic message."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text fields a topic message may carry; all are JSON strings on the wire.
MESSAGE_FIELDS = ["ip", "date", "time", "cik", "code", "crawler"]
MESSAGE_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in MESSAGE_FIELDS])
# Fields each replayed message carries, in order.
WIRE_FIELDS = ["ip", "date", "time", "cik", "code"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(date: Column | str, time: Column | str) -> Column:
    """Instant of a 'yyyy-MM-dd' date and 'HH:mm:ss' time of day, read in UTC.

    Strict: a missing or invalid part gives null, never an error.  The offset is
    spelt out so the result does not depend on the session time zone.
    """
    text = F.concat(_col(date), F.lit(" "), _col(time), F.lit(" +00:00"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss xxx"))


def utc_instant(at: dt.date | dt.datetime) -> Column:
    """A date or time as an instant; without a time zone it is UTC, wherever the driver runs."""
    if not isinstance(at, dt.datetime):
        at = dt.datetime.combine(at, dt.time())
    return F.lit(at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)).cast("timestamp")


def _number(text: Column) -> Column:
    """Text that holds a decimal number as DOUBLE, else null."""
    # A cast alone also reads Java's forms of a number, such as 200d and 0x1p3.
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))


def parse_status_code(code: Column | str) -> Column:
    """HTTP status written as a decimal number ('200.0') to INT, truncated; junk or overflow gives null."""
    return _number(_col(code)).try_cast("int")


def parse_flag(flag: Column | str) -> Column:
    """A 0/1 flag written as a number ('1.0'): true for 1, false for 0, else null."""
    number = _number(_col(flag))
    return F.when(number == 1, F.lit(True)).when(number == 0, F.lit(False))


def encode_event_json(ip: Column, date: Column, time: Column, cik: Column, code: Column) -> Column:
    """One JSON object with the five wire fields in order; null fields are left out."""
    return F.to_json(
        F.struct(ip.alias("ip"), date.alias("date"), time.alias("time"), cik.alias("cik"), code.alias("code"))
    )


#: A number among the members of a JSON object, behind any text without one; strings are skipped whole.
_NUMBER_MEMBER = r"""\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=[\s,\]}])"""


def parse_event_json(value: Column | str) -> Column:
    """Message bytes (UTF-8 JSON) to a struct of text fields.

    Invalid JSON or a non-object gives null fields rather than an error; a
    non-string member is kept as its JSON text, a number as it was written.
    """
    text, schema = _col(value).cast("string"), MESSAGE_SCHEMA.simpleString()
    plain = json_document(text, schema)
    # Spark would write 1.50 as 1.5, so messages with a number are read a second time with quotes around it.
    quoted = json_document(F.regexp_replace(text, _NUMBER_MEMBER, '$1"$2"'), schema)
    nested = lambda name: quoted[name].startswith("{") | quoted[name].startswith("[")
    written = F.struct(*(F.when(nested(n), plain[n]).otherwise(quoted[n]).alias(n) for n in MESSAGE_FIELDS))
    none = F.from_json(F.lit("{}"), MESSAGE_SCHEMA)
    return F.coalesce(F.when(text.rlike(r'"\s*:\s*-?\d') & plain.isNotNull(), written).otherwise(plain), none)


def json_document(value: Column | str, schema: str) -> Column:
    """Bytes or text that hold exactly one valid JSON document of ``schema``, which has a member ip; anything else is null.

    Spark reads a document and ignores what follows it.  The document is therefore read as the
    first element of a list, whose second holds a hash of the whole text: only if that
    arrives has the reader come to the end of the text.
    """
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    text = _col(value).cast("string")
    mark = F.xxhash64(text).cast("string")
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"ip":"'), mark, F.lit('"}]')), f"array<{schema}>", strict)
    return F.when((F.size(listed) == 2) & (F.get(listed, F.lit(1))["ip"] == mark), F.get(listed, F.lit(0)))
