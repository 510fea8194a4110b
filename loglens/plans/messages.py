"""Jobs over captured topic messages, read as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import events
from loglens.plans import common
from loglens.session import read_table


def _wire(spark: SparkSession, root: str) -> DataFrame:
    common.start(spark)
    return read_table(spark, root, "wire_events")


def parse_event_json(spark: SparkSession, root: str) -> DataFrame:
    """Each message's text fields; bad JSON gives nulls, never an error."""
    return events.message_fields(_wire(spark, root))


def decode_events(spark: SparkSession, root: str) -> DataFrame:
    """Each message as a typed request event (address, date, company, instant, status, crawler)."""
    return events.decode_events(_wire(spark, root))


def quarantine_bad_events(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot become events, with the reason."""
    return events.quarantine_bad_events(_wire(spark, root))
