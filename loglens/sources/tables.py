"""Schemas and readers for the raw log and the lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.operators.enrich import company_lookup
from loglens.operators.events import drop_header_rows
from loglens.operators.geo import load_gazetteer as latest_places

# The fifteen columns of a raw access-log line, in file order (all read as text).
LOG_COLUMNS = [
    "ip", "date", "time", "zone", "cik", "accession", "extention", "code",
    "size", "idx", "norefer", "noagent", "find", "crawler", "browser",
]
ACCESS_LOG_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LOG_COLUMNS])

IP_RANGES_SCHEMA = T.StructType(
    [
        T.StructField("region_id", T.LongType()),
        T.StructField("lo", T.LongType()),
        T.StructField("hi", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)
COMPANIES_SCHEMA = T.StructType([T.StructField("cik", T.StringType()), T.StructField("name", T.StringType())])


def read_access_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw log files (CSV with a header line) with the explicit all-text schema; no inference."""
    return spark.read.schema(ACCESS_LOG_SCHEMA).csv(path, header=True, quote="", escape="")


def scan_access_log(raw: DataFrame) -> DataFrame:
    """The raw log's fifteen text columns, without the header copies replays mix in."""
    return drop_header_rows(raw).select(*LOG_COLUMNS)


def scan_companies(companies: DataFrame) -> DataFrame:
    """One name per company id (the smallest non-null name), so joins never multiply requests."""
    return company_lookup(companies)


def scan_ip_ranges(ranges: DataFrame) -> DataFrame:
    """The range table with 64-bit inclusive bounds and its location labels."""
    return ranges.select(
        F.col("region_id").cast("bigint"), F.col("lo").cast("bigint"), F.col("hi").cast("bigint"),
        F.col("country").cast("string"), F.col("state").cast("string"), F.col("city").cast("string"),
    )


def load_gazetteer(places: DataFrame) -> DataFrame:
    """Map points, one current coordinate pair per (level, name)."""
    return latest_places(places)


def scan_geo_counts(geo: DataFrame) -> DataFrame:
    """Stored location counts: country, state and count."""
    return geo.select("country", "state", F.col("req_count").cast("bigint"))
