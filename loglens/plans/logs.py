"""Jobs over the raw access log: field projections, typing, windows, locations and companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import ip_to_number as _ip_number
from loglens.functions import mask_ip as _mask_expr
from loglens.functions import normalize_cik as _normalize
from loglens.functions import parse_event_time as _event_time
from loglens.functions import parse_status_code as _status
from loglens.operators import counts, enrich, events, networks, visits
from loglens.operators.lookup import geolocate as locate
from loglens.operators.lookup import lookup_region_id as floor_lookup
from loglens.plans import common
from loglens.session import read_table
from loglens.sources import tables


def _raw(spark: SparkSession, root: str) -> DataFrame:
    common.start(spark)
    return read_table(spark, root, "access_log")


def scan_access_log(spark: SparkSession, root: str) -> DataFrame:
    """The raw log's fifteen text columns without header copies."""
    return tables.scan_access_log(_raw(spark, root))


def mask_ip(spark: SparkSession, root: str) -> DataFrame:
    """Every log row's address and its /24 network (last part replaced by '0')."""
    return _raw(spark, root).select("ip", _mask_expr("ip").alias("masked_ip"))


def normalize_cik(spark: SparkSession, root: str) -> DataFrame:
    """Every log row's company id and its integer text."""
    return _raw(spark, root).select("cik", _normalize("cik").alias("norm_cik"))


def ip_to_number(spark: SparkSession, root: str) -> DataFrame:
    """Every log row's address, masked address and 32-bit number (null when malformed)."""
    masked = _mask_expr("ip")
    return _raw(spark, root).select("ip", masked.alias("masked_ip"), _ip_number(masked).alias("ip_num"))


def parse_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Every log row's date and time texts and the UTC instant they name."""
    return _raw(spark, root).select("date", "time", _event_time("date", "time").alias("ts"))


def parse_status_code(spark: SparkSession, root: str) -> DataFrame:
    """Every log row's status text and its integer code."""
    return _raw(spark, root).select("code", _status("code").alias("status"))


def project_log_fields(spark: SparkSession, root: str) -> DataFrame:
    """The five fields the jobs use, with the address masked and the company id normalised."""
    return events.project_log_fields(_raw(spark, root))


def encode_event_json(spark: SparkSession, root: str) -> DataFrame:
    """Each request's five fields as one JSON object (text)."""
    return events.to_wire_messages(_raw(spark, root)).select(F.col("value").cast("string").alias("value"))


def window_request_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per masked address, company id and one-second window."""
    return counts.window_request_counts(common.requests(spark, _started(spark, root)))


def project_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """The batch form of the main job: per-second counts per address and company, with the region.

    Requests are counted first and the region is looked up once per counted
    group, not once per request.
    """
    counted = counts.window_request_counts(common.requests(spark, _started(spark, root)))
    index = common.prepared_region_index(spark, root)
    located = locate(counted.withColumn("ip_num", _ip_number(F.col("ip"))), index)
    return located.select("ip", "cik", "start", "req_count", "region_id")


def sliding_ip_activity(spark: SparkSession, root: str) -> DataFrame:
    """Requests and crawler requests per address in 20-second windows sliding by 10 seconds."""
    return counts.sliding_ip_activity(common.requests(spark, _started(spark, root)))


def filter_suspicious_ips(spark: SparkSession, root: str, threshold: int = 1000) -> DataFrame:
    """Addresses above ``threshold`` requests in a 20-second sliding window, with their counts."""
    activity = counts.sliding_ip_activity(common.requests(spark, _started(spark, root)))
    return counts.filter_suspicious_ips(activity, threshold)


def geolocate(spark: SparkSession, root: str) -> DataFrame:
    """Every request with the region id and labels of the range containing its address."""
    req = common.requests(spark, _started(spark, root)).select("ip", "ip_num")
    located = locate(req, common.prepared_region_index(spark, root))
    return located.select("ip", "ip_num", "region_id", "country", "state", "city")


def drop_unlocated(spark: SparkSession, root: str) -> DataFrame:
    """Only the requests whose address lies in a known range, with its region and labels."""
    req = common.requests(spark, _started(spark, root)).select("ip", "ip_num")
    located = locate(req, common.prepared_region_index(spark, root), how="inner")
    return located.select("ip", "region_id", "country", "state")


def lookup_region_id(spark: SparkSession, root: str) -> DataFrame:
    """Every request with the position of the largest range lower bound not above its address."""
    req = common.requests(spark, _started(spark, root)).select("ip", "ip_num")
    return floor_lookup(req, common.prepared_floor_index(spark, root)).select("ip", "ip_num", "position")


def count_by_location(spark: SparkSession, root: str) -> DataFrame:
    """All requests per country and state of the client address.

    Requests are first counted per address number (combined map-side, so a hot
    address is cheap), then each address is located once.
    """
    per_address = common.requests(spark, _started(spark, root)).groupBy("ip_num").agg(F.count(F.lit(1)).alias("n"))
    located = locate(per_address, common.prepared_region_index(spark, root))
    return counts.count_by_location(located, weight="n")


def enrich_company(spark: SparkSession, root: str) -> DataFrame:
    """Every request with the one company name of its id; never multiplies rows."""
    fields = events.project_log_fields(_raw(spark, root)).select("ip", "cik")
    joined = fields.join(common.companies(spark, root), "cik", "left")
    return joined.select("ip", "cik", "company")


def enrich_company_raw(spark: SparkSession, root: str) -> DataFrame:
    """A plain left join on the company id: ids listed several times multiply requests."""
    fields = events.project_log_fields(_raw(spark, root)).select("ip", "cik")
    joined = enrich.enrich_company(fields, read_table(spark, root, "companies"), dedupe=False)
    return joined.select("ip", "cik", "company")


def company_request_totals(spark: SparkSession, root: str) -> DataFrame:
    """Requests and distinct client networks per company and day, with the company name."""
    req = common.requests(spark, _started(spark, root)).where(F.col("ts").isNotNull())
    per_day = req.groupBy(F.col("date").alias("day"), "cik").agg(
        F.count("code").alias("req_count"), F.count_distinct("ip").alias("n_ips")
    )
    joined = per_day.join(common.companies(spark, root), "cik", "left")
    return joined.select("day", "cik", "company", "req_count", "n_ips")


def _started(spark: SparkSession, root: str) -> str:
    common.start(spark)
    return root


def status_mix_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Requests by status class per company and day, with the company name."""
    mix = counts.status_mix(common.requests(spark, _started(spark, root)))
    named = mix.join(common.companies(spark, root), "cik", "left")
    return named.select("day", "cik", "company", "req_count", "n_2xx", "n_3xx", "n_4xx", "n_5xx", "n_other")


def busiest_seconds(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The seconds with the most requests and the networks behind them."""
    return counts.busiest_seconds(common.requests(spark, _started(spark, root)), k)


def _by_client(spark: SparkSession, root: str) -> DataFrame:
    """Typed requests with the address as given (client) and the filing (accession)."""
    typed = events.typed_requests(_raw(spark, root), keep=("ip", "accession"))
    return typed.withColumnsRenamed({"raw_ip": "client", "raw_accession": "accession"})


def client_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each client's visits with their length, requests and companies."""
    return visits.client_sessions(_by_client(spark, root))


def company_click_paths(spark: SparkSession, root: str) -> DataFrame:
    """How often people went from one company's filings directly to another's."""
    return visits.company_click_paths(_by_client(spark, root))


def filing_readership(spark: SparkSession, root: str) -> DataFrame:
    """Successful requests and distinct clients per filing, without crawlers."""
    return visits.filing_readership(_by_client(spark, root))


def crawler_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day: requests, requests flagged as crawlers, and the crawlers' share of the day."""
    req = common.requests(spark, _started(spark, root)).where(F.col("ts").isNotNull())
    per_day = req.groupBy(F.col("date").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("crawler")).alias("crawler_requests")
    )
    return per_day.withColumn("crawler_share", F.col("crawler_requests") / F.col("requests"))


def new_networks_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day: client networks whose first request in the log falls on that day."""
    req = common.requests(spark, _started(spark, root)).where(F.col("ts").isNotNull() & F.col("ip").isNotNull())
    first_seen = req.groupBy("ip").agg(F.min("date").alias("day"))
    return first_seen.groupBy("day").agg(F.count(F.lit(1)).alias("new_networks"))


def heavy_networks(spark: SparkSession, root: str) -> DataFrame:
    """Networks at /8, /16 and /24 with at least 1% of all requests beyond their heavy parts."""
    return networks.heavy_networks(common.requests(spark, _started(spark, root)))


def returning_networks(spark: SparkSession, root: str) -> DataFrame:
    """How many of each day's client networks come back one to six days later."""
    return networks.returning_networks(common.requests(spark, _started(spark, root)))


def traffic_cube(spark: SparkSession, root: str) -> DataFrame:
    """Requests by day, country and status class with all subtotals; each address is located once a day."""
    timed = common.requests(spark, _started(spark, root)).where("ts IS NOT NULL")
    counted = timed.groupBy(F.col("date").alias("day"), "ip_num", "code").agg(F.count(F.lit(1)).alias("n"))
    return networks.traffic_cube(locate(counted, common.prepared_region_index(spark, root)), weight="n")


def peak_clients_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The most clients present at once on each day, and when."""
    return visits.peak_clients_per_day(_by_client(spark, root))


def visit_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of companies that many visits share."""
    return visits.visit_sequences(_by_client(spark, root))


def company_rank(spark: SparkSession, root: str) -> DataFrame:
    """Companies ranked by how people's clicks lead to them."""
    return visits.company_rank(visits.company_click_paths(_by_client(spark, root)))
