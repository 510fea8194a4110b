"""Jobs behind the maps: places, coordinates, flow lines, markers and heat points."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import geo
from loglens.plans import common
from loglens.session import read_table
from loglens.sources import tables

DEFAULT_WEEK = dt.date(2017, 6, 24)


def _geo_counts(spark: SparkSession, root: str) -> DataFrame:
    common.start(spark)
    return read_table(spark, root, "geo_counts")


def _gazetteer(spark: SparkSession, root: str) -> DataFrame:
    return geo.load_gazetteer(read_table(spark, root, "places"))


def _located(spark: SparkSession, root: str) -> DataFrame:
    placed = geo.resolve_place(_geo_counts(spark, root))
    return geo.attach_coordinates(placed, _gazetteer(spark, root))


def load_gazetteer(spark: SparkSession, root: str) -> DataFrame:
    """One current coordinate pair per (level, name) of the gazetteer."""
    common.start(spark)
    return _gazetteer(spark, root)


def scan_geo_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored location counts: country, state and count."""
    return tables.scan_geo_counts(_geo_counts(spark, root))


def resolve_place(spark: SparkSession, root: str) -> DataFrame:
    """Each location count with its map level and place."""
    return geo.resolve_place(_geo_counts(spark, root)).select(
        "day", "country", "state", "req_count", "level", "place"
    )


def attach_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Each location count with its place's coordinates, or a flagged miss."""
    return _located(spark, root).select("day", "level", "place", "req_count", "lon", "lat", "matched")


def flow_lines(spark: SparkSession, root: str) -> DataFrame:
    """One flow line per location count, from its place to the hub."""
    return geo.flow_lines(_located(spark, root))


def origin_markers(spark: SparkSession, root: str) -> DataFrame:
    """One marker per location count whose place is on the map."""
    return geo.origin_markers(_located(spark, root))


def median_marker_size(spark: SparkSession, root: str) -> DataFrame:
    """Per day, twice the exact median count of located places."""
    return geo.median_marker_size(_located(spark, root))


def approx_median_marker_size(spark: SparkSession, root: str) -> DataFrame:
    """Per day, twice an approximate median count of located places."""
    return geo.approx_median_marker_size(_located(spark, root))


def live_map_payload(spark: SparkSession, root: str) -> DataFrame:
    """Per day: flow lines, origin markers, marker size and hub point."""
    return geo.live_map_payload(_located(spark, root))


def live_map_json(spark: SparkSession, root: str) -> DataFrame:
    """Per day: the live map's record as one JSON document."""
    return geo.map_payload_json(live_map_payload(spark, root))


def map_payload_json(spark: SparkSession, root: str) -> DataFrame:
    """Per day: the one JSON document that the map page draws."""
    return geo.map_page_json(live_map_payload(spark, root))


def _week_totals(spark: SparkSession, root: str, week_start: dt.date) -> DataFrame:
    week = geo.in_week(_geo_counts(spark, root), week_start)
    return geo.place_totals(geo.resolve_place(week))


def weekly_place_totals(spark: SparkSession, root: str, week_start: dt.date = DEFAULT_WEEK) -> DataFrame:
    """Requests per place over one week, countries first, then states, by descending count."""
    return geo.number_places(_week_totals(spark, root, week_start)).select("level", "place", "req_count", "position")


def heatmap_points(spark: SparkSession, root: str) -> DataFrame:
    """Heat points per place over all days; unknown places sit at the hub as the home country."""
    totals = geo.place_totals(geo.resolve_place(_geo_counts(spark, root)))
    return geo.heatmap_points(totals, _gazetteer(spark, root)).select("level", "place", "req_count", "name", "value")


def weekly_heatmap(spark: SparkSession, root: str, week_start: dt.date = DEFAULT_WEEK) -> DataFrame:
    """The historical panel: one week's heat points per place, in panel order."""
    numbered = geo.number_places(_week_totals(spark, root, week_start))
    points = geo.heatmap_points(numbered, _gazetteer(spark, root))
    return points.select("level", "place", "req_count", "position", "name", "value")
