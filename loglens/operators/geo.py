"""Map data: place names, coordinates, flow lines, markers, heat points and weekly totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import broadcast_if_small

# Country whose rows are placed by state on the map.
HOME_COUNTRY = "United States of America"
# The hub every flow line ends at, as (name, lon, lat).
HUB = ("New York", -73.343806, 45.013027)
# Start of a flow line whose place is not on the map, as (name, lon, lat).
UNKNOWN_ORIGIN = (HOME_COUNTRY, -95.712891, 37.09024)
MAX_BROADCAST_PLACES = 1_000_000


def resolve_place(geo: DataFrame, home_country: str = HOME_COUNTRY) -> DataFrame:
    """Add level and place: the state for home-country rows, otherwise the country. Nulls stay null."""
    is_home = F.col("country").eqNullSafe(F.lit(home_country))
    return geo.withColumns(
        {
            "level": F.when(is_home, F.lit("state")).otherwise(F.lit("country")),
            "place": F.when(is_home, F.col("state")).otherwise(F.col("country")),
        }
    )


def load_gazetteer(places: DataFrame) -> DataFrame:
    """One coordinate pair per (level, name): the entry with the highest seq wins."""
    latest = places.groupBy("level", "name").agg(F.max(F.struct("seq", "lon", "lat")).alias("m"))
    return latest.select("level", "name", F.col("m.lon").alias("lon"), F.col("m.lat").alias("lat"))


def attach_coordinates(placed: DataFrame, gazetteer: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_PLACES) -> DataFrame:
    """Left-join coordinates by exact (level, place); ``matched`` tells hits from misses."""
    g = broadcast_if_small(
        gazetteer.select(F.col("level").alias("_g_level"), F.col("name").alias("_g_name"), "lon", "lat"),
        max_broadcast_rows,
    )
    joined = placed.join(g, (F.col("level") == F.col("_g_level")) & (F.col("place") == F.col("_g_name")), "left")
    return joined.withColumn("matched", F.col("_g_name").isNotNull()).drop("_g_level", "_g_name")


def _point(lon: Column, lat: Column) -> Column:
    return F.array(lon.cast("double"), lat.cast("double"))


def _hub_point() -> Column:
    return _point(F.lit(HUB[1]), F.lit(HUB[2]))


def _flow_line() -> Column:
    start = F.when(F.col("matched"), _point(F.col("lon"), F.col("lat"))).otherwise(
        _point(F.lit(UNKNOWN_ORIGIN[1]), F.lit(UNKNOWN_ORIGIN[2]))
    )
    return F.struct(
        F.when(F.col("matched"), F.col("place")).otherwise(F.lit(UNKNOWN_ORIGIN[0])).alias("from_name"),
        F.lit(HUB[0]).alias("to_name"),
        F.array(start, _hub_point()).alias("coords"),
    )


def _marker() -> Column:
    return F.struct(F.col("place").alias("name"), _point(F.col("lon"), F.col("lat")).alias("value"))


def _marker_size() -> Column:
    return (F.median(F.when(F.col("matched"), F.col("req_count"))) * 2).cast("double").alias("symbol_size")


def flow_lines(located: DataFrame) -> DataFrame:
    """One line per row from its place to the hub; unknown places start at the US centre."""
    return located.select("day", _flow_line().alias("line")).select("day", "line.*")


def origin_markers(located: DataFrame) -> DataFrame:
    """One marker per row whose place is on the map; misses give none."""
    return located.where(F.col("matched")).select("day", _marker().alias("marker")).select("day", "marker.*")


def median_marker_size(located: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Per day: twice the exact median req_count of matched rows (mean of the middle two when even).

    Every day of ``days`` (default: the days of ``located``) gets a row; a day
    without matches gets null.
    """
    sizes = located.groupBy("day").agg(_marker_size())
    if days is None:
        return sizes
    return days.select("day").distinct().join(sizes, "day", "left")


def approx_median_marker_size(located: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day: twice an approximate median of matched req_count, for inputs too large for exact medians.

    ``percentile_approx`` keeps a bounded sketch per group; its rank error is at
    most n/accuracy.
    """
    return located.groupBy("day").agg(
        (F.percentile_approx(F.when(F.col("matched"), F.col("req_count")), 0.5, accuracy) * 2)
        .cast("double")
        .alias("symbol_size")
    )


def live_map_payload(located: DataFrame) -> DataFrame:
    """Per day: sorted flow lines, sorted markers, the marker size and the hub point."""
    return (
        located.groupBy("day")
        .agg(
            F.sort_array(F.collect_list(_flow_line())).alias("lines"),
            F.sort_array(F.collect_list(F.when(F.col("matched"), _marker()))).alias("markers"),
            _marker_size(),
        )
        .withColumn("hub", F.struct(F.lit(HUB[0]).alias("name"), _hub_point().alias("value")))
    )


def map_page_json(payload: DataFrame) -> DataFrame:
    """Each day's map record as the document that the map page draws: series of lines, markers and the hub."""
    line = lambda x: F.struct(x["from_name"].alias("fromName"), x["to_name"].alias("toName"), x["coords"].alias("coords"))
    on_map = F.lit("geo").alias("coordinateSystem")
    series = (
        F.struct(F.lit("lines").alias("type"), F.transform("lines", line).alias("data")),
        F.struct(F.lit("effectScatter").alias("type"), on_map, F.col("symbol_size").alias("symbolSize"), F.col("markers").alias("data")),
        F.struct(F.lit("scatter").alias("type"), on_map, F.array("hub").alias("data")),
    )
    texts = [F.to_json(s, {"ignoreNullFields": "false"}) for s in series]
    return payload.select("day", F.concat(F.lit('{"data":['), F.concat_ws(",", *texts), F.lit("]}")).alias("payload"))


def map_payload_json(payload: DataFrame) -> DataFrame:
    """Each day's map record serialised as one JSON document."""
    return payload.select("day", F.to_json(F.struct("lines", "markers", "symbol_size", "hub")).alias("json"))


def place_totals(placed: DataFrame) -> DataFrame:
    """Requests per (level, place), null place a value of its own."""
    return placed.groupBy("level", "place").agg(F.sum("req_count").cast("bigint").alias("req_count"))


def in_week(geo: DataFrame, week_start: dt.date) -> DataFrame:
    """Rows whose day lies in [week_start, week_start + 7 days)."""
    end = week_start + dt.timedelta(days=7)
    return geo.where((F.col("day") >= F.lit(week_start)) & (F.col("day") < F.lit(end)))


def number_places(totals: DataFrame) -> DataFrame:
    """Position from 1: countries before states, each by req_count descending, then place (nulls last).

    The input holds one row per place, bounded by geography rather than by traffic,
    so a single ordered window over it is cheap.
    """
    order = Window.orderBy(
        F.when(F.col("level") == "country", 0).otherwise(1), F.desc("req_count"), F.asc_nulls_last("place")
    )
    return totals.withColumn("position", F.row_number().over(order))


def heatmap_points(totals: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Heat points {name, [lon, lat, weight]}; unknown places appear as the home country at the hub point."""
    located = attach_coordinates(totals, gazetteer)
    weight = F.col("req_count").cast("double")
    value = F.when(F.col("matched"), F.array(F.col("lon"), F.col("lat"), weight)).otherwise(
        F.array(F.lit(HUB[1]), F.lit(HUB[2]), weight)
    )
    name = F.when(F.col("matched"), F.col("place")).otherwise(F.lit(HOME_COUNTRY))
    return located.withColumn("name", name).withColumn("value", value).drop("lon", "lat", "matched")
