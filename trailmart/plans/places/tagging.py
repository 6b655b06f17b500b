"""Reverse geocoding of events by their own coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.functions.geo import haversine_km, is_located
from trailmart.functions.times import to_local_time
from trailmart.operators.gazetteer import Gazetteer
from trailmart.operators.nearest import NearestSites
from trailmart.sources.cities import filter_valid_places


def nearest_city(events: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Add city_name, city_timezone and local_time to every row, without a shuffle."""
    local_time = to_local_time("datetime", "city_clock").alias("local_time")
    return gazetteer.tag(events).select(
        *events.columns, "city_name", "city_timezone", local_time
    )


def rank_nearest_cities(
    events: DataFrame, gazetteer: Gazetteer, count: int = 3
) -> DataFrame:
    """Rank the `count` nearest cities for each geolocated event, with their distances."""
    return gazetteer.rank(_located_points(events).distinct(), count).drop("lat", "lon")


def nearest_locality(events: DataFrame, localities: DataFrame) -> DataFrame:
    """Match each geolocated event to its nearest locality in a lookup table of any size.

    Ties are broken by name, then id, in ascending order.
    """
    sites = filter_valid_places(localities).select(
        "city", "id", "lat", F.col("lng").alias("lon")
    )
    matched = NearestSites(sites).closest(
        _located_points(events), "site", distinct=True
    )
    return matched.select(
        "event_id",
        F.col("site.id").alias("locality_id"),
        F.col("site.city").alias("locality_name"),
        haversine_km("lat", "lon", "site.lat", "site.lon").alias("distance_km"),
    )


def _located_points(events: DataFrame) -> DataFrame:
    return events.filter(is_located()).select("event_id", "lat", "lon")
