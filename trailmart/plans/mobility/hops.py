"""Hop metrics: distance and elapsed time between consecutive trajectory points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.functions.events import in_event_order
from trailmart.functions.geo import haversine_km
from trailmart.functions.times import seconds_between
from trailmart.operators.joins import lookup_join
from trailmart.operators.timeline import with_previous, deduplicate_events


def hop_km() -> Column:
    """Return the haversine distance from the previous point, in kilometres."""
    return haversine_km("previous_lat", "previous_lon", "lat", "lon")


def hop_seconds() -> Column:
    """Return the time elapsed since the previous event, in seconds."""
    return seconds_between("previous_datetime", "datetime")


def hops(
    trajectory: DataFrame, *columns: str, where: Column | None = None
) -> DataFrame:
    """Deduplicate events and add distance_km and elapsed_seconds since the previous one (null for a user's first).

    The previous event's ID, time, coordinates and any extra `columns` are added as previous_<column>
    and can be referenced in `where`.
    """
    lagged_events = with_previous(
        deduplicate_events(trajectory),
        "event_id",
        "datetime",
        "lat",
        "lon",
        *columns,
        where=where
    )
    return lagged_events.withColumns(
        {"distance_km": hop_km(), "elapsed_seconds": hop_seconds()}
    )


def is_impossible_hop(min_km: float = 100.0, max_kmh: float = 1000.0) -> Column:
    """Return whether a hop exceeds both `min_km` (positioning error tolerance) and `max_kmh` (airliner speed)."""
    return hop_km() > F.greatest(F.lit(min_km), max_kmh * hop_seconds() / 3600)


def impossible_travel(
    trajectory: DataFrame, min_km: float = 100.0, max_kmh: float = 1000.0
) -> DataFrame:
    """Return hops that exceed both the distance and speed thresholds."""
    impossible_hops = hops(trajectory, where=is_impossible_hop(min_km, max_kmh))
    return impossible_hops.select(
        "event_id", "user_id", "previous_event_id", "distance_km", "elapsed_seconds"
    )


def border_crossings(city_trajectory: DataFrame, max_km: float = 5.0) -> DataFrame:
    """Aggregate zone border crossings of at most `max_km` for each pair of cities.

    Users who live near a border appear to travel constantly. A high short_share identifies borders that
    inflate travel counts and prevent nearby residents from ever accumulating a long stay.
    """
    city_columns = ["previous_city_name", "city_name"]
    is_short = F.col("distance_km") <= max_km
    return (
        hops(
            city_trajectory,
            "city_name",
            where=F.col("previous_city_name") != F.col("city_name"),
        )
        .groupBy(
            F.least(*city_columns).alias("city_left"),
            F.greatest(*city_columns).alias("city_right"),
        )
        .agg(
            F.count_if(is_short).alias("short_moves"),
            F.count_distinct(F.when(is_short, F.col("user_id"))).alias("users"),
            F.avg(is_short.cast("int")).alias("short_share"),
        )
        .filter(F.col("short_moves") > 0)
    )


def compute_travel_distance(trajectory: DataFrame) -> DataFrame:
    """Return each user's point count, total distance, longest hop and maximum distance from their first point."""
    origins = trajectory.groupBy("user_id").agg(
        F.min(in_event_order("lat", "lon")).alias("origin")
    )
    origins = origins.select("user_id", "origin.lat", "origin.lon").toDF(
        "user_id", "origin_lat", "origin_lon"
    )
    ranges = (
        lookup_join(trajectory, origins, ["user_id"])
        .groupBy("user_id")
        .agg(
            F.max(haversine_km("origin_lat", "origin_lon", "lat", "lon")).alias(
                "range_km"
            )
        )
    )
    totals = (
        hops(trajectory)
        .fillna(0.0, "distance_km")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("points"),
            F.sum("distance_km").alias("total_km"),
            F.max("distance_km").alias("longest_hop_km"),
        )
    )
    return totals.join(ranges, "user_id")
