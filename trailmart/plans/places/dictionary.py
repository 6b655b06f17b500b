"""Data quality and coverage checks for the manually maintained city dictionary."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions.geo import (
    vector_to_lat_lon,
    is_located,
    has_invalid_coordinates,
    unit_vector,
)
from trailmart.functions.times import known_zone
from trailmart.operators.gazetteer import Gazetteer
from trailmart.operators.nearest import NearestSites
from trailmart.plans.places.clusters import position_clusters
from trailmart.sources.scratch import materialize


def audit_cities(places: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per raw dictionary entry and issue, with the number of events nearest to that entry.

    The issues are no_name, no_point, no_clock (missing or unknown time zone), repeated (duplicate row),
    shared_point (conflicting rows with the same coordinates), several_points (distinct locations merged into
    one zone) and no_events. The marts assign no events to an unnamed entry; its count shows how many it would
    receive if it had a name.
    """
    points = (
        places.filter(is_located("lat", "lng"))
        .select("lat", F.col("lng").alias("lon"))
        .distinct()
    )
    if points.isEmpty():
        entries = places.withColumn("events", F.lit(0).cast("long"))
    else:
        nearest = NearestSites(points).closest(
            events.filter(is_located()).select("lat", "lon"), "site"
        )
        event_counts = (
            nearest.groupBy("site.lat", "site.lon").count().toDF("lat", "lng", "events")
        )
        entries = places.join(event_counts, ["lat", "lng"], "left").fillna(0, "events")

    def has_multiple_values(column, *keys: str):
        return F.min(column).over(Window.partitionBy(*keys)) != F.max(column).over(
            Window.partitionBy(*keys)
        )

    has_coords = ~has_invalid_coordinates("lat", "lng")
    has_name = F.col("city").isNotNull()
    checks = {
        "no_name": ~has_name,
        "no_point": ~has_coords,
        "no_clock": known_zone("timezone").isNull(),
        "repeated": F.count("*").over(
            Window.partitionBy("city", "lat", "lng", "timezone")
        )
        > 1,
        "shared_point": has_coords
        & has_multiple_values(F.struct("city", "timezone"), "lat", "lng"),
        "several_points": has_name
        & has_coords
        & has_multiple_values(F.when(has_coords, F.struct("lat", "lng")), "city"),
        "no_events": has_coords & (F.col("events") == 0),
    }
    audited = entries.withColumn(
        "issues",
        F.array_compact(
            F.array(*[F.when(cond, name) for name, cond in checks.items()])
        ),
    )
    return audited.select(*places.columns, F.explode("issues").alias("issue"), "events")


def find_missing_cities(
    positions: DataFrame,
    gazetteer: Gazetteer,
    min_km: float = 50.0,
    radius_km: float = 25.0,
    min_users: int = 3,
) -> DataFrame:
    """Return the centroid, size and mean nearest-city distance of each cluster of users far from every city.

    A cluster needs at least `min_users` such users within the radius of one of them. Positions at (0, 0) are
    excluded because devices report those coordinates when they have no GPS fix.
    """
    tagged = gazetteer.tag(positions.filter((F.col("lat") != 0) | (F.col("lon") != 0)))
    remote_users = materialize(
        tagged.filter(F.col("city_km") > min_km).select(
            "user_id", "lat", "lon", "city_km"
        )
    )
    cluster_members = position_clusters(remote_users, radius_km, min_users - 1).dropna(
        subset="cluster_id"
    )
    lat, lon = vector_to_lat_lon(*[F.sum(axis) for axis in "xyz"])
    return (
        remote_users.join(cluster_members, "user_id")
        .select("cluster_id", "city_km", *unit_vector())
        .groupBy("cluster_id")
        .agg(
            lat.alias("lat"),
            lon.alias("lon"),
            F.count("*").alias("users"),
            F.avg("city_km").alias("mean_city_km"),
        )
    )
