"""Geographic analysis of contacts: distance distribution and shared trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.functions.geo import haversine_km
from trailmart.functions.times import day_of
from trailmart.operators.joins import lookup_join
from trailmart.operators.overlap import find_common_items
from trailmart.plans.social.edges import PAIR_COLUMNS
from trailmart.sources.scratch import materialize

DISTANCE_BANDS_KM = (0, 1, 2, 5, 10, 20, 50, 100, 500, 2000)


def contact_distances(
    pairs: DataFrame, positions: DataFrame, bands: Sequence[int] = DISTANCE_BANDS_KM
) -> DataFrame:
    """Count contact pairs and their messages, binned by the distance between the two users' positions.

    from_km is the band's lower bound, or null if either user has no position.
    """
    positions = materialize(positions.select("user_id", "lat", "lon"))
    for side in ("left", "right"):
        pairs = lookup_join(
            pairs,
            positions.toDF(f"user_{side}", f"{side}_lat", f"{side}_lon"),
            [f"user_{side}"],
            "left",
        )
    band = F.coalesce(
        *[
            F.when(F.col("km") >= lower_bound, lower_bound)
            for lower_bound in sorted(bands, reverse=True)
        ]
    )
    return (
        pairs.withColumn(
            "km", haversine_km("left_lat", "left_lon", "right_lat", "right_lon")
        )
        .groupBy(band.alias("from_km"))
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(F.least("sent_by_left", "sent_by_right") > 0).alias(
                "two_way_pairs"
            ),
            F.sum(F.col("sent_by_left") + F.col("sent_by_right")).alias("messages"),
        )
    )


def travel_companions(contacts: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Count shared trips (same day, origin and destination) per contact pair, with the first and last trip dates."""
    trip_key = F.struct(day_of().alias("day"), "from_city", "city_name").alias("item")
    trips = (
        arrivals.filter(F.col("from_city").isNotNull())
        .select("user_id", trip_key)
        .distinct()
    )
    return (
        find_common_items(contacts, trips)
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.count("*").alias("moves"),
            F.min("item.day").alias("first_day"),
            F.max("item.day").alias("last_day"),
        )
    )
