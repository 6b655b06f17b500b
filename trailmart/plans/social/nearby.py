"""Radius and nearest-neighbour searches over user positions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.operators.nearest import NearestSites
from trailmart.operators.proximity import to_user_pairs, self_join_within_radius
from trailmart.operators.ranking import top_n_per_key
from trailmart.sources.scratch import materialize

RADIUS_KM = 1.0
NEIGHBOUR_SCHEMA = "user_id string, nth int, neighbour_id string, distance_km double"


def pairs_within_radius(
    positions: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Return user_left, user_right and distance_km for all user pairs at most `radius_km` apart."""
    return to_user_pairs(
        self_join_within_radius(materialize(positions), "user_id", radius_km)
    )


def nearest_users(positions: DataFrame, count: int = 5) -> DataFrame:
    """Return each user's `count` nearest neighbours, with no distance limit. Ties are broken by ascending id."""
    positions = materialize(positions.select("user_id", "lat", "lon"))
    if positions.isEmpty():
        return positions.sparkSession.createDataFrame([], NEIGHBOUR_SCHEMA)
    # Request one extra neighbour to allow for each user's self-match.
    ranked = NearestSites(positions, count + 1).ranked(positions)
    neighbours = ranked.select(
        "user_id", "nth", F.col("site.user_id").alias("neighbour_id"), "distance_km"
    )
    return top_n_per_key(
        neighbours.filter(F.col("neighbour_id") != F.col("user_id")),
        ["user_id"],
        ["nth"],
        count,
    )
