"""Refit the city dictionary's coordinates to user positions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.functions.geo import vector_to_lat_lon, unit_vector
from trailmart.operators.nearest import NearestSites
from trailmart.operators.ranking import with_global_row_number
from trailmart.sources.scratch import materialize

# A mean vector shorter than this is zero up to floating-point error, so its direction is undefined.
MIN_RESULTANT_LENGTH = 1e-14


def refit_zone_centres(
    positions: DataFrame, cities: DataFrame, steps: int = 10
) -> DataFrame:
    """Run spherical k-means on user positions, initialised from the distinct coordinates in the city dictionary.

    Each iteration assigns positions without a shuffle and sums one vector per centre and partition. A centre
    is left unchanged if it has no assigned users or their vectors sum to zero.
    """
    points = materialize(positions.select("lat", "lon", *unit_vector()))
    initial_centres = cities.groupBy(
        F.col("city_lat").alias("lat"), F.col("city_lon").alias("lon")
    )
    initial_centres = initial_centres.agg(
        F.min("city_name").alias("city_name"), F.lit(0).cast("long").alias("users")
    )
    centres = materialize(
        with_global_row_number(
            initial_centres, "centre_no", band=F.floor("lat"), order=["lat", "lon"]
        )
    )
    for _ in range(steps):
        centres = materialize(
            _update_centres(
                centres.select("centre_no", "city_name", "lat", "lon"), points
            )
        )
    fitted = centres.select(
        F.col("centre_no").cast("int"), "city_name", "lat", "lon", "users"
    )
    return fitted.withColumnsRenamed({"lat": "centre_lat", "lon": "centre_lon"})


def _update_centres(centres: DataFrame, points: DataFrame) -> DataFrame:
    assignments = (
        NearestSites(centres)
        .closest(points, "centre")
        .select(*[f"centre.{c}" for c in centres.columns], *"xyz")
    )
    vector_sums = (
        assignments.unionByName(centres, allowMissingColumns=True)
        .groupBy(*centres.columns)
        .agg(F.count("x").alias("users"), *[F.sum(axis).alias(axis) for axis in "xyz"])
    )
    has_direction = F.hypot(F.hypot("x", "y"), "z") > MIN_RESULTANT_LENGTH * F.col(
        "users"
    )
    new_coords = zip(("lat", "lon"), vector_to_lat_lon("x", "y", "z"))
    return vector_sums.withColumns(
        {
            name: F.when(has_direction, value).otherwise(F.col(name))
            for name, value in new_coords
        }
    ).drop(*"xyz")
