"""Points and distances on a spherical Earth. Coordinates are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailmart.functions.columns import ColumnOrName, column, reusable

EARTH_RADIUS_KM = 6371.0


@reusable
def is_located(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """True if both coordinates are in range. Nulls propagate, which allows predicate pushdown to the file scan."""
    return column(lat).between(-90.0, 90.0) & column(lon).between(-180.0, 180.0)


def has_invalid_coordinates(
    lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> Column:
    """True for a point with a null, NaN or out-of-range coordinate; never null."""
    return ~F.coalesce(is_located(lat, lon), F.lit(False))


@reusable
def haversine_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance in km, or null if a coordinate is null or not finite."""
    lat1, lon1, lat2, lon2 = map(column, (lat1, lon1, lat2, lon2))
    lat_term = F.pow(F.sin(F.radians(lat2 - lat1) * 0.5), 2.0)
    lon_term = F.pow(F.sin(F.radians(lon2 - lon1) * 0.5), 2.0)
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    # Clamp to 1: floating-point error can push antipodal points just above it, where asin is undefined.
    distance_km = F.asin(F.sqrt(F.least(haversine, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)
    return F.when(F.abs(lat1 + lon1 + lat2 + lon2) < math.inf, distance_km)


@reusable
def unit_vector(
    lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> tuple[Column, Column, Column]:
    """Convert a point to an Earth-centred unit vector, as columns x, y and z."""
    lat, lon = F.radians(lat), F.radians(lon)
    return (
        (F.cos(lat) * F.cos(lon)).alias("x"),
        (F.cos(lat) * F.sin(lon)).alias("y"),
        F.sin(lat).alias("z"),
    )


def vector_to_lat_lon(
    x: ColumnOrName, y: ColumnOrName, z: ColumnOrName
) -> tuple[Column, Column]:
    """Convert an Earth-centred vector of any length to latitude and longitude."""
    return F.degrees(F.atan2(z, F.hypot(x, y))), F.degrees(F.atan2(y, x))


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance to the Euclidean distance between the two points' unit vectors."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
