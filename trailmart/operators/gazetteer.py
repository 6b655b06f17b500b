"""Reverse geocode points against the city lookup table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from trailmart.functions.columns import quote_identifier
from trailmart.functions.geo import haversine_km
from trailmart.functions.times import known_zone
from trailmart.operators.joins import lookup_join
from trailmart.operators.nearest import NearestSites
from trailmart.sources.scratch import materialize


class Gazetteer:
    """Assigns each point to its nearest city, with no distance limit. The city name is used as the point's zone.

    `cities` holds the valid rows returned by `normalize_cities`. Ties are broken by name, then by time zone,
    in ascending order with nulls last. Raises `NoSitesError` if `cities` is empty.
    """

    def __init__(self, cities: DataFrame):
        self.cities = cities
        timezone = F.col("city_timezone")
        extra_columns = [
            timezone.isNull().alias("lacks_timezone"),
            timezone,
            known_zone(timezone).isNotNull().alias("has_clock"),
        ]
        self._nearest = NearestSites(self._sites(*extra_columns))

    def tag(self, points: DataFrame) -> DataFrame:
        """Add the nearest city's columns based on lat and lon. All are null for points with no location.

        Adds city_name, city_timezone (unchanged from the lookup table), city_clock (the same time zone, or
        null if it is not valid for local time conversion) and city_km (the distance to the city).
        """
        return self._nearest.closest(points, "_city").select(
            *points.columns,
            "_city.city_name",
            "_city.city_timezone",
            F.when(F.col("_city.has_clock"), F.col("_city.city_timezone")).alias(
                "city_clock"
            ),
            haversine_km("lat", "lon", "_city.lat", "_city.lon").alias("city_km"),
        )

    def zone(self, points: DataFrame, output_col: str = "zone_id") -> DataFrame:
        """Add only the nearest city's name, as `output_col`."""
        return self._nearest.closest(points, "_city").select(
            *points.columns, F.col("_city.city_name").alias(output_col)
        )

    def describe(self, points: DataFrame) -> DataFrame:
        """Add city_name, city_timezone and any extra columns from the nearest city's row in the lookup table.

        Remaining ties are broken by the extra column values, with nulls last.
        """
        city_fields = [
            field
            for field in self.cities.schema
            if field.name not in ("city_lat", "city_lon")
        ]
        if conflicts := {field.name.lower() for field in city_fields} & {
            name.lower() for name in points.columns
        }:
            raise ValueError(
                f"the dictionary's columns {sorted(conflicts)} would hide those of the points"
            )
        sort_keys = [
            F.asc_nulls_last(quote_identifier(field.name))
            for field in city_fields
            if isinstance(field.dataType, AtomicType)
        ]
        row_number = F.row_number().over(
            Window.partitionBy("city_name").orderBy(*sort_keys)
        )
        details = F.struct(*[quote_identifier(field.name) for field in city_fields])
        city_lookup = self.cities.select(
            "city_name", row_number, "city_lat", "city_lon", details
        )
        city_lookup = materialize(
            city_lookup.toDF("_name", "_entry", "lat", "lon", "_details")
        )
        matched = NearestSites(city_lookup.drop("_details")).closest(points, "_city")
        matched = matched.select(*points.columns, "_city._name", "_city._entry")
        enriched = lookup_join(
            matched, city_lookup.drop("lat", "lon"), ["_name", "_entry"], "left"
        )
        return enriched.select(*points.columns, "_details.*")

    def rank(self, points: DataFrame, k: int) -> DataFrame:
        """Rank the `k` nearest distinctly named cities per point with a location. Adds nth, city_name, distance_km."""
        ranked = NearestSites(self._sites(), k, group_by="city_name").ranked(points)
        return ranked.select(*points.columns, "nth", "site.city_name", "distance_km")

    def _sites(self, *extra_columns) -> DataFrame:
        return self.cities.select(
            "city_name",
            *extra_columns,
            F.col("city_lat").alias("lat"),
            F.col("city_lon").alias("lon"),
        )
