"""Stored events that are rezoned for each new version of the city dictionary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.operators.gazetteer import Gazetteer
from trailmart.sources.tables import KeyedTable

TAGGED_EVENT_SCHEMA = "event_id bigint, user_id string, lat double, lon double, city_name string, previous_city string"


class ZonedEvents:
    """Deduplicated events, each tagged with its nearest city in the latest version of the city dictionary."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, TAGGED_EVENT_SCHEMA, ["event_id"])

    def store(self, events: DataFrame, gazetteer: Gazetteer) -> None:
        """Tag the events using the current city dictionary and store them as version 0."""
        tagged_events = gazetteer.zone(
            events.select("event_id", "user_id", "lat", "lon").distinct(), "city_name"
        )
        self._table.upsert(
            0, tagged_events.withColumn("previous_city", F.lit(None).cast("string"))
        )

    def rezone(self, version: int, gazetteer: Gazetteer) -> DataFrame:
        """Upsert only the events whose city changes in a later version, and return them with old_city and new_city."""
        stored_events = self._table.read(through=version - 1).drop("previous_city")
        retagged_events = gazetteer.zone(
            stored_events.withColumnRenamed("city_name", "previous_city"), "city_name"
        )
        self._table.upsert(
            version,
            retagged_events.filter(F.col("city_name") != F.col("previous_city")),
        )
        city_columns = [
            F.col("previous_city").alias("old_city"),
            F.col("city_name").alias("new_city"),
        ]
        return self._table.upserted_in(version).select(
            "event_id", "user_id", *city_columns
        )

    def read(self) -> DataFrame:
        """Return all events with their current city."""
        return self._table.read().drop("previous_city")
