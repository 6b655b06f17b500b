"""Live daily counts of new users per city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.functions.events import has_user, in_event_order
from trailmart.functions.times import day_of
from trailmart.operators.gazetteer import Gazetteer
from trailmart.operators.joins import join_null_safe
from trailmart.sources.clustering import hash_bucket, collect_clusters
from trailmart.sources.events import filter_dated_events
from trailmart.sources.tables import DELETED_COLUMN, KeyedTable

DAILY_COUNT_SCHEMA = "event_date date, zone_id string, new_users bigint"
COUNT_KEY = ["event_date", "zone_id"]
FIRST_EVENT_SCHEMA = """
    user_id string, datetime timestamp, event_id bigint, zone_id string,
    replaces struct<datetime: timestamp, event_id: bigint, zone_id: string>
"""


class LiveRegistrations:
    """New user counts by the date and zone of each user's earliest event.

    The zone comes from that event's own coordinates. A user is reassigned if an earlier event arrives late.
    """

    def __init__(self, spark: SparkSession, path: str, gazetteer: Gazetteer):
        self.path, self._gazetteer = path, gazetteer
        self._firsts = KeyedTable(
            spark,
            f"{path}/first-events",
            FIRST_EVENT_SCHEMA,
            ["user_id"],
            hash_bucket("user_id"),
        )
        self._counts = KeyedTable(
            spark, f"{path}/counts", DAILY_COUNT_SCHEMA, COUNT_KEY
        )

    def apply(self, batch_id: int, events: DataFrame) -> None:
        """Count new registrations, retract those they replace, and delete counts that drop to zero."""
        if self._counts.has(batch_id):
            return
        registrations = self._update_first_events(batch_id, events)
        retractions = registrations.filter(F.col("replaces").isNotNull()).select(
            "replaces.*"
        )
        increments, decrements = (
            df.select(
                day_of().alias("event_date"), "zone_id", F.lit(delta).alias("new_users")
            )
            for df, delta in ((registrations, 1), (retractions, -1))
        )
        deltas = (
            increments.union(decrements)
            .groupBy(*COUNT_KEY)
            .agg(F.sum("new_users").alias("new_users"))
        )
        affected_counts = join_null_safe(self._counts.read(), deltas, COUNT_KEY, "semi")
        totals = (
            affected_counts.union(deltas)
            .groupBy(*COUNT_KEY)
            .agg(F.sum("new_users").alias("new_users"))
        )
        self._counts.merge(
            batch_id, totals.withColumn(DELETED_COLUMN, F.col("new_users") == 0)
        )

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self._counts.read()

    def _update_first_events(self, batch_id: int, events: DataFrame) -> DataFrame:
        """Upsert and return the first-event rows of users whose earliest event is in this batch."""
        first_event = F.min(in_event_order("lat", "lon")).alias("first")
        earliest_in_batch = (
            filter_dated_events(events.filter(has_user()))
            .groupBy("user_id")
            .agg(first_event)
        )
        stored_events = self._firsts.read(
            batch_id - 1, collect_clusters(events, hash_bucket("user_id"))
        )
        stored_events = stored_events.select(
            "user_id", in_event_order("zone_id").alias("replaces")
        )
        is_earlier = F.col("replaces").isNull() | (
            in_event_order() < F.col("replaces").dropFields("zone_id")
        )
        updates = (
            earliest_in_batch.select("user_id", "first.*")
            .join(stored_events, "user_id", "left")
            .filter(is_earlier)
        )
        self._firsts.upsert(batch_id, self._gazetteer.zone(updates))
        return self._firsts.upserted_in(batch_id)
