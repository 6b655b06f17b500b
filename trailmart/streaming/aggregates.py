"""Live tables defined by a single streaming aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.functions.events import EVENT_TYPES
from trailmart.functions.geo import is_located
from trailmart.operators.gazetteer import Gazetteer
from trailmart.plans.places.positions import POSITION_SCHEMA, last_message_position
from trailmart.plans.zones.activity import counts_by_type
from trailmart.sources.events import filter_dated_events
from trailmart.streaming.runner import StreamingAggregate

WINDOW_COUNTS_SCHEMA = "window_start timestamp, zone_id string, messages bigint, reactions bigint, subscriptions bigint"


class LiveZoneCounts(StreamingAggregate):
    """Message, reaction and subscription counts per city, in one-hour windows sliding every 30 minutes."""

    def __init__(self, spark: SparkSession, path: str, gazetteer: Gazetteer):
        super().__init__(spark, path, WINDOW_COUNTS_SCHEMA, ["window_start", "zone_id"])
        self._gazetteer = gazetteer

    def aggregate(self, events: DataFrame) -> DataFrame:
        """Count timestamped, geolocated events per window and zone, using each event's own coordinates."""
        geocoded = self._gazetteer.zone(
            filter_dated_events(
                events.filter(F.col("event_type").isin(*EVENT_TYPES) & is_located())
            )
        )
        window_counts = geocoded.groupBy(
            F.window("datetime", "1 hour", "30 minutes"), "zone_id"
        ).agg(*counts_by_type())
        return window_counts.withColumn("window_start", F.col("window.start"))


class LiveCurrentCity(StreamingAggregate):
    """Each user's last known position and city. A late-arriving message never overwrites a newer one."""

    def __init__(self, spark: SparkSession, path: str, gazetteer: Gazetteer):
        super().__init__(
            spark, path, f"{POSITION_SCHEMA}, act_city string", ["user_id"]
        )
        self._gazetteer = gazetteer

    def aggregate(self, events: DataFrame) -> DataFrame:
        """Keep the latest geolocated message per user, and geocode only those rows."""
        return self._gazetteer.zone(last_message_position(events), "act_city")
