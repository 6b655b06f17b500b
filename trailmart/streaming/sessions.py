"""Streaming sessionization of user activity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmart.functions.events import has_user, in_event_order
from trailmart.functions.geo import is_located
from trailmart.functions.times import seconds_between, time_bucket
from trailmart.operators.gazetteer import Gazetteer
from trailmart.sources.clustering import collect_clusters
from trailmart.sources.events import filter_dated_events
from trailmart.sources.scratch import materialize
from trailmart.sources.tables import DELETED_COLUMN, KeyedTable

GAP_SECONDS = 30 * 60
# Sessions are clustered by their start period. The few that extend beyond the next period share one cluster.
PERIOD_SECONDS = 6 * 3600
LONG_SESSION_CLUSTER = -(2**31)
SESSION_SCHEMA = """
    user_id string, session_start timestamp, session_end timestamp, event_count bigint,
    first_located struct<datetime: timestamp, event_id: bigint, city_name: string>
"""


class LiveSessions:
    """User sessions split on inactivity gaps of over 30 minutes, with the city where each started.

    Spark's session windows do not support update mode, and without a watermark would rewrite every session
    in every batch. Here a batch reads and updates only the stored sessions that it could affect.
    """

    def __init__(self, spark: SparkSession, path: str, gazetteer: Gazetteer):
        self.path, self._gazetteer = path, gazetteer
        start_period, end_period = (
            time_bucket(PERIOD_SECONDS, time_col)
            for time_col in ("session_start", "session_end")
        )
        cluster = F.when(end_period - start_period > 1, LONG_SESSION_CLUSTER).otherwise(
            start_period
        )
        self._sessions = KeyedTable(
            spark, path, SESSION_SCHEMA, ["user_id", "session_start"], cluster
        )

    def apply(self, batch_id: int, events: DataFrame) -> None:
        """Create and extend sessions, and merge those connected by a late event."""
        if self._sessions.has(batch_id):
            return
        fragments = materialize(self._fragments(events))
        activity_ranges = fragments.groupBy(F.col("user_id").alias("active")).agg(
            F.min("session_start").alias("active_from"),
            F.max("session_end").alias("active_to"),
        )
        join_conditions = [
            F.col("user_id") == F.col("active"),
            seconds_between("session_end", "active_from") <= GAP_SECONDS,
            seconds_between("active_to", "session_start") <= GAP_SECONDS,
        ]
        period = time_bucket(PERIOD_SECONDS, "session_start")
        clusters = collect_clusters(
            fragments,
            F.explode(
                F.array_append(F.sequence(period - 2, period + 1), LONG_SESSION_CLUSTER)
            ),
        )
        stored_sessions = self._sessions.read(clusters=clusters).join(
            activity_ranges, join_conditions, "semi"
        )
        self._sessions.merge(
            batch_id, compute_session_changes(stored_sessions, fragments)
        )

    def read(self) -> DataFrame:
        """Return all sessions, including those still open."""
        return (
            self._sessions.read()
            .withColumn("first_city", F.col("first_located.city_name"))
            .drop("first_located")
        )

    def _fragments(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate events into one session fragment per user and 30-minute tumbling window.

        A user's events within one window always share a session, so they can be combined before the shuffle.
        """
        geocoded_events = self._gazetteer.zone(
            filter_dated_events(events.filter(has_user())), "city_name"
        )
        fragments = geocoded_events.groupBy(
            time_bucket(GAP_SECONDS).alias("half_hour"), "user_id"
        ).agg(
            F.min("datetime").alias("session_start"),
            F.max("datetime").alias("session_end"),
            F.count("*").alias("event_count"),
            F.min(F.when(is_located(), in_event_order("city_name"))).alias(
                "first_located"
            ),
        )
        return fragments.drop("half_hour")


def compute_session_changes(
    stored_sessions: DataFrame, fragments: DataFrame
) -> DataFrame:
    """Return the upserts and deletes that merge new fragments into stored sessions.

    Intervals that overlap or lie within the inactivity gap form a session. The first is extended to cover the
    whole session, and any later stored interval is deleted. The number of intervals per user is bounded by
    elapsed time, not by event volume.
    """
    intervals = stored_sessions.withColumn("is_new", F.lit(False)).unionByName(
        fragments.withColumn("is_new", F.lit(True))
    )
    user_window = Window.partitionBy("user_id").orderBy("session_start", "is_new")
    previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = previous_end.isNull() | (
        seconds_between(previous_end, "session_start") > GAP_SECONDS
    )
    aggregations = {"session_end": F.max, "event_count": F.sum, "first_located": F.min}
    session_window = Window.partitionBy("user_id", "session")
    return (
        intervals.withColumn("opens", is_session_start)
        .withColumn(
            "session",
            F.count_if("opens").over(
                user_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn("has_changed", F.max("is_new").over(session_window))
        .withColumns(
            {
                name: agg_func(name).over(session_window)
                for name, agg_func in aggregations.items()
            }
        )
        .filter(
            F.when(F.col("opens"), F.col("has_changed")).otherwise(~F.col("is_new"))
        )
        .withColumn(DELETED_COLUMN, ~F.col("opens"))
    )
