"""Named queries that replay the full event log into a live table and return its final state."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.dataset import Dataset
from trailmart.plans.incremental.friends import StoredRecommendations
from trailmart.sources import scratch
from trailmart.streaming.aggregates import LiveCurrentCity, LiveZoneCounts
from trailmart.streaming.encounters import LiveEncounters
from trailmart.streaming.events import EnrichedEvents
from trailmart.streaming.registrations import LiveRegistrations
from trailmart.streaming.replay import replay
from trailmart.streaming.routes import LiveRoutes
from trailmart.streaming.sessions import LiveSessions


def stream_enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming events with their nearest city and append each to a table exactly once."""
    return _replay(Dataset(spark, data_dir), EnrichedEvents)


def stream_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain activity counts per city over sliding one-hour windows."""
    return _replay(Dataset(spark, data_dir), LiveZoneCounts)


def stream_current_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of each user's last known location and city."""
    return _replay(Dataset(spark, data_dir), LiveCurrentCity)


def stream_travel_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's travel route as events arrive out of order."""
    return _replay(Dataset(spark, data_dir), LiveRoutes)


def stream_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts of new users per city, corrected when an earlier event arrives late."""
    return _replay(Dataset(spark, data_dir), LiveRegistrations)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's incoming events, recording the city where each session started."""
    return _replay(Dataset(spark, data_dir), LiveSessions)


def stream_friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain friend recommendations: add pairs as they qualify, and retract them when users make contact or move apart."""
    return _replay(Dataset(spark, data_dir), StoredRecommendations)


def stream_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect users who send messages within a kilometre of each other at about the same time."""
    table = LiveEncounters(spark, scratch.new_scratch_path(spark, "live-table"))
    return replay(spark, Dataset(spark, data_dir).events_path, table)


def _replay(dataset: Dataset, table_cls: type) -> DataFrame:
    table = table_cls(
        dataset.spark,
        scratch.new_scratch_path(dataset.spark, "live-table"),
        dataset.gazetteer,
    )
    return replay(dataset.spark, dataset.events_path, table)
