"""Read, flatten and filter the nested event log."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.functions.events import is_type, unify_user_id
from trailmart.functions.times import midnight, parse_event_time
from trailmart.sources.schemas import RAW_EVENTS_SCHEMA


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the nested event log with its declared schema."""
    return spark.read.schema(RAW_EVENTS_SCHEMA).parquet(path)


def flatten_events(raw_events: DataFrame) -> DataFrame:
    """Flatten the event struct into typed top-level columns, with a unified user_id and a parsed timestamp."""
    return raw_events.select(
        "event_id",
        "event_type",
        "lat",
        "lon",
        "date",
        unify_user_id().alias("user_id"),
        parse_event_time("event.datetime").alias("datetime"),
        "event.channel_id",
        "event.message_from",
        "event.message_to",
        "event.subscription_channel",
    )


def assign_event_id(events: DataFrame, column_name: str = "event_id") -> DataFrame:
    """Assign a unique id to each row without a shuffle. Ids depend on the file layout; persist them to keep them stable."""
    return events.withColumn(column_name, F.monotonically_increasing_id())


def sample_events(events: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Sample each row independently with probability `fraction`. A fraction of 1 or more keeps all rows."""
    return (
        events if fraction >= 1 else events.sample(fraction=float(fraction), seed=seed)
    )


def filter_by_type(events: DataFrame, event_type: str) -> DataFrame:
    """Keep events whose type exactly matches `event_type`."""
    return events.filter(is_type(event_type))


def filter_dated_events(
    events: DataFrame, since: dt.date | None = None, before: dt.date | None = None
) -> DataFrame:
    """Keep events with a non-null timestamp, optionally within the UTC date range [since, before)."""
    # The explode blocks predicate pushdown, which would inline the timestamp parser into the filter and run it twice.
    events = events.withColumn("datetime", F.explode(F.array("datetime"))).filter(
        F.col("datetime").isNotNull()
    )
    if since:
        events = events.filter(F.col("datetime") >= midnight(since))
    if before:
        events = events.filter(F.col("datetime") < midnight(before))
    return events
