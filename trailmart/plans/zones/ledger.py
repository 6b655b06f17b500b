"""Pre-aggregated activity summary used to derive zone counts, registrations and cohorts.

Messages are attributed to the zone of their own coordinates, other events to the zone of the user's position.
Joining positions to events would shuffle the entire event log by user. Instead, the log is aggregated to a
few rows per user and week, which is enough to derive both the position and the registration.
Summaries of disjoint sets of events can be combined with a union.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions.events import (
    EVENT_TYPES,
    MESSAGE,
    event_sort_key,
    has_user,
    is_type,
)
from trailmart.functions.times import day_of, start_of_month, start_of_week
from trailmart.operators.gazetteer import Gazetteer

# Per-zone measures: a count for each event type, plus new users.
MEASURES = (*EVENT_TYPES, "user")

ACTIVITY_SUMMARY_SCHEMA = """
    user_id string, month date, week date, is_message boolean, own_zone string,
    events bigint, message bigint, reaction bigint, subscription bigint,
    first_event decimal(38, 0), last_event decimal(38, 0)
"""


def build_activity_summary(events: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Compute counts and the first and last event per user, month and week, with messages split by their own zone.

    Events without a timestamp are kept under a null month and week, because such a message can still
    determine a user's position.
    """
    masked_events = events.withColumn("lat", F.when(is_type(MESSAGE), F.col("lat")))
    return summarize_geocoded_events(gazetteer.zone(masked_events, "city_name"))


def summarize_geocoded_events(events: DataFrame) -> DataFrame:
    """Build the activity summary from events whose messages already have a city_name."""
    time_buckets = [
        start_of_month("day").alias("month"),
        start_of_week("day").alias("week"),
    ]
    message_zone = F.when(is_type(MESSAGE), F.col("city_name"))
    return (
        events.withColumns(
            {"day": day_of(), "sequence": event_sort_key(), "own_zone": message_zone}
        )
        .groupBy(
            "user_id", *time_buckets, is_type(MESSAGE).alias("is_message"), "own_zone"
        )
        .agg(
            F.count("*").alias("events"),
            *[
                F.count_if(is_type(event_type)).alias(event_type)
                for event_type in EVENT_TYPES
            ],
            F.min("sequence").alias("first_event"),
            F.max("sequence").alias("last_event"),
        )
    )


def resolve_zones(summary: DataFrame) -> DataFrame:
    """Add zone_id and a `user` flag (1 on the user's registration row), then drop rows with a null week.

    The summary must contain the full history of each user in it.
    """
    event_order_window = Window.partitionBy("user_id").orderBy(
        F.col("week").isNull(), "first_event"
    )
    located_sort_key = F.when(F.col("own_zone").isNotNull(), F.col("last_event"))
    user_window = event_order_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position_zone = F.max_by("own_zone", located_sort_key).over(user_window)
    resolved = summary.withColumns(
        {
            "zone_id": F.when(F.col("is_message"), F.col("own_zone")).when(
                has_user(), position_zone
            ),
            "user": (has_user() & (F.row_number().over(event_order_window) == 1)).cast(
                "long"
            ),
        }
    )
    return resolved.filter(F.col("week").isNotNull())


def zone_weekly(resolved: DataFrame) -> DataFrame:
    """Sum total events and each measure per month, zone and week. A week spanning two months has a row in each."""
    totals = [F.sum(name).alias(name) for name in ("events", *MEASURES)]
    return resolved.groupBy("month", "zone_id", "week").agg(*totals)


def zone_monthly(resolved: DataFrame) -> DataFrame:
    """Sum each measure per month and zone."""
    return resolved.groupBy("month", "zone_id").agg(
        *[F.sum(name).alias(f"month_{name}") for name in MEASURES]
    )
