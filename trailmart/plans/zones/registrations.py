"""User registrations, defined as each user's earliest timestamped event, and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions.events import (
    MESSAGE,
    has_user,
    in_event_order,
    is_located_message,
)
from trailmart.operators.gazetteer import Gazetteer


def user_registrations(events: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return each user's registration and the zone it is attributed to in the zone mart.

    A single aggregation finds the first event and the latest position, so only one row per user is geocoded.
    """
    users = (
        events.filter(has_user())
        .groupBy("user_id")
        .agg(
            F.min(
                F.when(
                    F.col("datetime").isNotNull(),
                    in_event_order("event_type", "lat", "lon"),
                )
            ).alias("first"),
            F.max(F.when(is_located_message(), in_event_order("lat", "lon"))).alias(
                "position"
            ),
        )
        .filter(F.col("first").isNotNull())
    )
    is_message = F.col("first.event_type") == MESSAGE
    coordinates = [
        F.when(is_message, F.col("first")[c]).otherwise(F.col("position")[c]).alias(c)
        for c in ("lat", "lon")
    ]
    registered_at = F.col("first.datetime").alias("registered_at")
    first_events = users.select(
        "user_id", "first.event_id", "first.event_type", registered_at, *coordinates
    )
    return gazetteer.zone(first_events).drop("lat", "lon")


def cohort_retention(resolved_activity: DataFrame) -> DataFrame:
    """Count weekly active users for cohorts defined by registration week and zone.

    `resolved_activity` is the activity summary with its zones resolved.
    """
    registration = F.when(
        F.col("user") == 1, F.struct(F.col("week").alias("cohort_week"), "zone_id")
    )
    weeks_since = (F.datediff("week", "cohort.cohort_week") / 7).cast("int")
    # Every user is active in their registration week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_users").over(
        Window.partitionBy("cohort_week", "zone_id")
    )
    return (
        resolved_activity.filter(has_user())
        .select(
            "user_id",
            "week",
            F.max(registration).over(Window.partitionBy("user_id")).alias("cohort"),
        )
        .groupBy(
            "cohort.cohort_week", "cohort.zone_id", weeks_since.alias("weeks_since")
        )
        .agg(F.count_distinct("user_id").alias("active_users"))
        .select(
            "cohort_week",
            "zone_id",
            "weeks_since",
            cohort_size.alias("cohort_users"),
            "active_users",
        )
    )
