"""User activity per zone: weekly counts, hourly profiles, top channels and message flows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions.events import (
    EVENT_ORDER,
    EVENT_TYPES,
    MESSAGE,
    has_user,
    is_direct_message,
    is_type,
)
from trailmart.functions.geo import haversine_km, is_located
from trailmart.functions.times import day_of, to_local_time, start_of_week
from trailmart.operators import timeline
from trailmart.operators.gazetteer import Gazetteer
from trailmart.operators.joins import lookup_join
from trailmart.operators.ranking import top_n_per_key
from trailmart.operators.timeline import COPIES_COLUMN, SLICE_COLUMN
from trailmart.plans.places.positions import user_points
from trailmart.plans.social.edges import subscriptions
from trailmart.sources.events import filter_dated_events


def counts_by_type(weight: Column | None = None) -> list[Column]:
    """Build the messages, reactions and subscriptions count aggregates. `weight` is the number of events per row."""
    weight = F.lit(1) if weight is None else weight
    return [
        F.sum(F.when(is_type(event_type), weight).otherwise(0)).alias(f"{event_type}s")
        for event_type in EVENT_TYPES
    ]


def weekly_counts_as_of(events: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Count events per week and zone. Non-message events use the zone of the user's previous geolocated message.

    The as-of match runs within time slices. Events with no match in their own slice are aggregated
    first, and only those aggregates are forward-filled from the user's earlier slices.
    """
    sliced_events = timeline.with_time_slice(
        events.select("user_id", *EVENT_ORDER, "event_type", "lat", "lon")
    )
    valid_events = filter_dated_events(
        sliced_events.filter(F.col("event_type").isin(*EVENT_TYPES))
    )
    geocoded = gazetteer.zone(
        valid_events.withColumn("lat", F.when(is_type(MESSAGE), F.col("lat"))),
        "own_zone",
    )

    last_zone = F.last("own_zone", ignorenulls=True)
    inherits_zone = has_user() & ~is_type(MESSAGE)
    running_window = timeline.within_slice().rowsBetween(Window.unboundedPreceding, 0)
    slice_window = timeline.within_slice().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_counts = (
        geocoded.withColumn(
            "zone_id",
            F.when(inherits_zone, last_zone.over(running_window)).otherwise(
                F.col("own_zone")
            ),
        )
        .withColumn("closing_zone", last_zone.over(slice_window))
        .groupBy(
            "user_id",
            SLICE_COLUMN,
            start_of_week(day_of()).alias("week"),
            "closing_zone",
            "event_type",
            "zone_id",
        )
        .agg(F.sum(COPIES_COLUMN).alias("count"))
    )

    is_fill_target_or_source = F.col("zone_id").isNull() | (
        is_type(MESSAGE) & (F.col("zone_id") == F.col("closing_zone"))
    )
    lookback_window = (
        timeline.cross_slice_window(is_fill_target_or_source)
        .orderBy(SLICE_COLUMN)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    previous_zone = F.when(
        inherits_zone, F.last("closing_zone", ignorenulls=True).over(lookback_window)
    )
    resolved = slice_counts.withColumn("zone_id", F.coalesce("zone_id", previous_zone))
    return resolved.groupBy("week", "zone_id").agg(*counts_by_type(F.col("count")))


def local_hour_profile(events: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Count events per zone, local weekday (1 is Monday) and hour, with their share of the zone's total."""
    local_events = gazetteer.tag(
        filter_dated_events(events.filter(is_located()))
    ).select(
        F.col("city_name").alias("zone_id"),
        to_local_time("datetime", "city_clock").alias("local_time"),
    )
    time_buckets = [
        (F.weekday("local_time") + 1).alias("local_weekday"),
        F.hour("local_time").alias("local_hour"),
    ]
    return (
        local_events.groupBy("zone_id", *time_buckets)
        .agg(F.count("local_time").alias("event_count"))
        .filter(F.col("event_count") > 0)
        .withColumn(
            "zone_share",
            F.col("event_count")
            / F.sum("event_count").over(Window.partitionBy("zone_id")),
        )
    )


def top_channels(events: DataFrame, gazetteer: Gazetteer, count: int = 10) -> DataFrame:
    """Return each zone's most subscribed channels, with the zone's share of each channel's geolocated subscribers."""
    user_zones = gazetteer.zone(user_points(events)).select("user_id", "zone_id")
    audience_sizes = (
        lookup_join(subscriptions(events), user_zones, ["user_id"])
        .groupBy("zone_id", "channel_id")
        .agg(F.count("*").alias("subscribers"))
        .withColumn(
            "local_share",
            F.col("subscribers")
            / F.sum("subscribers").over(Window.partitionBy("channel_id")),
        )
    )
    ranked = top_n_per_key(
        audience_sizes, ["zone_id"], [F.desc("subscribers"), "channel_id"], count
    )
    return ranked.select("zone_id", "nth", "channel_id", "subscribers", "local_share")


def message_flows(events: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Aggregate direct messages by the zone they were sent from and the zone of the recipient's position."""
    recipients = gazetteer.zone(user_points(events)).toDF(
        "recipient", "to_lat", "to_lon", "to_zone"
    )
    messages = events.filter(is_direct_message()).select(
        "event_id",
        "lat",
        "lon",
        "message_from",
        F.col("message_to").cast("string").alias("recipient"),
    )
    distance = F.when(is_located(), haversine_km("lat", "lon", "to_lat", "to_lon"))
    return (
        gazetteer.zone(
            lookup_join(messages, recipients, ["recipient"], "left"), "from_zone"
        )
        .groupBy("from_zone", "to_zone")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("message_from").alias("senders"),
            F.avg(distance).alias("mean_km"),
        )
    )
