"""Builders for the user, zone and friend marts, computed from the flattened event log.

When building several marts, pass them the output of `prepare_events` so each event is parsed and geocoded only once.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions.events import (
    EVENT_TYPES,
    MESSAGE,
    has_user,
    in_event_order,
    is_type,
)
from trailmart.functions.geo import is_located
from trailmart.functions.times import as_utc, midnight, to_local_time
from trailmart.operators import timeline
from trailmart.operators.gazetteer import Gazetteer
from trailmart.plans.mobility.routes import travel_routes
from trailmart.plans.mobility.stays import HOME_MIN_DAYS, city_stays, home_city
from trailmart.plans.mobility.trails import daily_presence
from trailmart.plans.places.positions import user_points
from trailmart.plans.social.edges import PAIR_COLUMNS
from trailmart.plans.social.nearby import RADIUS_KM
from trailmart.plans.social.recommendations import attach_positions, recommended_pairs
from trailmart.plans.zones.ledger import (
    MEASURES,
    build_activity_summary,
    summarize_geocoded_events,
    resolve_zones,
    zone_weekly,
)
from trailmart.sources.events import filter_dated_events
from trailmart.sources.scratch import materialize


def prepare_events(events: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Materialize geocoded events as a narrow table partitioned by event type. Only messages keep coordinates."""
    coordinate_columns = [
        F.when(is_type(MESSAGE), F.col(axis)).alias(axis) for axis in ("lat", "lon")
    ]
    known_type = F.when(
        F.col("event_type").isin(*EVENT_TYPES), F.col("event_type")
    ).alias("event_type")
    required_columns = (
        "event_id",
        "user_id",
        "datetime",
        "message_from",
        "message_to",
        "subscription_channel",
    )
    geocoded_events = gazetteer.tag(events).select(
        *required_columns, *coordinate_columns, "city_name", "city_clock", known_type
    )
    return materialize(geocoded_events, partition_by="event_type")


def user_mart(
    events: DataFrame, gazetteer: Gazetteer, min_days: int = HOME_MIN_DAYS
) -> DataFrame:
    """Build the user mart: current city, home city, route and latest local time for each user with a position."""
    sliced_events = timeline.with_time_slice(events)
    if _is_prepared(events):
        return build_user_profiles(
            _filter_user_events(sliced_events.dropna(subset="city_name")), min_days
        )
    return build_user_profiles(
        gazetteer.tag(select_user_mart_events(sliced_events)), min_days
    )


def select_user_mart_events(events: DataFrame) -> DataFrame:
    """Filter to events with a user and coordinates, and add the is_message flag."""
    return _filter_user_events(events.filter(is_located()))


def build_user_profiles(
    geocoded_events: DataFrame, min_days: int = HOME_MIN_DAYS
) -> DataFrame:
    """Build the user mart from geocoded events that have a time slice column.

    The route, latest event and latest message share a single shuffle. Stays are derived from daily presence,
    which is pre-aggregated before its shuffle. Both sides are then already partitioned by user for the only join.
    """
    profiles = travel_routes(geocoded_events, **latest_event_columns())
    senders = profiles.withColumn("act_city", F.col("last_message.city_name")).filter(
        F.col("act_city").isNotNull()
    )
    with_home = home_city(
        senders,
        city_stays(daily_presence(filter_dated_events(geocoded_events))),
        min_days,
    )
    return with_home.select(
        "user_id",
        "act_city",
        "home_city",
        "travel_count",
        "travel_array",
        last_local_time(),
    )


def latest_event_columns() -> dict[str, Column]:
    """Return expressions over geocoded events whose per-user maximums are last_event and last_message."""
    message = F.when(F.col("is_message"), in_event_order("city_name"))
    return {"last_event": in_event_order("city_clock"), "last_message": message}


def last_local_time() -> Column:
    """Return the local time of a user's last_event."""
    return to_local_time("last_event.datetime", "last_event.city_clock").alias(
        "local_time"
    )


def zone_mart(
    events: DataFrame, gazetteer: Gazetteer, *further_columns: str
) -> DataFrame:
    """Build the zone mart: weekly and monthly counts of messages, reactions, subscriptions and registrations.

    `further_columns` lists additional `zone_weekly` columns to include in the output.
    """
    activity_summary = (
        summarize_geocoded_events(events)
        if _is_prepared(events)
        else build_activity_summary(events, gazetteer)
    )
    return attach_month_totals(
        zone_weekly(resolve_zones(activity_summary)), *further_columns
    )


def attach_month_totals(weekly_counts: DataFrame, *further_columns: str) -> DataFrame:
    """Add monthly totals to the weekly zone counts. All measures are additive, so weeks can be summed per month."""
    month_window = Window.partitionBy("month", "zone_id")
    with_totals = weekly_counts.select(
        "month",
        "zone_id",
        "week",
        *[F.col(name).alias(f"week_{name}") for name in MEASURES],
        *[F.sum(name).over(month_window).alias(f"month_{name}") for name in MEASURES],
        *further_columns,
    )
    return with_totals.withColumns(
        {"month": midnight("month"), "week": midnight("week")}
    )


def friend_mart(
    events: DataFrame,
    gazetteer: Gazetteer,
    run_time: dt.datetime | None = None,
    radius_km: float = RADIUS_KM,
) -> DataFrame:
    """Return recommended pairs with user_left's zone and the run time (default: now) in UTC and that zone's time."""
    positions = materialize(
        with_processing_time(gazetteer.tag(user_points(events)), run_time)
    )
    return attach_positions(
        recommended_pairs(events, positions, radius_km), positions
    ).select(
        *PAIR_COLUMNS,
        F.col("left_processed_dttm").alias("processed_dttm"),
        F.col("left_city_name").alias("zone_id"),
        F.col("left_local_time").alias("local_time"),
    )


def with_processing_time(
    geocoded: DataFrame, run_time: dt.datetime | None = None
) -> DataFrame:
    """Add the run time to geocoded rows as processed_dttm (UTC) and local_time (the city's time zone)."""
    processed_at = F.lit(as_utc(run_time or dt.datetime.now(dt.timezone.utc)))
    return geocoded.withColumns(
        {
            "processed_dttm": processed_at,
            "local_time": to_local_time(processed_at, "city_clock"),
        }
    )


def _is_prepared(events: DataFrame) -> bool:
    return "city_name" in events.columns


def _filter_user_events(events: DataFrame) -> DataFrame:
    return events.filter(has_user()).withColumn("is_message", is_type(MESSAGE))
