"""Observations (events with a user, timestamp and location) and the aggregations over them that need no sorting.

A trajectory is a user's deduplicated observations in event order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions.events import EVENT_ORDER, has_user, in_event_order
from trailmart.functions.geo import is_located
from trailmart.functions.times import day_of, to_local_time
from trailmart.operators import timeline
from trailmart.operators.gazetteer import Gazetteer
from trailmart.sources.events import filter_dated_events

# Rows that outline() keeps at each end of a run: the arrival, the last message and two end-of-day events.
RUN_EDGE_ROWS = 4


def get_point_observations(events: DataFrame) -> DataFrame:
    """Return events of any type that have a user, timestamp and location. Duplicates are not removed."""
    return filter_dated_events(events.filter(has_user() & is_located()))


def get_city_observations(events: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return observations tagged with their nearest city."""
    return gazetteer.tag(get_point_observations(events))


def build_point_trajectory(events: DataFrame) -> DataFrame:
    """Return observations split into time slices, ready for ordered scans."""
    return get_point_observations(
        timeline.with_time_slice(events.select("user_id", *EVENT_ORDER, "lat", "lon"))
    )


def build_city_trajectory(events: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return time-sliced observations tagged with their nearest city."""
    return gazetteer.tag(build_point_trajectory(events))


def outline(placed: DataFrame) -> DataFrame:
    """Compact time-sliced, city-tagged events, preserving each user's route, stays, last event and last message.

    In a run of observations in one city, only the arrival and the last event of each day matter, and the middle
    days are redundant. A row without a city ends a run, so it can later be replaced by any event.
    """
    slice_window = timeline.within_slice()
    cumulative_window, full_window = (
        slice_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (0, Window.unboundedFollowing)
    )
    city = F.when(F.col("datetime").isNotNull(), F.col("city_name"))
    is_message = F.col("is_message")
    city_day = F.struct(city.alias("city"), day_of().alias("day"))
    flags = {
        "_arrives": timeline.changes_in_slice(city),
        "_ends_day": ~F.lead(city_day).over(slice_window).eqNullSafe(city_day),
        "_last_message": is_message
        & (
            F.count_if(is_message).over(cumulative_window)
            == F.count_if(is_message).over(full_window)
        ),
    }
    flagged = (
        placed.withColumns(flags)
        .filter(" OR ".join(flags))
        .withColumn("_run", F.count_if("_arrives").over(cumulative_window))
    )
    is_mid_run = F.lag("_run", RUN_EDGE_ROWS).over(slice_window) == F.lead(
        "_run", RUN_EDGE_ROWS
    ).over(slice_window)
    return timeline.keep(
        flagged, F.col("_last_message") | ~is_mid_run.eqNullSafe(True)
    ).select(*placed.columns)


def daily_presence(observations: DataFrame) -> DataFrame:
    """Return the event count and the first and last timestamps per user, UTC day and city."""
    return observations.groupBy(
        "user_id", day_of().alias("event_date"), "city_name"
    ).agg(
        F.count_distinct("event_id").alias("event_count"),
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
    )


def last_event_local_time(observations: DataFrame) -> DataFrame:
    """Return the timestamp, city and local time of each user's latest observation."""
    latest = observations.groupBy("user_id").agg(
        F.max(in_event_order("city_name", "city_clock")).alias("latest")
    )
    local_time = to_local_time("latest.datetime", "latest.city_clock").alias(
        "local_time"
    )
    return latest.select("user_id", "latest.datetime", "latest.city_name", local_time)
