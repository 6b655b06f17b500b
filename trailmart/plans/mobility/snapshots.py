"""Month-end snapshots of every user's current and home city."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions.events import has_user, in_event_order, is_located_message
from trailmart.functions.geo import is_located
from trailmart.functions.times import day_of, inclusive_days, start_of_month
from trailmart.operators.calendar import forward_fill
from trailmart.operators.gazetteer import Gazetteer
from trailmart.plans.mobility.stays import (
    HOME_MIN_DAYS,
    flag_city_changes,
    with_stay_number,
)
from trailmart.sources.events import filter_dated_events
from trailmart.sources.publish import write_table
from trailmart.sources.scratch import materialize

SNAPSHOT_SCHEMA = "month date, user_id string, act_city string, home_city string"


def month_end_snapshots(
    events: DataFrame, gazetteer: Gazetteer, min_days: int = HOME_MIN_DAYS
) -> DataFrame:
    """Compute the user mart's current and home city as of the end of each month that has a dated event.

    Later events never renumber earlier stays, so a single pass covers all months: a city becomes the
    home city on the day its stay reaches `min_days`.
    """
    # Events without a user or location still add their month to the calendar, so keep them with a null user and city.
    is_observation = has_user() & is_located()
    masked_events = filter_dated_events(events).withColumns(
        {name: F.when(is_observation, F.col(name)) for name in ("user_id", "lat")}
    )
    presence = materialize(
        gazetteer.zone(masked_events, "city_name")
        .groupBy("user_id", day_of().alias("event_date"), "city_name")
        .agg(
            F.max("datetime").alias("last_seen"),
            F.max(F.when(is_located_message(), in_event_order())).alias("wrote"),
        )
        .withColumn("month", start_of_month("event_date"))
    )

    stay_start = F.min("event_date").over(
        Window.partitionBy("user_id", "city_name", "stay_no")
    )
    long_stay_date = F.when(
        inclusive_days(stay_start, "event_date") >= min_days, F.col("event_date")
    )
    cumulative_window = Window.partitionBy("user_id").orderBy("month")
    monthly_states = (
        with_stay_number(flag_city_changes(presence.filter(has_user())))
        .withColumn("settled", long_stay_date)
        .groupBy("month", "user_id")
        .agg(
            F.max_by("city_name", "wrote").alias("act_city"),
            F.max_by("city_name", "settled").alias("home_city"),
        )
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(cumulative_window)
                for name in ("act_city", "home_city")
            }
        )
        .filter(F.col("act_city").isNotNull())
        .withColumn("home_city", F.coalesce("home_city", "act_city"))
    )
    return forward_fill(monthly_states, ["user_id"], "month", calendar=presence).drop(
        "carried"
    )


def backfill(
    events: DataFrame, gazetteer: Gazetteer, path: str, month: dt.date | None = None
) -> DataFrame:
    """Write snapshots partitioned by month and return the table. If `month` is given, overwrite only that partition."""
    if month:
        month_start = month.replace(day=1)
        next_month_start = (month_start + dt.timedelta(days=31)).replace(day=1)
        snapshots = month_end_snapshots(
            filter_dated_events(events, before=next_month_start), gazetteer
        )
        write_table(
            snapshots.filter(F.col("month") == month_start).drop("month"),
            f"{path}/month={month_start}",
        )
    else:
        write_table(
            snapshots := month_end_snapshots(events, gazetteer),
            path,
            partition_by="month",
        )
    return (
        events.sparkSession.read.schema(SNAPSHOT_SCHEMA)
        .parquet(path)
        .select(*snapshots.columns)
    )
