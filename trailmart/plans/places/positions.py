"""User positions, defined as the coordinates of each user's latest geolocated message."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.functions.events import (
    MESSAGE,
    has_user,
    in_event_order,
    is_located_message,
    is_type,
)
from trailmart.operators.gazetteer import Gazetteer
from trailmart.operators.joins import lookup_join

POSITION_SCHEMA = (
    "user_id string, event_id bigint, datetime timestamp, lat double, lon double"
)


def last_message_position(events: DataFrame) -> DataFrame:
    """Return each user's latest geolocated message. Messages without a timestamp are used only as a fallback."""
    messages = events.filter(is_located_message() & has_user())
    latest = messages.groupBy("user_id").agg(
        F.max(in_event_order("lat", "lon")).alias("latest")
    )
    return latest.select(
        "user_id", "latest.event_id", "latest.datetime", "latest.lat", "latest.lon"
    )


def user_points(events: DataFrame) -> DataFrame:
    """Return each user's position as user_id, lat and lon."""
    return last_message_position(events).select("user_id", "lat", "lon")


def current_city(events: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return each user's position with the nearest city (act_city) and its time zone."""
    tagged = gazetteer.tag(last_message_position(events)).drop("city_clock", "city_km")
    return tagged.withColumnsRenamed(
        {"city_name": "act_city", "city_timezone": "timezone"}
    )


def inherit_coordinates(events: DataFrame) -> DataFrame:
    """Overwrite the coordinates of non-message events with the user's position, even if it postdates the event."""
    positions = user_points(events).toDF("user_id", "position_lat", "position_lon")
    coordinates = {
        c: F.when(is_type(MESSAGE), F.col(c)).otherwise(F.col(f"position_{c}"))
        for c in ("lat", "lon")
    }
    joined = lookup_join(events, positions, ["user_id"], "left", salt="event_id")
    return joined.withColumns(coordinates).select(*events.columns)
