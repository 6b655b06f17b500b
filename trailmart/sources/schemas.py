"""DDL schemas for the inputs and the published marts."""

RAW_EVENTS_SCHEMA = """
    event_id bigint, event_type string, lat double, lon double, date date,
    event struct<
        user: string, reaction_from: string, subscription_user: string,
        message_from: bigint, message_to: bigint, datetime: string,
        channel_id: bigint, subscription_channel: bigint>
"""

PLACES_SCHEMA = "id bigint, city string, lat double, lng double, timezone string"

CITY_FILE_LINES_SCHEMA = "line_no bigint, line string"

ERASURES_SCHEMA = "request_id bigint, user_id string, date date"

USER_MART_SCHEMA = """
    user_id string, act_city string, home_city string,
    travel_count bigint, travel_array array<string>, local_time timestamp_ntz
"""

ZONE_MART_SCHEMA = """
    month timestamp, zone_id string, week timestamp,
    week_message bigint, week_reaction bigint, week_subscription bigint, week_user bigint,
    month_message bigint, month_reaction bigint, month_subscription bigint, month_user bigint
"""

FRIEND_MART_SCHEMA = "user_left string, user_right string, processed_dttm timestamp, zone_id string, local_time timestamp_ntz"
