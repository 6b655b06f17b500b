"""Event timestamp parsing, UTC calendar periods and local time conversion.

None of these depend on the session's time zone, so a mart is the same wherever it is built.
"""

import datetime as dt
import functools
import zoneinfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailmart.functions.columns import ColumnOrName, column, reusable

SECONDS_PER_DAY = 86_400

# A date, optionally followed by a time of day with optional fractional seconds and UTC offset.
EVENT_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?\z"
)
OFFSET_SUFFIX_PATTERN = r"(?:Z|[+-]\d\d:\d\d)\z"


@reusable
def parse_event_time(text: ColumnOrName) -> Column:
    """Parse a client timestamp string, assuming UTC unless it has an offset. Return null for invalid input.

    The format is validated first because Spark's cast also accepts bare years, zone names and the like.
    """
    text = F.trim(text)
    # Spark constant-folds the first branch at planning time, so a UTC session skips appending a suffix per row.
    normalized_text = (
        F.when(F.current_timezone().isin("UTC", "Etc/UTC"), text)
        .when(F.length(text) == 10, F.concat(text, F.lit(" 00:00:00Z")))
        .when(text.rlike(OFFSET_SUFFIX_PATTERN), text)
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return F.when(text.rlike(EVENT_TIME_PATTERN), normalized_text.try_cast("timestamp"))


@reusable
def time_bucket(seconds: float, time: ColumnOrName = "datetime") -> Column:
    """Return the timestamp's bucket index, counting buckets of width `seconds` from the Unix epoch."""
    return F.floor(F.unix_seconds(time) / seconds)


@reusable
def day_of(time: ColumnOrName = "datetime") -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(SECONDS_PER_DAY, time).cast("int"))


def start_of_week(day: ColumnOrName) -> Column:
    """Truncate a date to the Monday on or before it."""
    return F.trunc(day, "week")


def start_of_month(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


@reusable
def midnight(day: ColumnOrName | dt.date) -> Column:
    """Return the timestamp for 00:00 UTC on the given date."""
    day = F.lit(day) if isinstance(day, dt.date) else day
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def inclusive_days(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Count the days in a date range, including both endpoints."""
    return F.datediff(end_date, start_date) + 1


@reusable
def seconds_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6


def as_utc(time: dt.datetime) -> dt.datetime:
    """Convert a Python datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        time.astimezone(dt.timezone.utc)
        if time.tzinfo
        else time.replace(tzinfo=dt.timezone.utc)
    )


@functools.cache
def _iana_zone_list() -> str:
    return ",".join(sorted(zoneinfo.available_timezones()))


@reusable
def known_zone(name: ColumnOrName) -> Column:
    """Return the name if it is an IANA time zone that Spark supports, otherwise null."""
    is_iana_zone = F.find_in_set(name, F.lit(_iana_zone_list())) > 0
    is_supported = F.try_make_timestamp(
        *map(F.lit, (2000, 1, 1, 0, 0, 0)), name
    ).isNotNull()
    return F.when(is_iana_zone & is_supported, column(name))


@reusable
def to_local_time(time: ColumnOrName, zone: ColumnOrName) -> Column:
    """Convert a timestamp to local time as `timestamp_ntz`. The zone must be null or validated by `known_zone`."""
    local_micros = F.unix_micros(F.from_utc_timestamp(time, column(zone)))
    return F.timestamp_add(
        "MICROSECOND", local_micros, F.lit("1970-01-01").cast("timestamp_ntz")
    )
