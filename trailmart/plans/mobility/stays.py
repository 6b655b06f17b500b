"""City stays, and the home cities derived from long stays.

These transformations operate on daily presence, which has at most one row per user, day and city. Per-user
window partitions are therefore small, regardless of how many events the user has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions.times import day_of, inclusive_days
from trailmart.operators.gazetteer import Gazetteer
from trailmart.plans.mobility.trails import get_city_observations, daily_presence
from trailmart.plans.places.positions import current_city

HOME_MIN_DAYS = 27


def flag_city_changes(presence: DataFrame) -> DataFrame:
    """Add is_change, true for each user's first row and whenever the city differs from the previous row."""
    user_window = Window.partitionBy("user_id").orderBy(
        "event_date", "last_seen", "city_name"
    )
    return presence.withColumn(
        "is_change",
        ~F.lag("city_name").over(user_window).eqNullSafe(F.col("city_name")),
    )


def with_stay_number(flagged: DataFrame) -> DataFrame:
    """Add stay_no, the user's running count of city changes through the end of the row's day.

    All cities on the same day share the number, so a travel day never extends the preceding stay.
    """
    cumulative_window = (
        Window.partitionBy("user_id")
        .orderBy("event_date")
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    return flagged.withColumn(
        "stay_no", F.sum(F.col("is_change").cast("int")).over(cumulative_window)
    )


def city_stays(presence: DataFrame) -> DataFrame:
    """Return one row per stay with its start date, end date and duration. Days without events do not end a stay."""
    return (
        with_stay_number(flag_city_changes(presence))
        .groupBy("user_id", "city_name", "stay_no")
        .agg(
            F.min("event_date").alias("start_date"),
            F.max("event_date").alias("end_date"),
        )
        .withColumn("duration_days", inclusive_days("start_date", "end_date"))
        .drop("stay_no")
    )


def filter_long_stays(stays: DataFrame, min_days: int = HOME_MIN_DAYS) -> DataFrame:
    """Return the stays lasting at least `min_days`, the threshold for a home city."""
    return stays.filter(F.col("duration_days") >= min_days)


def flag_home_stay(stays: DataFrame, min_days: int = HOME_MIN_DAYS) -> DataFrame:
    """Add is_home, true for each user's most recent long stay (not necessarily the longest)."""
    is_long = F.col("duration_days") >= min_days
    rank_window = Window.partitionBy("user_id").orderBy(
        is_long.desc(), F.desc("end_date"), "city_name"
    )
    return stays.withColumn(
        "is_home", is_long & (F.row_number().over(rank_window) == 1)
    )


def home_city(
    current_cities: DataFrame, stays: DataFrame, min_days: int = HOME_MIN_DAYS
) -> DataFrame:
    """Add home_city to (user_id, act_city) rows, falling back to act_city for users without a long stay."""
    homes = (
        flag_home_stay(stays, min_days)
        .filter("is_home")
        .select("user_id", F.col("city_name").alias("home_city"))
    )
    return current_cities.join(homes, "user_id", "left").withColumn(
        "home_city", F.coalesce("home_city", "act_city")
    )


def compute_home_state(
    observations: DataFrame, min_days: int = HOME_MIN_DAYS
) -> DataFrame:
    """Return each user's home_city (the city of the latest long stay) and the state needed for incremental updates.

    Later observations can only change the user's last day and extend the preceding stay. So earlier_home, the home
    city excluding the last day, is final, and the few observations in open_stays can replace the full history.
    """
    presence = observations.groupBy(
        "user_id", day_of().alias("event_date"), "city_name"
    )
    user_window = Window.partitionBy("user_id").orderBy(
        "event_date", "last_seen", "city_name"
    )
    # On a day with a city change, every row starts a stay, and only the last one continues into later days.
    is_stay_start = F.col("is_change") | ~F.lag("stay_no").over(user_window).eqNullSafe(
        F.col("stay_no")
    )
    presence = with_stay_number(
        flag_city_changes(presence.agg(F.max("datetime").alias("last_seen")))
    )
    presence = presence.withColumn(
        "opened", F.when(is_stay_start, F.col("last_seen"))
    ).withColumns(
        {
            "came": F.max("opened").over(
                user_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "is_past": F.col("event_date")
            < F.max("event_date").over(Window.partitionBy("user_id")),
        }
    )
    is_past = F.col("is_past")
    is_long = inclusive_days(day_of("came"), "event_date") >= min_days
    last_seen, stay_start = (
        F.struct(F.col(time_col).alias("datetime"), "city_name")
        for time_col in ("last_seen", "came")
    )
    previous_stay = F.coalesce(
        F.max(F.when(is_past, F.array(last_seen, stay_start))), F.array()
    )
    return presence.groupBy("user_id").agg(
        F.max(F.when(is_long, last_seen))["city_name"].alias("home_city"),
        F.max(F.when(is_long & is_past, last_seen))["city_name"].alias("earlier_home"),
        F.concat(previous_stay, F.collect_list(F.when(~is_past, last_seen))).alias(
            "open_stays"
        ),
    )


def user_homes(
    events: DataFrame, gazetteer: Gazetteer, min_days: int = HOME_MIN_DAYS
) -> DataFrame:
    """Return user_id, act_city and home_city for every user with a position."""
    stays = city_stays(daily_presence(get_city_observations(events, gazetteer)))
    return home_city(
        current_city(events, gazetteer).select("user_id", "act_city"), stays, min_days
    )


def find_relocations(stays: DataFrame, min_days: int = HOME_MIN_DAYS) -> DataFrame:
    """Return each pair of a user's consecutive long stays that are in different cities."""
    user_window = Window.partitionBy("user_id").orderBy("end_date", "city_name")
    return (
        filter_long_stays(stays, min_days)
        .select(
            "user_id",
            F.lag("city_name").over(user_window).alias("from_city"),
            F.lag("end_date").over(user_window).alias("left_on"),
            F.col("city_name").alias("to_city"),
            F.col("start_date").alias("settled_on"),
        )
        .filter(F.col("from_city") != F.col("to_city"))
    )
