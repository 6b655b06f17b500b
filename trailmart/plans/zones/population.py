"""User counts per zone: population, active users, residents and visitors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions.events import in_event_order
from trailmart.functions.times import day_of, start_of_month, start_of_week
from trailmart.operators.calendar import forward_fill
from trailmart.plans.mobility.stays import city_stays, home_city
from trailmart.sources.scratch import materialize


def daily_active_users(observations: DataFrame) -> DataFrame:
    """Count distinct users per zone_id and event_date."""
    grouped = observations.groupBy(
        F.col("city_name").alias("zone_id"), day_of().alias("event_date")
    )
    return grouped.agg(F.count_distinct("user_id").alias("users"))


def active_users(presence: DataFrame) -> DataFrame:
    """Return exact distinct user counts by day, week and month, per city and overall (null zone_id).

    Presence is repartitioned by user before it is exploded, so the six distinct counts need no further shuffle.
    """
    day = F.col("event_date")
    period_starts = {
        "day": day,
        "week": start_of_week(day),
        "month": start_of_month(day),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        presence.repartition("user_id")
        .select("user_id", "city_name", F.inline(F.array(*periods)))
        .withColumn("zone_id", F.explode(F.array("city_name", F.lit(None))))
        .groupBy("grain", "period_start", "zone_id")
        .agg(F.count_distinct("user_id").alias("active_users"))
    )


def daily_population(observations: DataFrame) -> DataFrame:
    """Count users per city at the end of each day, keeping inactive users in their last observed city.

    To avoid a row per user per calendar day, each active day emits +1 for the user's end-of-day city
    and -1 for the city of their previous active day. The population is the running sum of these deltas.
    """
    end_of_day_cities = (
        observations.groupBy("user_id", day_of().alias("event_date"))
        .agg(F.max(in_event_order("city_name"))["city_name"].alias("city"))
        .withColumn(
            "came_from",
            F.lag("city").over(Window.partitionBy("user_id").orderBy("event_date")),
        )
    )
    deltas = F.stack(F.lit(2), "city", F.lit(1), "came_from", F.lit(-1)).alias(
        "zone_id", "change"
    )
    daily_changes = materialize(
        end_of_day_cities.select("event_date", deltas)
        .filter(F.col("zone_id").isNotNull())
        .groupBy("event_date", "zone_id")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("seen_today"),
        )
    )
    totals = daily_changes.withColumn(
        "users",
        F.sum("change").over(Window.partitionBy("zone_id").orderBy("event_date")),
    )
    seen_today = F.when(F.col("carried"), 0).otherwise(F.col("seen_today"))
    return (
        forward_fill(totals, ["zone_id"], "event_date", calendar=daily_changes)
        .filter(F.col("users") > 0)
        .select("event_date", "zone_id", "users", seen_today.alias("seen_today"))
    )


def residents_and_visitors(presence: DataFrame, current_cities: DataFrame) -> DataFrame:
    """Count distinct residents and visitors per city and month. `current_cities` has user_id and act_city."""
    presence = materialize(
        presence.select("user_id", "event_date", "city_name", "last_seen")
    )
    visits = presence.select(
        "user_id",
        start_of_month("event_date").alias("month"),
        F.col("city_name").alias("zone_id"),
    )
    is_resident = F.col("zone_id") == F.col("home_city")
    return (
        visits.distinct()
        .join(home_city(current_cities, city_stays(presence)), "user_id")
        .groupBy("month", "zone_id")
        .agg(
            F.count_if(is_resident).alias("residents"),
            F.count_if(~is_resident).alias("visitors"),
        )
    )


def detect_activity_surges(
    daily_users: DataFrame,
    baseline_days: int = 28,
    factor: float = 2,
    min_users: int = 5,
) -> DataFrame:
    """Find days when a city's user count exceeds `factor` times its trailing mean, counting inactive days as zero."""
    daily_users = materialize(daily_users)
    baseline_window = (
        Window.partitionBy("zone_id")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-baseline_days, -1)
    )
    first_day = daily_users.agg(F.min("event_date")).scalar()
    return (
        daily_users.withColumn(
            "before", F.coalesce(F.sum("users").over(baseline_window), F.lit(0))
        )
        .filter(F.datediff("event_date", first_day) >= baseline_days)
        .filter(
            (F.col("users") >= min_users)
            & (F.col("users") * baseline_days > F.col("before") * factor)
        )
        .select(
            "zone_id",
            "event_date",
            "users",
            (F.col("before") / baseline_days).alias("baseline"),
        )
    )
