"""City arrivals and the routes, flows and trips derived from them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions.events import EVENT_ORDER, in_event_order
from trailmart.functions.times import day_of, start_of_month, to_local_time
from trailmart.operators import timeline
from trailmart.operators.joins import lookup_join
from trailmart.operators.timeline import SLICE_COLUMN


def get_city_arrivals(trail: DataFrame) -> DataFrame:
    """Return each user's first observation and every change of city, with the previous city as from_city."""
    observations = trail.select(
        "user_id", SLICE_COLUMN, *EVENT_ORDER, "city_name", "city_clock"
    )
    return timeline.filter_run_starts(observations, "city_name", previous="from_city")


def city_arrivals(trail: DataFrame) -> DataFrame:
    """Return city arrivals, numbered per user, with their local time."""
    return timeline.with_event_number(get_city_arrivals(trail), "arrival_no").select(
        "user_id",
        "arrival_no",
        "event_id",
        F.col("datetime").alias("arrived_at"),
        to_local_time("datetime", "city_clock").alias("local_time"),
        "from_city",
        "city_name",
    )


def travel_routes(trail: DataFrame, **greatest: Column) -> DataFrame:
    """Return each user's route as travel_count, travel_array and the last_arrival timestamp.

    All three are null for users with no timestamped rows. Each keyword argument adds a column with the
    per-user maximum of its expression, computed in the same pass.

    A route is a single row, so one task must assemble it. That task only concatenates segments that were
    already sorted upstream, one per time slice.
    """
    arrival_count = F.sum(F.size("cities"))
    route = F.flatten(
        F.sort_array(F.collect_list(F.struct(SLICE_COLUMN, "cities")))["cities"]
    )
    return (
        _aggregate_route_slices(trail, greatest)
        .groupBy("user_id")
        .agg(
            F.when(arrival_count > 0, arrival_count).alias("travel_count"),
            F.when(arrival_count > 0, route).alias("travel_array"),
            *[F.max(name).alias(name) for name in ("last_arrival", *greatest)],
        )
    )


def continued_routes(
    trail: DataFrame, before: DataFrame, **greatest: Column
) -> DataFrame:
    """Compute `travel_routes` and last_seen incrementally from each user's row in `before`, added as a struct column.

    `before` must be a previous result of this function, computed from events that all precede `trail`.
    """
    greatest |= {"last_seen": F.col("datetime")}
    previous_state = before.select("user_id", F.struct("*").alias("before"))
    previous_route = F.col("before.travel_array")
    new_route = F.col("travel_array")
    appended_cities = F.when(
        F.element_at(previous_route, -1) == new_route[0],
        F.slice(new_route, 2, F.size(new_route)),
    ).otherwise(new_route)
    merged_route = F.coalesce(
        F.concat(previous_route, appended_cities), previous_route, appended_cities
    )
    route_columns = {
        "travel_count": F.array_size(merged_route).cast("long"),
        "travel_array": merged_route,
        "last_arrival": F.when(
            F.array_size(appended_cities) > 0, F.col("last_arrival")
        ).otherwise(F.col("before.last_arrival")),
    }
    max_columns = {name: F.greatest(name, f"before.{name}") for name in greatest}
    return (
        travel_routes(trail, **greatest)
        .join(previous_state, "user_id", "left")
        .withColumns(route_columns | max_columns)
    )


def city_flows(arrivals: DataFrame) -> DataFrame:
    """Count moves and distinct users per month, origin and destination."""
    return (
        arrivals.filter(F.col("from_city").isNotNull())
        .groupBy(
            start_of_month(day_of()).alias("month"),
            "from_city",
            F.col("city_name").alias("to_city"),
        )
        .agg(F.count("*").alias("moves"), F.count_distinct("user_id").alias("users"))
    )


def trips_from_home(arrivals: DataFrame, homes: DataFrame) -> DataFrame:
    """Return each trip from the home city with its start time, return time (null if ongoing) and city count."""
    with_home = lookup_join(arrivals, homes.select("user_id", "home_city"), ["user_id"])
    leaves_home = F.col("from_city").eqNullSafe(F.col("home_city"))
    is_home = F.col("city_name") == F.col("home_city")
    return (
        timeline.with_running_total(with_home, "trip_no", leaves_home.cast("int"))
        .filter(F.col("trip_no") > 0)
        .groupBy("user_id", "trip_no", "home_city")
        .agg(
            F.min("datetime").alias("started_at"),
            F.max(F.when(is_home, F.col("datetime"))).alias("returned_at"),
            F.count_distinct(F.when(~is_home, F.col("city_name"))).alias("cities"),
        )
    )


def frequent_routes(
    arrivals: DataFrame, min_stops: int = 3, max_stops: int = 5, min_users: int = 2
) -> DataFrame:
    """Find consecutive city sequences shared by at least `min_users` users, without collecting full routes."""
    lead_specs = {
        f"stop_{offset}": ("city_name", offset) for offset in range(1, max_stops)
    }
    stop_columns = ["city_name", *lead_specs]
    sequences = [
        F.when(F.col(stop_columns[n - 1]).isNotNull(), F.array(*stop_columns[:n]))
        for n in range(min_stops, max_stops + 1)
    ]
    return (
        timeline.with_lag_lead(arrivals.drop("from_city"), lead_specs)
        .select("user_id", F.explode(F.array(*sequences)).alias("route"))
        .filter(F.col("route").isNotNull())
        .groupBy("route")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count("*").alias("occurrences"),
        )
        .filter(F.col("users") >= min_users)
        .select("route", F.size("route").alias("stops"), "users", "occurrences")
    )


def _aggregate_route_slices(trail: DataFrame, greatest: dict[str, Column]) -> DataFrame:
    """Aggregate to one row per user and time slice, with the ordered arrival `cities` and last_arrival."""
    city = F.when(F.col("datetime").isNotNull(), F.col("city_name"))
    stop = F.when(timeline.changes_in_slice(city), in_event_order("city_name"))
    max_columns = [
        F.max(expr).alias(name)
        for name, expr in {"last_arrival": "stop.datetime", **greatest}.items()
    ]
    grouped_slices = trail.withColumn("stop", stop).groupBy("user_id", SLICE_COLUMN)
    segments = grouped_slices.agg(
        F.sort_array(F.collect_list("stop"))["city_name"].alias("cities"), *max_columns
    )

    # A slice's first stop is not a new arrival if the previous slice ended in the same city.
    first_city, last_city = (
        F.try_element_at("cities", F.lit(index)) for index in (1, -1)
    )
    is_continuation = (
        F.lag(last_city).over(Window.partitionBy("user_id").orderBy(SLICE_COLUMN))
        == first_city
    )
    segments = segments.withColumn(
        "cities",
        F.slice("cities", F.when(is_continuation, 2).otherwise(1), F.size("cities")),
    )
    return segments.withColumn(
        "last_arrival", F.when(F.size("cities") > 0, F.col("last_arrival"))
    )
