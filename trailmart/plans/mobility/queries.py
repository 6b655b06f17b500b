"""Named queries for user mobility analysis."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.dataset import Dataset
from trailmart.plans.mobility import dwell, hops, routes, snapshots, stays, trails
from trailmart.sources import scratch


def daily_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the event log to the cities where each user was observed each day."""
    return trails.daily_presence(_load_city_observations(Dataset(spark, data_dir)))


def last_event_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and local time of each user's latest event, including users with no messages."""
    return trails.last_event_local_time(
        _load_city_observations(Dataset(spark, data_dir))
    )


def city_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each user's history into city stays, and flag the stay that determines their home city."""
    return stays.flag_home_stay(stays.city_stays(daily_presence(spark, data_dir)))


def home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each user's home city from their latest long stay, falling back to their current city."""
    dataset = Dataset(spark, data_dir)
    return stays.user_homes(dataset.events, dataset.gazetteer)


def home_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect relocations: a long stay in one city followed by a long stay in another."""
    return stays.find_relocations(stays.city_stays(daily_presence(spark, data_dir)))


def home_city_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill month-end snapshots of every user's current and home city."""
    dataset = Dataset(spark, data_dir)
    return snapshots.backfill(
        dataset.events,
        dataset.gazetteer,
        scratch.new_scratch_path(spark, "home-snapshots"),
    )


def city_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's city arrivals, with the arrival time and origin city."""
    return routes.city_arrivals(_load_city_trajectory(Dataset(spark, data_dir)))


def travel_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cities each user visited, in order, including users with no messages."""
    return routes.travel_routes(_load_city_trajectory(Dataset(spark, data_dir)))


def city_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly origin-destination table of travel between cities."""
    return routes.city_flows(
        routes.get_city_arrivals(_load_city_trajectory(Dataset(spark, data_dir)))
    )


def trips_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's trips from home, with start time, return time and number of cities visited."""
    dataset = Dataset(spark, data_dir)
    return routes.trips_from_home(
        routes.get_city_arrivals(_load_city_trajectory(dataset)),
        stays.user_homes(dataset.events, dataset.gazetteer),
    )


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of three to five cities travelled by multiple users."""
    return routes.frequent_routes(
        routes.get_city_arrivals(_load_city_trajectory(Dataset(spark, data_dir)))
    )


def user_travel_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's total travel distance and maximum distance from their first point."""
    return hops.compute_travel_distance(
        trails.build_point_trajectory(Dataset(spark, data_dir).events)
    )


def impossible_travel(
    spark: SparkSession, data_dir: str, min_km: float = 100.0, max_kmh: float = 1000.0
) -> DataFrame:
    """Detect implausibly fast hops that would distort routes and home cities."""
    return hops.impossible_travel(
        trails.build_point_trajectory(Dataset(spark, data_dir).events), min_km, max_kmh
    )


def border_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone borders in populated areas where short movements are counted as intercity travel."""
    return hops.border_crossings(_load_city_trajectory(Dataset(spark, data_dir)))


def dwell_stops(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = 1.0,
    min_minutes: float = 30.0,
) -> DataFrame:
    """Detect each user's stops and dwell times from event coordinates rather than zone borders."""
    dataset = Dataset(spark, data_dir)
    return dwell.dwell_stops(
        trails.build_point_trajectory(dataset.events),
        dataset.gazetteer,
        radius_km,
        min_minutes,
    )


def _load_city_trajectory(dataset: Dataset) -> DataFrame:
    return trails.build_city_trajectory(dataset.events, dataset.gazetteer)


def _load_city_observations(dataset: Dataset) -> DataFrame:
    return trails.get_city_observations(dataset.events, dataset.gazetteer)
