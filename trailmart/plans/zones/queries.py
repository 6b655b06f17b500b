"""Named queries for zone activity."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.dataset import Dataset
from trailmart.plans.mobility.trails import get_city_observations, daily_presence
from trailmart.plans.places.positions import current_city
from trailmart.plans.zones import activity, ledger, population, registrations


def user_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's first event and the zone it is attributed to in the zone mart."""
    data = Dataset(spark, data_dir)
    return registrations.user_registrations(data.events, data.gazetteer)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by registration week and zone."""
    data = Dataset(spark, data_dir)
    return registrations.cohort_retention(
        ledger.resolve_zones(ledger.build_activity_summary(data.events, data.gazetteer))
    )


def zone_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, reactions, subscriptions and registrations per city and month."""
    data = Dataset(spark, data_dir)
    return ledger.zone_monthly(
        ledger.resolve_zones(ledger.build_activity_summary(data.events, data.gazetteer))
    )


def zone_weekly_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly activity by user location as of event time, so later moves do not change past weeks."""
    data = Dataset(spark, data_dir)
    return activity.weekly_counts_as_of(data.events, data.gazetteer)


def zone_daily_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per city at the end of each day, forward-filling the location of inactive users."""
    data = Dataset(spark, data_dir)
    return population.daily_population(
        get_city_observations(data.events, data.gazetteer)
    )


def zone_residents_and_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each city's monthly users into residents and visitors."""
    data = Dataset(spark, data_dir)
    current_cities = current_city(data.events, data.gazetteer).select(
        "user_id", "act_city"
    )
    return population.residents_and_visitors(
        daily_presence(get_city_observations(data.events, data.gazetteer)),
        current_cities,
    )


def zone_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active users per city and overall, by day, week and month."""
    data = Dataset(spark, data_dir)
    return population.active_users(
        daily_presence(get_city_observations(data.events, data.gazetteer))
    )


def zone_activity_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a city's active user count far exceeds its trailing four-week baseline."""
    data = Dataset(spark, data_dir)
    return population.detect_activity_surges(
        population.daily_active_users(
            get_city_observations(data.events, data.gazetteer)
        )
    )


def zone_local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each city's activity by local hour of the week."""
    data = Dataset(spark, data_dir)
    return activity.local_hour_profile(data.events, data.gazetteer)


def zone_top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each city's top ten channels by subscriber count, with a measure of how local their audience is."""
    data = Dataset(spark, data_dir)
    return activity.top_channels(data.events, data.gazetteer)


def zone_message_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message volume and distance for each pair of origin and destination cities."""
    data = Dataset(spark, data_dir)
    return activity.message_flows(data.events, data.gazetteer)
