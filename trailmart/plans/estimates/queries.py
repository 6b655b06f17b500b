"""Named queries that return approximate results."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.dataset import Dataset
from trailmart.plans.estimates import samples, sketches
from trailmart.plans.mobility.trails import get_city_observations
from trailmart.plans.social.edges import subscriptions


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's distinct users over a rolling 28-day window."""
    data = Dataset(spark, data_dir)
    return sketches.estimate_rolling_active_users(
        get_city_observations(data.events, data.gazetteer)
    )


def approx_zone_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how far each zone's events are from its city, to show where the gazetteer is too coarse."""
    data = Dataset(spark, data_dir)
    return sketches.estimate_zone_radius(data.events, data.gazetteer)


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-volume senders that skew a city's message counts."""
    data = Dataset(spark, data_dir)
    return sketches.find_heavy_senders(data.events, data.gazetteer)


def approx_co_subscriber_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many other users share a channel with each user, when there are too many pairs to enumerate."""
    return sketches.estimate_co_subscriber_reach(
        subscriptions(Dataset(spark, data_dir).events)
    )


def sampled_zone_estimates(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Estimate monthly message counts per city from a 10% sample of the events, with standard errors."""
    data = Dataset(spark, data_dir)
    return samples.estimate_monthly_messages(data.raw_events, data.gazetteer, seed=seed)
