"""Named queries that train a model and return its predictions alongside the actual outcomes."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from trailmart.dataset import Dataset
from trailmart.plans.mobility.routes import get_city_arrivals
from trailmart.plans.mobility.trails import get_city_observations, build_city_trajectory
from trailmart.plans.models import (
    channels,
    churn,
    contacts,
    forecast,
    next_city,
    segments,
    spoofing,
)
from trailmart.plans.social.edges import subscription_edges
from trailmart.plans.zones.population import daily_active_users
from trailmart.sources.events import filter_dated_events

# These cutoffs hold out the last 30 and 14 days of an event log that runs through April 2025.
CUTOFF = dt.date(2025, 4, 1)
FORECAST_CUTOFF = dt.date(2025, 4, 17)


def friend_contact_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Score friend recommendations by the predicted probability of a direct message."""
    return contacts.contact_scores(Dataset(spark, data_dir).events, cutoff)


def next_city_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Predict a user's next city from travel history."""
    data = Dataset(spark, data_dir)
    return next_city.predict_moves(
        get_city_arrivals(build_city_trajectory(data.events, data.gazetteer)),
        data.gazetteer.cities,
        cutoff,
    )


def channel_recommendations(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Recommend ten new channels to each subscriber based on existing subscriptions."""
    return channels.suggest_channels(
        subscription_edges(
            filter_dated_events(Dataset(spark, data_dir).events, before=cutoff)
        )
    )


def churn_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Predict which recently active users will churn."""
    return churn.churn_scores(Dataset(spark, data_dir).events, cutoff)


def zone_activity_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast each city's daily active users two weeks ahead."""
    data = Dataset(spark, data_dir)
    return forecast.forecast_daily_users(
        daily_active_users(get_city_observations(data.events, data.gazetteer)), cutoff
    )


def mobility_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by activity level and travel behaviour."""
    data = Dataset(spark, data_dir)
    return segments.segment_users(
        segments.mobility_features(build_city_trajectory(data.events, data.gazetteer))
    )


def spoofed_location_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline of normal movement and score users for spoofed or proxied locations."""
    data = Dataset(spark, data_dir)
    return spoofing.spoofing_scores(build_city_trajectory(data.events, data.gazetteer))
