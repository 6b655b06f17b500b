"""Named queries for subscriptions, contacts and friend suggestions."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from trailmart.dataset import Dataset
from trailmart.plans.mobility.routes import get_city_arrivals
from trailmart.plans.mobility.trails import build_city_trajectory
from trailmart.plans.places.positions import user_points
from trailmart.plans.social import affinity, edges, geography, nearby, recommendations

BACKTEST_CUTOFF = dt.date(2025, 4, 1)


def subscription_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of user-to-channel subscriptions."""
    return edges.subscription_edges(Dataset(spark, data_dir).events)


def contact_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of contact pairs, with message counts for both directions."""
    pairs = edges.contact_pairs(Dataset(spark, data_dir).events)
    return pairs.toDF(
        "u1", "u2", "sent_by_u1", "sent_by_u2", "first_message", "last_message"
    )


def strong_co_subscribers(
    spark: SparkSession, data_dir: str, min_channels: int = 3
) -> DataFrame:
    """Find user pairs at any distance that share at least `min_channels` channels, flagging existing contacts."""
    events = Dataset(spark, data_dir).events
    return affinity.co_subscribers(
        edges.subscriptions(events), edges.contacts(events), min_channels
    )


def approx_similar_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with similar channel sets. The result is exact, although a few false negatives would be acceptable."""
    return affinity.find_similar_subscribers(
        edges.subscriptions(Dataset(spark, data_dir).events)
    )


def friends_of_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who have never messaged each other but have at least two mutual contacts."""
    return affinity.friends_of_friends(
        edges.build_contact_graph(Dataset(spark, data_dir).events)
    )


def channel_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the audience overlap between pairs of channels."""
    overlap = affinity.audience_overlap(
        edges.subscriptions(Dataset(spark, data_dir).events)
    )
    return overlap.select("channel_left", "channel_right", "shared_users", "jaccard")


def pairs_within_radius(
    spark: SparkSession, data_dir: str, radius_km: float = nearby.RADIUS_KM
) -> DataFrame:
    """Find all user pairs whose last known positions are within `radius_km` (1 km by default)."""
    return nearby.pairs_within_radius(
        user_points(Dataset(spark, data_dir).events), radius_km
    )


def nearest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's five nearest neighbours, for areas too sparsely populated for a fixed radius."""
    return nearby.nearest_users(user_points(Dataset(spark, data_dir).events))


def ranked_friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the recommended pairs and return each user's top ten friend suggestions."""
    events = Dataset(spark, data_dir).events
    pairs = recommendations.build_candidate_pairs(
        user_points(events), edges.subscriptions(events), edges.contacts(events)
    )
    return recommendations.rank_suggestions(pairs)


def recommendation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nearby pairs per zone that remain after each friend recommendation filter."""
    dataset = Dataset(spark, data_dir)
    return recommendations.compute_funnel(dataset.events, dataset.gazetteer)


def recommendation_backtest(
    spark: SparkSession, data_dir: str, cutoff: dt.date = BACKTEST_CUTOFF
) -> DataFrame:
    """Backtest whether nearby non-contacts are more likely to start messaging if they share a channel."""
    dataset = Dataset(spark, data_dir)
    return recommendations.run_backtest(dataset.events, dataset.gazetteer, cutoff)


def contact_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contact pairs by distance band to show how many fall within the recommendation radius."""
    events = Dataset(spark, data_dir).events
    return geography.contact_distances(edges.contact_pairs(events), user_points(events))


def travel_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts who travelled between the same two cities on the same day."""
    dataset = Dataset(spark, data_dir)
    return geography.travel_companions(
        edges.contacts(dataset.events),
        get_city_arrivals(build_city_trajectory(dataset.events, dataset.gazetteer)),
    )
