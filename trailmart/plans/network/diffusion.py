"""Diffusion over the contact graph: channel reach and location inference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.operators.gazetteer import Gazetteer
from trailmart.operators.graph import multi_source_bfs
from trailmart.plans.places.positions import user_points
from trailmart.plans.social.edges import contacts, subscriptions
from trailmart.sources.scratch import materialize


def channel_reach(events: DataFrame) -> DataFrame:
    """Return each user's shortest path length to a subscriber of the largest channel, or null if unreachable."""
    subscribers = materialize(subscriptions(events))
    largest_channel = (
        subscribers.groupBy("channel_id")
        .count()
        .orderBy(F.desc("count"), "channel_id")
        .first()
    )
    channel_id = F.lit(largest_channel.channel_id if largest_channel else None).cast(
        "long"
    )
    seeds = subscribers.filter(F.col("channel_id") == channel_id).toDF("node", "label")
    reach = _reach(events, seeds).filter(channel_id.isNotNull())
    return reach.select(
        F.col("node").alias("user_id"),
        channel_id.alias("channel_id"),
        F.col("step").alias("hops"),
    )


def infer_cities(events: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Infer a city for each user with contacts but no position, by a vote among their nearest located contacts."""
    seeds = gazetteer.zone(user_points(events), "label").select(
        F.col("user_id").alias("node"), "label"
    )
    unlocated_users = _reach(events, seeds).filter(~F.col("step").eqNullSafe(0))
    return unlocated_users.select("node", "label", "step", "votes").toDF(
        "user_id", "inferred_city", "found_in_round", "votes"
    )


def _reach(events: DataFrame, seeds: DataFrame) -> DataFrame:
    """Run a multi-source BFS over the contact graph, keeping unreachable nodes with null results."""
    edges = materialize(contacts(events).toDF("src", "dst"))
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return nodes.join(multi_source_bfs(edges, seeds), "node", "full")
