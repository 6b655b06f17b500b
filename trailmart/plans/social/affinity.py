"""Overlap and similarity between users and between channels, regardless of location."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.functions.columns import ordered_pair
from trailmart.operators.graph import symmetrize_edges
from trailmart.operators.joins import lookup_join, pair_up
from trailmart.operators.overlap import find_overlapping_pairs
from trailmart.plans.social.edges import PAIR_COLUMNS
from trailmart.sources.scratch import materialize


def co_subscribers(
    subscriptions: DataFrame, contacts: DataFrame, min_channels: int = 3
) -> DataFrame:
    """Return user pairs that share at least `min_channels` channels, flagging existing contacts."""
    pairs = find_overlapping_pairs(
        subscriptions.withColumnRenamed("channel_id", "item"), min_channels
    )
    flagged = pairs.join(
        contacts.withColumn("in_contact", F.lit(True)), PAIR_COLUMNS, "left"
    ).fillna(False, "in_contact")
    return flagged.select(
        *PAIR_COLUMNS, F.col("shared").alias("shared_channels"), "in_contact"
    )


def find_similar_subscribers(
    subscriptions: DataFrame, min_channels: int = 4, min_jaccard: float = 0.5
) -> DataFrame:
    """Return user pairs with at least `min_channels` channels each and Jaccard similarity of at least `min_jaccard`.

    The thresholds imply a minimum number of shared channels, so the overlap join finds every pair. For sets this
    small, MinHash would need as many keys per user, miss some pairs and still collide on popular channels.
    """
    subscriptions = materialize(subscriptions.withColumnRenamed("channel_id", "item"))
    eligible = (
        subscriptions.groupBy("user_id").count().filter(F.col("count") >= min_channels)
    )
    min_shared = max(
        math.ceil(2 * min_channels * min_jaccard / (1 + min_jaccard) - 1e-9), 1
    )
    pairs = find_overlapping_pairs(
        lookup_join(subscriptions, eligible, ["user_id"], "semi"),
        min_shared,
        min_jaccard,
    )
    return pairs.select(*PAIR_COLUMNS, "jaccard")


def friends_of_friends(contact_graph: DataFrame, min_mutual: int = 2) -> DataFrame:
    """Return pairs of users who have never messaged each other but have at least `min_mutual` mutual contacts."""
    edges = materialize(symmetrize_edges(contact_graph).toDF("user_id", "item"))
    contacts = edges.filter(F.col("user_id") < F.col("item")).select(
        *ordered_pair("user_id", "item")
    )
    non_contacts = find_overlapping_pairs(edges, min_mutual).join(
        contacts, PAIR_COLUMNS, "anti"
    )
    return non_contacts.select(*PAIR_COLUMNS, F.col("shared").alias("mutual_contacts"))


def audience_overlap(subscriptions: DataFrame) -> DataFrame:
    """Return both audience sizes, shared_users and jaccard for each channel pair with a common subscriber.

    Every pair of a user's channels contributes to the result, so the self-join generates no unneeded pairs.
    """
    subscriptions = materialize(subscriptions)
    left, right = (
        subscriptions.withColumnRenamed("channel_id", f"channel_{side}")
        for side in ("left", "right")
    )
    overlap = (
        pair_up(left, right, ["user_id"])
        .filter(F.col("channel_left") < F.col("channel_right"))
        .groupBy("channel_left", "channel_right")
        .agg(F.count("*").alias("shared_users"))
    )
    for side, subscribers in (("left", left), ("right", right)):
        audience_sizes = subscribers.groupBy(f"channel_{side}").agg(
            F.count("*").alias(f"audience_{side}")
        )
        overlap = lookup_join(overlap, audience_sizes, [f"channel_{side}"])
    union_size = (
        F.col("audience_left") + F.col("audience_right") - F.col("shared_users")
    )
    return overlap.withColumn("jaccard", F.col("shared_users") / union_size)
