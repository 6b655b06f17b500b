"""Channel recommendations from a fixed number of taste clusters: groups of users who follow similar channels.

Users and channels are never compared pairwise. Both are represented by their share in each cluster, so every
subscription is used and the cost stays linear regardless of how many channels a user follows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.operators.joins import lookup_join
from trailmart.operators.ranking import with_global_row_number, top_n_per_key
from trailmart.sources.scratch import materialize, materialize_all

# The cluster of all users. Its ranking is the fallback when a taste cluster has too few channels.
_GLOBAL_CLUSTER = -1


def suggest_channels(
    edges: DataFrame, top_n: int = 10, num_clusters: int = 32, iterations: int = 3
) -> DataFrame:
    """Recommend the top channels each subscriber does not yet follow, given distinct subscription edges.

    A channel's score is the fraction of users in the same cluster who follow it. If none do, it is the fraction
    of all users minus 1. A user's best channels are therefore always at the top of the cluster or global ranking.
    """
    edges = materialize(edges.select("user_id", "channel_id"))
    user_clusters = _cluster_users_by_taste(edges, num_clusters, iterations)
    memberships = user_clusters.withColumn(
        "taste", F.explode(F.array("taste", F.lit(_GLOBAL_CLUSTER)))
    )
    follower_counts, cluster_sizes = materialize_all(
        _count_followers(edges, memberships), memberships.groupBy("taste").count()
    )
    rankings = materialize(_rank_channels(follower_counts))
    cluster_stats = (
        rankings.groupBy("taste")
        .agg(F.min("place").alias("top"))
        .join(cluster_sizes, "taste")
    )

    candidate_ranks = F.sequence("top", F.col("top") + F.col("channels") + top_n - 1)
    candidates = lookup_join(memberships, cluster_stats, ["taste"]).withColumn(
        "place", F.explode(candidate_ranks)
    )
    score = F.col("followers") / F.col("count") - (
        F.col("taste") == _GLOBAL_CLUSTER
    ).cast("int")
    scored = (
        lookup_join(candidates, rankings, ["taste", "place"])
        .groupBy(*edges.columns)
        .agg(F.max(score).alias("score"))
    )
    top_channels = top_n_per_key(
        scored.join(edges, edges.columns, "anti"),
        ["user_id"],
        [F.desc("score"), "channel_id"],
        top_n,
    )
    return top_channels.select("user_id", "nth", "channel_id", "score")


def _cluster_users_by_taste(
    edges: DataFrame, num_clusters: int, iterations: int
) -> DataFrame:
    """Return each user's taste cluster and channel count.

    Clusters are initialised from the MinHash of each user's channels. Each iteration reassigns users to the cluster
    with the highest affinity among their channels' followers, normalised by size so that no cluster absorbs the rest.
    """
    initial_cluster = F.pmod(
        F.min(F.xxhash64("channel_id")), F.lit(num_clusters)
    ).alias("taste")
    user_clusters = materialize(edges.groupBy("user_id").agg(initial_cluster))
    for _ in range(iterations):
        follower_counts = materialize(_count_followers(edges, user_clusters))
        channel_totals = follower_counts.groupBy("channel_id").agg(
            F.sum("followers").alias("audience")
        )
        cluster_totals = follower_counts.groupBy("taste").agg(
            F.sum("followers").alias("volume")
        )
        # Decimal sums do not depend on the order of addition, so tie-breaking is deterministic.
        affinity = (
            (F.col("followers") / F.col("audience") / F.sqrt("volume"))
            .cast("decimal(18, 17)")
            .alias("pull")
        )
        channel_affinities = lookup_join(
            follower_counts.join(channel_totals, "channel_id"),
            cluster_totals,
            ["taste"],
        ).select("channel_id", "taste", affinity)
        user_affinities = (
            lookup_join(edges, channel_affinities, ["channel_id"])
            .groupBy("user_id", "taste")
            .agg(F.sum("pull").alias("pull"))
        )
        user_clusters = materialize(
            user_affinities.groupBy("user_id").agg(
                F.max(F.struct("pull", "taste"))["taste"].alias("taste")
            )
        )
    return materialize(
        user_clusters.join(
            edges.groupBy("user_id").agg(F.count("*").alias("channels")), "user_id"
        )
    )


def _count_followers(edges: DataFrame, user_clusters: DataFrame) -> DataFrame:
    return (
        lookup_join(edges, user_clusters, ["user_id"])
        .groupBy("taste", "channel_id")
        .agg(F.count("*").alias("followers"))
    )


def _rank_channels(follower_counts: DataFrame) -> DataFrame:
    """Add `place`, a global row number ordered by cluster and then by descending follower count."""
    # Each band spans a power of two. The many single-follower channels all tie, so their band can safely be salted.
    salt = F.when(
        F.col("followers") == 1, F.pmod(F.xxhash64("channel_id"), 16)
    ).otherwise(0)
    band = 128 * F.col("taste") - F.floor(F.log2("followers")) + salt
    return with_global_row_number(
        follower_counts, "place", band, order=[F.desc("followers"), "channel_id"]
    )
