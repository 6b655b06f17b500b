"""Set-overlap join: find pairs of users with several items in common.

Joining on single items would generate every pair of a popular item's users, nearly all of them false
positives. Small sets are instead joined on their subsets of the required size, so every match meets the overlap
threshold. Sets too large to enumerate are matched item by item. The split follows Deng, Tao
and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (SIGMOD 2018).
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.functions.columns import ordered_pair
from trailmart.operators.joins import SaltedTable, lookup_join, pair_up, task_count
from trailmart.operators.ranking import top_n_per_key
from trailmart.sources.scratch import materialize, materialize_all

MAX_SUBSETS_PER_USER = 20_000


def find_overlapping_pairs(
    memberships: DataFrame, min_shared: int, min_jaccard: float = 0.0
) -> DataFrame:
    """Return all pairs meeting both thresholds, as user_left, user_right, shared and jaccard. The result is exact.

    `memberships` must have distinct, non-null rows of user_id and item.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    memberships = materialize(memberships)
    item_counts = (
        memberships.groupBy("item")
        .agg(F.count("*").alias("audience"))
        .filter(F.col("audience") > 1)
    )
    set_sizes = (
        memberships.groupBy("user_id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_shared)
    )
    item_counts, set_sizes = materialize_all(item_counts, set_sizes)
    user_items = lookup_join(
        lookup_join(memberships, item_counts, ["item"]), set_sizes, ["user_id"]
    )

    size_threshold = _max_enumerable_set_size(min_shared)
    pairs = _find_small_set_pairs(
        user_items.filter(F.col("size") <= size_threshold), min_shared, min_jaccard
    )
    if not set_sizes.filter(F.col("size") > size_threshold).isEmpty():
        pairs = pairs.unionByName(
            _find_large_set_pairs(user_items, size_threshold, min_shared)
        )
    jaccard = F.col("shared") / (
        F.col("size") + F.col("partner_size") - F.col("shared")
    )
    scored_pairs = pairs.select(
        *ordered_pair("user_id", "partner"), "shared", jaccard.alias("jaccard")
    )
    scored_pairs = scored_pairs.filter(F.col("shared") >= min_shared)
    return (
        scored_pairs.filter(F.col("jaccard") >= min_jaccard)
        if min_jaccard
        else scored_pairs
    )


def find_common_items(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return user_left, user_right and item for each item shared by a given pair of users.

    Only the smaller set of each pair is expanded, which avoids replicating a huge set once per pair.
    """
    memberships = materialize(memberships)
    set_sizes = materialize(memberships.groupBy("user_id").count())
    pairs = pairs.select("user_left", "user_right")
    for side in ("left", "right"):
        with_size = lookup_join(
            pairs.withColumn("user_id", F.col(f"user_{side}")), set_sizes, ["user_id"]
        )
        pairs = with_size.withColumnRenamed("count", f"{side}_size")
    left_is_smaller = F.col("left_size") <= F.col("right_size")
    oriented_pairs = pairs.select(
        "user_left",
        "user_right",
        F.when(left_is_smaller, F.col("user_left"))
        .otherwise(F.col("user_right"))
        .alias("user_id"),
        F.when(left_is_smaller, F.col("user_right"))
        .otherwise(F.col("user_left"))
        .alias("partner"),
    )
    candidates = SaltedTable(memberships, ["user_id"]).join(oriented_pairs)
    shared_items = candidates.join(
        memberships.withColumnRenamed("user_id", "partner"), ["partner", "item"], "semi"
    )
    return shared_items.select("user_left", "user_right", "item")


def _max_enumerable_set_size(subset_size: int) -> int:
    size = subset_size
    while math.comb(size + 1, subset_size) <= MAX_SUBSETS_PER_USER:
        size += 1
    return size


def _find_small_set_pairs(
    user_items: DataFrame, min_shared: int, min_jaccard: float
) -> DataFrame:
    items_by_frequency = F.sort_array(F.collect_list(F.struct("audience", "item")))[
        "item"
    ]
    item_sets = materialize(
        user_items.groupBy("user_id", "size").agg(items_by_frequency.alias("items"))
    )

    # Prefix filtering: if `min_jaccard` requires more than `min_shared` common items, the rarest lie in a prefix.
    suffix_length = F.greatest(
        F.ceil(F.col("size") * min_jaccard - 1e-9).cast("int") - min_shared, F.lit(0)
    )
    prefix = F.slice("items", 1, F.greatest(F.size("items") - suffix_length, F.lit(0)))
    prefixes = item_sets.repartition(
        task_count(item_sets.sparkSession), "user_id"
    ).select("user_id", prefix.alias("rest"))
    keys = [f"item_{i}" for i in range(min_shared)]
    signatures = materialize(_signatures(prefixes, keys))

    partner_signatures = signatures.withColumnRenamed("user_id", "partner")
    candidates = pair_up(signatures, partner_signatures, keys).filter(
        F.col("user_id") < F.col("partner")
    )
    return (
        candidates.select("user_id", "partner")
        .distinct()
        .join(item_sets, "user_id")
        .join(item_sets.toDF("partner", "partner_size", "partner_items"), "partner")
        .withColumn(
            "shared", F.size(F.array_intersect("items", "partner_items")).cast("long")
        )
        .drop("items", "partner_items")
    )


def _signatures(item_sets: DataFrame, keys: list[str]) -> DataFrame:
    """Return each user's join keys: their subsets, or just a subset's first item where that yields fewer matches.

    The fallback helps with cliques, whose members would otherwise match once for each of their many common subsets.
    """
    first_key = keys[0]
    first_items = subsets = _extend_subsets(item_sets, first_key, len(keys) - 1)
    for subset_size, key in enumerate(keys[1:], start=2):
        subsets = _extend_subsets(subsets, key, len(keys) - subset_size)

    match_count = F.count("*") * (F.count("*") - 1.0)
    subset_costs = (
        subsets.groupBy(*keys)
        .agg(match_count.alias("saving"))
        .select(first_key, "saving")
    )
    negated_item_costs = first_items.groupBy(first_key).agg(
        (-match_count).alias("saving")
    )
    savings = (
        subset_costs.unionByName(negated_item_costs)
        .groupBy(first_key)
        .agg(F.sum("saving").alias("saving"))
    )
    fallback_items = materialize(savings.filter(F.col("saving") > 0).select(first_key))

    item_signatures = lookup_join(
        first_items, fallback_items, [first_key], "semi"
    ).select("user_id", *[F.col(first_key).alias(key) for key in keys])
    return lookup_join(
        subsets.select("user_id", *keys), fallback_items, [first_key], "anti"
    ).unionByName(item_signatures)


def _extend_subsets(
    partial_subsets: DataFrame, key: str, num_remaining: int
) -> DataFrame:
    """Extend each partial subset with every remaining item that has at least `num_remaining` items after it."""
    extended = partial_subsets.select("*", F.posexplode("rest").alias("position", key))
    feasible = extended.filter(F.col("position") + num_remaining < F.size("rest"))
    return feasible.withColumn(
        "rest", F.slice("rest", F.col("position") + 2, F.size("rest"))
    ).drop("position")


def _find_large_set_pairs(
    user_items: DataFrame, size_threshold: int, min_shared: int
) -> DataFrame:
    """Return candidate pairs with at least one large set, along with their overlap counts.

    A qualifying pair shares at least one item besides the large set's `min_shared - 1` most frequent ones. Those
    are excluded from candidate generation and only checked for candidates found through the other items.
    """
    large_sets = user_items.filter(F.col("size") > size_threshold)
    frequent_items = top_n_per_key(
        large_sets, ["user_id"], [F.desc("audience"), "item"], min_shared - 1
    )
    frequent_items = materialize(frequent_items.select("user_id", "item"))
    probe_items = large_sets.join(frequent_items, ["user_id", "item"], "anti").select(
        "user_id", "size", "item"
    )
    partners = user_items.select(
        F.col("user_id").alias("partner"), F.col("size").alias("partner_size"), "item"
    )
    pair_columns = ["user_id", "partner", "size", "partner_size"]
    candidates = (
        pair_up(partners, probe_items, ["item"])
        .filter(
            (F.col("partner_size") <= size_threshold)
            | (F.col("user_id") < F.col("partner"))
        )
        .groupBy(*pair_columns)
        .count()
    )
    return (
        lookup_join(candidates, frequent_items, ["user_id"], "left")
        .join(
            partners.select("partner", "item", F.lit(True).alias("has_it")),
            ["partner", "item"],
            "left",
        )
        .groupBy(*pair_columns)
        .agg((F.max("count") + F.count("has_it")).alias("shared"))
    )
