"""Friend recommendations: pairs of nearby users who share a channel and have never exchanged a message."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.functions.geo import haversine_km
from trailmart.functions.times import midnight
from trailmart.operators.gazetteer import Gazetteer
from trailmart.operators.graph import symmetrize_edges
from trailmart.operators.joins import lookup_join
from trailmart.operators.overlap import find_common_items
from trailmart.operators.pair_counts import count_nearby_pairs_per_zone
from trailmart.operators.proximity import (
    to_user_pairs,
    join_within_radius,
    self_join_within_radius,
)
from trailmart.operators.ranking import top_n_per_key
from trailmart.plans.places.positions import user_points
from trailmart.plans.social import edges
from trailmart.plans.social.edges import PAIR_COLUMNS
from trailmart.plans.social.nearby import RADIUS_KM
from trailmart.sources.events import filter_dated_events
from trailmart.sources.scratch import materialize


def nearby_co_subscribers(
    positions: DataFrame,
    subscriptions: DataFrame,
    radius_km: float = RADIUS_KM,
    involving: DataFrame | None = None,
) -> DataFrame:
    """Return user pairs within the radius that share a channel, with distance_km and shared_channels.

    The join key combines grid cell and channel to avoid enumerating all pairs in a large channel or dense area.
    If `involving` (a DataFrame of user ids) is given, only pairs with at least one of those users are returned.
    Any extra columns in `subscriptions` are treated as channel weights and summed over the shared channels.
    """
    weight_cols = [
        name for name in subscriptions.columns if name not in ("user_id", "channel_id")
    ]
    subscribers = materialize(
        lookup_join(subscriptions, positions, ["user_id"]).select(
            *subscriptions.columns, "lat", "lon"
        )
    )
    if involving is None:
        matches = self_join_within_radius(
            subscribers, "user_id", radius_km, on=["channel_id"]
        )
    else:
        target_users = involving.select(
            "user_id", F.lit(True).alias("chosen")
        ).distinct()
        subscribers = lookup_join(subscribers, target_users, ["user_id"], "left")
        matches = join_within_radius(
            subscribers.filter("chosen"), subscribers, radius_km, on=["channel_id"]
        )
        matches = matches.filter(
            F.col("b_chosen").isNull() | (F.col("a_user_id") < F.col("b_user_id"))
        )
    agg_exprs = [
        F.min("distance_km").alias("distance_km"),
        F.count("*").alias("shared_channels"),
    ]
    agg_exprs += [F.sum(name).alias(name) for name in weight_cols]
    return to_user_pairs(matches, *weight_cols).groupBy(*PAIR_COLUMNS).agg(*agg_exprs)


def exclude_contacts(pairs: DataFrame, contacts: DataFrame) -> DataFrame:
    """Remove pairs that have already exchanged a message."""
    return pairs.join(contacts, PAIR_COLUMNS, "anti")


def attach_positions(
    pairs: DataFrame, positions: DataFrame, side: str = "left"
) -> DataFrame:
    """Join one side's position columns to nearby pairs, prefixed with `side`.

    Join skew is not a concern: most of a user's neighbours are also near each other, so no user dominates the pairs.
    """
    return pairs.join(_rename_for_side(positions, side), f"user_{side}")


def recommended_pairs(
    events: DataFrame, positions: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Return the user pairs that meet all friend recommendation criteria."""
    channel_pairs = nearby_co_subscribers(
        positions, edges.subscriptions(events), radius_km
    )
    return exclude_contacts(channel_pairs, edges.contacts(events))


def with_mutual_contacts(pairs: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add each pair's mutual contact count, including high-degree accounts."""
    pairs = materialize(pairs)
    mutual = find_common_items(
        pairs, symmetrize_edges(contacts.toDF("src", "dst")).toDF("user_id", "item")
    )
    counts = mutual.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("mutual_contacts"))
    return pairs.join(counts, PAIR_COLUMNS, "left").fillna(0, "mutual_contacts")


def build_candidate_pairs(
    positions: DataFrame, subscriptions: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return recommended pairs with their ranking features: mutual_contacts, shared_channels and distance_km."""
    contacts = materialize(contacts)
    return with_mutual_contacts(
        exclude_contacts(nearby_co_subscribers(positions, subscriptions), contacts),
        contacts,
    )


def rank_suggestions(pairs: DataFrame, count: int = 10) -> DataFrame:
    """Return each user's top candidates by most mutual contacts, then most shared channels, then shortest distance."""
    feature_cols = ["mutual_contacts", "shared_channels", "distance_km"]
    both_directions = F.stack(F.lit(2), *PAIR_COLUMNS, *reversed(PAIR_COLUMNS)).alias(
        "user_id", "suggested_user"
    )
    sort_order = [
        F.desc("mutual_contacts"),
        F.desc("shared_channels"),
        "distance_km",
        "suggested_user",
    ]
    ranked = top_n_per_key(
        pairs.select(both_directions, *feature_cols), ["user_id"], sort_order, count
    )
    return ranked.select("user_id", "nth", "suggested_user", *feature_cols)


def compute_funnel(
    events: DataFrame, gazetteer: Gazetteer, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Count each zone's users and the pairs remaining after each filter. Pairs are attributed to user_left's zone."""
    positions = materialize(gazetteer.zone(user_points(events)))
    channel_pairs = nearby_co_subscribers(
        positions, edges.subscriptions(events), radius_km
    )
    flagged = channel_pairs.join(
        edges.contacts(events).withColumn("in_contact", F.lit(True)),
        PAIR_COLUMNS,
        "left",
    )
    stage_counts = (
        attach_positions(flagged, positions)
        .groupBy(F.col("left_zone_id").alias("zone_id"))
        .agg(
            F.count("*").alias("channel_pairs"),
            F.count_if(F.col("in_contact").isNull()).alias("recommended_pairs"),
        )
    )
    return (
        positions.groupBy("zone_id")
        .agg(F.count("*").alias("users"))
        .join(count_nearby_pairs_per_zone(positions, radius_km), "zone_id", "left")
        .join(stage_counts, "zone_id", "left")
        .fillna(0)
    )


def run_backtest(
    events: DataFrame,
    gazetteer: Gazetteer,
    cutoff: dt.date,
    radius_km: float = RADIUS_KM,
) -> DataFrame:
    """Count nearby non-contact pairs at the cutoff and how many messaged later, by zone and shares_channel.

    Most nearby pairs are non-contacts with no shared channel. This baseline group is never enumerated: its
    size is derived by subtracting contacts and co-subscribers from the total number of nearby pairs.
    """
    past_events = filter_dated_events(events, before=cutoff)
    positions = materialize(gazetteer.zone(user_points(past_events)))
    channel_pairs = nearby_co_subscribers(
        positions, edges.subscriptions(past_events), radius_km
    )
    pairs = channel_pairs.join(
        edges.first_contacts(filter_dated_events(events)), PAIR_COLUMNS, "full"
    )
    for side in ("left", "right"):
        pairs = lookup_join(pairs, _rename_for_side(positions, side), [f"user_{side}"])

    shares_channel = F.col("shared_channels").isNotNull()
    contacted_later = F.col("first_message") >= midnight(cutoff)
    no_prior_contact = F.col("first_message").isNull() | contacted_later
    pair_counts = (
        pairs.filter(
            haversine_km("left_lat", "left_lon", "right_lat", "right_lon") <= radius_km
        )
        .groupBy(F.col("left_zone_id").alias("zone_id"))
        .agg(
            F.count_if(no_prior_contact & shares_channel).alias("sharing"),
            F.count_if(no_prior_contact & shares_channel & contacted_later).alias(
                "sharing_talked"
            ),
            F.count_if(no_prior_contact & ~shares_channel & contacted_later).alias(
                "others_talked"
            ),
            F.count_if(~no_prior_contact | shares_channel).alias("not_others"),
        )
    )
    zone_counts = (
        count_nearby_pairs_per_zone(positions, radius_km)
        .join(pair_counts, "zone_id", "left")
        .fillna(0)
    )
    baseline_count = F.col("nearby_pairs") - F.col("not_others")
    unpivot_expr = F.stack(
        F.lit(2),
        F.lit(True),
        "sharing",
        "sharing_talked",
        F.lit(False),
        baseline_count,
        "others_talked",
    )
    unpivoted = zone_counts.select(
        "zone_id", unpivot_expr.alias("shares_channel", "pairs", "contacted_pairs")
    )
    return unpivoted.filter(F.col("pairs") > 0)


def _rename_for_side(users: DataFrame, side: str) -> DataFrame:
    return users.toDF(
        *[
            f"user_{side}" if name == "user_id" else f"{side}_{name}"
            for name in users.columns
        ]
    )
