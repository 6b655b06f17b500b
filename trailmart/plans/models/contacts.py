"""Link prediction: which recommended user pairs will exchange a direct message."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.concurrency import run_concurrently
from trailmart.functions.times import midnight
from trailmart.operators.joins import lookup_join
from trailmart.plans.models.churn import (
    HORIZON,
    build_churn_features,
    get_user_active_days,
)
from trailmart.plans.models.logistic import fit_logistic_regression
from trailmart.plans.places.positions import user_points
from trailmart.plans.social.edges import (
    PAIR_COLUMNS,
    first_contacts,
    subscription_edges,
)
from trailmart.plans.social.recommendations import build_candidate_pairs
from trailmart.sources.events import filter_dated_events
from trailmart.sources.scratch import materialize_all

FEATURES = [
    "distance_km",
    "shared_channels",
    "channel_affinity",
    "mutual_contacts",
    "fewer_days",
    "more_days",
]


def contact_scores(events: DataFrame, cutoff: dt.date) -> DataFrame:
    """Score the pairs recommended at the cutoff by their probability of a direct message in the next 30 days.

    The model is trained on the pairs recommended one horizon earlier, whose labels are known by the cutoff.
    """
    all_subscriptions = subscription_edges(events).drop("subscriptions")
    history = materialize_all(
        all_subscriptions, first_contacts(events), get_user_active_days(events)
    )
    score, pairs = run_concurrently(
        events.sparkSession,
        lambda: fit_logistic_regression(
            _build_pair_features(cutoff - HORIZON, events, *history),
            FEATURES,
            "contacted",
        ),
        lambda: _build_pair_features(cutoff, events, *history),
    )
    return pairs.select(*PAIR_COLUMNS, score.alias("score"), "contacted")


def _build_pair_features(
    cutoff: dt.date,
    events: DataFrame,
    all_subscriptions: DataFrame,
    contacts: DataFrame,
    user_days: DataFrame,
) -> DataFrame:
    """Build features and the label for the pairs recommended as of the start of the cutoff date."""
    subscriptions = all_subscriptions.filter(
        F.col("first_subscribed") < midnight(cutoff)
    ).select("user_id", "channel_id")
    # Adamic-Adar weighting: sharing a small channel is a stronger signal than sharing a large one.
    affinities = subscriptions.groupBy("channel_id").agg(
        (1 / F.log1p(F.count("*"))).alias("channel_affinity")
    )
    pairs = build_candidate_pairs(
        user_points(filter_dated_events(events, before=cutoff)),
        lookup_join(subscriptions, affinities, ["channel_id"]),
        contacts.filter(F.col("first_message") < midnight(cutoff)).select(
            *PAIR_COLUMNS
        ),
    )
    activity = build_churn_features(user_days, cutoff).select("user_id", "active_days")
    for side in ("left", "right"):
        user_col = f"user_{side}"
        days_col = f"{side}_days"
        pairs = pairs.join(activity.toDF(user_col, days_col), user_col, "left").fillna(
            0, days_col
        )
    contacted_pairs = contacts.filter(
        F.col("first_message") < midnight(cutoff + HORIZON)
    )
    return pairs.join(contacted_pairs, PAIR_COLUMNS, "left").withColumns(
        {
            "fewer_days": F.least("left_days", "right_days"),
            "more_days": F.greatest("left_days", "right_days"),
            "contacted": F.col("first_message").isNotNull(),
        }
    )
