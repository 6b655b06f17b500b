"""Churn prediction for recently active users."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.functions.events import has_user
from trailmart.functions.times import day_of
from trailmart.plans.models.logistic import fit_logistic_regression
from trailmart.sources.events import filter_dated_events
from trailmart.sources.scratch import materialize

HORIZON = dt.timedelta(days=30)
FEATURES = ["days_silent", "days_last_week", "active_days", "days_ever", "days_known"]


def get_user_active_days(events: DataFrame) -> DataFrame:
    """Return the distinct (user_id, day) pairs across all event types."""
    return (
        filter_dated_events(events.filter(has_user()))
        .select("user_id", day_of().alias("day"))
        .distinct()
    )


def build_churn_features(user_days: DataFrame, cutoff: dt.date) -> DataFrame:
    """Build features and the churn label for users active within the horizon before the cutoff."""
    age_days = F.datediff(F.lit(cutoff), "day")
    past_age_days = F.when(age_days > 0, age_days)
    features = user_days.groupBy("user_id").agg(
        F.min(past_age_days).alias("days_silent"),
        F.count_if(past_age_days <= 7).alias("days_last_week"),
        F.count_if(past_age_days <= HORIZON.days).cast("int").alias("active_days"),
        F.count(past_age_days).alias("days_ever"),
        F.max(past_age_days).alias("days_known"),
        (~F.bool_or(age_days.between(1 - HORIZON.days, 0))).alias("churned"),
    )
    return features.filter(F.col("active_days") > 0)


def churn_scores(events: DataFrame, cutoff: dt.date) -> DataFrame:
    """Predict each recently active user's probability of having no events in the 30 days from the cutoff.

    The model is trained on a snapshot from one horizon earlier, whose labels are known by the cutoff.
    """
    user_days = materialize(get_user_active_days(events))
    score = fit_logistic_regression(
        build_churn_features(user_days, cutoff - HORIZON), FEATURES, "churned"
    )
    return build_churn_features(user_days, cutoff).select(
        "user_id", "active_days", score.alias("score"), "churned"
    )
