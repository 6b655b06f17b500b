"""Estimates from mergeable sketches. Only the sketches are shuffled, never the underlying events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.functions.events import has_user, is_located_message
from trailmart.functions.geo import is_located
from trailmart.functions.times import day_of
from trailmart.operators.gazetteer import Gazetteer
from trailmart.operators.joins import lookup_join, task_count
from trailmart.sources.scratch import materialize

# HyperLogLog with 2^12 registers: about 2 KB at most, and a standard error of 1.6%.
HLL_PRECISION = 12
# Quantiles have a relative rank error of at most 1/2000.
QUANTILE_ACCURACY = 2000
# Counters per frequent-items sketch; keeps the count error below 0.1% of the rows.
TRACKED_SENDERS = 4096
# Number of channel sketches that one task merges for a single user.
SKETCHES_PER_TASK = 10_000


def estimate_rolling_active_users(observations: DataFrame, days: int = 28) -> DataFrame:
    """Estimate each city's distinct users over a rolling window of `days` days, for each day it has activity."""
    daily_sketches = observations.groupBy(
        F.col("city_name").alias("zone_id"), day_of().alias("seen_on")
    ).agg(F.hll_sketch_agg(_user_hash(), HLL_PRECISION).alias("sketch"))
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy("zone_id", F.date_add("seen_on", "age").alias("event_date"))
        .agg(
            F.min("age").alias("age"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(f"users_{days}d"),
        )
        .filter(F.col("age") == 0)
        .drop("age")
    )


def estimate_zone_radius(events: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the distance between each zone's events and its city."""
    quantiles = {"median_km": 0.5, "p90_km": 0.9, "p99_km": 0.99}
    estimates = F.percentile_approx(
        "city_km", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        gazetteer.tag(events.filter(is_located()))
        .groupBy(F.col("city_name").alias("zone_id"))
        .agg(F.count("*").alias("event_count"), estimates.alias("km"))
        .select(
            "zone_id",
            "event_count",
            *[F.col("km")[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def find_heavy_senders(
    events: DataFrame, gazetteer: Gazetteer, min_share: float = 0.015
) -> DataFrame:
    """Find users whose estimated share of a city's geolocated messages is at least `min_share`."""
    top_senders = F.expr(
        f"approx_top_k(user_id, {int(2 / min_share)}, {max(TRACKED_SENDERS, int(20 / min_share))})"
    )
    return (
        gazetteer.zone(events.filter(is_located_message() & has_user()))
        .groupBy("zone_id")
        .agg(top_senders.alias("top"), F.count("*").alias("zone_messages"))
        .select(
            "zone_id", F.inline("top").alias("user_id", "messages"), "zone_messages"
        )
        .filter(F.col("messages") >= min_share * F.col("zone_messages"))
    )


def estimate_co_subscriber_reach(subscriptions: DataFrame) -> DataFrame:
    """Estimate how many other users share a channel with each user by merging their channels' sketches and subtracting one."""
    subscriptions = materialize(subscriptions)
    channel_sketches = subscriptions.groupBy("channel_id").agg(
        F.hll_sketch_agg(_user_hash(), HLL_PRECISION).alias("sketch")
    )
    channel_counts = subscriptions.groupBy("user_id").agg(
        F.count("*").alias("channels")
    )
    # Sketches are large. Repartition by user before joining them so they can be merged without another shuffle.
    num_salts = F.ceil(F.col("channels") / SKETCHES_PER_TASK)
    salted = (
        lookup_join(subscriptions, channel_counts, ["user_id"])
        .withColumn("part", F.pmod(F.xxhash64("channel_id"), num_salts))
        .repartition(task_count(subscriptions.sparkSession), "user_id", "part")
    )
    merged = lookup_join(salted, channel_sketches, ["channel_id"]).groupBy(
        "user_id", "channels", "part"
    )
    merged = merged.agg(F.hll_union_agg("sketch").alias("sketch")).drop("part")
    skewed_users = (
        merged.filter(num_salts > 1)
        .groupBy("user_id", "channels")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    co_subscribers = F.greatest(F.hll_sketch_estimate("sketch") - 1, F.lit(0))
    return (
        merged.filter(num_salts == 1)
        .union(skewed_users)
        .select("user_id", "channels", co_subscribers.alias("co_subscribers"))
    )


def _user_hash():
    """Hash user_id, because Spark's sketches skip empty strings and an empty string is a valid user id."""
    return F.xxhash64("user_id")
