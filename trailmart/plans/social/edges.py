"""Edge lists for the subscription and contact graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.functions.columns import ordered_pair
from trailmart.functions.events import SUBSCRIPTION, has_user, is_direct_message
from trailmart.sources.events import filter_by_type

PAIR_COLUMNS = ["user_left", "user_right"]


def subscription_edges(events: DataFrame) -> DataFrame:
    """Return the subscription count and first subscription time per user and channel.

    There are no unsubscribe events, so every subscription stays active.
    """
    return (
        filter_by_type(events, SUBSCRIPTION)
        .filter(has_user() & F.col("subscription_channel").isNotNull())
        .groupBy("user_id", F.col("subscription_channel").alias("channel_id"))
        .agg(
            F.count_distinct("event_id").alias("subscriptions"),
            F.min("datetime").alias("first_subscribed"),
        )
    )


def subscriptions(events: DataFrame) -> DataFrame:
    """Return distinct (user_id, channel_id) pairs."""
    return subscription_edges(events).select("user_id", "channel_id")


def contact_pairs(events: DataFrame) -> DataFrame:
    """Aggregate direct messages per user pair into counts for each direction and first and last timestamps."""
    messages = (
        events.filter(is_direct_message())
        .select("event_id", "datetime", "message_from", "message_to")
        .distinct()
    )
    sent_by_left = F.col("message_from").cast("string") == F.col("user_left")
    return (
        messages.select("*", *ordered_pair("message_from", "message_to"))
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.count_if(sent_by_left).alias("sent_by_left"),
            F.count_if(~sent_by_left).alias("sent_by_right"),
            F.min("datetime").alias("first_message"),
            F.max("datetime").alias("last_message"),
        )
    )


def first_contacts(events: DataFrame) -> DataFrame:
    """Return each user pair with a direct message in either direction, and its earliest non-null timestamp."""
    pairs = events.filter(is_direct_message()).groupBy(
        *ordered_pair("message_from", "message_to")
    )
    return pairs.agg(F.min("datetime").alias("first_message"))


def contacts(events: DataFrame) -> DataFrame:
    """Return distinct (user_left, user_right) contact pairs."""
    return first_contacts(events).select(*PAIR_COLUMNS)


def build_contact_graph(events: DataFrame) -> DataFrame:
    """Return contacts as undirected edges between numeric ids, which join and shuffle faster than strings."""
    id_cols = ["message_from", "message_to"]
    return (
        events.filter(is_direct_message())
        .select(F.least(*id_cols), F.greatest(*id_cols))
        .toDF("src", "dst")
        .distinct()
    )
