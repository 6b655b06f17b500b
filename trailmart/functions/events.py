"""Column expressions for flattened events: type predicates, user ids and ordering."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailmart.functions.columns import ColumnOrName, column, reusable
from trailmart.functions.geo import is_located

MESSAGE = "message"
REACTION = "reaction"
SUBSCRIPTION = "subscription"
EVENT_TYPES = (MESSAGE, REACTION, SUBSCRIPTION)

# Events are ordered by timestamp, nulls first, with the source event id as the tiebreaker.
EVENT_ORDER = ("datetime", "event_id")
_MIN_TIME_SENTINEL = -(10**17)


@reusable
def unify_user_id(body: ColumnOrName = "event") -> Column:
    """Coalesce the acting user's id from the event body. The source field varies, even within an event type."""
    body = column(body)
    return F.coalesce(
        body["user"],
        body["reaction_from"],
        body["subscription_user"],
        body["message_from"].cast("string"),
    )


@reusable
def is_type(event_type: str) -> Column:
    """True for exactly this event type; never null."""
    return F.col("event_type").eqNullSafe(event_type)


def has_user() -> Column:
    """True for an event with a non-null user id."""
    return F.col("user_id").isNotNull()


def is_located_message() -> Column:
    """True for a message with valid coordinates. These events determine a user's location."""
    return is_type(MESSAGE) & is_located()


def is_direct_message() -> Column:
    """True for a message from one user to another, as opposed to a channel post or a self-addressed message."""
    return is_type(MESSAGE) & (F.col("message_from") != F.col("message_to"))


@reusable
def in_event_order(*values: ColumnOrName) -> Column:
    """Build a struct that sorts in event order, so that `min` and `max` pick the earliest and latest event.

    Unlike a ranking window, these partially aggregate before the shuffle, reducing skew from very active users.
    """
    return F.struct(*EVENT_ORDER, *values)


def event_sort_key() -> Column:
    """Build a decimal key that sorts in event order: epoch microseconds, shifted left by 64 bits, plus the event id.

    Spark can use hash aggregation for a decimal, whereas a struct requires sort-based aggregation.
    """
    epoch_micros_sql = f"coalesce(unix_micros(datetime), {_MIN_TIME_SENTINEL})"
    return F.expr(f"CAST({epoch_micros_sql} AS decimal(18, 0)) * {2**64} + event_id")
