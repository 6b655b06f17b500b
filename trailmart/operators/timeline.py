"""Window operations over each user's timestamped events that never sort a skewed user's history in one task.

A window partitioned by user would send a service account, with its large share of the log, to a
single task. These operators partition by time slice instead: an ordinary user's whole history, or a
short range of a skewed user's. Only the first and last rows of each slice then go through a per-user window.

Inputs must have passed through `with_time_slice` and have the columns user_id, datetime and event_id.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from trailmart.functions.columns import ColumnOrName, column, reusable
from trailmart.functions.events import EVENT_ORDER, event_sort_key
from trailmart.functions.times import time_bucket
from trailmart.operators.joins import task_count
from trailmart.sources import scratch

SLICE_COLUMN = "time_slice"
COPIES_COLUMN = "copies"
SECONDS_PER_HOUR = 3600
# Approximate row count at which a user is treated as skewed.
MANY_ROWS = 5000
# A table known to have fewer rows than this multiple of MANY_ROWS fits in one task and is not sampled.
SKEWED_USERS_PER_TASK = 20
SAMPLE_FRACTION = 0.002
# Only the users with the most rows are sliced. Any other user has under 1/10,000 of the rows.
MAX_SKEWED_USERS = 10_000
SLICES_PER_TASK = 8
MAX_SLICES = 10_000


def with_time_slice(events: DataFrame) -> DataFrame:
    """Add each event's time slice. Slices are chosen from a small sample, which affects performance but never results.

    A skewed user's history is split by hour. If that would leave too many rows in one slice, as with a
    burst or a stuck clock, it is split at randomly sampled events instead, which costs more per row.

    Duplicates of an event always share a slice. If the sample shows heavy duplication, they are merged
    here; otherwise that shuffle is skipped, and the few duplicates end up adjacent within their slice.
    Either way, the `copies` column holds the number of input rows that each row represents.
    """
    if (
        scratch.is_materialized(events)
        and scratch.stored_rows(events) < SKEWED_USERS_PER_TASK * MANY_ROWS
    ):
        return events.withColumns({COPIES_COLUMN: F.lit(1), SLICE_COLUMN: F.lit(0)})
    sample = events.select("user_id", *EVENT_ORDER).sample(
        fraction=SAMPLE_FRACTION, seed=0
    )
    skew_threshold = MANY_ROWS * SAMPLE_FRACTION
    num_tasks = task_count(events.sparkSession)
    skewed_users = _find_skewed_users(sample, skew_threshold)
    slice_row_limit = max(
        skew_threshold, sum(user.rows for user in skewed_users) / num_tasks
    )
    if any(user.most_copies >= slice_row_limit for user in skewed_users):
        events = events.groupBy(*events.columns).agg(F.count("*").alias(COPIES_COLUMN))
    else:
        events = events.withColumn(COPIES_COLUMN, F.lit(1))
    is_skewed = F.col("user_id").isNull() | F.col("user_id").isin(
        [user.user_id for user in skewed_users]
    )
    if all(user.peak_hour < slice_row_limit for user in skewed_users):
        return events.withColumn(
            SLICE_COLUMN, F.when(is_skewed, time_bucket(SECONDS_PER_HOUR)).otherwise(0)
        )
    boundaries = _sample_slice_boundaries(
        sample, min(SLICES_PER_TASK * num_tasks, MAX_SLICES)
    )
    with_sort_key = events.withColumn("_sequence", F.when(is_skewed, event_sort_key()))
    return with_sort_key.withColumn(
        SLICE_COLUMN, _count_boundaries_before(F.col("_sequence"), boundaries)
    ).drop("_sequence")


@reusable
def within_slice(time_slice: ColumnOrName = SLICE_COLUMN) -> WindowSpec:
    """Return a window partitioned by user and time slice, in event order."""
    return Window.partitionBy("user_id", time_slice).orderBy(*EVENT_ORDER)


def cross_slice_window(is_boundary: Column) -> WindowSpec:
    """Return an ordered window over each user's boundary rows. Other rows stay in their slices to avoid a join back."""
    return within_slice(F.when(~is_boundary, F.col(SLICE_COLUMN)))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Drop duplicate events, as lag/lead and running totals require. A following window reuses the shuffle and sort."""
    return keep(events, changes_in_slice("event_id"))


def with_lag_lead(
    events: DataFrame,
    shifts: Mapping[str, tuple[str, int]],
    where: Column | None = None,
) -> DataFrame:
    """Add lag and lead columns over each user's events, with null where there is no event at the offset.

    `shifts` maps each new column to its source column and an offset: -1 is the previous event, 1 the next.
    `where` filters the result, early enough to keep the rejected rows out of the second shuffle.
    """
    max_offset = max(abs(offset) for _, offset in shifts.values())
    offsets = {offset for _, offset in shifts.values()} | {-max_offset, max_offset}
    cross_slice_flags = {offset: f"_leaves_{offset + max_offset}" for offset in offsets}

    def shift(source: str, offset: int, window: WindowSpec) -> Column:
        return (F.lead(source, offset) if offset > 0 else F.lag(source, -offset)).over(
            window
        )

    shifted = events.withColumns(
        {
            name: shift(source, offset, within_slice())
            for name, (source, offset) in shifts.items()
        }
        | {
            flag: shift("event_id", offset, within_slice()).isNull()
            for offset, flag in cross_slice_flags.items()
        }
    )
    is_boundary = F.col(cross_slice_flags[-max_offset]) | F.col(
        cross_slice_flags[max_offset]
    )
    cross_slice_exprs = {
        name: F.when(
            F.col(cross_slice_flags[offset]),
            shift(source, offset, cross_slice_window(is_boundary)),
        ).otherwise(F.col(name))
        for name, (source, offset) in shifts.items()
    }
    predicate = F.lit(True) if where is None else where
    return (
        shifted.filter(is_boundary | predicate)
        .withColumns(cross_slice_exprs)
        .filter(predicate)
        .drop(*cross_slice_flags.values())
    )


def with_previous(
    events: DataFrame, *columns: str, where: Column | None = None
) -> DataFrame:
    """Add the given columns from the user's previous event as previous_<column>."""
    return with_lag_lead(
        events, {f"previous_{name}": (name, -1) for name in columns}, where
    )


def changes_in_slice(value: ColumnOrName) -> Column:
    """Check whether a value differs from the previous event's in the slice. The first event is compared with null."""
    return ~F.lag(value).over(within_slice()).eqNullSafe(column(value))


def filter_run_starts(events: DataFrame, value_column: str, previous: str) -> DataFrame:
    """Keep each user's first event and those where a non-null column changes. `previous` names the prior value's column.

    Duplicate events never change the value, so they are dropped.
    """
    lagged = with_lag_lead(
        keep(events, changes_in_slice(value_column)), {previous: (value_column, -1)}
    )
    return lagged.filter(~F.col(previous).eqNullSafe(F.col(value_column)))


def with_running_total(events: DataFrame, name: str, amount: Column) -> DataFrame:
    """Add each user's running total of a non-null amount, including the current event."""
    slice_totals = events.withColumns(
        {
            "_local": F.sum(amount).over(
                within_slice().rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_closes": F.lead("event_id").over(within_slice()).isNull(),
        }
    )
    preceding_slices = cross_slice_window(F.col("_closes")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_offsets = slice_totals.withColumn(
        "_carry", F.when(F.col("_closes"), F.sum("_local").over(preceding_slices))
    )
    slice_offset = F.coalesce(
        F.max("_carry").over(Window.partitionBy("user_id", SLICE_COLUMN)), F.lit(0)
    )
    return with_offsets.select(
        *events.columns, (F.col("_local") + slice_offset).alias(name)
    )


def with_event_number(events: DataFrame, name: str) -> DataFrame:
    """Number each user's events from 1."""
    return with_running_total(events, name, F.lit(1))


def keep(events: DataFrame, condition: Column) -> DataFrame:
    """Filter by a condition that contains window functions."""
    return events.withColumn("_keep", condition).filter("_keep").drop("_keep")


def _find_skewed_users(sample: DataFrame, min_rows: float) -> list[Row]:
    """Return skewed users with their sampled row counts: in total, in the peak hour and for the most duplicated event."""
    return (
        sample.groupBy(
            "user_id", time_bucket(SECONDS_PER_HOUR).alias("hour"), "event_id"
        )
        .count()
        .groupBy("user_id", "hour")
        .agg(F.sum("count").alias("rows"), F.max("count").alias("copies"))
        .groupBy("user_id")
        .agg(
            F.sum("rows").alias("rows"),
            F.max("rows").alias("peak_hour"),
            F.max("copies").alias("most_copies"),
        )
        .filter(F.col("rows") >= min_rows)
        .orderBy(F.desc("rows"))
        .take(MAX_SKEWED_USERS)
    )


def _sample_slice_boundaries(sample: DataFrame, num_buckets: int) -> list[Decimal]:
    """Sample one event per hash bucket and return their sort keys in ascending order."""
    event_hash = F.xxhash64(*EVENT_ORDER)
    boundaries = sample.groupBy(F.pmod(event_hash, num_buckets)).agg(
        F.min_by(event_sort_key(), event_hash).alias("cut")
    )
    return sorted(row.cut for row in boundaries.collect())


def _count_boundaries_before(sequence: Column, boundaries: list[Decimal]) -> Column:
    """Count the boundaries below a sort key using binary search. Return 0 for null."""
    boundary_array = F.expr(
        f"CAST(array({', '.join(map(str, boundaries))}) AS array<decimal(38, 0)>)"
    )
    strides = F.lit([2**power for power in range(len(boundaries).bit_length(), -1, -1)])

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + stride - 1) < sequence, index + stride
        ).otherwise(index)

    return F.when(sequence.isNull(), 0).otherwise(
        F.aggregate(strides, F.lit(0), advance)
    )
