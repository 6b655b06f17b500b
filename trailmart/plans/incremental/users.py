"""Incremental per-user tables whose update cost is roughly proportional to the data a batch affects.

Each table stores only the event columns it needs, already parsed, geocoded and clustered by user. A
user's history is reread only when one of their events arrives late.
"""

import contextlib
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailmart.functions.events import EVENT_ORDER, MESSAGE
from trailmart.operators import timeline
from trailmart.operators.gazetteer import Gazetteer
from trailmart.operators.joins import lookup_join
from trailmart.plans.marts.builders import (
    last_local_time,
    latest_event_columns,
    select_user_mart_events,
)
from trailmart.plans.mobility.routes import continued_routes
from trailmart.plans.mobility.stays import compute_home_state
from trailmart.plans.mobility.trails import get_city_observations, outline
from trailmart.sources.clustering import Clusters, hash_bucket, collect_clusters
from trailmart.sources.events import filter_by_type
from trailmart.sources.schemas import USER_MART_SCHEMA
from trailmart.sources.scratch import materialize
from trailmart.sources.tables import AppendTable, KeyedTable

GEOCODED_EVENT_SCHEMA = (
    "user_id string, datetime timestamp, event_id bigint, city_name string"
)
PROFILE_SCHEMA = f"""
    {USER_MART_SCHEMA}, last_seen timestamp, last_arrival timestamp, earlier_home string,
    last_event struct<datetime: timestamp, event_id: bigint, city_clock: string>,
    last_message struct<datetime: timestamp, event_id: bigint, city_name: string>,
    open_stays array<struct<datetime: timestamp, city_name: string>>
"""


class UserSummaries:
    """One row per user summarizing their geocoded events, with the latest event time in `last_seen`.

    `summarize` receives a trail and the stored summaries. It extends a user's existing summary or builds a new one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        event_schema: str,
        summary_schema: str,
        summarize: Callable[[DataFrame, DataFrame], DataFrame],
    ):
        self._events = AppendTable(
            spark, f"{path}/events", event_schema, hash_bucket("user_id")
        )
        self._summaries = KeyedTable(
            spark, f"{path}/users", summary_schema, ["user_id"], hash_bucket("user_id")
        )
        self._summarize = summarize
        self._read_ahead: tuple[int, DataFrame] | None = None

    @contextlib.contextmanager
    def expecting(
        self, pending_events: DataFrame, prune_history: Callable[[DataFrame], DataFrame]
    ) -> Iterator[None]:
        """Prefetch stored events in one scan for a context that applies `pending_events` one `date` at a time.

        `prune_history` receives the time-sliced history of users with late-arriving events, plus a row with a null
        city for each of their pending events. It returns the rows that `summarize` needs.
        """
        pending_events = materialize(
            pending_events.select("user_id", *EVENT_ORDER, "date")
        )
        late_users = materialize(self._late_on_any_day(pending_events))
        last_batch_id = self._summaries.batches()[-1]
        if (late_buckets := collect_clusters(late_users, hash_bucket("user_id"))) != []:
            stored_events = self._events.read(last_batch_id, late_buckets)
            combined_events = stored_events.unionByName(
                pending_events.drop("date"), allowMissingColumns=True
            )
            trail = materialize(
                lookup_join(
                    combined_events, late_users, ["user_id"], "semi", salt="event_id"
                )
            )
            history = prune_history(timeline.with_time_slice(trail)).dropna(
                subset="city_name"
            )
            self._read_ahead = last_batch_id, materialize(
                history.select(*stored_events.columns)
            )
        try:
            yield
        finally:
            self._read_ahead = None

    def apply(self, batch_id: int, geocoded_events: DataFrame) -> None:
        """Extend the summaries of users whose events arrived in order, and rebuild those of users with late events."""
        if self._summaries.has(batch_id):
            return
        trail = new_events = self._events.append(batch_id, geocoded_events)
        summaries_to_extend = self._summaries.read(clusters=[])
        if self._summaries.batches():
            stored_summaries = self._summaries.read(
                clusters=collect_clusters(new_events, hash_bucket("user_id"))
            )
            affected_summaries = materialize(
                stored_summaries.join(
                    new_events.groupBy("user_id").agg(F.min("datetime").alias("since")),
                    "user_id",
                )
            )
            is_late = F.coalesce(F.col("since") <= F.col("last_seen"), F.lit(False))
            late_users = affected_summaries.filter(is_late).select("user_id")
            summaries_to_extend = affected_summaries.filter(~is_late)
            if (
                late_buckets := collect_clusters(late_users, hash_bucket("user_id"))
            ) != []:
                history = lookup_join(
                    self._events_before(batch_id, late_buckets),
                    late_users,
                    ["user_id"],
                    "semi",
                    salt="event_id",
                )
                trail = materialize(new_events.union(history))
        self._summaries.upsert(
            batch_id,
            self._summarize(timeline.with_time_slice(trail), summaries_to_extend),
        )

    def read(self) -> DataFrame:
        """Return the current summaries."""
        return self._summaries.read()

    def _late_on_any_day(self, pending_events: DataFrame) -> DataFrame:
        """Return existing users who, on any delivery date, have an event at or before their latest prior event time."""
        daily_ranges = pending_events.groupBy("user_id", "date").agg(
            F.min("datetime").alias("since"), F.max("datetime").alias("until")
        )
        prior_days_window = (
            Window.partitionBy("user_id")
            .orderBy("date")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        stored_summaries = self._summaries.read(
            clusters=collect_clusters(pending_events, hash_bucket("user_id"))
        )
        is_late = F.col("since") <= F.greatest(
            "last_seen", F.max("until").over(prior_days_window)
        )
        return (
            timeline.keep(daily_ranges.join(stored_summaries, "user_id"), is_late)
            .select("user_id")
            .distinct()
        )

    def _events_before(self, batch_id: int, clusters: Clusters) -> DataFrame:
        if self._read_ahead is None:
            return self._events.read(batch_id - 1, clusters)
        last_batch_id, history = self._read_ahead
        return history.union(
            self._events.read_between(last_batch_id, batch_id, clusters)
        )


class StoredUserMart:
    """Incrementally maintained user mart that matches a full rebuild after every batch."""

    def __init__(self, spark: SparkSession, path: str, gazetteer: Gazetteer):
        self.path, self._gazetteer = path, gazetteer
        event_schema = f"{GEOCODED_EVENT_SCHEMA}, city_clock string, is_message boolean"
        self._profiles = UserSummaries(
            spark, path, event_schema, PROFILE_SCHEMA, _update_profiles
        )

    def expecting(self, events: DataFrame) -> contextlib.AbstractContextManager[None]:
        """Return a context for applying these events one date at a time, reading history for late events only once."""
        return self._profiles.expecting(select_user_mart_events(events), outline)

    def apply(self, batch_id: int, events: DataFrame) -> None:
        """Upsert the rows of users who have a new event with coordinates."""
        self._profiles.apply(
            batch_id, self._gazetteer.tag(select_user_mart_events(events))
        )

    def read(self) -> DataFrame:
        """Return the current mart, excluding users who have a profile but no geocoded message yet."""
        return (
            self._profiles.read()
            .dropna(subset="act_city")
            .select(*StructType.fromDDL(USER_MART_SCHEMA).names)
        )


class StoredCityHistory:
    """SCD Type 2 history of each user's current city.

    Each run of consecutive messages in one city is a version, valid until the next begins. A late message may split
    a version and renumber later ones. It never reduces the version count, so no deletes are needed.
    """

    def __init__(self, spark: SparkSession, path: str, gazetteer: Gazetteer):
        self.path, self._gazetteer = path, gazetteer
        self._messages = AppendTable(
            spark, f"{path}/messages", GEOCODED_EVENT_SCHEMA, hash_bucket("user_id")
        )
        version_schema = f"{GEOCODED_EVENT_SCHEMA}, version bigint, valid_to timestamp"
        self._versions = KeyedTable(
            spark,
            f"{path}/versions",
            version_schema,
            ["user_id", "version"],
            hash_bucket("user_id"),
        )

    def apply(self, batch_id: int, events: DataFrame) -> None:
        """Upsert the versions of users who have a new message with a timestamp and coordinates."""
        if self._versions.has(batch_id):
            return
        new_messages = self._messages.append(
            batch_id,
            get_city_observations(filter_by_type(events, MESSAGE), self._gazetteer),
        )
        trail = timeline.with_time_slice(
            self._reopened_trail(new_messages)
            if self._versions.batches()
            else new_messages
        )
        versions = timeline.with_event_number(
            timeline.filter_run_starts(trail, "city_name", previous="from_city"),
            "version",
        )
        self._versions.upsert(
            batch_id, timeline.with_lag_lead(versions, {"valid_to": ("datetime", 1)})
        )

    def read(self) -> DataFrame:
        """Return all versions for all users."""
        return self._versions.read().select(
            "user_id",
            "version",
            F.col("city_name").alias("act_city"),
            F.col("datetime").alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )

    def _reopened_trail(self, new_messages: DataFrame) -> DataFrame:
        """For users with new messages, build a reduced trail that yields the same versions as their full trail.

        Nothing changes before a user's earliest new message, so stored versions replace the messages up to that point.
        """
        affected_users = materialize(
            new_messages.groupBy("user_id").agg(F.min("datetime").alias("since"))
        )
        buckets = collect_clusters(affected_users, hash_bucket("user_id"))
        is_unchanged = F.col("datetime") < F.col("since")
        stored_versions, stored_messages = (
            lookup_join(
                table.read(clusters=buckets).select(*new_messages.columns),
                affected_users,
                ["user_id"],
            )
            for table in (self._versions, self._messages)
        )
        return materialize(
            stored_versions.filter(is_unchanged)
            .union(stored_messages.filter(~is_unchanged))
            .drop("since")
        )


def _update_profiles(trail: DataFrame, before: DataFrame) -> DataFrame:
    observations = trail.select("user_id", "datetime", "city_name").dropna(
        subset="datetime"
    )
    home_state = compute_home_state(
        observations.union(before.select("user_id", F.inline("open_stays")))
    )
    act_city = F.col("last_message.city_name")
    previous_home = F.col("before.earlier_home")
    return (
        continued_routes(trail, before, **latest_event_columns())
        .join(home_state, "user_id", "left")
        .withColumns(
            {
                "act_city": act_city,
                "home_city": F.coalesce("home_city", previous_home, act_city),
                "earlier_home": F.coalesce("earlier_home", previous_home),
                "local_time": last_local_time(),
            }
        )
    )
