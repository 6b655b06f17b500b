"""User erasure: a stored event log and its three marts, with support for deleting users on request."""

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.concurrency import run_concurrently
from trailmart.functions.events import unify_user_id
from trailmart.functions.times import day_of
from trailmart.operators.gazetteer import Gazetteer
from trailmart.operators.joins import lookup_join
from trailmart.plans.marts import builders
from trailmart.plans.marts.refresh import MART_SCHEMAS, control_totals
from trailmart.plans.social.edges import PAIR_COLUMNS, contacts
from trailmart.plans.zones.ledger import (
    MEASURES,
    build_activity_summary,
    resolve_zones,
    zone_weekly,
)
from trailmart.sources import files, scratch
from trailmart.sources.events import flatten_events
from trailmart.sources.manifest import Manifest
from trailmart.sources.schemas import RAW_EVENTS_SCHEMA, ZONE_MART_SCHEMA

# Event fields other than `user` that can hold a user id.
USER_ID_FIELDS = ("reaction_from", "subscription_user", "message_from", "message_to")
# The zone mart plus a weekly count of all event types, used to detect weeks that an erasure leaves empty.
ZONE_COUNTS = "zone_counts"
SCHEMAS = {
    "log": RAW_EVENTS_SCHEMA,
    **MART_SCHEMAS,
    ZONE_COUNTS: f"{ZONE_MART_SCHEMA}, events bigint",
}

LogTransform = Callable[[DataFrame], DataFrame]


class ErasableMarts:
    """The nested `log` and the `user`, `zone` and `friend` marts derived from it, updated atomically."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gazetteer: Gazetteer,
        run_time: dt.datetime,
    ):
        self._spark = spark
        self._path = path
        self._gazetteer = gazetteer
        self._run_time = run_time
        self._manifest = Manifest(spark, path, current=None)

    def store(self, raw_events: DataFrame) -> None:
        """Store a copy of the log and the marts built from it."""
        with scratch.scope(self._spark):
            user_mart = builders.user_mart(flatten_events(raw_events), self._gazetteer)
            self._publish(raw_events, user_mart, self._zone_counts, self._friend_mart)

    def erase(self, requests: DataFrame) -> list[str]:
        """Erase every user_id in `requests`, giving the same result as a full rebuild without those users.

        All four tables are updated in one commit. It is safe to rerun after an interruption or when no users are
        left to erase. Older versions written by this process are deleted. Versions from earlier runs must not be
        deleted here and are returned instead: the erasure is complete only once their owner deletes them.
        """
        with scratch.scope(self._spark):
            erased_users = scratch.materialize(
                requests.select("user_id").dropna().distinct()
            )
            id_columns = [
                F.col(f"event.{field}") for field in ("user", *USER_ID_FIELDS)
            ]
            if (
                _events_referencing_users(self.read("log"), erased_users, *id_columns)
                .select("event_id")
                .take(1)
            ):
                removed_events = scratch.materialize(
                    flatten_events(
                        _events_referencing_users(
                            self.read("log"), erased_users, unify_user_id()
                        )
                    )
                )
                self._publish(
                    erase_users_from_log(self.read("log"), erased_users),
                    # Each user mart row depends only on that user's own events.
                    self.read("user").join(erased_users, "user_id", "anti"),
                    lambda log: self._corrected_zone_counts(log, removed_events),
                    lambda log: self._corrected_friend_mart(
                        log, removed_events, erased_users
                    ),
                )
        self._manifest.remove_unused([self._manifest["current"]])
        return self._manifest.unused([self._manifest["current"]])

    def read(self, table: str) -> DataFrame:
        """Read the current version of one of the four tables."""
        return self._read(self._manifest["current"], table)

    def totals(self) -> DataFrame:
        """Return the marts' control totals and the log's row and user id counts as dataset, zone_id, row_count, total."""
        id_count = sum(F.count(f"event.{field}") for field in ("user", *USER_ID_FIELDS))
        log_totals = self.read("log").select(
            F.lit("log"), F.lit(None), F.count("*"), id_count
        )
        mart_totals = control_totals({mart: self.read(mart) for mart in MART_SCHEMAS})
        return mart_totals.withColumnRenamed("mart", "dataset").union(log_totals)

    def _folder(self, version: str, table: str) -> str:
        return f"{self._path}/{version}/{table}"

    def _read(self, version: str, table: str) -> DataFrame:
        return self._spark.read.schema(SCHEMAS[table]).parquet(
            self._folder(version, table)
        )

    def _publish(
        self,
        raw_events: DataFrame,
        user_mart: DataFrame,
        build_zone_counts: LogTransform,
        build_friend_mart: LogTransform,
    ) -> None:
        version = self._manifest.new_name()

        def write(table: str, df: DataFrame) -> DataFrame:
            df.write.parquet(self._folder(version, table))
            return self._read(version, table)

        log = write("log", raw_events)
        run_concurrently(
            self._spark,
            lambda: write("user", user_mart),
            lambda: write(
                "zone", write(ZONE_COUNTS, build_zone_counts(log)).drop("events")
            ),
            lambda: write("friend", build_friend_mart(log)),
        )
        self._manifest.commit(current=version)

    def _zone_counts(self, log: DataFrame) -> DataFrame:
        return builders.zone_mart(flatten_events(log), self._gazetteer, "events")

    def _friend_mart(self, log: DataFrame) -> DataFrame:
        return builders.friend_mart(
            flatten_events(log), self._gazetteer, self._run_time
        )

    def _corrected_zone_counts(
        self, remaining_log: DataFrame, removed_events: DataFrame
    ) -> DataFrame:
        """Subtract the erased users' contribution from the zone counts, which are additive across users.

        Recompute from the remaining log only if the stored counts are missing or conflicting event ids make that
        contribution ambiguous.
        """
        if not files.exists(
            self._spark, self._folder(self._manifest["current"], ZONE_COUNTS)
        ) or _has_conflicting_event_ids(removed_events):
            return self._zone_counts(remaining_log)
        removed_activity = resolve_zones(
            build_activity_summary(removed_events, self._gazetteer)
        )
        negated_counts = [(-F.col(name)).alias(name) for name in ("events", *MEASURES)]
        count_columns = ["events", *[f"week_{name}" for name in MEASURES]]
        stored_counts = self.read(ZONE_COUNTS).select(
            day_of("month"), "zone_id", day_of("week"), *count_columns
        )
        weekly_counts = zone_weekly(
            removed_activity.select("month", "zone_id", "week", *negated_counts).union(
                stored_counts
            )
        )
        return builders.attach_month_totals(
            weekly_counts.filter(F.col("events") > 0), "events"
        )

    def _corrected_friend_mart(
        self,
        remaining_log: DataFrame,
        removed_events: DataFrame,
        erased_users: DataFrame,
    ) -> DataFrame:
        """Drop pairs involving erased users. Other pairs stay valid, as their positions and channels are unchanged.

        However, a removed event may be the only message between two other users. Only those pairs are re-evaluated.
        """
        retained_pairs = _exclude_pairs_with_users(self.read("friend"), erased_users)
        affected_pairs = scratch.materialize(
            _exclude_pairs_with_users(contacts(removed_events), erased_users)
        )
        if not scratch.stored_rows(affected_pairs):
            return retained_pairs
        affected_users = affected_pairs.select(
            F.explode(F.array(*PAIR_COLUMNS)).alias("user_id")
        ).distinct()
        user_events = scratch.materialize(
            _events_referencing_users(
                remaining_log,
                affected_users,
                unify_user_id(),
                F.col("event.message_from"),
            )
        )
        return retained_pairs.unionByName(
            self._friend_mart(user_events).join(affected_pairs, PAIR_COLUMNS, "semi")
        )


def erase_users_from_log(raw_events: DataFrame, erased_users: DataFrame) -> DataFrame:
    """Drop the erased users' events from the nested log and null out their ids in all other events."""
    erasure_flags = scratch.materialize(
        erased_users.select("user_id", F.lit(True).alias("is_erased"))
    )

    def nullify_erased_ids(df: DataFrame, field: str) -> DataFrame:
        id_column = F.col(f"event.{field}")
        df = lookup_join(
            df.withColumn("user_id", id_column.cast("string")),
            erasure_flags,
            ["user_id"],
            "left",
            salt="event_id",
        )
        redacted_event = F.col("event").withField(
            field, F.when(F.col("is_erased").isNull(), id_column)
        )
        return df.withColumn("event", redacted_event).select(*raw_events.columns)

    retained_events = lookup_join(
        raw_events.withColumn("user_id", unify_user_id()),
        erasure_flags,
        ["user_id"],
        "anti",
        salt="event_id",
    )
    return functools.reduce(nullify_erased_ids, USER_ID_FIELDS, retained_events)


def compare_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the post-erasure totals alongside rows_before, filling values missing on either side with 0."""
    combined = before.select(
        "dataset", "zone_id", F.col("row_count").alias("rows_before")
    )
    combined = combined.unionByName(after, allowMissingColumns=True).fillna(0)
    return combined.groupBy("dataset", "zone_id").agg(
        *[F.sum(name).alias(name) for name in combined.columns[2:]]
    )


def _events_referencing_users(
    raw_events: DataFrame, users: DataFrame, *id_columns: Column
) -> DataFrame:
    """Return the nested events where any of `id_columns` matches one of `users`, with one row per matching column."""
    exploded = raw_events.withColumn(
        "user_id", F.explode(F.array(*[column.cast("string") for column in id_columns]))
    )
    return lookup_join(exploded, users, ["user_id"], "semi", salt="event_id").select(
        *raw_events.columns
    )


def _exclude_pairs_with_users(pairs: DataFrame, users: DataFrame) -> DataFrame:
    for user_column in PAIR_COLUMNS:
        pairs = pairs.join(users, F.col(user_column) == F.col("user_id"), "anti")
    return pairs


def _has_conflicting_event_ids(events: DataFrame) -> bool:
    """Check if a user has different events with the same id, which makes their order and zones nondeterministic."""
    distinct_events = events.select(
        "user_id", "event_id", "event_type", "datetime", "lat", "lon"
    ).distinct()
    return (
        not distinct_events.groupBy("user_id", "event_id")
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    )
