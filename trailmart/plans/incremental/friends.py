"""Incrementally maintained friend recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.concurrency import run_concurrently
from trailmart.functions.events import in_event_order
from trailmart.operators.gazetteer import Gazetteer
from trailmart.operators.joins import exclude_existing_keys
from trailmart.operators.proximity import CELL_COLUMNS, Grid
from trailmart.plans.places.positions import POSITION_SCHEMA, last_message_position
from trailmart.plans.social import edges
from trailmart.plans.social.edges import PAIR_COLUMNS
from trailmart.plans.social.nearby import RADIUS_KM
from trailmart.plans.social.recommendations import (
    attach_positions,
    exclude_contacts,
    nearby_co_subscribers,
)
from trailmart.sources.clustering import Clusters, hash_bucket, collect_clusters
from trailmart.sources.scratch import materialize
from trailmart.sources.tables import DELETED_COLUMN, AppendTable, KeyedTable

PAIR_SCHEMA = "user_left string, user_right string"
CELL_USER_SCHEMA = "cell_row bigint, cell_column bigint, user_id string"
# Cells one radius wide fit the search circle closely, so few users outside it are read.
GRID = Grid(RADIUS_KM, cell_size=1.0)


class StoredRecommendations:
    """Recommended pairs with the zone of user_left, plus a changelog for each batch.

    Positions, subscriptions and contacts are bucketed by user, and a spatial index maps grid cells to users. A
    batch reads only the rows of users who moved or subscribed, and of users near them. Batches may arrive
    out of event-time order and may contain duplicate events.
    """

    def __init__(self, spark: SparkSession, path: str, gazetteer: Gazetteer):
        self.path, self._gazetteer = path, gazetteer
        user_bucket = hash_bucket("user_id")
        left_user_bucket = hash_bucket("user_left")
        zoned_position_schema = f"{POSITION_SCHEMA}, zone_id string"
        self._positions = KeyedTable(
            spark, f"{path}/positions", zoned_position_schema, ["user_id"], user_bucket
        )
        self._residents = KeyedTable(
            spark,
            f"{path}/residents",
            CELL_USER_SCHEMA,
            [*CELL_COLUMNS, "user_id"],
            hash_bucket(*CELL_COLUMNS),
        )
        self._subscriptions = AppendTable(
            spark,
            f"{path}/subscriptions",
            "user_id string, channel_id bigint",
            user_bucket,
        )
        self._contacts = AppendTable(
            spark, f"{path}/contacts", PAIR_SCHEMA, left_user_bucket
        )
        self._changes = AppendTable(
            spark,
            f"{path}/changes",
            f"{PAIR_SCHEMA}, change_type string, old_zone_id string, new_zone_id string",
        )
        self._pairs = KeyedTable(
            spark,
            f"{path}/pairs",
            f"{PAIR_SCHEMA}, zone_id string",
            PAIR_COLUMNS,
            left_user_bucket,
        )

    def apply(self, batch_id: int, events: DataFrame) -> None:
        """Write the batch's changelog and merge it into the pairs table."""
        if self._pairs.has(batch_id):
            return
        active_buckets = (
            collect_clusters(events, hash_bucket("user_id"))
            if self._pairs.batches()
            else None
        )
        existing_subscriptions = self._subscriptions.read(batch_id - 1, active_buckets)
        updated_positions, new_subscriptions, new_contacts = run_concurrently(
            events.sparkSession,
            lambda: self._update_positions(batch_id, events, active_buckets),
            lambda: self._subscriptions.append(
                batch_id,
                exclude_existing_keys(
                    edges.subscriptions(events),
                    existing_subscriptions,
                    existing_subscriptions.columns,
                ),
            ),
            lambda: self._contacts.append(batch_id, edges.contacts(events)),
        )
        changed_users = updated_positions.select("user_id").union(
            new_subscriptions.select("user_id")
        )
        affected_buckets = (
            None
            if active_buckets is None
            else self._concerned(batch_id, changed_users, new_contacts, active_buckets)
        )
        changes = self._changes.append(
            batch_id,
            self._find_changes(batch_id, changed_users, new_contacts, affected_buckets),
        )
        is_deleted = (F.col("change_type") == "withdrawn").alias(DELETED_COLUMN)
        self._pairs.merge(
            batch_id,
            changes.select(
                *PAIR_COLUMNS, F.col("new_zone_id").alias("zone_id"), is_deleted
            ),
        )

    def read(self) -> DataFrame:
        """Return the current recommended pairs."""
        return self._pairs.read()

    def changes(self, batch_id: int) -> DataFrame:
        """Return the pairs that a batch added, withdrew or rezoned, with their old and new zones."""
        return self._changes.read_batch(batch_id)

    def _update_positions(
        self, batch_id: int, events: DataFrame, active_buckets: Clusters
    ) -> DataFrame:
        """Upsert and return the positions changed by the batch."""
        previous_positions = self._positions.read(batch_id - 1, active_buckets)
        stored_order_keys = previous_positions.select(
            "user_id", in_event_order().alias("stored")
        )
        candidates = last_message_position(events).join(
            stored_order_keys, "user_id", "left"
        )
        newer_positions = candidates.filter(
            F.col("stored").isNull() | (in_event_order() > F.col("stored"))
        )
        self._positions.upsert(batch_id, self._gazetteer.zone(newer_positions))
        updated_positions = self._positions.upserted_in(batch_id)
        self._residents.replace(
            batch_id,
            GRID.place(previous_positions.join(updated_positions, "user_id", "semi")),
            GRID.place(updated_positions),
        )
        return updated_positions

    def _concerned(
        self,
        batch_id: int,
        changed_users: DataFrame,
        new_contacts: DataFrame,
        active_buckets: Clusters,
    ) -> Clusters:
        """Return the buckets of all users whose pairs may change.

        These are new contacts and users near a changed user's old or new position.
        """
        positions = self._positions.read(batch_id - 1, active_buckets).union(
            self._positions.upserted_in(batch_id)
        )
        cells = GRID.cover(
            positions.join(changed_users, "user_id", "semi").select("lat", "lon")
        )
        neighbours = self._residents.read(
            batch_id, collect_clusters(cells, hash_bucket(*CELL_COLUMNS))
        )
        return collect_clusters(
            neighbours.select("user_id").union(new_contacts.select("user_left")),
            hash_bucket("user_id"),
        )

    def _find_changes(
        self,
        batch_id: int,
        changed_users: DataFrame,
        new_contacts: DataFrame,
        affected_buckets: Clusters,
    ) -> DataFrame:
        positions = materialize(self._positions.read(batch_id, affected_buckets))
        nearby_pairs = nearby_co_subscribers(
            positions,
            self._subscriptions.read(batch_id, affected_buckets),
            involving=changed_users,
        )
        new_pairs = attach_positions(
            exclude_contacts(
                nearby_pairs, self._contacts.read(batch_id, affected_buckets)
            ),
            positions,
        )

        stored_pairs = self._pairs.read(batch_id - 1, affected_buckets)
        old_pairs = (
            stored_pairs.join(new_contacts, PAIR_COLUMNS, "semi")
            .unionByName(
                stored_pairs.join(changed_users.toDF("user_left"), "user_left", "semi")
            )
            .unionByName(
                stored_pairs.join(
                    changed_users.toDF("user_right"), "user_right", "semi"
                )
            )
            .distinct()
        )
        old_zone = F.col("zone_id")
        new_zone = F.col("left_zone_id")
        change_type = (
            F.when(old_zone.isNull(), "added")
            .when(new_zone.isNull(), "withdrawn")
            .otherwise("rezoned")
        )
        return (
            old_pairs.join(new_pairs, PAIR_COLUMNS, "full")
            .filter(~old_zone.eqNullSafe(new_zone))
            .select(
                *PAIR_COLUMNS,
                change_type.alias("change_type"),
                old_zone.alias("old_zone_id"),
                new_zone.alias("new_zone_id"),
            )
        )
