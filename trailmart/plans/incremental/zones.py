"""Incremental updates to the zone mart from daily deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.functions.times import day_of
from trailmart.operators.gazetteer import Gazetteer
from trailmart.plans.marts.builders import attach_month_totals
from trailmart.plans.zones.ledger import (
    ACTIVITY_SUMMARY_SCHEMA,
    MEASURES,
    build_activity_summary,
    resolve_zones,
    zone_weekly,
)
from trailmart.sources.clustering import hash_bucket, collect_clusters
from trailmart.sources.schemas import ZONE_MART_SCHEMA
from trailmart.sources.tables import AppendTable, KeyedTable

COUNT_COLUMNS = ("events", *MEASURES)


class StoredZoneMart:
    """Incrementally maintained zone mart that matches a full rebuild after every batch.

    A new position moves a user's past reactions to another zone, and a late event can move their
    registration. Each batch therefore retracts its users' entire previous contribution and adds the new one.
    Both are computed from those users' stored activity summaries, without rereading the log.
    """

    def __init__(self, spark: SparkSession, path: str, gazetteer: Gazetteer):
        self.path, self._gazetteer = path, gazetteer
        self._ledger = AppendTable(
            spark, f"{path}/ledger", ACTIVITY_SUMMARY_SCHEMA, hash_bucket("user_id")
        )
        self._mart = KeyedTable(
            spark,
            f"{path}/mart",
            f"{ZONE_MART_SCHEMA}, events bigint",
            ["month", "zone_id", "week"],
        )

    def apply(self, batch_id: int, events: DataFrame) -> None:
        """Upsert the weeks changed by the batch, and delete those left without events."""
        if self._mart.has(batch_id):
            return
        new_activity = self._ledger.append(
            batch_id, build_activity_summary(events, self._gazetteer)
        )
        previous_activity = self._ledger.read(
            batch_id - 1, collect_clusters(new_activity, hash_bucket("user_id"))
        ).join(new_activity, "user_id", "semi")
        retractions = resolve_zones(previous_activity).withColumns(
            {name: -F.col(name) for name in COUNT_COLUMNS}
        )
        deltas = resolve_zones(previous_activity.unionByName(new_activity)).unionByName(
            retractions
        )
        mart = self._mart.read()
        count_columns = ["events", *[f"week_{name}" for name in MEASURES]]
        stored_counts = mart.select(
            day_of("month"), "zone_id", day_of("week"), *count_columns
        )
        weekly_counts = zone_weekly(
            deltas.select("month", "zone_id", "week", *COUNT_COLUMNS).union(
                stored_counts
            )
        )
        self._mart.replace(
            batch_id,
            mart,
            attach_month_totals(weekly_counts.filter(F.col("events") > 0), "events"),
        )

    def read(self) -> DataFrame:
        """Return the current mart."""
        return self._mart.read().drop("events")
