"""The live table of events enriched with their nearest city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.operators.gazetteer import Gazetteer
from trailmart.operators.joins import exclude_existing_keys
from trailmart.plans.places.tagging import nearest_city
from trailmart.sources.scratch import materialize
from trailmart.sources.tables import AppendTable

ENRICHED_EVENT_SCHEMA = """
    event_id bigint, event_type string, user_id string, datetime timestamp, city_name string, local_time timestamp_ntz
"""


class EnrichedEvents:
    """Events with their nearest city and local time, deduplicated regardless of how late duplicates arrive.

    Each batch is deduplicated against the table itself. Streaming deduplication without a watermark would
    hold a second copy of every id in the state store, and send all duplicates of an event to one task.
    """

    def __init__(self, spark: SparkSession, path: str, gazetteer: Gazetteer):
        self.path, self._gazetteer = path, gazetteer
        self._table = AppendTable(spark, path, ENRICHED_EVENT_SCHEMA)

    def apply(self, batch_id: int, events: DataFrame) -> None:
        """Enrich and append the events that are not already in the table."""
        if self._table.has(batch_id):
            return
        distinct_events = materialize(
            events.select(
                "event_id", "event_type", "user_id", "datetime", "lat", "lon"
            ).distinct()
        )
        # Ids increase with arrival order, so this range filter usually lets Parquet skip most earlier batches.
        min_id, max_id = distinct_events.agg(
            F.min("event_id"), F.max("event_id")
        ).first()
        stored_events = self._table.read().filter(
            F.col("event_id").between(F.lit(min_id), F.lit(max_id))
        )
        self._table.append(
            batch_id,
            nearest_city(
                exclude_existing_keys(distinct_events, stored_events, ["event_id"]),
                self._gazetteer,
            ),
        )

    def read(self) -> DataFrame:
        """Return all events ingested so far."""
        return self._table.read()
