"""The stored event log, and the loop that applies each day's new events to its derived tables."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.operators.joins import exclude_existing_keys
from trailmart.operators.ranking import first_per_key
from trailmart.sources import scratch
from trailmart.sources.events import flatten_events
from trailmart.sources.manifest import Manifest
from trailmart.sources.schemas import RAW_EVENTS_SCHEMA
from trailmart.sources.tables import AppendTable

HISTORY_BATCH = 0


class IncrementalTable(Protocol):
    """A stored table that is updated incrementally from numbered batches of flattened events."""

    path: str

    def apply(self, batch_id: int, events: DataFrame) -> None:
        """Apply a batch. Must be idempotent, including when retried after an interruption."""

    def read(self) -> DataFrame:
        """Return the result of all batches applied so far."""


@runtime_checkable
class SupportsPrefetch(Protocol):
    """An incremental table that saves work by prefetching data for several delivery days at once."""

    def expecting(self, events: DataFrame) -> AbstractContextManager[None]:
        """Return a context in which exactly these flattened events are applied, one `date` per batch, oldest first."""


def bind_table_to_feed(
    spark: SparkSession, path: str, feed: str, batch_id: int
) -> None:
    """Bind a table to the feed that assigns its batch ids, and reject any other feed.

    Another feed would restart at 0, and the table would skip its batches as already applied. A feed that is
    past its first batch cannot populate a new table either.
    """
    manifest = Manifest(spark, f"{path}/_feed", feed=None)
    if manifest["feed"] is None and batch_id == HISTORY_BATCH:
        manifest.commit(feed=feed)
    elif manifest["feed"] != feed:
        raise ValueError(
            f"the table {path} was filled by {manifest['feed'] or 'nothing so far'}, not by {feed}"
        )


def get_new_events(deliveries: DataFrame, log: DataFrame) -> DataFrame:
    """Return the earliest delivered row for each event id not in the log. Replays are skipped regardless of content."""
    deduplicated = scratch.materialize(
        first_per_key(deliveries, ["event_id"], ["date"])
    )
    return scratch.materialize(exclude_existing_keys(deduplicated, log, ["event_id"]))


class EventLog:
    """The nested event log: its history plus one stored batch per delivery day, with ids such as 20250501.

    The history is read in place unless `copy_history` is set, which makes the log self-contained.
    """

    def __init__(self, history: DataFrame, path: str, copy_history: bool = False):
        self._stored = AppendTable(history.sparkSession, path, RAW_EVENTS_SCHEMA)
        self.history = (
            self._stored.append(HISTORY_BATCH, history) if copy_history else history
        )

    def read(self) -> DataFrame:
        """Return all rows of the log."""
        return (
            self._stored.read()
            if self._stored.has(HISTORY_BATCH)
            else self.history.unionByName(self._stored.read())
        )

    def deliver(
        self, deliveries: DataFrame, prefetch: Callable[[DataFrame], None] | None = None
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield the batch id and new rows of every delivery day, oldest first, storing each new day as it is reached.

        Each day is delivered in full, so an already stored day is yielded unchanged. The log's ids are scanned once
        for all new days. If there are several, `prefetch` is called with their new rows just before the first.
        """
        stored_batches = set(self._stored.batches()) - {HISTORY_BATCH}
        dates_by_batch = {
            int(f"{row.date:%Y%m%d}"): row.date
            for row in deliveries.select("date").distinct().collect()
        }
        pending = {
            batch_id: day
            for batch_id, day in dates_by_batch.items()
            if batch_id not in stored_batches
        }
        new_events = get_new_events(
            deliveries.filter(F.col("date").isin(list(pending.values()))), self.read()
        )
        for batch_id in sorted(stored_batches | pending.keys()):
            if prefetch and len(pending) > 1 and batch_id == min(pending):
                prefetch(new_events)
            if batch_id in pending:
                self._stored.append(
                    batch_id, new_events.filter(F.col("date") == pending[batch_id])
                )
            yield batch_id, self._stored.read_batch(batch_id)


def apply_deliveries(
    log: EventLog, deliveries: DataFrame, *tables: IncrementalTable
) -> None:
    """Merge deliveries into the log and the tables, backfilling any table that is new or behind."""
    for table in tables:
        bind_table_to_feed(
            deliveries.sparkSession, table.path, "daily deliveries", HISTORY_BATCH
        )
    with scratch.scope(deliveries.sparkSession), ExitStack() as stack:

        def prefetch(pending_events: DataFrame) -> None:
            for table in tables:
                if isinstance(table, SupportsPrefetch):
                    stack.enter_context(table.expecting(flatten_events(pending_events)))

        for batch_id, batch_events in itertools.chain(
            [(HISTORY_BATCH, log.history)], log.deliver(deliveries, prefetch)
        ):
            for table in tables:
                table.apply(batch_id, flatten_events(batch_events))
