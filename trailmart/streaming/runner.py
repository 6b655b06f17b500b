"""Stream event files from a source directory into a live table."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trailmart.plans.incremental.log import IncrementalTable, bind_table_to_feed
from trailmart.sources import files, scratch
from trailmart.sources.events import flatten_events
from trailmart.sources.schemas import RAW_EVENTS_SCHEMA
from trailmart.sources.tables import KeyedTable


class StreamingAggregate:
    """A live table defined by a single aggregation. Spark's state store holds the state, and changed rows are upserted."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.path = path
        self._table = KeyedTable(spark, path, schema, keys)

    def aggregate(self, events: DataFrame) -> DataFrame:
        """Define the aggregation over a stream of flattened events."""
        raise NotImplementedError

    def apply(self, batch_id: int, updates: DataFrame) -> None:
        """Upsert the rows updated by a batch."""
        if self._table.has(batch_id):
            # The batch is being retried after a restart. The state store advances only if the batch is recomputed.
            updates.write.format("noop").mode("overwrite").save()
        else:
            self._table.upsert(batch_id, updates)

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._table.read()


def read_event_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the nested Parquet files arriving in a directory as a stream of flattened events."""
    # By default Spark silently skips files that are more than a week older than the newest one.
    reader = spark.readStream.schema(RAW_EVENTS_SCHEMA).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return flatten_events(reader.parquet(source_dir))


def start(
    events: DataFrame,
    table: IncrementalTable | StreamingAggregate,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start streaming into a table every `trigger_interval` or, if unset, until all available files are processed.

    After a restart Spark retries the unfinished batch with the same id, and tables skip batches they have
    already committed, so no data is lost or duplicated. A table is bound to the checkpoint that first wrote
    to it: with any other checkpoint, the query fails before it changes anything.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        stream_id = json.loads(files.read_text(spark, f"{checkpoint_dir}/metadata"))[
            "id"
        ]
        bind_table_to_feed(spark, table.path, f"the stream {stream_id}", batch_id)
        with scratch.scope(spark):
            table.apply(batch_id, batch_df)

    stream_df = (
        table.aggregate(events) if isinstance(table, StreamingAggregate) else events
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch).start()
