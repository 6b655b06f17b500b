"""A persisted event log whose daily loads are compacted into partitions by event month and type."""

import datetime as dt
import functools
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.functions.events import EVENT_TYPES
from trailmart.functions.times import day_of, start_of_month, parse_event_time
from trailmart.operators.joins import lookup_join, task_count
from trailmart.sources import files, scratch
from trailmart.sources.manifest import Manifest
from trailmart.sources.schemas import RAW_EVENTS_SCHEMA

TARGET_FILE_BYTES = 256 * 2**20
UNDATED_MONTH = 0
_COLUMNS = "event_id", "event_type", "lat", "lon", "date", "event"


class CompactedLog:
    """Nested event log that preserves every row and value. Readers see each row exactly once, even if a write is interrupted."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._manifest = Manifest(spark, path, loads=[], compacted=[])

    def load(self, raw_events: DataFrame) -> None:
        """Append raw events, with one load partition per `date`."""
        name = self._manifest.new_name()
        by_day = raw_events.select(
            *_COLUMNS, F.unix_date("date").alias("load_day")
        ).hint("rebalance", "load_day")
        by_day.write.parquet(f"{self._path}/{name}", partitionBy="load_day")
        self._manifest.commit(loads=[*self._manifest["loads"], name])

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> list[str]:
        """Compact any pending loads into files of up to about `target_file_bytes`, partitioned by month and type.

        Superseded directories written by this process are deleted. Those from earlier runs are left in place and returned.
        """
        if loads := self._manifest["loads"]:
            name = self._manifest.new_name()
            total_bytes = sum(
                files.size_in_bytes(self._spark, f"{self._path}/{load}")
                for load in loads
            )
            with scratch.scope(self._spark):
                _write_files(
                    self._loaded(),
                    total_bytes / target_file_bytes,
                    f"{self._path}/{name}",
                )
            self._manifest.commit(
                loads=[], compacted=[*self._manifest["compacted"], name]
            )
        self._manifest.remove_unused(self._manifest["compacted"])
        return self._manifest.unused(self._manifest["compacted"])

    def read(
        self, month: dt.date | None = None, event_type: str | None = None
    ) -> DataFrame:
        """Read the log, optionally filtered by month and event type, with partition pruning on compacted data."""
        compacted = self._open(self._manifest["compacted"], "month int, kind string")
        df = compacted.unionByName(self._loaded())
        if month:
            df = df.filter(F.col("month") == 100 * month.year + month.month)
        if event_type is not None:
            df = df.filter(
                (F.col("kind") == _type_partition(F.lit(event_type)))
                & (F.col("event_type") == event_type)
            )
        return df.select(*_COLUMNS)

    def _loaded(self) -> DataFrame:
        """Read the rows pending compaction and add the partition columns `month` (e.g. 202504) and `kind`."""
        df = self._open(self._manifest["loads"], "load_day int")
        df = df.withColumn("day", day_of(parse_event_time("event.datetime")))
        month = F.coalesce(100 * F.year("day") + F.month("day"), F.lit(UNDATED_MONTH))
        return df.select(
            *_COLUMNS,
            month.alias("month"),
            _type_partition(F.col("event_type")).alias("kind"),
        )

    def _open(self, names: list[str], partition_columns: str) -> DataFrame:
        reader = self._spark.read.schema(f"{RAW_EVENTS_SCHEMA}, {partition_columns}")
        tables = [reader.parquet(f"{self._path}/{name}") for name in names]
        return (
            functools.reduce(DataFrame.unionByName, tables)
            if tables
            else reader.parquet()
        )


def summarize_log(events: DataFrame) -> DataFrame:
    """Return the row count, distinct events, distinct load dates (including null) and time range per month and type."""
    time_range = F.min("datetime").alias("first_time"), F.max("datetime").alias(
        "last_time"
    )
    return events.groupBy(start_of_month(day_of()).alias("month"), "event_type").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("event_id").alias("events"),
        F.size(F.collect_set(F.struct("date"))).cast("long").alias("loads"),
        *time_range,
    )


def _type_partition(event_type: Column) -> Column:
    """Return the partition value for an event type. Unknown types share one partition, since they can be arbitrary strings."""
    return F.when(event_type.isin(*EVENT_TYPES), event_type).otherwise("other")


def _write_files(df: DataFrame, num_files: float, path: str) -> None:
    """Write data that would fill `num_files` files, spreading each (month, kind) partition evenly over its share."""
    partition_counts = scratch.materialize(df.groupBy("month", "kind").count())
    total_rows = partition_counts.agg(F.sum("count")).first()[0]
    rows_per_file = math.ceil(total_rows / num_files) if total_rows else 1
    salted = df.withColumn("number", F.xxhash64(F.monotonically_increasing_id()))
    output_df = lookup_join(salted, partition_counts, ["month", "kind"], salt="number")
    file_index = F.pmod("number", F.ceil(F.col("count") / rows_per_file))
    output_df = output_df.repartition(
        max(task_count(df.sparkSession), int(num_files)), "month", "kind", file_index
    )
    writer = output_df.select(*df.columns).write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.parquet(path, partitionBy=["month", "kind"])
