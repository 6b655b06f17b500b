"""Data quality checks for the event log and the city file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.functions.events import EVENT_TYPES, has_user, unify_user_id
from trailmart.functions.geo import has_invalid_coordinates
from trailmart.functions.times import day_of, parse_event_time
from trailmart.session import changed_settings
from trailmart.sources.cities import read_city_file
from trailmart.sources.publish import staging_folder, promote_staged_folder, write_table

_ACCEPTED = "accepted"
# Unless a task may keep more files open than there are reasons, Spark first sorts all its rows by reason.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def rejection_reason() -> Column:
    """Return the reason a nested row is invalid for the marts, or null. A row missing both coordinates is valid."""
    return (
        F.when(F.col("event").isNull(), "no_body")
        .when(
            F.col("event_type").isNull() | ~F.col("event_type").isin(*EVENT_TYPES),
            "bad_type",
        )
        .when(unify_user_id().isNull(), "no_user")
        .when(parse_event_time("event.datetime").isNull(), "bad_time")
        .when(
            has_invalid_coordinates() & F.coalesce("lat", "lon").isNotNull(),
            "bad_point",
        )
    )


def quarantine(
    raw_events: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Write each nested row unchanged to the accepted or quarantine path, and return quarantined rows with a reason.

    The log is read once and written partitioned by reason, without a sort. The accepted partition is then renamed
    into place. Only rejected rows are copied, since the quarantine may be on another file system.
    """
    spark = raw_events.sparkSession
    checked_events = raw_events.withColumn(
        "reason", rejection_reason().otherwise(_ACCEPTED)
    )
    with staging_folder(spark, accepted_path) as staging_path:
        with changed_settings(spark, _CONCURRENT_WRITERS_CONF):
            checked_events.write.parquet(staging_path, partitionBy="reason")
        accepted_partition = f"{staging_path}/reason={_ACCEPTED}"
        # An empty append marks the partition as complete and makes it a readable table even if no row was accepted.
        raw_events.limit(0).write.parquet(accepted_partition, mode="append")
        rejected_events = (
            spark.read.schema(checked_events.schema)
            .parquet(staging_path)
            .filter(F.col("reason") != _ACCEPTED)
        )
        quarantined_events = write_table(rejected_events, quarantine_path)
        promote_staged_folder(spark, accepted_partition, accepted_path)
    return quarantined_events


def load_validated_cities(
    spark: SparkSession, path: str, quarantine_path: str
) -> DataFrame:
    """Return the valid rows of a city file and quarantine the rest, ignoring headers and blank lines."""
    city_file = read_city_file(spark, path)
    write_table(city_file.rejected, quarantine_path)
    return city_file.cities


def quality_by_day(events: DataFrame) -> DataFrame:
    """Count the rows per load date that are duplicated, late, or lack a user, a timestamp or valid coordinates.

    Rows are first counted per event id, which detects duplicates and spreads a skewed date across all tasks.
    """
    flags = {
        "no_user": ~has_user(),
        "undated": F.col("datetime").isNull(),
        "unlocated": has_invalid_coordinates(),
    }
    delay_days = F.greatest(F.datediff("date", day_of()), F.lit(0))
    event_counts = (
        events.withColumns(flags | {"delay": delay_days})
        .groupBy("date", "event_id", "delay", *flags)
        .count()
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return event_counts.groupBy(F.col("date").alias("load_date")).agg(
        F.sum("count").alias("row_count"),
        F.sum(F.col("count") - 1).alias("repeated_rows"),
        *[count_rows_where(F.col(flag)).alias(flag) for flag in flags],
        count_rows_where(F.col("delay") > 0).alias("late_rows"),
        F.max("delay").alias("max_delay_days"),
    )
