"""Named queries that load and validate the inputs."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.dataset import Dataset
from trailmart.plans.ingest import quality
from trailmart.sources import events, scratch
from trailmart.sources.publish import write_table


def read_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually maintained city file, quarantining lines that cannot be used for geocoding."""
    quarantine_path = scratch.new_scratch_path(spark, "rejected-cities")
    return quality.load_validated_cities(
        spark, Dataset(spark, data_dir).city_file_path, quarantine_path
    )


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the nested log as a flat table with a single user column and a parsed timestamp."""
    return write_table(
        Dataset(spark, data_dir).events, scratch.new_scratch_path(spark, "flat-events")
    )


def sample_events(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Draw a reproducible random sample of the log for trial runs."""
    sample = events.sample_events(Dataset(spark, data_dir).raw_events, fraction, seed)
    return events.flatten_events(sample).select(
        "event_id", "event_type", "user_id", "datetime"
    )


def assign_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a unique surrogate id to every row, including duplicates."""
    events_with_ids = events.assign_event_id(
        Dataset(spark, data_dir).events, "surrogate_id"
    )
    return events_with_ids.select("surrogate_id", "event_id", "event_type", "user_id")


def quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the log into accepted and quarantined rows, and return the latter with their rejection reason."""
    base_path = scratch.new_scratch_path(spark, "validation")
    rejected_events = quality.quarantine(
        Dataset(spark, data_dir).raw_events,
        f"{base_path}/accepted",
        f"{base_path}/quarantine",
    )
    return rejected_events.select("event_id", "date", "reason")


def event_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late and incomplete rows per load date."""
    return quality.quality_by_day(Dataset(spark, data_dir).events)
