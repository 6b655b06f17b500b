"""Named queries that build a stored table from the log and then update it incrementally."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.dataset import Dataset
from trailmart.operators.gazetteer import Gazetteer
from trailmart.plans.incremental.compaction import (
    TARGET_FILE_BYTES,
    CompactedLog,
    summarize_log,
)
from trailmart.plans.incremental.erasure import ErasableMarts, compare_totals
from trailmart.plans.incremental.friends import StoredRecommendations
from trailmart.plans.incremental.log import (
    HISTORY_BATCH,
    EventLog,
    apply_deliveries,
    get_new_events,
)
from trailmart.plans.incremental.rezone import ZonedEvents
from trailmart.plans.incremental.users import StoredCityHistory, StoredUserMart
from trailmart.plans.incremental.zones import StoredZoneMart
from trailmart.plans.marts.queries import RUN_TIME
from trailmart.sources import scratch
from trailmart.sources.cities import read_city_file
from trailmart.sources.events import flatten_events


def merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily deliveries into the stored log, adding late-arriving events and skipping replays."""
    dataset = Dataset(spark, data_dir)
    log = EventLog(
        dataset.raw_events, scratch.new_scratch_path(spark, "log"), copy_history=True
    )
    apply_deliveries(log, dataset.deliveries)
    return flatten_events(log.read()).select(
        "event_id", "date", "event_type", "user_id", "datetime"
    )


def user_mart_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored user mart by upserting the users affected by each delivery."""
    return _update_incremental_table(Dataset(spark, data_dir), StoredUserMart)


def zone_mart_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored zone mart, restating past weeks when a delivery changes them."""
    return _update_incremental_table(Dataset(spark, data_dir), StoredZoneMart)


def current_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an SCD Type 2 history of each user's current city, corrected for late-arriving messages."""
    return _update_incremental_table(Dataset(spark, data_dir), StoredCityHistory)


def friend_recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all deliveries as one batch and return the recommendations added, withdrawn or rezoned."""
    dataset = Dataset(spark, data_dir)
    recommendations = StoredRecommendations(
        spark, scratch.new_scratch_path(spark, "recommendations"), dataset.gazetteer
    )
    recommendations.apply(HISTORY_BATCH, dataset.events)
    recommendations.apply(
        HISTORY_BATCH + 1,
        flatten_events(get_new_events(dataset.deliveries, dataset.raw_events)),
    )
    return recommendations.changes(HISTORY_BATCH + 1)


def rezone_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and retag the events whose nearest city changes in the next version of the city dictionary."""
    dataset = Dataset(spark, data_dir)
    zoned_events = ZonedEvents(spark, scratch.new_scratch_path(spark, "zoned-events"))
    zoned_events.store(dataset.events, dataset.gazetteer)
    return zoned_events.rezone(
        1, Gazetteer(read_city_file(spark, dataset.city_file_path).cities)
    )


def compact_event_log(
    spark: SparkSession, data_dir: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the log's daily loads by event month and type, and return a summary of the result."""
    log = CompactedLog(spark, scratch.new_scratch_path(spark, "compacted-log"))
    log.load(Dataset(spark, data_dir).raw_events)
    log.compact(file_bytes)
    return summarize_log(flatten_events(log.read()))


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply user erasure requests to the stored log and marts, and report totals before and after."""
    dataset = Dataset(spark, data_dir)
    marts = ErasableMarts(
        spark,
        scratch.new_scratch_path(spark, "erasable-marts"),
        dataset.gazetteer,
        RUN_TIME,
    )
    marts.store(dataset.raw_events)
    totals_before = scratch.materialize(marts.totals())
    marts.erase(dataset.erasures)
    return compare_totals(totals_before, marts.totals())


def _update_incremental_table(dataset: Dataset, table_class: type) -> DataFrame:
    base_path = scratch.new_scratch_path(dataset.spark, "deliveries")
    table = table_class(dataset.spark, f"{base_path}/table", dataset.gazetteer)
    apply_deliveries(
        EventLog(dataset.raw_events, f"{base_path}/log"), dataset.deliveries, table
    )
    return table.read()
