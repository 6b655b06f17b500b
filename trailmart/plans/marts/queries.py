"""Named queries that publish marts to new directories on shared storage."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from trailmart.dataset import Dataset
from trailmart.plans.marts import jobs, refresh
from trailmart.sources import scratch

# A fixed run time makes the named queries reproducible.
RUN_TIME = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
# Named queries run interactively, so retry failed marts after a short delay.
SHORT_RETRY_OPTIONS = {"retry_wait_seconds": 5}


def user_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the user mart: each user's current city, home city, route and local time."""
    dataset = Dataset(spark, data_dir)
    return jobs.publish_user_mart(
        spark,
        dataset.events_path,
        dataset.cities_path,
        scratch.new_scratch_path(spark, "user-mart"),
    )


def zone_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the zone mart: events and registrations per city, by week and by month."""
    dataset = Dataset(spark, data_dir)
    return jobs.publish_zone_mart(
        spark,
        dataset.events_path,
        dataset.cities_path,
        scratch.new_scratch_path(spark, "zone-mart"),
    )


def friend_recommendations(
    spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Publish the friend mart: pairs of users who share a channel, are within 1 km and never messaged each other."""
    dataset = Dataset(spark, data_dir)
    output_path = scratch.new_scratch_path(spark, "friend-mart")
    return jobs.publish_friend_mart(
        spark, dataset.events_path, dataset.cities_path, output_path, run_time=run_time
    )


def refresh_marts(
    spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Rebuild all three marts from the event log and the raw city file, and return control totals."""
    dataset = Dataset(spark, data_dir)
    return refresh.refresh_marts(
        spark, _paths(dataset, dataset.city_file_path), run_time, **SHORT_RETRY_OPTIONS
    )


def refresh_marts_sampled(
    spark: SparkSession, data_dir: str, sample: float = 0.1
) -> DataFrame:
    """Build all three marts from a random sample of events (default: 10%), and return control totals."""
    dataset = Dataset(spark, data_dir)
    return refresh.refresh_marts(
        spark,
        _paths(dataset, dataset.cities_path),
        RUN_TIME,
        sample,
        **SHORT_RETRY_OPTIONS,
    )


def refresh_marts_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh after the user mart, resume from its run record, and report which attempt published each mart."""
    dataset = Dataset(spark, data_dir)
    paths = _paths(dataset, dataset.cities_path)
    record_path = scratch.new_scratch_path(spark, "runs")
    refresh.MartRefresh(
        spark, paths, RUN_TIME, record_path=record_path, **SHORT_RETRY_OPTIONS
    ).run(skip=("zone", "friend"))
    resumed_refresh = refresh.MartRefresh(
        spark, paths, RUN_TIME, record_path=record_path, **SHORT_RETRY_OPTIONS
    )
    resumed_refresh.run()
    return resumed_refresh.report()


def _paths(dataset: Dataset, cities_path: str) -> refresh.RefreshPaths:
    marts_root = scratch.new_scratch_path(dataset.spark, "marts")
    return refresh.RefreshPaths(
        dataset.events_path,
        cities_path,
        f"{marts_root}/user",
        f"{marts_root}/zone",
        f"{marts_root}/friend",
    )
