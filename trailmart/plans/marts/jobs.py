"""Jobs that read their input paths and overwrite a single mart's output directory."""

import datetime as dt
import functools
import logging
import random
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trailmart.operators.gazetteer import Gazetteer
from trailmart.plans.marts import builders
from trailmart.sources import scratch
from trailmart.sources.cities import read_cities
from trailmart.sources.events import (
    assign_event_id,
    flatten_events,
    read_events,
    sample_events,
)
from trailmart.sources.publish import require_disjoint_paths, write_table

log = logging.getLogger(__name__)

Builder = Callable[[DataFrame, Gazetteer], DataFrame]


def load_inputs(
    spark: SparkSession,
    events_path: str,
    cities_path: str,
    sample: float,
    seed: int | None = None,
) -> tuple[DataFrame, Gazetteer]:
    """Load the flattened event log, optionally sampled, and the gazetteer from a Parquet table or raw city file.

    Without a seed, each run draws a new sample and logs its seed for reproducibility. If the log has no event_id
    column, surrogate IDs are assigned. Samples and surrogate IDs are materialized so every scan sees the same rows.
    """
    if sample < 1:
        seed = random.randrange(2**31) if seed is None else seed
        log.info("Sampling %s of the events with seed %d", sample, seed)
    raw_events = sample_events(read_events(spark, events_path), sample, seed)
    if "event_id" not in spark.read.parquet(events_path).columns:
        raw_events = scratch.materialize(assign_event_id(raw_events))
    elif sample < 1:
        raw_events = scratch.materialize(raw_events)
    return flatten_events(raw_events), Gazetteer(read_cities(spark, cities_path))


def publish_user_mart(
    spark: SparkSession,
    events_path: str,
    cities_path: str,
    output_path: str,
    sample: float = 1.0,
    seed: int | None = None,
) -> DataFrame:
    """Overwrite the user mart and return the published table."""
    return _publish(
        spark, builders.user_mart, events_path, cities_path, output_path, sample, seed
    )


def publish_zone_mart(
    spark: SparkSession,
    events_path: str,
    cities_path: str,
    output_path: str,
    sample: float = 1.0,
    seed: int | None = None,
) -> DataFrame:
    """Overwrite the zone mart and return the published table."""
    return _publish(
        spark, builders.zone_mart, events_path, cities_path, output_path, sample, seed
    )


def publish_friend_mart(
    spark: SparkSession,
    events_path: str,
    cities_path: str,
    output_path: str,
    sample: float = 1.0,
    run_time: dt.datetime | None = None,
    seed: int | None = None,
) -> DataFrame:
    """Overwrite the friend mart, timestamped with `run_time` (default: now), and return the published table."""
    build = functools.partial(builders.friend_mart, run_time=run_time)
    return _publish(spark, build, events_path, cities_path, output_path, sample, seed)


def _publish(
    spark: SparkSession,
    build: Builder,
    events_path: str,
    cities_path: str,
    output_path: str,
    sample: float,
    seed: int | None,
) -> DataFrame:
    log.info("Building %s from %s (sample %s)", output_path, events_path, sample)
    try:
        require_disjoint_paths(spark, [events_path, cities_path], [output_path])
        with scratch.scope(spark):
            published = write_table(
                build(*load_inputs(spark, events_path, cities_path, sample, seed)),
                output_path,
            )
    except Exception:
        log.exception("Could not publish %s", output_path)
        raise
    log.info("Published %s", output_path)
    return published
