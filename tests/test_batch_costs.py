"""Test that small incremental batches scan only a fraction of the stored table and match a full rebuild."""

import datetime as dt
import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import worlds
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.conditions import track_rows_read
from tests.worlds import A, B, message, reaction
from trailmart.cli import DELIVERY_TABLES, LIVE_TABLES
from trailmart.concurrency import run_concurrently
from trailmart.dataset import Dataset
from trailmart.operators import timeline
from trailmart.plans.incremental.log import HISTORY_BATCH, EventLog, apply_deliveries
from trailmart.plans.marts.builders import build_user_profiles
from trailmart.plans.mobility import trails
from trailmart.sources import tables
from trailmart.sources.scratch import materialize

TABLES = DELIVERY_TABLES | {
    name: LIVE_TABLES[name]
    for name in ("routes", "sessions", "encounters", "registrations")
}
NUM_USERS = 30_000


@pytest.fixture(scope="module")
def shares_read(spark, two_cities, tmp_path_factory) -> dict:
    """Return a future per table with the fraction of stored rows read to apply one late-arriving message."""
    user_id = F.col("id") % NUM_USERS
    history_df = spark.range(4 * NUM_USERS, numPartitions=1).select(
        F.col("id").alias("event_id"),
        F.when(F.col("id") < NUM_USERS, "subscription")
        .otherwise("message")
        .alias("event_type"),
        (user_id % 200 / 10).alias("lat"),
        (F.floor(user_id / 200) / 10).alias("lon"),
        user_id.cast("string").alias("user_id"),
        F.timestamp_seconds(1_700_000_000 + 60 * F.col("id")).alias("datetime"),
        user_id.alias("message_from"),
        (user_id + 1).alias("message_to"),
        (user_id % 50).alias("subscription_channel"),
    )
    history_df = materialize(history_df)

    def measure_read_fraction(name: str, table_dir) -> float:
        table = TABLES[name](spark, str(table_dir), two_cities)
        table.apply(0, history_df)
        num_stored_rows = sum(
            pq.read_metadata(file).num_rows for file in table_dir.rglob("*.parquet")
        )
        with track_rows_read(spark) as rows_read:
            table.apply(
                1,
                worlds.make_flat_events_df(
                    spark, [message(7, "2024-01-01", B, event_id=-1)]
                ),
            )
        return rows_read() / num_stored_rows

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                measure_read_fraction, name, tmp_path_factory.mktemp(name)
            )
            for name in TABLES
        }


@pytest.mark.parametrize("name", TABLES)
def test_single_message_batch_reads_small_fraction_of_table(shares_read, name):
    assert 0 < shares_read[name].result() < 0.1


def test_incremental_updates_match_rebuild_when_stays_span_batches(
    spark, two_cities, tmp_path
):
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    timed_events = []
    for user_id in range(400):
        city = rng.choice([A, B])
        for hour in sorted(
            rng.sample(
                [
                    24 * day + hour
                    for day in (0, 13, 26, 39, 52)
                    for hour in (1, 2, 3, 4)
                ],
                8,
            )
        ):
            city = rng.choice([A, B]) if rng.random() < 0.35 else city
            event_time = str(start + dt.timedelta(hours=hour))
            timed_events.append(
                (
                    hour,
                    rng.choice([message, reaction])(
                        user_id, event_time, city, event_id=len(timed_events)
                    ),
                )
            )
    batches = [[], [], [], []]
    for hour, event in timed_events:
        batches[sum(hour > 24 * day + 2 for day in (13, 26, 52))].append(event)
    data_dir = worlds.write_dataset(
        tmp_path / "data", [event for _, event in timed_events]
    )

    def check_table(name: str, query_name: str) -> None:
        table = TABLES[name](spark, str(tmp_path / name), two_cities)
        for batch_id, events in enumerate(batches):
            table.apply(batch_id, worlds.make_flat_events_df(spark, events))
        assert_matches_sql(table.read(), query_name, data_dir)

    run_concurrently(
        spark,
        lambda: check_table("user-mart", "user_mart"),
        lambda: check_table("routes", "travel_routes"),
    )


def test_multiple_late_deliveries_scan_stored_events_once(
    spark, two_cities, tmp_path, monkeypatch
):
    start = dt.datetime(2024, 1, 1)
    days = [dt.date(2025, 5, day) for day in (1, 2, 3)]
    history = [
        message(n % 50, str(start + dt.timedelta(minutes=3 * n)), event_id=n)
        for n in range(40_000)
    ]
    history += [
        history[1],
        message(None, event_id=-1),
        message(60, None, B, event_id=-2),
    ]
    event_times = ["2024-03-10 12:00:00", "2024-01-20", "2024-02-15 08:00:00"]
    late_events = [
        (user_id, event_time, day)
        for day, event_time in zip(days, event_times)
        for user_id in (*range(0, 50, 10), 60, 70, None)
    ]
    late_events += [
        (1, None, days[0]),
        (2, "2024-06-01", days[0]),
        (2, "2024-05-01", days[2]),
    ]
    deliveries = [
        message(user_id, event_time, B, event_id=10**6 + n, date=day)
        for n, (user_id, event_time, day) in enumerate(late_events)
    ]
    data_dir = worlds.write_dataset(
        tmp_path / "data", history, deliveries=[*deliveries, deliveries[0]]
    )
    dataset = Dataset(spark, data_dir)
    table = TABLES["user-mart"](spark, str(tmp_path / "table"), two_cities)
    # Prevent page skipping, as late events for thousands of users would. Also force compaction between days.
    monkeypatch.setattr("trailmart.sources.clustering.ROWS_PER_PAGE", len(history))
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    table.apply(HISTORY_BATCH, dataset.events)

    with track_rows_read(spark) as rows_read:
        apply_deliveries(
            EventLog(dataset.raw_events, str(tmp_path / "log")),
            dataset.deliveries,
            table,
        )
    # Expect one scan of the event log's IDs and one of the stored events.
    assert rows_read() < 3 * len(history)
    assert_matches_sql(table.read(), "user_mart_upsert", data_dir)


def test_pruned_history_gives_same_mart_as_pending_events_arrive(spark):
    rng = random.Random(3)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for user_id in range(300):
        city = "A"
        move_prob = rng.choice([0.01, 0.03, 0.3])
        message_prob = rng.choice([0.02, 0.5])
        for step in sorted(rng.choices(range(300), k=150)):
            city = rng.choice("ABC") if rng.random() < move_prob else city
            event_time = (
                None
                if rng.random() < 0.03 or user_id < 5
                else start + dt.timedelta(hours=12 * step)
            )
            batch_id = rng.choices([0, 1, 2], [200, 1, 1])[0]
            row = (
                str(user_id),
                event_time,
                len(rows),
                rng.choice("ABC") if batch_id else city,
                "UTC",
                rng.random() < message_prob,
            )
            rows += [
                (*row, step // 100 if event_time and user_id % 3 == 0 else 0, batch_id)
            ] * rng.choice([1, 1, 1, 2])
    schema = "user_id string, datetime timestamp, event_id bigint, city_name string, city_clock string"
    events_df = materialize(
        spark.createDataFrame(
            rows,
            f"{schema}, is_message boolean, {timeline.SLICE_COLUMN} int, batch int",
        )
    )
    masked_df = events_df.withColumns(
        {
            name: F.when(F.col("batch") == 0, F.col(name))
            for name in events_df.columns[3:6]
        }
    )
    pruned_history_df = materialize(trails.outline(masked_df).filter("batch = 0"))
    assert pruned_history_df.count() < len(rows) / 2
    for batch_id in (0, 1, 2):
        arrived_df = events_df.filter(F.col("batch").between(1, batch_id))
        assert_same_rows(
            build_user_profiles(pruned_history_df.union(arrived_df)),
            build_user_profiles(events_df.filter(F.col("batch") <= batch_id)),
        )
