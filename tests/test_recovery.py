"""Test that incremental and streaming tables recover from failures before and after a commit."""

import datetime as dt
import functools
import os
import threading

import pyarrow.parquet as pq
import pytest

from tests import worlds
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.worlds import NOWHERE, A, B, message, reaction, subscription
from trailmart.cli import DELIVERY_TABLES, LIVE_TABLES
from trailmart.concurrency import run_concurrently
from trailmart.dataset import Dataset
from trailmart.plans.incremental.friends import StoredRecommendations
from trailmart.plans.incremental.log import EventLog, apply_deliveries
from trailmart.plans.incremental.rezone import ZonedEvents
from trailmart.sources import files
from trailmart.streaming import replay, runner

NEAR_BORDER = (0.0, 0.499)
OVER_BORDER = (0.0, 0.501)
FIRST_BATCH = [
    message(1, "2025-01-10 10:00:00", A, event_id=1),
    message(1, "2025-01-10 10:50:00", A, event_id=2),
    reaction(2, "2025-02-03", event_id=3),
    *[
        message(user, "2025-03-01 12:00:00", NEAR_BORDER, event_id=10 + user)
        for user in (2, 3, 4)
    ],
    *[subscription(user, 7, "2025-03-01", event_id=20 + user) for user in (2, 3, 4)],
]
# These events merge two sessions, split a route, move a registration, empty a week in zone A and change every pair.
SECOND_BATCH = [
    FIRST_BATCH[0],
    message(1, "2025-01-10 10:25:00", B, event_id=31),
    reaction(3, "2024-12-31", B, event_id=32),
    message(2, "2025-03-01 12:10:00", OVER_BORDER, event_id=33),
    message(4, None, NOWHERE, to=3, event_id=34),
    message(5, "2025-03-01 12:10:01", NEAR_BORDER, event_id=35),
    subscription(5, 7, None, event_id=36),
]
DELIVERY_ROWS = [row | {"date": dt.date(2025, 5, 1)} for row in SECOND_BATCH]
# Reference SQL for each table's final state. A single table uses few cores, so all are checked concurrently.
DELIVERY_STATEMENTS = {
    "user-mart": "user_mart_upsert",
    "zone-mart": "zone_mart_upsert",
    "city-history": "current_city_history",
}
STREAM_STATEMENTS = {
    "events": "stream_enrich_events",
    "zone-counts": "stream_zone_counts",
    "current-city": "stream_current_city",
    "routes": "stream_travel_routes",
    "registrations": "stream_registrations",
    "sessions": "stream_user_sessions",
    "encounters": "stream_encounters",
    "recommendations": "stream_friend_recommendations",
}


@pytest.fixture
def until_it_survives(monkeypatch):
    """Retry a job until it succeeds, failing every commit twice: just before the write and just after."""
    write_text = files.write_text
    lock = threading.Lock()
    calls = []

    def failing_write_text(spark, path, text):
        with lock:
            calls.append(path)
            is_retry = calls.count(path) % 2 == 0
        if is_retry:
            write_text(spark, path, text)
        raise OSError("made-up outage")

    def run_with_retries(job) -> None:
        monkeypatch.setattr(files, "write_text", failing_write_text)
        for failure_count in range(40):
            try:
                job()
            except Exception as error:
                assert "made-up outage" in str(error)
            else:
                assert failure_count
                return
        pytest.fail("the job made no progress")

    return run_with_retries


def test_deliveries_recover_from_commit_failures(spark, tmp_path, until_it_survives):
    data_dir = worlds.write_dataset(
        tmp_path / "data", FIRST_BATCH, deliveries=DELIVERY_ROWS
    )
    dataset = Dataset(spark, data_dir)

    def check_recovery(table_name: str, query_name: str) -> None:
        base_dir = tmp_path / table_name
        table = DELIVERY_TABLES[table_name](
            spark, str(base_dir / "table"), dataset.gazetteer
        )

        def run_job() -> None:
            apply_deliveries(
                EventLog(dataset.raw_events, str(base_dir / "log")),
                dataset.deliveries,
                table,
            )

        until_it_survives(run_job)
        assert_matches_sql(table.read(), query_name, data_dir)
        paths_before_rerun = set(base_dir.rglob("*"))
        run_job()
        assert set(base_dir.rglob("*")) == paths_before_rerun

    run_concurrently(
        spark,
        *[
            functools.partial(check_recovery, *case)
            for case in DELIVERY_STATEMENTS.items()
        ],
    )


def test_new_table_is_backfilled_from_stored_log(spark, tmp_path):
    data_dir = worlds.write_dataset(
        tmp_path / "data", FIRST_BATCH, deliveries=DELIVERY_ROWS
    )
    dataset = Dataset(spark, data_dir)
    log = EventLog(dataset.raw_events, str(tmp_path / "log"))
    apply_deliveries(log, dataset.deliveries)
    table = DELIVERY_TABLES["user-mart"](
        spark, str(tmp_path / "table"), dataset.gazetteer
    )
    apply_deliveries(log, dataset.deliveries.limit(0), table)
    assert_matches_sql(table.read(), "user_mart_upsert", data_dir)


def test_streams_recover_from_commit_failures(
    spark, tmp_path, two_cities, until_it_survives
):
    data_dir = worlds.write_dataset(tmp_path / "data", FIRST_BATCH + SECOND_BATCH)

    def check_recovery(table_name: str, query_name: str) -> None:
        base_dir = tmp_path / table_name
        table = LIVE_TABLES[table_name](spark, str(base_dir / "table"), two_cities)
        (base_dir / "inbox").mkdir(parents=True)

        def run_job() -> None:
            events = runner.read_event_stream(spark, str(base_dir / "inbox"))
            runner.start(events, table, str(base_dir / "checkpoint")).awaitTermination()

        for batch_id, rows in enumerate([FIRST_BATCH, SECOND_BATCH]):
            pq.write_table(
                worlds.event_table(rows), base_dir / "inbox" / f"{batch_id}.parquet"
            )
            until_it_survives(run_job)
        assert_matches_sql(table.read(), query_name, data_dir)

    run_concurrently(
        spark,
        *[
            functools.partial(check_recovery, *case)
            for case in STREAM_STATEMENTS.items()
        ],
    )


def test_stream_reads_late_file_with_old_modification_time(spark, tmp_path, two_cities):
    table = LIVE_TABLES["events"](spark, str(tmp_path / "table"), two_cities)
    (tmp_path / "inbox").mkdir()
    for event_id, modified_at in enumerate([1_700_000_000, 1_600_000_000]):
        file_path = tmp_path / "inbox" / f"{event_id}.parquet"
        pq.write_table(worlds.event_table([message(1, event_id=event_id)]), file_path)
        os.utime(file_path, (modified_at, modified_at))
        events = runner.read_event_stream(spark, str(tmp_path / "inbox"))
        runner.start(events, table, str(tmp_path / "checkpoint")).awaitTermination()
    assert table.read().count() == 2


def test_multi_file_log_is_replayed_without_copying(
    spark, tmp_path, two_cities, monkeypatch
):
    (tmp_path / "log").mkdir()
    for index in range(3):
        pq.write_table(
            worlds.event_table(FIRST_BATCH[index::3]),
            tmp_path / "log" / f"{index}.parquet",
        )
    monkeypatch.delattr(replay, "_split_into_files")
    table = LIVE_TABLES["events"](spark, str(tmp_path / "table"), two_cities)
    assert replay.replay(spark, str(tmp_path / "log"), table).count() == len(
        FIRST_BATCH
    )


def test_mismatched_table_and_checkpoint_are_rejected(spark, tmp_path, two_cities):
    def run_stream(table_name: str, checkpoint: str):
        table = LIVE_TABLES["events"](spark, str(tmp_path / table_name), two_cities)
        events = runner.read_event_stream(spark, str(tmp_path / "inbox"))
        runner.start(events, table, str(tmp_path / checkpoint)).awaitTermination()
        return table

    (tmp_path / "inbox").mkdir()
    pq.write_table(worlds.event_table(FIRST_BATCH), tmp_path / "inbox" / "0.parquet")
    run_stream("table", "checkpoint")
    pq.write_table(
        worlds.event_table(SECOND_BATCH[1:]), tmp_path / "inbox" / "1.parquet"
    )
    for mismatched_pair in (("table", "new-checkpoint"), ("new-table", "checkpoint")):
        with pytest.raises(Exception, match="was filled by"):
            run_stream(*mismatched_pair)
    assert run_stream("table", "checkpoint").read().count() == len(
        FIRST_BATCH + SECOND_BATCH[1:]
    )


def test_rezone_updates_stored_city_of_exactly_the_returned_events(
    spark, tmp_path, two_cities
):
    table = ZonedEvents(spark, str(tmp_path))
    table.store(
        worlds.make_flat_events_df(
            spark, [message(1, point=point) for point in (A, NEAR_BORDER, B, NOWHERE)]
        ),
        two_cities,
    )
    changed_df = table.rezone(
        1, worlds.gazetteer(spark, [("A", *A, None), ("B", 0.0, 0.8, "UTC")])
    )
    assert_same_rows(changed_df, [(2, "1", "A", "B")])
    stored_df = ZonedEvents(spark, str(tmp_path)).read().select("event_id", "city_name")
    assert_same_rows(stored_df, [(1, "A"), (2, "B"), (3, "B"), (4, None)])


def test_changelog_captures_diff_between_old_and_new_recommendations(
    spark, tmp_path, two_cities
):
    recommendations = StoredRecommendations(spark, str(tmp_path), two_cities)
    recommendations.apply(0, worlds.make_flat_events_df(spark, FIRST_BATCH))
    assert_same_rows(
        recommendations.read(), [("2", "3", "A"), ("2", "4", "A"), ("3", "4", "A")]
    )
    for batch_id in (1, 1, 2):
        recommendations.apply(batch_id, worlds.make_flat_events_df(spark, SECOND_BATCH))
    assert_same_rows(
        recommendations.changes(1),
        [
            ("2", "3", "rezoned", "A", "B"),
            ("2", "4", "rezoned", "A", "B"),
            ("3", "4", "withdrawn", "A", None),
            ("2", "5", "added", None, "B"),
            ("3", "5", "added", None, "A"),
            ("4", "5", "added", None, "A"),
        ],
    )
    assert collect_rows(recommendations.changes(2)) == []
    expected = [
        ("2", "3", "B"),
        ("2", "4", "B"),
        ("2", "5", "B"),
        ("3", "5", "A"),
        ("4", "5", "A"),
    ]
    assert_same_rows(recommendations.read(), expected)
