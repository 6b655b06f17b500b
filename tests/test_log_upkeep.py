"""Tests for event log compaction and for user erasure from the log and the marts."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import worlds
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.conditions import track_rows_read, track_rows_shuffled
from tests.worlds import A, B, message, reaction, subscription
from trailmart.plans.incremental.compaction import CompactedLog
from trailmart.plans.incremental.erasure import ErasableMarts
from trailmart.plans.marts import builders
from trailmart.plans.marts.queries import RUN_TIME
from trailmart.sources import files, manifest


def interrupt_job_at(monkeypatch, method_name: str, job) -> None:
    """Run a job and simulate an outage on its first call to the given Manifest method."""

    def simulate_outage(*args, **kwargs):
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up outage"):
        patch.setattr(manifest.Manifest, method_name, simulate_outage)
        job()


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_compaction_preserves_rows_across_failures_and_enables_data_skipping(
    spark, tmp_path, monkeypatch
):
    dates = [None, dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    rows = [
        message(n, f"2024-0{1 + n % 2}-15", date=dates[n % 3], event_id=n)
        for n in range(600)
    ]
    rows += [
        rows[0],
        reaction(1, "junk", (float("nan"), None)),
        worlds.event(" a/b=", None, A) | {"event": None},
    ]
    raw_df = worlds.make_raw_events_df(spark, rows)
    log = CompactedLog(spark, str(tmp_path))
    log.load(raw_df)
    original_files = list_data_files(tmp_path)
    assert len(original_files) == len(dates)

    target_file_bytes = files.size_in_bytes(spark, str(tmp_path)) // 4
    for method_name in ("commit", "remove_unused"):
        interrupt_job_at(
            monkeypatch, method_name, lambda: log.compact(target_file_bytes)
        )
        assert_same_rows(CompactedLog(spark, str(tmp_path)).read(), raw_df)
    assert log.compact() == []
    compacted_files = list_data_files(tmp_path)
    assert (
        not compacted_files & original_files
        and 100 < max(pq.read_metadata(file).num_rows for file in compacted_files) < 160
    )
    with track_rows_read(spark) as rows_read:
        assert len(collect_rows(log.read(dt.date(2024, 2, 1), "message"))) == 300
    assert rows_read() == 300
    log.compact()
    assert list_data_files(tmp_path) == compacted_files


def test_erasure_matches_full_rebuild_and_purges_user_id(
    spark, two_cities, tmp_path, monkeypatch
):
    erased_id = 987654321
    retained_rows = [
        message(1, event_id=1),
        message(2, event_id=2),
        *[subscription(n, 5, event_id=2 + n) for n in (1, 2)],
    ]
    retained_rows += [
        reaction(" 1", event_id=5),
        worlds.event(None, None, A, event_id=6) | {"event": None},
    ]
    # The last event belongs to the erased user, but it is also what makes users 1 and 2 contacts.
    erased_rows = [
        message(erased_id, "2023-06-01", B, event_id=7),
        worlds.event("message", None, A, 8, user=str(erased_id)),
    ]
    erased_rows[-1]["event"] |= {"message_from": 1, "message_to": 2}
    marts = ErasableMarts(spark, str(tmp_path / "store"), two_cities, RUN_TIME)
    marts.store(
        worlds.make_raw_events_df(
            spark, [*retained_rows, *erased_rows, message(1, to=erased_id, event_id=9)]
        )
    )
    requests_df = spark.sql(
        f"SELECT explode(array('{erased_id}', '{erased_id}', '01', NULL)) AS user_id"
    )

    interrupt_job_at(monkeypatch, "commit", lambda: marts.erase(requests_df))
    assert marts.read("user").count() == 3 and marts.read("friend").count() == 0
    assert marts.erase(requests_df) == []
    expected_rows = [*retained_rows, message(1, event_id=9)]
    assert_same_rows(marts.read("log"), worlds.make_raw_events_df(spark, expected_rows))
    reference_dir = worlds.write_dataset(tmp_path / "data", expected_rows)
    for mart, statement in {
        "user": "user_mart",
        "zone": "zone_mart",
        "friend": "friend_recommendations",
    }.items():
        assert_matches_sql(marts.read(mart), statement, reference_dir)
    remaining_files = list_data_files(tmp_path / "store")
    assert not any(
        str(erased_id) in str(pq.read_table(file).to_pylist())
        for file in remaining_files
    )

    (tmp_path / "store" / "from-an-earlier-run").mkdir()
    assert marts.erase(requests_df) == [str(tmp_path / "store" / "from-an-earlier-run")]
    assert list_data_files(tmp_path / "store") == remaining_files


def make_erasure_requests(spark, *user_ids):
    return spark.range(1).select(
        F.explode(F.lit([str(user_id) for user_id in user_ids])).alias("user_id")
    )


def test_erasure_updates_marts_without_rescanning_or_shuffling_log(
    spark, two_cities, tmp_path
):
    rows = [
        message(n % 500, point=(n % 500 / 10, 0.0), to=n % 499) for n in range(20_000)
    ]
    marts = ErasableMarts(spark, str(tmp_path), two_cities, RUN_TIME)
    marts.store(worlds.make_raw_events_df(spark, rows))
    with track_rows_read(spark) as rows_read:
        marts.erase(make_erasure_requests(spark, 7))
    assert rows_read() < 3 * len(rows)
    with track_rows_shuffled(spark) as rows_shuffled:
        marts.erase(make_erasure_requests(spark, 8))
    assert rows_shuffled() < len(rows) / 20


def test_erasure_matches_full_rebuild_on_edge_cases(spark, two_cities, tmp_path):
    def make_relayed_message(user_id: str | None, sender: int, recipient: int) -> dict:
        return worlds.event(
            "message",
            None,
            worlds.NOWHERE,
            user=user_id,
            message_from=sender,
            message_to=recipient,
        )

    retained_rows = [
        row for user in (1, 2, 3, 4) for row in (message(user), subscription(user, 5))
    ]
    retained_rows += [
        message(3, to=1),
        make_relayed_message("4", 2, 3),
        message(None, "2024-02-05", B),
        message(5, "junk", B),
    ]
    # An event of unknown type is excluded from all counts, but its week still gets a row in the mart.
    retained_rows += [
        worlds.event("repost", "2024-03-04", A, user="1"),
        worlds.event(None, None, A) | {"event": None},
    ]
    erased_rows = [
        message(9, "2024-03-04"),
        message(9, "2024-02-05", B),
        reaction(9, "2023-12-04"),
        subscription(9, 5),
    ]
    erased_rows += [
        make_relayed_message("9", 1, 2),
        make_relayed_message("9", 1, 3),
        make_relayed_message("9", 3, 2),
        *[reaction(8, event_id=99)] * 2,
    ]
    marts = ErasableMarts(spark, str(tmp_path / "store"), two_cities, RUN_TIME)
    marts.store(worlds.make_raw_events_df(spark, [*retained_rows, *erased_rows]))

    marts.erase(make_erasure_requests(spark, 8, 9))
    reference_dir = worlds.write_dataset(tmp_path / "data", retained_rows)
    for mart, statement in {
        "user": "user_mart",
        "zone": "zone_mart",
        "friend": "friend_recommendations",
    }.items():
        assert_matches_sql(marts.read(mart), statement, reference_dir)


@pytest.mark.parametrize("has_counts", [True, False])
def test_zone_mart_is_recomputed_when_counts_cannot_be_decremented(
    spark, two_cities, tmp_path, monkeypatch, has_counts
):
    retained_rows = [message(1, event_id=1), message(2, point=B, event_id=2)]
    erased_rows = [
        message(9, event_id=3),
        message(9, point=B, event_id=3 if has_counts else 4),
        reaction(9, event_id=5),
    ]
    marts = ErasableMarts(spark, str(tmp_path), two_cities, RUN_TIME)
    marts.store(worlds.make_raw_events_df(spark, [*retained_rows, *erased_rows]))
    if not has_counts:
        monkeypatch.setattr(
            files, "exists", lambda spark, path: not path.endswith("zone_counts")
        )
    monkeypatch.setattr(
        "trailmart.plans.incremental.erasure.resolve_zones",
        lambda _: pytest.fail("taken back"),
    )
    marts.erase(make_erasure_requests(spark, 9))
    assert_same_rows(
        marts.read("zone"),
        builders.zone_mart(
            worlds.make_flat_events_df(spark, retained_rows), two_cities
        ),
    )
