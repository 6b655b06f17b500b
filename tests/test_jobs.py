"""Tests for the mart refresh and the CLI: publishing, failure handling and resuming."""

import datetime as dt
import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests import worlds
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.conditions import with_row_counter
from tests.worlds import A, B, message, subscription
from trailmart import cli
from trailmart.catalog import get_named_queries
from trailmart.plans.marts import builders, jobs, queries
from trailmart.plans.marts.refresh import MART_SCHEMAS, MartRefresh, RefreshPaths
from trailmart.session import SQL_DEFAULTS
from trailmart.sources import scratch

RUN_TIME = dt.datetime(2025, 5, 1)
EVENTS = [
    message(1, "2024-01-01", B),
    message(1, "2024-02-01", A),
    message(2),
    subscription(1, 5),
    subscription(2, 5),
]


@pytest.fixture(autouse=True)
def job_settings(settings):
    """Apply the CLI's Spark SQL defaults up front so they are reverted after each test."""
    settings(SQL_DEFAULTS)


@pytest.fixture
def data_dir(tmp_path) -> str:
    return worlds.write_dataset(
        tmp_path / "data",
        EVENTS,
        deliveries=[message(3, event_id=50, date=dt.date(2025, 5, 1))],
    )


@pytest.fixture
def paths(data_dir, tmp_path) -> RefreshPaths:
    output_paths = [str(tmp_path / mart) for mart in MART_SCHEMAS]
    return RefreshPaths(
        f"{data_dir}/geo_events.parquet",
        f"{data_dir}/geo_cities.parquet",
        *output_paths,
    )


@pytest.fixture
def waits(monkeypatch) -> list[float]:
    """Record the refresh's retry delays instead of sleeping."""
    delays = []
    monkeypatch.setattr(
        "trailmart.plans.marts.refresh.time", SimpleNamespace(sleep=delays.append)
    )
    return delays


@pytest.fixture
def new_refresh(spark, paths, tmp_path, waits):
    return lambda run_time=RUN_TIME: MartRefresh(
        spark, paths, run_time, record_path=str(tmp_path / "records")
    )


@pytest.fixture
def inputs(paths) -> list[str]:
    return ["--events", paths.events, "--cities", paths.cities]


def get_file_mtimes(directory: str | Path) -> dict:
    return {file.name: file.stat().st_mtime_ns for file in Path(directory).iterdir()}


def inject_builder_failures(monkeypatch, builder_name: str, times: int) -> None:
    original_builder = getattr(builders, builder_name)
    failures = [RuntimeError("made-up failure")] * times

    def flaky_builder(*args, **kwargs):
        if failures:
            raise failures.pop()
        return original_builder(*args, **kwargs)

    monkeypatch.setattr(builders, builder_name, flaky_builder)


def test_published_marts_match_declared_schemas(spark, paths, new_refresh):
    new_refresh().run()
    for mart, path in paths.marts.items():
        assert spark.read.parquet(path).schema == StructType.fromDDL(MART_SCHEMAS[mart])


def test_failed_mart_is_retried_after_delay(new_refresh, monkeypatch, waits):
    inject_builder_failures(monkeypatch, "zone_mart", times=1)
    refresh = new_refresh()
    refresh.run()
    assert waits == [300]
    assert_same_rows(
        refresh.report(), [("user", 2, 1), ("zone", 3, 1), ("friend", 1, 1)]
    )


def test_exhausted_retries_fail_run_and_resume_skips_completed_marts(
    paths, new_refresh, monkeypatch
):
    inject_builder_failures(monkeypatch, "zone_mart", times=2)
    with pytest.raises(RuntimeError):
        new_refresh().run()
    completed_mtimes = get_file_mtimes(paths.user_mart), get_file_mtimes(
        paths.friend_mart
    )
    resumed = new_refresh()
    resumed.run()
    assert (
        get_file_mtimes(paths.user_mart),
        get_file_mtimes(paths.friend_mart),
    ) == completed_mtimes
    assert_same_rows(
        resumed.report(), [("user", 2, 1), ("zone", 3, 2), ("friend", 1, 1)]
    )


def test_user_mart_failure_blocks_downstream_marts(paths, new_refresh, monkeypatch):
    inject_builder_failures(monkeypatch, "user_mart", times=2)
    with pytest.raises(RuntimeError):
        new_refresh().run()
    assert not any(Path(path).exists() for path in paths.marts.values())


def test_resume_rebuilds_partially_written_marts(spark, paths, new_refresh):
    new_refresh().run(skip=("zone", "friend"))
    spark.range(7).write.parquet(paths.zone_mart)
    next(Path(paths.user_mart).glob("part-*")).write_bytes(b"PAR1")
    resumed = new_refresh()
    resumed.run()
    assert_same_rows(
        resumed.report(), [("user", 2, 2), ("zone", 3, 2), ("friend", 1, 2)]
    )


def list_prepared_tables(spark) -> set[Path]:
    return set(Path(scratch.shared_folder(spark)).rglob("event_type=message"))


def test_resume_reuses_then_cleans_up_prepared_events(
    spark, data_dir, paths, new_refresh, monkeypatch
):
    dirty_rows = [
        message(None),
        *[message(3, "junk", event_id=70)] * 2,
        worlds.event(None, None, A) | {"event": None},
    ]
    pq.write_table(worlds.event_table(EVENTS + dirty_rows), paths.events)
    rows_read = spark.sparkContext.accumulator(0)
    read_events = jobs.read_events
    existing_tables = list_prepared_tables(spark)
    monkeypatch.setattr(
        jobs,
        "read_events",
        lambda *args: with_row_counter(read_events(*args), rows_read),
    )
    new_refresh().run(skip=("zone", "friend"))
    new_refresh().run()
    assert (
        rows_read.value == len(EVENTS + dirty_rows)
        and list_prepared_tables(spark) == existing_tables
    )
    assert_matches_sql(spark.read.parquet(paths.zone_mart), "zone_mart", data_dir)
    assert_matches_sql(
        spark.read.parquet(paths.friend_mart), "friend_recommendations", data_dir
    )


def test_prepared_events_are_rebuilt_when_missing_or_stale(spark, paths, new_refresh):
    existing_tables = list_prepared_tables(spark)
    with scratch.scope(spark):
        new_refresh().run(skip=("zone", "friend"))
        assert list_prepared_tables(spark) > existing_tables
    assert list_prepared_tables(spark) == existing_tables
    new_refresh().run(skip=("friend",))
    pq.write_table(worlds.event_table([]), paths.events)
    resumed = new_refresh()
    resumed.run()
    assert_same_rows(
        resumed.report(), [("user", 2, 1), ("zone", 3, 2), ("friend", 0, 3)]
    )
    assert list_prepared_tables(spark) == existing_tables


def test_new_run_overwrites_previous_output(paths, new_refresh):
    new_refresh().run()
    pq.write_table(worlds.event_table([message(7)]), paths.events)
    next_refresh = new_refresh(RUN_TIME + dt.timedelta(days=1))
    next_refresh.run()
    assert_same_rows(
        next_refresh.control_totals(), [("user", "A", 1, 1), ("zone", "A", 1, 1)]
    )


def test_sampled_refresh_counts_about_ten_percent_of_events(spark, data_root):
    totals = collect_rows(
        queries.refresh_marts_sampled(spark, str(data_root / "sf0.01"))
    )
    event_count = pq.read_metadata(data_root / "sf0.01" / "geo_events.parquet").num_rows
    assert sum(
        total for mart, _, _, total in totals if mart == "zone"
    ) == pytest.approx(event_count / 10, rel=0.1)


def test_sampling_is_deterministic_only_with_seed(spark, awkward_dir):
    def sample_event_ids(seed: int | None) -> list:
        input_paths = (
            f"{awkward_dir}/geo_events.parquet",
            f"{awkward_dir}/geo_cities.parquet",
        )
        return collect_rows(
            jobs.load_inputs(spark, *input_paths, 0.5, seed)[0].select("event_id")
        )

    assert sample_event_ids(None) != sample_event_ids(None) and sample_event_ids(
        7
    ) == sample_event_ids(7)


@pytest.mark.parametrize(
    ("command", "statement"),
    [
        (["user-mart"], "user_mart"),
        (["zone-mart"], "zone_mart"),
        (
            ["friend-mart", "--run-time", "2025-05-01T10:00+10:00"],
            "friend_recommendations",
        ),
    ],
)
def test_mart_commands(spark, data_dir, inputs, tmp_path, command, statement):
    assert cli.main([*command, *inputs, "--output", str(tmp_path / "mart")]) == 0
    assert_matches_sql(spark.read.parquet(str(tmp_path / "mart")), statement, data_dir)


def test_refresh_command_reads_city_csv_and_date_partitioned_log_without_ids(
    spark, data_dir, paths, tmp_path
):
    dated_rows = [
        row | {"date": dt.date(2024, 2, 1 + n % 2)} for n, row in enumerate(EVENTS)
    ]
    worlds.make_raw_events_df(spark, dated_rows).drop("event_id").write.partitionBy(
        "date"
    ).parquet(str(tmp_path / "log"))
    (tmp_path / "cities.csv").write_text(
        "city;lat;lng;timezone\nA;0,0;0,0;UTC\nB;0,0;1,0;Australia/Adelaide\n"
    )
    output_args = [
        arg for mart, path in paths.marts.items() for arg in (f"--{mart}-mart", path)
    ]
    input_args = [
        "--events",
        str(tmp_path / "log"),
        "--cities",
        str(tmp_path / "cities.csv"),
    ]
    assert cli.main(["refresh", *input_args, *output_args]) == 0
    assert_matches_sql(spark.read.parquet(paths.user_mart), "user_mart", data_dir)


def test_failed_command_logs_error_and_returns_nonzero_exit_code(
    spark, paths, tmp_path, caplog
):
    args = [
        "--events",
        str(tmp_path / "missing"),
        "--cities",
        paths.cities,
        "--output",
        paths.user_mart,
    ]
    assert cli.main(["user-mart", *args]) == 1
    assert "missing" in caplog.text


def test_single_month_backfill_overwrites_only_that_partition(
    spark, data_dir, inputs, tmp_path
):
    output = tmp_path / "snapshots"
    assert cli.main(["backfill", *inputs, "--output", str(output)]) == 0
    jan_mtimes = get_file_mtimes(output / "month=2024-01-01")
    feb_mtimes = get_file_mtimes(output / "month=2024-02-01")
    assert (
        cli.main(
            ["backfill", *inputs, "--output", str(output), "--month", "2024-02-15"]
        )
        == 0
    )
    assert get_file_mtimes(output / "month=2024-01-01") == jan_mtimes
    assert get_file_mtimes(output / "month=2024-02-01") != feb_mtimes
    snapshots_df = spark.read.parquet(str(output)).select(
        "month", "user_id", "act_city", "home_city"
    )
    assert_matches_sql(snapshots_df, "home_city_backfill", data_dir)


def test_deliver_stream_and_query_commands(spark, data_dir, paths, inputs, tmp_path):
    store_args = ["--store", str(tmp_path / "store")]
    export_path = str(tmp_path / "export")
    inbox_path = str(tmp_path / "inbox")
    deliveries_path = f"{data_dir}/geo_deliveries.parquet"
    worlds.make_raw_events_df(spark, EVENTS).write.parquet(inbox_path)
    commands = {
        "user_mart_upsert": [
            "deliver",
            "user-mart",
            *inputs,
            *store_args,
            "--deliveries",
            deliveries_path,
        ],
        "stream_user_sessions": [
            "stream",
            "sessions",
            *store_args,
            "--inbox",
            inbox_path,
            "--cities",
            paths.cities,
        ],
        "city_flows": ["query", "city_flows", "--data", data_dir],
    }
    for statement, command in commands.items():
        assert cli.main([*command, "--export", export_path]) == 0
        assert_matches_sql(spark.read.parquet(export_path), statement, data_dir)


def test_validation_commands(spark, paths, tmp_path):
    accepted_path = str(tmp_path / "accepted")
    quarantine_path = str(tmp_path / "quarantine")
    output_args = ["--output", accepted_path, "--quarantine", quarantine_path]
    assert cli.main(["validate-events", "--events", paths.events, *output_args]) == 0
    assert spark.read.parquet(accepted_path).count() == len(EVENTS)
    (tmp_path / "cities.csv").write_text("city;lat;lng\nA;0;0\nB;north;1\n")
    assert (
        cli.main(
            [
                "validate-cities",
                "--cities",
                str(tmp_path / "cities.csv"),
                "--quarantine",
                quarantine_path,
            ]
        )
        == 0
    )
    assert collect_rows(spark.read.parquet(quarantine_path)) == [
        ("B;north;1", "bad_point")
    ]


def test_every_named_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == set(
        get_named_queries()
    )


def test_list_command(capsys):
    assert cli.main(["list"]) == 0
    assert "zone_mart: Publish the zone mart" in capsys.readouterr().out
