"""Test readers, scratch storage and table publishing."""

import math
import subprocess
import sys
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows
from tests.conditions import with_row_counter, track_task_memory, recording_plans
from trailmart.dataset import Dataset
from trailmart.operators.gazetteer import Gazetteer
from trailmart.plans.ingest import quality, queries
from trailmart.sources import files, scratch
from trailmart.sources.cities import read_cities, read_city_file
from trailmart.sources.publish import require_disjoint_paths, write_table


def city_file(directory: Path, text: str) -> str:
    (directory / "cities.csv").write_bytes(text.encode())
    return str(directory / "cities.csv")


def test_city_columns_are_resolved_by_name_and_id_is_optional(spark, tmp_path):
    path = city_file(
        tmp_path,
        '\ufefftimezone;lng;"city";notes;lat\r\nUTC; 151,2 ;" Zoë; ""Old"" ";x;-33.865\r\n',
    )
    assert collect_rows(read_cities(spark, path)) == [
        (' Zoë; "Old" ', -33.865, 151.2, "UTC")
    ]


def test_rejected_city_lines_exclude_headers_and_blank_lines(spark, tmp_path):
    header = "id;city;lat;lng;timezone"
    # Synthetic, deliberately malformed lines and their expected rejection reasons.
    malformed_lines = {
        '1;"";1;1;UTC': "no_name",
        "2;Short": "bad_point",
        "3;Far;91;0;UTC": "bad_point",
        "4,A,1,1": "no_name",
    }
    result = read_city_file(
        spark,
        city_file(
            tmp_path, "\n".join([header, "", *malformed_lines, header, "5;Fine;1;2"])
        ),
    )
    assert collect_rows(result.cities) == [("Fine", 1.0, 2.0, None)]
    assert dict(collect_rows(result.rejected)) == malformed_lines


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, awkward_dir, tmp_path
):
    raw_df = Dataset(spark, awkward_dir).raw_events
    rejected_df = quality.quarantine(
        raw_df, str(tmp_path / "good"), str(tmp_path / "bad")
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "good")).unionByName(
            rejected_df.drop("reason")
        ),
        raw_df,
    )
    assert rejected_df.select("reason").distinct().count() == 5


@pytest.mark.parametrize("kept", ["true", "event IS NULL", "false"])
def test_quarantine_scans_log_once_and_writes_two_complete_tables(
    spark, awkward_dir, tmp_path, kept
):
    raw_df = Dataset(spark, awkward_dir).raw_events.filter(kept)
    rows_read = spark.sparkContext.accumulator(0)
    rejected_df = quality.quarantine(
        with_row_counter(raw_df, rows_read),
        str(tmp_path / "good"),
        str(tmp_path / "bad"),
    )
    accepted_df = spark.read.parquet(str(tmp_path / "good"))
    assert accepted_df.dtypes == raw_df.dtypes
    assert (
        accepted_df.count() + rejected_df.count() == rows_read.value == raw_df.count()
    )
    assert set(tmp_path.iterdir()) == {
        marker.parent for marker in tmp_path.glob("[!.]*/_SUCCESS")
    }


def test_quarantine_uses_no_sort_memory_and_preserves_spark_conf(
    spark, awkward_dir, tmp_path
):
    raw_df = Dataset(spark, awkward_dir).raw_events
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    with track_task_memory(spark) as get_memory_bytes:
        quality.quarantine(raw_df, str(tmp_path / "good"), str(tmp_path / "bad"))
    assert get_memory_bytes() == 0
    assert spark.conf.get(conf_key) == original_value


def test_surrogate_ids_are_unique_for_duplicate_events(spark, awkward_dir):
    result_df = queries.assign_event_id(spark, awkward_dir)
    events = Dataset(spark, awkward_dir).events
    assert (
        result_df.select("surrogate_id").dropna().distinct().count() == events.count()
    )
    assert_same_rows(
        result_df.drop("surrogate_id"),
        events.select("event_id", "event_type", "user_id"),
    )


def test_sample_events_returns_reproducible_ten_percent_sample(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    all_rows, sample = (
        Counter(collect_rows(queries.sample_events(spark, data_dir, fraction)))
        for fraction in (1, 0.1)
    )
    assert all_rows.total() == Dataset(spark, data_dir).events.count()
    assert sample <= all_rows
    assert abs(sample.total() - all_rows.total() / 10) <= 1.8 * math.sqrt(
        all_rows.total()
    )
    assert Counter(collect_rows(queries.sample_events(spark, data_dir))) == sample
    assert (
        Counter(collect_rows(queries.sample_events(spark, data_dir, seed=7))) != sample
    )


def test_failed_build_preserves_published_mart(spark, tmp_path):
    path = str(tmp_path / "mart")
    write_table(spark.range(3), path)
    with pytest.raises(Exception, match="broken build"):
        write_table(spark.range(5).filter(F.raise_error("broken build").isNull()), path)
    assert spark.read.parquet(path).count() == 3
    assert write_table(spark.range(2), path).count() == 2


@pytest.mark.parametrize("failing_move", [1, 2])
def test_failed_swap_preserves_published_mart(
    spark, tmp_path, monkeypatch, failing_move
):
    path = str(tmp_path / "mart")
    original_move = files.move
    move_calls = []

    def flaky_move(*args):
        move_calls.append(args)
        if len(move_calls) == failing_move:
            raise OSError("made-up outage")
        original_move(*args)

    write_table(spark.range(3), path)
    monkeypatch.setattr(files, "move", flaky_move)
    with pytest.raises(OSError, match="made-up outage"):
        write_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3 and not list(
        tmp_path.glob(".mart.new-*")
    )
    with recording_plans() as write_plans:
        assert write_table(spark.range(2), path).count() == 2
    assert (
        len(write_plans) == 1
        and len(list(tmp_path.glob(".mart.replaced/*/_SUCCESS"))) == 1
    )


@pytest.mark.parametrize(
    ("header", "missing"),
    [("id;city;lon;lat;timezone", "lng"), ("city,lat,lng", "city, .*")],
)
def test_header_missing_required_column_raises(spark, tmp_path, header, missing):
    with pytest.raises(ValueError, match=f"lacks the column {missing}$"):
        read_city_file(spark, city_file(tmp_path, f"{header}\n1;A;10,5;50,5;UTC\n"))


def test_points_are_enriched_with_extra_city_columns_when_requested(spark, tmp_path):
    path = city_file(
        tmp_path,
        "id;city;lat;lng;x;a.b\n1;A;0;0;;late\n2;A;0;0;north;\n3;A;0;9;south;far\n",
    )
    points = spark.sql("SELECT 0D AS lat, explode(array(1D, 8D, NULL)) AS lon")
    enriched_df = Gazetteer(read_cities(spark, path, further_columns=True)).describe(
        points
    )
    assert enriched_df.columns == [
        "lat",
        "lon",
        "city_name",
        "city_timezone",
        "x",
        "a.b",
    ]
    expected = [
        (1.0, "A", None, "north", None),
        (8.0, "A", None, "south", "far"),
        (None,) * 5,
    ]
    assert_same_rows(enriched_df.drop("lat"), expected)
    assert len(read_cities(spark, path).columns) == 4


@pytest.mark.parametrize(
    "outputs", [["/data/a", "file:/data/a/"], ["/data"], ["/data/events/mart"]]
)
def test_overlapping_output_paths_are_rejected(spark, outputs):
    require_disjoint_paths(spark, ["/data/events"], ["/data/events2", "/data/a"])
    with pytest.raises(ValueError, match="overlaps"):
        require_disjoint_paths(spark, ["/data/events"], outputs)


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scope(spark):
        inner_path = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert inner_path.exists() and inner_path.is_relative_to(
            scratch.shared_folder(spark).removeprefix("file:")
        )
    assert not inner_path.exists()
    assert outer_df.count() == 3


def session_on(master: str, conf: dict) -> SimpleNamespace:
    """Return a SparkSession stub with only the attributes needed to resolve the scratch directory."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_cluster_session_requires_checkpoint_dir():
    assert (
        scratch.shared_folder(
            session_on("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(session_on("yarn", {}))


def test_local_session_without_checkpoint_dir_uses_temp_dir_removed_on_exit():
    script = "from tests.test_sources import *; print(scratch.shared_folder(session_on('local[2]', {})), end='')"
    scratch_dir = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1], text=True
    )
    assert "trailmart-" in scratch_dir and not Path(scratch_dir).exists()
    session = session_on("local[2]", {})
    assert Path(scratch.shared_folder(session)).is_dir() and scratch.shared_folder(
        session
    ) == scratch.shared_folder(session)


def test_materialized_tables_report_row_count_and_in_memory_size(spark):
    nested_expr = "named_struct('tags', array(repeat('x', 100), NULL), 'counts', map('ab', array(1, 2))) AS `odd.name`"
    materialized_df = scratch.materialize(spark.range(10).selectExpr("id", nested_expr))
    assert scratch.stored_rows(materialized_df) == 10
    assert 10 * (8 + 100 + 2 + 16) < scratch.in_memory_bytes(materialized_df) < 10 * 250
    assert (
        scratch.in_memory_bytes(scratch.materialize(materialized_df.filter("false")))
        == 0
    )
