"""Test the physical plan properties that job performance depends on."""

import re

import pyarrow.parquet as pq
import pytest

from tests.comparison import get_physical_plan
from tests.conditions import with_row_counter
from trailmart.catalog import get_named_queries
from trailmart.plans.marts import jobs
from trailmart.plans.mobility.stays import compute_home_state
from trailmart.plans.social import affinity


@pytest.fixture
def plan(spark, data_root, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name: get_physical_plan(
        get_named_queries()[name](spark, str(data_root / "sf0.001"))
    )


def shuffles(plan_text: str) -> int:
    return len(re.findall(r"- Exchange ", plan_text))


def test_nearest_city_uses_no_shuffle_or_python_udf(plan):
    plan_text = plan("nearest_city")
    assert shuffles(plan_text) == 0 and "Python" not in plan_text


def test_scan_pushes_down_filters_and_prunes_nested_fields(plan):
    plan_text = plan("current_city")
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan_text
    ).groups()
    assert (
        "(event_type,message)" in pushed_filters
        and "GreaterThanOrEqual(lat,-90.0)" in pushed_filters
    )
    assert "message_to" not in read_schema and "channel" not in read_schema
    assert shuffles(plan_text) == 1


def test_timestamps_are_parsed_once_per_row(plan):
    assert plan("city_stays").count("RLIKE") == 1


def test_compute_home_state_sorts_once(spark):
    columns = (
        "string(id % 3) AS user_id",
        "timestamp_seconds(id) AS datetime",
        "string(id % 2) AS city_name",
    )
    assert (
        get_physical_plan(
            compute_home_state(spark.range(9).selectExpr(*columns))
        ).count("- Sort ")
        == 1
    )


def test_unused_timestamp_column_is_pruned(plan):
    assert "datetime" not in plan("activity_heatmap")


@pytest.mark.parametrize(
    ("name", "passes"),
    [
        ("zone_mart", 1),
        ("user_mart", 3),
        ("friend_recommendations", 3),
        ("refresh_marts", 1),
    ],
)
def test_event_log_scan_count_including_sampling(
    spark, data_root, plan, monkeypatch, name, passes
):
    rows_read = spark.sparkContext.accumulator(0)
    read_events = jobs.read_events
    monkeypatch.setattr(
        jobs,
        "read_events",
        lambda *args: with_row_counter(read_events(*args), rows_read),
    )
    plan(name)
    assert (
        rows_read.value
        == passes
        * pq.read_metadata(data_root / "sf0.001" / "geo_events.parquet").num_rows
    )


def test_audience_overlap_pair_join_runs_once_without_broadcasts(
    spark, as_if_huge, monkeypatch
):
    pair_count = spark.sparkContext.accumulator(0)
    pair_up = affinity.pair_up
    monkeypatch.setattr(
        affinity, "pair_up", lambda *args: with_row_counter(pair_up(*args), pair_count)
    )
    subscriptions = spark.range(30).selectExpr(
        "string(id % 10) AS user_id", "id % 3 AS channel_id"
    )
    assert len(affinity.audience_overlap(subscriptions).collect()) == 3
    assert pair_count.value == 10 * 3 * 3
