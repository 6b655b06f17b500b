"""Test ordered scans, salted joins and the overlap join against their naive equivalents."""

import random
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from trailmart.operators import overlap, timeline
from trailmart.operators.joins import (
    SALT_COLUMN,
    SaltedTable,
    lookup_join,
    exclude_existing_keys,
    pair_up,
)
from trailmart.operators.ranking import with_global_row_number


def user_window():
    return Window.partitionBy("user_id").orderBy("datetime", "event_id")


@pytest.fixture(params=["by hour", "at random events"])
def history(request, spark, as_if_huge, monkeypatch):
    """Return events with many tied timestamps, in time slices ranging from one event to dozens."""
    monkeypatch.setattr(
        timeline, "task_count", lambda spark: 1 if request.param == "by hour" else 8
    )
    rng = random.Random(1)
    users = [rng.choice("a" * 30 + "b" * 9 + "c") for _ in range(400)]
    seconds = [
        rng.choice([0, 0, 0, 1, -1, rng.randrange(200)]) * 3600 + rng.randrange(3)
        for _ in users
    ]
    rows = list(
        zip(
            users,
            seconds,
            rng.sample(range(1000), len(users)),
            rng.choices(range(3), k=len(users)),
        )
    )
    df = spark.createDataFrame(
        rows, "user_id string, datetime long, event_id long, value long"
    )
    return timeline.with_time_slice(
        df.withColumn("datetime", F.timestamp_seconds("datetime"))
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and another third have a null key."""
    return spark.range(300).select(
        "id", F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END").alias("key")
    )


def test_only_high_volume_users_are_sliced(history):
    slice_counts = dict(
        collect_rows(
            history.groupBy("user_id").agg(F.count_distinct(timeline.SLICE_COLUMN))
        )
    )
    assert slice_counts["a"] > slice_counts["b"] > slice_counts["c"] == 1


def test_heavily_duplicated_events_are_pre_aggregated(spark):
    events = spark.range(60_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 ELSE id END AS event_id"
    )
    events = events.selectExpr(
        "*",
        "string(event_id % 1000) AS user_id",
        "timestamp_seconds(event_id) AS datetime",
    )
    assert collect_rows(
        timeline.with_time_slice(events).agg(
            F.count("*"), F.sum(timeline.COPIES_COLUMN)
        )
    ) == [(40_001, 60_000)]


def test_burst_with_same_timestamp_is_split_across_slices(spark):
    events = spark.range(90_000).selectExpr(
        "id AS event_id", "CASE WHEN id % 3 = 0 THEN 0 ELSE id END AS n"
    )
    events = events.selectExpr(
        "event_id", "string(n % 1000) AS user_id", "timestamp_seconds(n) AS datetime"
    )
    slice_sizes = (
        timeline.with_time_slice(events)
        .groupBy("user_id", timeline.SLICE_COLUMN)
        .count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < 90_000 / 8


def test_deduplicates_events_within_slice(history):
    assert_same_rows(
        timeline.deduplicate_events(history.union(history.limit(50))), history
    )


@pytest.mark.parametrize("offsets", [[-1], [1], [-3, -1, 2, 4]])
def test_lag_lead_crosses_slice_boundaries(history, offsets):
    nullable_df = history.withColumn("value", F.nullif("value", F.lit(0)))
    shifts = {f"shift_{n}": ("value", offset) for n, offset in enumerate(offsets)}
    expected = nullable_df.withColumns(
        {name: F.lead(*shift).over(user_window()) for name, shift in shifts.items()}
    )
    assert_same_rows(timeline.with_lag_lead(nullable_df, shifts), expected)
    predicate = F.col("shift_0") == 1
    assert_same_rows(
        timeline.with_lag_lead(nullable_df, shifts, where=predicate),
        expected.filter(predicate),
    )


def test_runs_cross_slice_boundaries(history):
    expected = history.withColumn("before", F.lag("value").over(user_window())).filter(
        "NOT before <=> value"
    )
    assert_same_rows(timeline.filter_run_starts(history, "value", "before"), expected)


def test_running_totals_cross_slice_boundaries(history):
    expected = history.withColumn("total", F.sum("value").over(user_window()))
    assert_same_rows(
        timeline.with_running_total(history, "total", F.col("value")), expected
    )


def test_global_row_numbers_are_consecutive_across_bands(spark):
    numbered_df = with_global_row_number(
        spark.range(100), "number", band=F.floor(F.sqrt("id")), order=["id"]
    )
    assert_same_rows(numbered_df, [(n, n + 1) for n in range(100)])


def test_only_skewed_keys_are_salted(skewed):
    salt_counts = (
        SaltedTable(skewed, ["key"], rows_per_task=20)
        .rows.groupBy("key")
        .agg(F.count_distinct(SALT_COLUMN))
    )
    assert {key: count for key, count in collect_rows(salt_counts) if count > 1} == {
        0: 5,
        None: 5,
    }


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, as_if_huge, how):
    lookup_df = spark.range(0, 100, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_pair_up_matches_plain_join(skewed, as_if_huge):
    right_df = skewed.withColumnRenamed("id", "other")
    assert_same_rows(pair_up(skewed, right_df, ["key"]), skewed.join(right_df, "key"))


def test_excludes_existing_keys(spark):
    assert_same_rows(
        exclude_existing_keys(spark.range(8, 12), spark.range(10), ["id"]),
        [(10,), (11,)],
    )


@pytest.mark.parametrize("subset_budget", [10, 20_000])
@pytest.mark.parametrize(
    ("min_shared", "min_jaccard"), [(1, 0.0), (2, 0.0), (3, 0.0), (3, 0.5)]
)
def test_overlapping_pairs_match_brute_force(
    spark, monkeypatch, subset_budget, min_shared, min_jaccard
):
    monkeypatch.setattr(overlap, "MAX_SUBSETS_PER_USER", subset_budget)
    rng = random.Random(2)
    item_sets = {
        str(user): {0, *rng.sample(range(1, 16), rng.randrange(9))}
        for user in range(70)
    }
    item_sets |= {f"clique {n}": set(range(100, 112)) - {100 + n} for n in range(8)}
    item_sets |= {
        "collector": set(range(112)),
        "rival": set(range(3, 105)),
        "loner": {500, 501, 502},
    }
    expected = [
        (a, b, shared_count, jaccard)
        for a, b in combinations(sorted(item_sets), 2)
        if (shared_count := len(item_sets[a] & item_sets[b])) >= min_shared
        if (jaccard := shared_count / len(item_sets[a] | item_sets[b])) >= min_jaccard
    ]
    rows = [(user, item) for user in item_sets for item in item_sets[user]]
    memberships = spark.createDataFrame(rows, "user_id string, item long")
    assert_same_rows(
        overlap.find_overlapping_pairs(memberships, min_shared, min_jaccard), expected
    )


def test_wide_compressible_table_is_not_broadcast(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    padded_df = spark.range(200_000).select(F.lpad("id", 500, " ").alias("key"))
    assert "Broadcast" not in get_physical_plan(
        lookup_join(padded_df, padded_df, ["key"])
    )
    assert "Broadcast" in get_physical_plan(
        lookup_join(padded_df, padded_df.limit(1000), ["key"])
    )
