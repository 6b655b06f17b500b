"""Tests for the models: output rows, holdout accuracy and absence of data leakage."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests import worlds
from tests.comparison import assert_same_rows, collect_rows, run_reference_sql
from tests.conditions import track_rows_read
from tests.worlds import message
from trailmart.plans.models import queries, spoofing
from trailmart.plans.models.channels import suggest_channels
from trailmart.plans.models.forecast import forecast_daily_users

CUTOFF = pd.Timestamp(queries.CUTOFF)
MONTH = pd.Timedelta(days=30)


@pytest.fixture(params=["awkward", "generated"])
def data_dir(request, awkward_dir, data_root) -> str:
    if request.param == "generated":
        return str(data_root / "sf0.1")
    request.getfixturevalue("as_if_huge")
    return awkward_dir


@pytest.fixture
def is_large(data_dir, awkward_dir) -> bool:
    """Return whether the dataset has enough signal to measure accuracy."""
    return data_dir != awkward_dir


def run_sql_to_pandas(name: str, data_dir: str) -> pd.DataFrame:
    columns, rows = run_reference_sql(name, data_dir)
    return pd.DataFrame(rows, columns=columns)


def to_tuples(pdf: pd.DataFrame, *columns: str) -> list[tuple]:
    return list(zip(*[pdf[column].tolist() for column in columns]))


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_churn(spark, data_dir, is_large):
    predictions = queries.churn_model(spark, data_dir).toArrow().to_pandas()
    events = run_sql_to_pandas("flatten_events", data_dir)
    feature_events = events[events.datetime.between(CUTOFF - MONTH, CUTOFF, "left")]
    label_events = events[events.datetime.between(CUTOFF, CUTOFF + MONTH, "left")]
    active_days = feature_events.datetime.dt.date.groupby(
        feature_events.user_id
    ).nunique()
    retained_users = set(label_events.user_id)
    expected = [
        (user, count, user not in retained_users) for user, count in active_days.items()
    ]
    assert_same_rows(
        to_tuples(predictions, "user_id", "active_days", "churned"), expected
    )
    assert predictions.score.between(0, 1).all()
    assert not is_large or roc_auc(predictions.score, predictions.churned) >= 0.78


def test_friend_contact(spark, data_dir, is_large):
    predictions = queries.friend_contact_model(spark, data_dir).toArrow().to_pandas()
    columns, expected = run_reference_sql("april_pair_outcomes", data_dir)
    assert_same_rows(to_tuples(predictions, *columns), expected)
    assert predictions.score.between(0, 1).all()
    assert not is_large or roc_auc(predictions.score, predictions.contacted) >= 0.57


def test_friend_contact_on_many_independent_pairs(spark, tmp_path):
    """Each pair is geographically isolated. Contact is random, and more likely with more shared channels."""
    rng, events = random.Random(6), []
    for pair_id in range(3000):
        pair, num_channels, point = (
            (2 * pair_id, 2 * pair_id + 1),
            rng.randint(1, 3),
            (pair_id // 60 / 5, pair_id % 60 / 5),
        )
        events += [
            message(user, "2025-02-10", (point[0] + rng.uniform(0, 0.005), point[1]))
            for user in pair
        ]
        events += [
            worlds.subscription(user, 3 * pair_id + n, "2025-02-10")
            for user in pair
            for n in range(num_channels)
        ]
        contact_dates = [
            day
            for day in ("2025-03-15", "2025-04-15")
            if rng.random() < 0.1 * num_channels
        ]
        events += [
            message(pair[0], day, worlds.NOWHERE, to=pair[1]) for day in contact_dates
        ]
    predictions = (
        queries.friend_contact_model(spark, worlds.write_dataset(tmp_path, events))
        .toArrow()
        .to_pandas()
    )
    assert predictions.contacted.value_counts().min() >= 300
    assert roc_auc(predictions.score, predictions.contacted) >= 0.57


def test_next_city(spark, data_dir, is_large):
    predictions = queries.next_city_model(spark, data_dir).toArrow().to_pandas()
    transitions = run_sql_to_pandas("city_arrivals", data_dir).dropna(
        subset="from_city"
    )
    train = transitions[transitions.arrived_at < CUTOFF]
    holdout = transitions[transitions.arrived_at >= CUTOFF]
    key_columns = ["event_id", "user_id", "from_city"]
    assert_same_rows(
        to_tuples(predictions, *key_columns, "to_city"),
        to_tuples(holdout, *key_columns, "city_name"),
    )
    assert predictions.predicted_city.isin(
        run_sql_to_pandas("usable_cities", data_dir).city_name
    ).all()
    assert (predictions.predicted_city != predictions.from_city).all()
    top_destinations = train.groupby("from_city").city_name.agg(
        lambda cities: cities.mode().min()
    )
    baseline_accuracy = (
        holdout.from_city.map(top_destinations) == holdout.city_name
    ).mean()
    assert (
        not is_large
        or (predictions.predicted_city == predictions.to_city).mean()
        >= baseline_accuracy + 0.05
    )


def test_channel_recommendations(spark, data_dir, is_large):
    recommendations = (
        queries.channel_recommendations(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("nth")
    )
    edges = run_sql_to_pandas("subscription_edges", data_dir)
    train = edges[edges.first_subscribed < CUTOFF]
    holdout = edges[edges.first_subscribed >= CUTOFF]
    train_channels, holdout_channels = (
        rows.groupby("user_id").channel_id.agg(set) for rows in (train, holdout)
    )
    popular_channels = (
        train.channel_id.value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
        .index.tolist()
    )
    assert set(recommendations.user_id) == {
        user
        for user, channels in train_channels.items()
        if len(channels) < len(popular_channels)
    }
    hits_over_baseline = 0
    for user, rows in recommendations.groupby("user_id"):
        candidates = [
            channel
            for channel in popular_channels
            if channel not in train_channels[user]
        ]
        assert rows.nth.tolist() == list(range(1, min(len(candidates), 10) + 1))
        assert (
            rows.channel_id.is_unique
            and set(rows.channel_id) <= set(candidates)
            and rows.score.is_monotonic_decreasing
        )
        relevant_channels = holdout_channels.get(user, set())
        hits_over_baseline += bool(relevant_channels & set(rows.channel_id)) - bool(
            relevant_channels & set(candidates[:10])
        )
    assert not is_large or hits_over_baseline > 0


def test_channel_recommendations_scale_linearly_without_dropping_subscriptions(spark):
    superset_user_df = spark.range(5000).selectExpr(
        "'collector' AS user_id", "id AS channel_id"
    )
    subset_user_df = spark.range(4990).selectExpr(
        "'fan' AS user_id", "id AS channel_id"
    )
    with track_rows_read(spark) as rows_read:
        recommendations = collect_rows(
            suggest_channels(superset_user_df.union(subset_user_df)).select(
                "user_id", "channel_id"
            )
        )
    assert sorted(recommendations) == [
        ("fan", channel) for channel in range(4990, 5000)
    ]
    assert rows_read() < 50 * 10_000


def test_forecast_tracks_exponential_growth_and_uses_older_history(spark):
    def run_forecast(users_expr: str) -> list[float]:
        columns = (
            "'A' AS zone_id",
            "date_add(DATE'2025-04-17', int(id)) AS event_date",
            f"bigint({users_expr}) AS users",
        )
        daily_users_df = spark.range(-120, 0).selectExpr(*columns)
        return [
            row[2]
            for row in sorted(
                collect_rows(
                    forecast_daily_users(daily_users_df, queries.FORECAST_CUTOFF)
                )
            )
        ]

    exponential_forecast = run_forecast("1e6 * pow(2, id / 14)")
    assert exponential_forecast[-1] / exponential_forecast[0] > 1.7
    assert (
        run_forecast("100")
        == pytest.approx([100] * 14)
        != run_forecast("if(id < -60, 10, 100)")
    )


def test_baseline_rates_weight_users_equally(spark):
    users_df = spark.sql(
        "VALUES (1000000, 1000000), (1000, 0), (10, 0), (10, 0) AS users(points, frozen_points)"
    )
    assert spoofing._estimate_baseline_rates(users_df, ["frozen_points"]) == {
        "frozen_points": pytest.approx(0.25, abs=1e-3)
    }


def test_activity_forecast(spark, data_dir, is_large):
    forecast = collect_rows(queries.zone_activity_forecast(spark, data_dir))
    cutoff = queries.FORECAST_CUTOFF
    counts = {
        (zone, (day - cutoff).days): users
        for zone, day, users in run_reference_sql("zone_daily_users", data_dir)[1]
    }
    forecast_keys = [
        (zone, horizon)
        for zone in {zone for zone, day in counts if day < 0}
        for horizon in range(14)
    ]
    expected = [
        (zone, cutoff + dt.timedelta(horizon), counts.get((zone, horizon), 0))
        for zone, horizon in forecast_keys
    ]
    assert_same_rows(
        [(zone, day, actual) for zone, day, _, actual in forecast], expected
    )
    assert all(0 <= predicted < np.inf for _, _, predicted, _ in forecast)
    baseline_error = sum(
        abs(counts.get((zone, horizon), 0) - counts.get((zone, horizon % 7 - 7), 0))
        for zone, horizon in forecast_keys
    )
    assert (
        not is_large
        or sum(abs(predicted - actual) for _, _, predicted, actual in forecast)
        < baseline_error
    )


def test_mobility_segments(spark, data_dir, is_large):
    users = queries.mobility_segments(spark, data_dir).toArrow().to_pandas()
    columns, expected = run_reference_sql("mobility_features", data_dir)
    assert_same_rows(to_tuples(users, *columns), expected)
    log_features = np.log(users[columns[1:]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(users.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.95
    assert (
        not is_large
        or squared_distances[users.index, users.segment].sum()
        <= 0.25 * (scaled_features.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize("events_per_user", [[1], [3, 3, 3], [1, 1, 2]])
def test_fewer_distinct_feature_vectors_than_segments(spark, tmp_path, events_per_user):
    rows = [
        message(user)
        for user, count in enumerate(events_per_user)
        for _ in range(count)
    ]
    segments_df = queries.mobility_segments(
        spark, worlds.write_dataset(tmp_path, rows)
    ).select("points", "segment")
    assert_same_rows(
        segments_df,
        [
            (count, sorted(set(events_per_user)).index(count))
            for count in events_per_user
        ],
    )


def test_detects_injected_location_spoofers(spark, tmp_path):
    rng = random.Random(4)

    def jitter(lat: float, lon: float) -> tuple:
        return lat + rng.uniform(0.01, 0.05), lon + rng.uniform(0.01, 0.05)

    location_fns = {
        user: lambda hour: jitter(50, 50) if rng.random() < 0.01 else jitter(0, 1)
        for user in range(40)
    }
    location_fns |= {
        100: lambda hour: jitter(50 * (hour % 2), 1),
        101: lambda hour: (0.2, 0.2),
    }
    location_fns |= {102: lambda hour: worlds.B if hour % 2 else jitter(0, 1)}
    rows = [
        message(user, f"2025-01-01 {hour:02}:00:00", location_fn(hour))
        for user, location_fn in location_fns.items()
        for hour in range(24)
    ]
    scores_df = queries.spoofed_location_scores(
        spark, worlds.write_dataset(tmp_path, rows)
    )
    assert scores_df.where("score BETWEEN 0 AND 1").count() == len(location_fns)
    assert_same_rows(
        scores_df.where("score > 0.5").select("user_id", "main_symptom"),
        [
            ("100", "impossible_jumps"),
            ("101", "frozen_points"),
            ("102", "placeholder_points"),
        ],
    )


@pytest.mark.parametrize(
    ("name", "outcome", "end"),
    [
        ("churn_model", "churned", CUTOFF),
        ("friend_contact_model", "contacted", CUTOFF),
        ("channel_recommendations", "none", CUTOFF),
        (
            "zone_activity_forecast",
            "actual_users",
            pd.Timestamp(queries.FORECAST_CUTOFF),
        ),
        ("next_city_model", "none", CUTOFF + pd.Timedelta(days=1)),
    ],
)
def test_future_events_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, name, outcome, end
):
    events = run_sql_to_pandas("flatten_events", awkward_dir)
    past_event_ids = events.event_id[events.datetime < end].tolist()
    past_events = pq.read_table(f"{awkward_dir}/geo_events.parquet").filter(
        pc.field("event_id").isin(past_event_ids)
    )
    truncated_dir = worlds.write_dataset(
        tmp_path, past_events.to_pylist(), worlds.EDGE_CASE_CITIES
    )
    full_df, truncated_df = (
        getattr(queries, name)(spark, input_dir).drop(outcome)
        for input_dir in (awkward_dir, truncated_dir)
    )
    if "event_id" in full_df.columns:
        full_df = full_df.join(truncated_df, "event_id", "semi")
    assert not truncated_df.isEmpty()
    assert_same_rows(full_df, truncated_df)
