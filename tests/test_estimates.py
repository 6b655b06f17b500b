"""Test that approximate queries match exact results within their stated error bounds."""

import math

import pytest

from tests.comparison import assert_same_rows, collect_rows, run_reference_sql
from trailmart.plans.estimates import queries, sketches


@pytest.fixture(params=["awkward", "generated"])
def data_dir(request, awkward_dir, data_root, monkeypatch) -> str:
    if request.param == "generated":
        return str(data_root / "sf0.1")
    request.getfixturevalue("as_if_huge")
    monkeypatch.setattr(sketches, "SKETCHES_PER_TASK", 10)
    return awkward_dir


def index_by_key(rows: list[tuple]) -> dict:
    values_by_key = {row[:-1]: row[-1] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def assert_counts_close(
    estimated: dict,
    exact: dict,
    p95_error: tuple[float, int],
    max_error: tuple[float, int],
) -> None:
    """Assert that at least 95% of estimates are within `p95_error` and all are within `max_error`.

    Each bound is a (relative, absolute) tolerance pair; the looser of the two applies.
    """
    assert estimated.keys() == exact.keys()
    for (rel_tol, abs_tol), min_fraction in ((p95_error, 0.95), (max_error, 1)):
        is_close = [
            abs(estimated[key] - count) <= max(rel_tol * count, abs_tol)
            for key, count in exact.items()
        ]
        assert sum(is_close) >= min_fraction * len(is_close)


def test_rolling_active_users(spark, data_dir):
    estimated = index_by_key(
        collect_rows(queries.approx_rolling_active_users(spark, data_dir))
    )
    assert_counts_close(
        estimated,
        index_by_key(run_reference_sql("exact_rolling_active_users", data_dir)[1]),
        (0.05, 2),
        (0.15, 4),
    )


def test_co_subscriber_reach(spark, data_dir):
    estimated = index_by_key(
        collect_rows(queries.approx_co_subscriber_reach(spark, data_dir))
    )
    assert_counts_close(
        estimated,
        index_by_key(run_reference_sql("exact_co_subscriber_reach", data_dir)[1]),
        (0.06, 2),
        (0.2, 5),
    )


def test_zone_radius(spark, data_dir):
    exact = dict(run_reference_sql("exact_zone_distances", data_dir)[1])
    rows = collect_rows(queries.approx_zone_radius(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        zone: len(distances) for zone, distances in exact.items()
    }
    for zone, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert (
                exact[zone][min_rank - 1] - 1e-6
                <= estimate
                <= exact[zone][max_rank - 1] + 1e-6
            )


def test_heavy_senders(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in run_reference_sql("exact_sender_counts", data_dir)[1]
    }
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_heavy_senders(spark, data_dir))
    }
    assert {
        key
        for key, (num_messages, total) in exact.items()
        if num_messages >= 0.02 * total
    } <= estimated.keys()
    for key, (estimate, zone_total) in estimated.items():
        num_messages, total = exact[key]
        assert zone_total == total
        assert abs(estimate - num_messages) <= 0.01 * total <= num_messages


def test_sampled_monthly_messages(spark, data_dir):
    exact = index_by_key(run_reference_sql("exact_monthly_messages", data_dir)[1])
    rows = collect_rows(queries.sampled_zone_estimates(spark, data_dir))
    assert_same_rows(queries.sampled_zone_estimates(spark, data_dir), rows)
    estimated = {row[:2]: row[2:] for row in rows}
    assert estimated.keys() <= exact.keys()
    for key, num_messages in exact.items():
        num_sampled, estimate, std_error = estimated.get(key, (0, 0, 0))
        assert (
            num_sampled <= num_messages
            and estimate == 10 * num_sampled
            and std_error == math.sqrt(90 * num_sampled)
        )
        assert abs(estimate - num_messages) <= 18 * math.sqrt(num_messages) + 30
