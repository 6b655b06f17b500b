"""Test edge cases of the business rules against hand-computed results."""

import datetime as dt

import pytest

from tests.comparison import assert_same_rows
from tests.worlds import NOWHERE, A, B, message, reaction, subscription, write_dataset
from trailmart.catalog import get_named_queries

C = (0.0, 2.0)
CITIES = [("A", *A, "UTC"), ("B", *B, "UTC"), ("C", *C, "UTC")]
ONE_DEGREE_KM = 111.19492664455873


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, events, cities=CITIES: get_named_queries()[name](
        spark, write_dataset(tmp_path, events, cities)
    )


def make_daily_messages(user_id: int, cities: str, first_day: int = 1) -> list[dict]:
    """Build one message per city letter in `cities`, on consecutive days starting at day `first_day` of 2024."""
    points = {"A": A, "B": B, "C": C}
    return [
        message(user_id, str(day(day_number)), points[city])
        for day_number, city in enumerate(cities, first_day)
    ]


def day(day_number: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(day_number - 1)


def at(time: str, day_number: int = 1) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day(day_number)} {time}")


def test_trip_starts_at_home_and_may_be_open_ended(run):
    events = make_daily_messages(1, "CA") + make_daily_messages(
        1, "ABCBAB", first_day=30
    )
    assert_same_rows(
        run("trips_from_home", events),
        [
            ("1", 1, "A", at("00:00", 31), at("00:00", 34), 2),
            ("1", 2, "A", at("00:00", 35), None, 1),
        ],
    )


def test_frequent_routes_count_overlapping_occurrences_and_require_two_users(run):
    assert_same_rows(
        run(
            "frequent_routes",
            make_daily_messages(1, "ABABA") + make_daily_messages(2, "AABAC"),
        ),
        [(list("ABA"), 3, 2, 3)],
    )


def test_impossible_travel_requires_both_distance_and_speed_thresholds(run):
    positions = [
        ("00:00:00", A),
        ("00:06:40", B),
        ("00:13:21", A),
        ("00:13:21", (0.0, 0.8)),
        ("00:13:21", (0.0, 1.8)),
    ]
    assert_same_rows(
        run(
            "impossible_travel",
            [message(1, f"2024-01-01 {time}", point) for time, point in positions],
        ),
        [(2, "1", 1, ONE_DEGREE_KM, 400.0), (5, "1", 4, ONE_DEGREE_KM, 0.0)],
    )


def test_population_forward_fills_inactive_users_on_days_with_activity(run):
    assert_same_rows(
        run(
            "zone_daily_population",
            make_daily_messages(1, "A")
            + make_daily_messages(2, "A")
            + make_daily_messages(2, "B", first_day=5),
        ),
        [(day(1), "A", 2, 2), (day(5), "A", 1, 0), (day(5), "B", 1, 1)],
    )


def test_as_of_counts_use_only_earlier_messages_with_coordinates(run):
    first_week = [
        reaction(1, point=C),
        message(1, point=A),
        message(1, point=NOWHERE),
        subscription(1, 5),
    ]
    assert_same_rows(
        run(
            "zone_weekly_as_of",
            [
                *first_week,
                reaction(1, str(day(8))),
                *make_daily_messages(1, "B", first_day=9),
            ],
        ),
        [
            (day(1), None, 1, 1, 0),
            (day(1), "A", 1, 0, 1),
            (day(8), "A", 0, 1, 0),
            (day(8), "B", 1, 0, 0),
        ],
    )


def test_surge_requires_four_weeks_of_history_five_users_and_more_than_twice_the_mean(
    run,
):
    baseline = [
        event for user in range(3) for event in make_daily_messages(user, "A" * 28)
    ]
    exactly_double = [
        event
        for user in range(6)
        for event in make_daily_messages(user, "A", first_day=29)
    ]
    surge = [
        event
        for user in range(10, 15)
        for event in make_daily_messages(user, "BB", first_day=28)
    ]
    too_few_users = [
        event
        for user in range(20, 24)
        for event in make_daily_messages(user, "C", first_day=29)
    ]
    assert_same_rows(
        run("zone_activity_surges", baseline + exactly_double + surge + too_few_users),
        [("B", day(29), 5, 5 / 28)],
    )


def test_session_ends_when_gap_exceeds_thirty_minutes(run):
    positions = [
        ("10:00:00", NOWHERE),
        ("11:30:00.000001", NOWHERE),
        ("11:00:00", A),
        ("10:30:00", B),
    ]
    assert_same_rows(
        run(
            "stream_user_sessions",
            [reaction(1, f"2024-01-01 {time}", point) for time, point in positions],
        ),
        [
            ("1", at("10:00"), at("11:00"), 3, "B"),
            ("1", at("11:30:00.000001"), at("11:30:00.000001"), 1, None),
        ],
    )


def test_encounter_may_span_exactly_ten_minutes_and_cross_midnight(run):
    times = ["2024-01-01 23:55:00", "2024-01-02 00:05:00", "2024-01-02 00:15:00.000001"]
    assert_same_rows(
        run(
            "stream_encounters",
            [message(user, time) for user, time in enumerate(times)],
        ),
        [("0", "1", at("00:05", 2), at("00:05", 2), 0.0)],
    )


def test_city_dictionary_audit_reports_all_issues_per_row(run):
    cities = [
        ("A", *A, "UTC"),
        ("A", *A, "UTC"),
        (None, *B, "UTC"),
        ("C", *C, "UTC"),
        ("c", *C, "Mars/Olympus"),
    ]
    cities += [
        ("C", 50.0, 50.0, "UTC"),
        ("Lost", None, 1.0, "UTC"),
        ("Fine", 0.0, 9.0, "UTC"),
    ]
    audit_df = run(
        "city_dictionary_audit",
        [*make_daily_messages(1, "ABBCCC"), message(2, point=(0.0, 9.0))],
        cities,
    )
    expected = [
        (1, "repeated", 1),
        (2, "repeated", 1),
        (3, "no_name", 2),
        (7, "no_point", 0),
    ]
    expected += [
        (4, "shared_point", 3),
        (4, "several_points", 3),
        (5, "shared_point", 3),
        (5, "no_clock", 3),
    ]
    assert_same_rows(
        audit_df.select("id", "issue", "events"),
        [*expected, (6, "several_points", 0), (6, "no_events", 0)],
    )


def test_missing_city_candidates_merge_across_grid_cells_and_ignore_placeholder_point(
    run,
):
    settlement = [(0.0, 29.95), (0.0, 30.05), (-0.05, 30.0), (0.05, 30.0)]
    suburb = (0.0, 2.4)
    sparse_point = (40.0, 40.0)
    points = settlement + [(0.0, 0.0)] * 5 + [suburb] * 5 + [sparse_point] * 2
    candidates = run(
        "missing_city_candidates",
        [message(n, point=point) for n, point in enumerate(points)],
        CITIES[2:],
    )
    assert_same_rows(candidates.select("lat", "lon", "users"), [(0.0, 30.0, 4)])


def test_border_crossings_count_only_short_moves_between_zones(run):
    short_moves = [
        message(1, str(day(n)), (0.0, lon))
        for n, lon in enumerate([0.49, 0.51, 0.52, 0.48], 1)
    ]
    assert_same_rows(
        run("border_crossings", short_moves + make_daily_messages(2, "ABAC")),
        [("A", "B", 2, 1, 0.5)],
    )


def test_contacts_are_bucketed_by_distance(run):
    messages = [
        message(1, to=2),
        message(2, to=1),
        message(1, to=2),
        message(3, point=B, to=1),
        message(1, to=4),
    ]
    assert_same_rows(
        run("contact_distances", messages),
        [(0, 1, 1, 3), (100, 1, 0, 1), (None, 1, 0, 1)],
    )


def test_companions_are_contacts_with_same_move_on_same_day(run):
    shared_route = make_daily_messages(1, "ABCA") + make_daily_messages(2, "ABCC")
    non_contact = make_daily_messages(3, "ABCA")
    different_day = make_daily_messages(4, "AAB")
    different_origin = make_daily_messages(5, "CB")
    direct_messages = [
        message(1, None, NOWHERE, to=recipient) for recipient in (2, 4, 5)
    ]
    companions = run(
        "travel_companions",
        shared_route + non_contact + different_day + different_origin + direct_messages,
    )
    assert_same_rows(companions, [("1", "2", 2, day(2), day(3))])


def test_dwell_stops_are_measured_from_anchor_and_separated_by_short_runs(run):
    positions = [
        ("10:00", 0.0),
        ("10:30", 0.008),
        ("10:40", 0.016),
        ("11:09", 0.016),
        ("12:00", 0.0),
        ("23:00", -0.008),
    ]
    stops = run(
        "dwell_stops",
        [message(1, f"2024-01-01 {time}:00", (0.0, lon)) for time, lon in positions],
    )
    intervals = [(1, at("10:00"), at("10:30")), (2, at("12:00"), at("23:00"))]
    assert_same_rows(
        stops,
        [
            ("1", stop_number, 0.0, 0.0, "A", start, end, 2)
            for stop_number, start, end in intervals
        ],
    )
