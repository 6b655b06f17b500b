"""Tests for the business rules of the user, zone and friend marts, using hand-computed expected results."""

import datetime as dt

import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.worlds import (
    NOWHERE,
    A,
    B,
    event,
    make_flat_events_df,
    message,
    reaction,
    subscription,
)
from trailmart.plans.marts.builders import friend_mart, user_mart, zone_mart
from trailmart.plans.mobility.stays import city_stays
from trailmart.plans.mobility.trails import get_city_observations, daily_presence

RUN_TIME = dt.datetime(2024, 1, 31)


def make_route_messages(stops: str) -> list[dict]:
    """Build one user's 2024 messages from a route like "A 01-27, B 01-27", incrementing the hour at each stop."""
    visits = [stop.split() for stop in stops.split(",")]
    city_coords = {"A": A, "B": B}
    return [
        message(1, f"2024-{month_day} {hour:02}:00:00", city_coords[city])
        for hour, (city, month_day) in enumerate(visits)
    ]


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-{text}")


@pytest.mark.parametrize(
    ("stops", "current", "home", "route"),
    [
        pytest.param(
            "A 01-01, A 01-27, B 01-28", "B", "A", "AB", id="27 days make a home"
        ),
        pytest.param("A 01-01, A 01-26, B 01-28", "B", "B", "AB", id="26 days do not"),
        pytest.param(
            "A 01-01, A 02-29, B 03-01, B 03-27, A 03-28",
            "A",
            "B",
            "ABA",
            id="later beats longer",
        ),
        pytest.param(
            "A 01-01, A 01-26, A 01-27, B 01-27",
            "B",
            "B",
            "AB",
            id="a day of travel does not count",
        ),
        pytest.param("A 01-01", "A", "A", "A", id="never moved"),
    ],
)
def test_home_city_and_route(spark, two_cities, stops, current, home, route):
    mart_df = user_mart(
        make_flat_events_df(spark, make_route_messages(stops)), two_cities
    )
    assert collect_rows(mart_df.drop("local_time")) == [
        ("1", current, home, len(route), list(route))
    ]


@pytest.mark.parametrize(
    ("stops", "expected"),
    [
        (
            "A 01-01, A 01-26, A 01-27, B 01-27, B 01-28",
            [("A", 1, 26), ("A", 27, 27), ("B", 27, 28)],
        ),
        (
            "A 01-01, A 01-14, A 01-15, B 01-15, A 01-15, A 01-30",
            [("A", 1, 14), ("B", 15, 15), ("A", 15, 30)],
        ),
    ],
)
def test_stays_on_days_with_several_cities(spark, two_cities, stops, expected):
    stays_df = city_stays(
        daily_presence(
            get_city_observations(
                make_flat_events_df(spark, make_route_messages(stops)), two_cities
            )
        )
    )
    assert_same_rows(
        stays_df.selectExpr("city_name", "day(start_date)", "day(end_date)"), expected
    )


def test_user_mart_columns_use_correct_source_events(spark, two_cities):
    tied_events = [message(1, point=B, event_id=101), message(1, point=A, event_id=100)]
    later_events = [
        message(2, point=B),
        message(2, "2024-01-02", NOWHERE),
        reaction(2, "2024-01-03", A),
    ]
    events_df = make_flat_events_df(
        spark,
        [
            *tied_events,
            *later_events,
            message(3, None, B),
            reaction(4, point=A),
            message(None),
        ],
    )
    assert_same_rows(
        user_mart(events_df, two_cities),
        [
            ("1", "B", "B", 2, ["A", "B"], day("01-01 10:30")),
            ("2", "B", "B", 2, ["B", "A"], day("01-03")),
            ("3", "B", "B", None, None, None),
        ],
    )


def test_reaction_and_registration_are_attributed_to_zone_of_later_message(
    spark, two_cities
):
    events_df = make_flat_events_df(
        spark,
        [
            reaction(1, "2024-01-01", A),
            message(1, "2024-01-20", B),
            message(1, None, A),
        ],
    )
    assert_same_rows(
        zone_mart(events_df, two_cities),
        [
            (day("01-01"), "B", day("01-01"), 0, 1, 0, 1, 1, 1, 0, 1),
            (day("01-01"), "B", day("01-15"), 1, 0, 0, 0, 1, 1, 0, 1),
        ],
    )


def test_zone_mart_handles_week_spanning_months_and_null_user_or_zone(
    spark, two_cities
):
    duplicate = message(1, "2024-01-31", event_id=100)
    rows = [
        duplicate,
        duplicate,
        message(None, "2024-02-01"),
        reaction(2, "2024-02-01", A),
        event("repost", "2024-03-04", A),
    ]
    assert_same_rows(
        zone_mart(make_flat_events_df(spark, rows), two_cities),
        [
            (day("01-01"), "A", day("01-29"), 2, 0, 0, 1, 2, 0, 0, 1),
            (day("02-01"), "A", day("01-29"), 1, 0, 0, 0, 1, 0, 0, 0),
            (day("02-01"), None, day("01-29"), 0, 1, 0, 1, 0, 1, 0, 1),
            (day("03-01"), None, day("03-04"), 0, 0, 0, 0, 0, 0, 0, 0),
        ],
    )


def test_friend_mart_pairs_users_across_zones_and_excludes_existing_contacts(
    spark, two_cities
):
    rows = [message(9, point=(0.0, 0.499)), message(10, point=(0.0, 0.501))]
    rows += [subscription(user, channel) for user in (9, 10) for channel in (1, 2)]
    recommendations_df = friend_mart(
        make_flat_events_df(spark, rows), two_cities, RUN_TIME
    )
    assert collect_rows(recommendations_df) == [
        ("10", "9", RUN_TIME, "B", day("01-31 10:30"))
    ]
    assert friend_mart(
        make_flat_events_df(spark, [*rows, message(9, None, NOWHERE, to=10)]),
        two_cities,
    ).isEmpty()


def test_friend_mart_requires_shared_channel_and_distance_within_one_km(
    spark, two_cities
):
    rows = [
        message(1),
        message(2, point=(0.0089, 0.0)),
        message(3, point=(-0.0091, 0.0)),
        message(4),
    ]
    rows += [subscription(user, 1) for user in (1, 2, 3, 5)] + [subscription(4, 2)]
    started_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    [(left_user, right_user, processed_at, zone, local_time)] = collect_rows(
        friend_mart(make_flat_events_df(spark, rows), two_cities)
    )
    assert (left_user, right_user, zone) == ("1", "2", "A")
    assert started_at <= processed_at == local_time
