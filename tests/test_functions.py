"""Test column expressions against hand-computed values."""

import datetime as dt

import pytest

from tests import worlds
from tests.comparison import collect_rows
from trailmart.functions import geo, times
from trailmart.functions.columns import ordered_pair

NAN = float("nan")
ZONES = ["UTC", "Australia/Lord_Howe", "America/Los_Angeles"]

VALID_TIMESTAMPS = {
    "2024-03-10": dt.datetime(2024, 3, 10),
    "2024-03-10 02:30:00": dt.datetime(2024, 3, 10, 2, 30),
    "  2024-02-29T23:59:59Z ": dt.datetime(2024, 2, 29, 23, 59, 59),
    "2024-01-01 00:00:00.1": dt.datetime(2024, 1, 1, 0, 0, 0, 100_000),
    "2024-01-01 00:00:00.999999999999": dt.datetime(2024, 1, 1, 0, 0, 0, 999_999),
    "2024-01-01T09:00:00+09:30": dt.datetime(2023, 12, 31, 23, 30),
    "1969-12-31 12:00:00.5-11:00": dt.datetime(1969, 12, 31, 23, 0, 0, 500_000),
}
# Synthetic, deliberately malformed timestamps.
INVALID_TIMESTAMPS = [
    *[
        None,
        "",
        "junk" * 1000,
        "2024",
        "2024-1-1",
        "01.03.2025 10:38",
        "2024-01-01 10:38",
        "2024-01-01Z",
        "epoch",
    ],
    *[
        "2023-02-29",
        "0000-00-00 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
    ],
    *["2024-01-01\n", "\t2024-01-01"],
    *[
        "2024-01-01 00:00:00 UTC",
        "2024-01-01 00:00:00+25:00",
        "2024-01-01 00:00:00.",
        "２０２４-01-01",
    ],
]


def evaluate(spark, schema: str, rows: list[tuple], *expressions) -> list:
    columns = [expression.alias(f"c{i}") for i, expression in enumerate(expressions)]
    results = collect_rows(spark.createDataFrame(rows, schema).select(*columns))
    return results if len(expressions) > 1 else [value for (value,) in results]


def test_haversine_distances(spark):
    expected = {
        (0.0, 0.0, 0.0, 1.0): 111.194927,
        (0.0, 0.0, 0.0, 180.0): 20015.086796,
        (12.3, 45.6, -12.3, -134.4): 20015.086796,
        (0.0, 179.999, 0.0, -179.999): 0.222390,
        (89.999, 0.0, 89.999, 180.0): 0.222390,
        (5.0, 5.0, 5.0, 5.0): 0.0,
        (None, 0.0, 0.0, 0.0): None,
        (0.0, 0.0, 0.0, NAN): None,
    }
    actual = evaluate(
        spark,
        "a double, b double, c double, d double",
        list(expected),
        geo.haversine_km(*"abcd"),
    )
    assert actual == [
        km and pytest.approx(km, rel=1e-7, abs=1e-6) for km in expected.values()
    ]


def test_flags_out_of_range_and_missing_coordinates(spark):
    points = [
        (90.0, -180.0),
        (0.0, 0.0),
        (90.1, 0.0),
        (0.0, 181.0),
        (NAN, 0.0),
        (None, 0.0),
    ]
    assert (
        evaluate(spark, "lat double, lon double", points, geo.has_invalid_coordinates())
        == [False] * 2 + [True] * 4
    )


@pytest.mark.parametrize("session_zone", ZONES)
def test_timestamps_are_parsed_strictly_in_utc(spark, settings, session_zone):
    settings({"spark.sql.session.timeZone": session_zone})
    expected = VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)
    parsed = evaluate(
        spark,
        "text string",
        [(text,) for text in expected],
        times.parse_event_time("text"),
    )
    assert dict(zip(expected, parsed)) == expected


@pytest.mark.parametrize("session_zone", ZONES)
def test_date_truncation_uses_utc(spark, settings, session_zone):
    settings({"spark.sql.session.timeZone": session_zone})
    day = times.day_of(times.parse_event_time("text"))
    texts = [("2024-02-04 23:59:59.999999",), ("1969-12-31 23:59:59.5",)]
    assert evaluate(
        spark,
        "text string",
        texts,
        times.midnight(day),
        times.start_of_week(day),
        times.start_of_month(day),
    ) == [
        (dt.datetime(2024, 2, 4), dt.date(2024, 1, 29), dt.date(2024, 2, 1)),
        (dt.datetime(1969, 12, 31), dt.date(1969, 12, 29), dt.date(1969, 12, 1)),
    ]


@pytest.mark.parametrize("session_zone", ZONES)
def test_local_time_handles_dst_and_requires_iana_time_zone(
    spark, settings, session_zone
):
    settings({"spark.sql.session.timeZone": session_zone})
    expected = {
        ("2024-01-31", "Australia/Adelaide"): dt.datetime(2024, 1, 31, 10, 30),
        ("2024-04-06 15:30:00", "Australia/Sydney"): dt.datetime(2024, 4, 7, 2, 30),
        ("2024-04-06 16:30:00", "Australia/Sydney"): dt.datetime(2024, 4, 7, 2, 30),
        (None, "UTC"): None,
    } | {
        ("2024-01-31", zone): None
        for zone in (None, "", "Mars/Olympus", "+09:30", "AET", "australia/sydney")
    }
    local_time = times.to_local_time(
        times.parse_event_time("text"), times.known_zone("zone")
    )
    assert evaluate(
        spark, "text string, zone string", list(expected), local_time
    ) == list(expected.values())


def test_pairs_are_ordered_lexicographically(spark):
    assert (
        evaluate(spark, "a long, b long", [(9, 10), (10, 9)], *ordered_pair("a", "b"))
        == [("10", "9")] * 2
    )


def test_user_id_is_first_non_null_actor_field(spark):
    payloads = [
        {"user": "", "message_from": 7},
        {"reaction_from": " r", "subscription_user": "s"},
        {"message_from": 7},
        {},
    ]
    events_df = worlds.make_flat_events_df(
        spark,
        [worlds.event("reaction", None, worlds.A, **payload) for payload in payloads],
    )
    assert collect_rows(events_df.select("user_id")) == [
        ("",),
        (" r",),
        ("7",),
        (None,),
    ]
