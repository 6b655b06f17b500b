"""Small test datasets. All users, places and events here are synthetic."""

import datetime as dt
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from trailmart.operators.gazetteer import Gazetteer
from trailmart.sources.cities import normalize_cities
from trailmart.sources.events import flatten_events

A = (0.0, 0.0)
B = (0.0, 1.0)
NOWHERE = (None, None)
TWO_CITIES = [("A", *A, "UTC"), ("B", *B, "Australia/Adelaide")]

_TEXT, _NUMBER = pa.string(), pa.int64()
_EVENT_BODY_FIELDS = {
    "user": _TEXT,
    "reaction_from": _TEXT,
    "subscription_user": _TEXT,
    "message_from": _NUMBER,
    "message_to": _NUMBER,
    "datetime": _TEXT,
    "channel_id": _NUMBER,
    "subscription_channel": _NUMBER,
}
EVENT_SCHEMA = pa.schema(
    {
        "event_id": _NUMBER,
        "event_type": _TEXT,
        "lat": pa.float64(),
        "lon": pa.float64(),
        "date": pa.date32(),
        "event": pa.struct(_EVENT_BODY_FIELDS),
    }
)
PLACE_SCHEMA = pa.schema(
    {
        "id": _NUMBER,
        "city": _TEXT,
        "lat": pa.float64(),
        "lng": pa.float64(),
        "timezone": _TEXT,
    }
)


def event(
    event_type: str | None,
    time: str | None,
    point: tuple,
    event_id=None,
    date=None,
    **body,
) -> dict:
    """Build a nested event row. If it has no id, `event_table` assigns one from its list position."""
    row = {
        "event_id": event_id,
        "event_type": event_type,
        "lat": point[0],
        "lon": point[1],
        "date": date,
    }
    return row | {"event": {"datetime": time, **body}}


def message(
    user: int | None,
    time: str | None = "2024-01-01",
    point: tuple = A,
    to: int | None = None,
    **more,
) -> dict:
    return event("message", time, point, message_from=user, message_to=to, **more)


def reaction(
    user: int | str, time: str | None = "2024-01-01", point: tuple = NOWHERE, **more
) -> dict:
    return event("reaction", time, point, reaction_from=str(user), **more)


def subscription(
    user: int | str, channel: int | None, time: str | None = "2024-01-01", **more
) -> dict:
    return event(
        "subscription",
        time,
        NOWHERE,
        subscription_user=str(user),
        subscription_channel=channel,
        **more,
    )


def event_table(rows: Sequence[dict]) -> pa.Table:
    rows_with_ids = [
        row if row["event_id"] is not None else row | {"event_id": n}
        for n, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(rows_with_ids, EVENT_SCHEMA)


def place_table(places: Sequence[tuple]) -> pa.Table:
    rows = [
        dict(zip(PLACE_SCHEMA.names, (n, *place))) for n, place in enumerate(places, 1)
    ]
    return pa.Table.from_pylist(rows, PLACE_SCHEMA)


def make_raw_events_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(event_table(rows))


def make_flat_events_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return flatten_events(make_raw_events_df(spark, rows))


def gazetteer(spark: SparkSession, places: Sequence[tuple]) -> Gazetteer:
    return Gazetteer(normalize_cities(spark.createDataFrame(place_table(places))))


def write_dataset(
    folder: Path,
    events: Sequence[dict],
    cities: Sequence[tuple] = TWO_CITIES,
    deliveries: Sequence[dict] = (),
    city_lines: Sequence[str] = (
        "id;city;lat;lng;timezone",
        "1;A;0;0;UTC",
        "2;B;0;0,8;UTC",
    ),
    localities: Sequence[tuple] = TWO_CITIES,
    erasures: Sequence[str | None] = (
        "0",
        "10",
        "10",
        " 9",
        "7",
        "Zoë",
        str(2**53 + 1),
        "nobody",
        None,
    ),
) -> str:
    """Write all input tables to a folder as Parquet and return its path."""
    tables = {
        "geo_events": event_table(events),
        "geo_deliveries": event_table(deliveries),
        "geo_cities": place_table(cities),
        "geo_localities": place_table(localities),
        "geo_erasures": pa.table(
            {"request_id": range(len(erasures)), "user_id": erasures}
        ),
        "geo_city_lines": pa.table(
            {"line_no": range(len(city_lines)), "line": city_lines}
        )[::-1],
    }
    folder.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


EDGE_CASE_CITIES = [
    *TWO_CITIES,
    ("B", *B, None),
    ("b", *B, "UTC"),
    ("A", 40.0, 40.0, "Asia/Kathmandu"),
    ("Äast ", -17.0, 179.9, "Pacific/Fiji"),
    ("West", -17.0, -179.9, "Mars/Olympus"),
    ("Pole", -89.99, 30.0, None),
    ("", 10.0, 10.0, "Australia/Sydney"),
    (None, 0.0, 0.5, "UTC"),
    ("Swapped", 151.0, -33.0, "UTC"),
    ("Lost", None, None, "UTC"),
]
EDGE_CASE_CITY_LINES = [
    "id;city;lat;lng;timezone",
    "1;A;0,001; 0.2 ;UTC;extra",
    '2;"B; ""new""";0;1;Australia/Adelaide',
    "",
    "id;city;lat;lng;timezone",
    "3;West;-17;179,95",
    "4;Broken;1e1;NaN;UTC",
    "5;;3;3;UTC",
    "6; Pole;-90;0;+09:30",
]
# Includes locations on a zone boundary, on the antimeridian, at a pole and far from any city.
_COMMON_LOCATIONS = [
    A,
    B,
    (0.0, 0.5),
    (0.0, 0.5),
    (-17.0, 180.0),
    (-89.998, 0.0),
    (40.0, 40.0),
    (10.0, 10.0),
    (70.0, -100.0),
]
_INVALID_POINTS = [
    NOWHERE,
    NOWHERE,
    (None, 1.0),
    (float("nan"), 0.0),
    (91.0, 0.0),
    (0.0, float("inf")),
]
# Synthetic timestamps that are deliberately missing or malformed.
_INVALID_TIMESTAMPS = [
    None,
    "",
    "junk",
    "2025-02-30 10:00:00",
    "2025-03-01 24:00:00",
    "2025-3-1",
    "2025-03-01 10:00",
]
_EDGE_CASE_USER_IDS = ["", " 9", "007", "Zoë", "😀", "ｚ", "x" * 500]


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    """Write a small, dense dataset with ties, duplicates, invalid values and skew (a third of rows for one user)."""
    rng = random.Random(seed)
    users = [*range(1, 61), 2**53 + 1, 2**53 + 2, -5]
    homes = {
        user: rng.choice(_COMMON_LOCATIONS) for user in [*users, *_EDGE_CASE_USER_IDS]
    }
    event_days = [
        dt.datetime(2025, 1, 20) + dt.timedelta(n)
        for n in (0, 11, 12, 26, 27, 39, 40, 53, 70, 71, 75, 90)
    ]

    def jitter_point(lat: float, lon: float) -> tuple:
        if rng.random() < 0.3:
            return lat, lon
        spread = 180 if lat < -89 else 0.012
        return (
            max(lat + rng.uniform(-0.008, 0.008), -89.9999),
            (lon + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )

    def make_timestamp() -> str | None:
        if rng.random() < 0.06:
            return rng.choice(_INVALID_TIMESTAMPS)
        time = rng.choice(event_days) + dt.timedelta(
            hours=rng.choice((0, 15, 16, 23)), minutes=10 * rng.randrange(6)
        )
        return time.strftime(
            rng.choice(
                ["%F %T"] * 6 + ["%F", " %FT%TZ ", "%F %T.0000019", "%FT%T+09:30"]
            )
        )

    def make_event(event_id: int, date: dt.date | None) -> dict:
        user = 9 if rng.random() < 1 / 3 else rng.choice(users + _EDGE_CASE_USER_IDS)
        location = (
            rng.choice(_COMMON_LOCATIONS)
            if rng.random() < (0.7 if user == 9 else 0.12)
            else homes[user]
        )
        point = (
            rng.choice(_INVALID_POINTS)
            if rng.random() < 0.12 or user in (3, 4, 5, 6)
            else jitter_point(*location)
        )
        event_type = rng.choice(
            ["message"] * 8
            + ["reaction"] * 4
            + ["subscription"] * 6
            + [None, "Message"]
        )
        body = {"user": None if rng.random() < 0.03 else str(user)}
        if event_type == "message" and isinstance(user, int):
            friends = (
                users[:30]
                if user == 9
                else [user + 1, user + 2, user + 3] if user < 50 else [user + 100]
            )
            body = {
                "message_from": user,
                "message_to": rng.choice([user, None, None, None, None, *friends]),
            }
        elif event_type == "subscription":
            body["subscription_channel"] = rng.choice(
                [None, 1, 1, 1, *range(2, 90 if user == 9 else 14)]
            )
        row = event(event_type, make_timestamp(), point, event_id, date, **body)
        return row | {"event": None} if rng.random() < 0.01 else row

    ids = rng.sample(range(-1000, 100_000), 2300)
    events = [
        make_event(event_id, rng.choice([None, *[day.date() for day in event_days]]))
        for event_id in ids[:2000]
    ]
    events += (
        rng.choices(events, k=100)
        + [message(9, "2025-03-01 15:00:00", B, to=10, event_id=-2000)] * 400
    )
    rng.shuffle(events)
    delivery_days = [dt.date(2025, 5, day) for day in (1, 2, 4)]
    deliveries = [
        make_event(event_id, day)
        for day in delivery_days
        for event_id in rng.sample(ids[1980:], 120)
    ]
    deliveries += rng.choices(deliveries, k=20)
    localities = [
        (
            rng.choice(["x", "y", "z", None]),
            *jitter_point(*rng.choice(_COMMON_LOCATIONS[:-1])),
            "UTC",
        )
        for _ in range(600)
    ]
    return write_dataset(
        folder, events, EDGE_CASE_CITIES, deliveries, EDGE_CASE_CITY_LINES, localities
    )


def write_boundary_dataset(folder: Path) -> str:
    """Write a dataset with boundary values for ids, coordinates and timestamps, and single-row lookup tables."""
    min_long, max_long = -(2**63), 2**63 - 1
    events = [
        message(
            min_long,
            "1582-10-10 23:59:59.999999",
            (90.0, -180.0),
            to=max_long,
            event_id=max_long,
        ),
        message(min_long, "1969-12-31 23:59:59.5", (-45.0, 180.0), event_id=min_long),
        message(max_long, "1970-01-01", (-45.0, -180.0), event_id=0),
        message(0, None, (-45.0, 180.0), event_id=1),
        reaction("", "2400-02-29", (-0.0, -0.0), event_id=2),
        *[
            subscription(user, min_long, "2025-01-01", event_id=3 + n)
            for n, user in enumerate((min_long, max_long, 0))
        ],
        event(None, None, NOWHERE, event_id=6) | {"event": None},
    ]
    deliveries = [
        message(1, "1899-01-01", (-90.0, 0.0), event_id=7, date=dt.date(2025, 5, 1))
    ]
    return write_dataset(
        folder,
        events,
        TWO_CITIES[:1],
        deliveries,
        ["1;Headless;5;5;UTC"],
        TWO_CITIES[:1],
    )
