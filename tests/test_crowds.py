"""Test nearby pair counts and stops against Python references, and on clusters with too many pairs to enumerate."""

import math
import random
from collections import Counter
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows, run_reference_sql
from trailmart.operators import pair_counts
from trailmart.operators.pair_counts import count_nearby_pairs_per_zone
from trailmart.plans.mobility.queries import dwell_stops
from trailmart.sources.scratch import materialize


def km(lat: float, lon: float, other_lat: float, other_lon: float) -> float:
    lat_term, lon_term = (
        math.sin(math.radians(delta) / 2) ** 2
        for delta in (other_lat - lat, other_lon - lon)
    )
    haversine = (
        lat_term
        + math.cos(math.radians(lat)) * math.cos(math.radians(other_lat)) * lon_term
    )
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))


def test_pair_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pair_counts, "FEW_PAIRS", 30)
    rng = random.Random(7)
    points = [
        (rng.gauss(10, 0.004), (rng.gauss(180, 0.004) + 180) % 360 - 180)
        for _ in range(400)
    ]
    points += rng.choices(points[:5], k=200) + [(-90.0, float(lon)) for lon in range(5)]
    users = [
        (str(n), lat, lon, "east" if lon > 0 else "west")
        for n, (lat, lon) in enumerate(points)
    ]
    expected = Counter(
        min(a, b)[3] for a, b in combinations(users, 2) if km(*a[1:3], *b[1:3]) <= 1
    )
    positions_df = spark.createDataFrame(
        users, "user_id string, lat double, lon double, zone_id string"
    ).coalesce(1)
    assert (
        dict(collect_rows(count_nearby_pairs_per_zone(materialize(positions_df), 1.0)))
        == expected
    )


def test_pair_counts_are_exact_for_two_clusters_of_200000_users(spark):
    """One cluster is at a single point. The other spans 100 m of a zone boundary, with user IDs alternating sides."""
    cluster_size, row_id = 200_000, F.col("id")
    on_boundary = row_id < cluster_size
    is_even = row_id % 2 == 0
    positions_df = spark.range(2 * cluster_size).select(
        F.lpad("id", 6, "0").alias("user_id"),
        F.when(on_boundary, F.rand(1) * 0.0005).otherwise(50.0).alias("lat"),
        F.when(on_boundary, F.rand(2) * F.when(is_even, -0.0003).otherwise(0.0003))
        .otherwise(50.0)
        .alias("lon"),
        F.when(~on_boundary, "point")
        .when(is_even, "west")
        .otherwise("east")
        .alias("zone_id"),
    )
    west_pairs, east_pairs = (
        sum(cluster_size - 1 - i for i in range(start, cluster_size, 2))
        for start in (0, 1)
    )
    counts = dict(
        collect_rows(count_nearby_pairs_per_zone(materialize(positions_df), 1.0))
    )
    assert counts == {
        "point": math.comb(cluster_size, 2),
        "west": west_pairs,
        "east": east_pairs,
    }


@pytest.mark.parametrize("world", ["awkward", "generated"])
def test_dwell_stops_match_sequential_reference(
    request, spark, awkward_dir, data_root, world
):
    if world == "awkward":
        request.getfixturevalue("as_if_huge")
    data_dir = awkward_dir if world == "awkward" else str(data_root / "sf0.01")
    expected = []
    for user_id, trail in groupby(
        sorted(run_reference_sql("trail", data_dir)[1]), lambda event: event[0]
    ):
        runs = []
        for _, event_time, _, _, lat, lon, city, _ in trail:
            if not runs or km(*runs[-1][:2], lat, lon) > 1:
                runs.append([lat, lon, city, event_time, event_time, 0])
            runs[-1][4:] = event_time, runs[-1][5] + 1
        stops = [run for run in runs if (run[4] - run[3]).total_seconds() >= 1800]
        expected += [
            (user_id, stop_number, *stop) for stop_number, stop in enumerate(stops, 1)
        ]
    assert expected
    assert_same_rows(dwell_stops(spark, data_dir), expected)
