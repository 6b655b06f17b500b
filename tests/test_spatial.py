"""Test nearest-neighbour and distance joins against brute-force pairwise distances."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import worlds
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tests.conditions import recording_plans
from trailmart.operators import kdtree, nearest, shortlists
from trailmart.operators.kdtree import KdTree, unit_vectors
from trailmart.operators.nearest import NearestSites, NoSitesError
from trailmart.operators.proximity import join_within_radius
from trailmart.plans.places import queries
from trailmart.plans.places.centres import refit_zone_centres
from trailmart.plans.places.tagging import nearest_locality
from trailmart.plans.social.nearby import nearest_users, pairs_within_radius

POINT_SCHEMA = "user_id string, lat double, lon double"
coordinates = st.tuples(st.floats(-90, 90), st.floats(-180, 180))


def km(point_a: tuple, point_b: tuple) -> float:
    (*_, lat1, lon1), (*_, lat2, lon2) = point_a, point_b
    lat_term, lon_term = (
        math.sin(math.radians(delta) / 2) ** 2 for delta in (lat2 - lat1, lon2 - lon1)
    )
    haversine = (
        lat_term
        + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * lon_term
    )
    return 2 * 6371 * math.asin(math.sqrt(min(1, haversine)))


def random_points(count: int, spread: float, seed: int) -> list[tuple]:
    """Generate named points near both poles, the antimeridian, the origin and a mid-latitude; a fifth are at (0, 0)."""
    rng, points = random.Random(seed), []
    for index in range(count):
        random_lon = rng.uniform(-180, 180)
        lat, lon = rng.choice(
            [(90, random_lon), (-90, random_lon), (-17, 180), (0, 0), (61, 7)]
        )
        lat += rng.uniform(-spread, spread)
        lat = math.copysign(180, lat) - lat if abs(lat) > 90 else lat
        lon = (lon + rng.uniform(-spread, spread) + 180) % 360 - 180
        points.append((str(index), lat, lon) if index % 5 else (str(index), 0.0, 0.0))
    return points


@pytest.fixture(params=["cells", "tree", "tiles", "oversized tiles"])
def each_method(request, monkeypatch):
    monkeypatch.setattr(
        nearest, "MAX_SHORTLIST_LENGTH", 1000 if request.param == "cells" else 0
    )
    if request.param == "oversized tiles":
        monkeypatch.setattr(shortlists, "MAX_TILES", 2)
        monkeypatch.setattr(shortlists, "TILES_PER_SHARD", 1)
    if request.param.endswith("tiles"):
        monkeypatch.setattr(nearest, "MAX_TREE_SITES", 0)
        monkeypatch.setattr(shortlists, "SITES_PER_TILE", 30)
        monkeypatch.setattr(shortlists, "SAMPLE_PER_TILE", 4)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(coordinates, min_size=1, max_size=80),
    st.lists(coordinates, min_size=1),
    st.integers(1, 4),
)
def test_kdtree_finds_exact_nearest_neighbours(sites, query_points, k):
    sites = unit_vectors(*zip(*sites))
    query_points = unit_vectors(*zip(*query_points))
    query_indices, site_indices = KdTree(sites, leaf_size=k).nearest(query_points, k)
    for index, query in enumerate(query_points):
        assert set(np.linalg.norm(sites - query, axis=1).argsort()[:k]) <= set(
            site_indices[query_indices == index]
        )


@pytest.mark.parametrize("max_visits", [50, kdtree.MAX_VISITS])
def test_kdtree_prunes_antipodal_queries_and_supports_split_search(
    monkeypatch, max_visits
):
    monkeypatch.setattr(kdtree, "MAX_VISITS", max_visits)
    rng = np.random.default_rng(0)
    sites = unit_vectors(rng.normal(-30, 0.05, 5000), rng.normal(140, 0.05, 5000))
    query_points = unit_vectors(rng.normal(30, 0.05, 200), rng.normal(-40, 0.05, 200))
    tree = KdTree(sites, leaf_size=8)
    query_indices, site_indices = tree.nearest(query_points, 1)
    assert set(enumerate((query_points @ sites.T).argmax(axis=1))) <= set(
        zip(query_indices, site_indices)
    )
    assert len(tree.leaves_near(query_points, 1)[0]) < 10 * len(query_points)


def test_nearest_sites_match_brute_force_for_near_and_far_points(
    spark, each_method, as_if_huge
):
    sites = random_points(250, 2, seed=1)
    points = random_points(150, 3, seed=2) + random_points(150, 80, seed=3)
    rankings = [
        sorted((km(point, site), site[0]) for site in sites) for point in points
    ]
    sites_df = spark.createDataFrame(sites, "name string, lat double, lon double")
    points_df = spark.createDataFrame([*points, ("lost", None, 0.0)], POINT_SCHEMA)
    expected = [
        (point[0], rank, name, distance)
        for point, neighbours in zip(points, rankings)
        for rank, (distance, name) in enumerate(neighbours[:3], 1)
    ]

    ranked_df = NearestSites(sites_df, 3).ranked(points_df)
    assert_same_rows(
        ranked_df.select("user_id", "nth", "site.name", "distance_km"), expected
    )

    closest_df = (
        NearestSites(sites_df).closest(points_df, "site").select("user_id", "site.name")
    )
    assert_same_rows(
        closest_df,
        [(user_id, name) for user_id, rank, name, _ in expected if rank == 1]
        + [("lost", None)],
    )


@pytest.mark.parametrize(
    ("each_method", "shuffles"),
    [("tiles", 2), ("oversized tiles", 3)],
    indirect=["each_method"],
)
def test_tiled_search_deduplicates_events_without_materializing_or_reshuffling(
    spark, each_method, as_if_huge, shuffles
):
    sites = [(index, *site) for index, site in enumerate(random_points(250, 2, seed=1))]
    points = [
        (index, *point[1:])
        for index, point in enumerate(
            random_points(400, 3, seed=2) + random_points(50, 80, seed=3)
        )
    ]
    localities = spark.createDataFrame(
        sites, "id long, city string, lat double, lng double"
    )
    rows_with_duplicates = [*points, *points, *points[:1] * 300, (-1, None, 0.0)]
    events = spark.createDataFrame(
        rows_with_duplicates, "event_id long, lat double, lon double"
    )
    with recording_plans() as write_plans:
        matched_df = nearest_locality(events, localities)
    assert get_physical_plan(matched_df).count("Exchange hashpartitioning") == shuffles
    nearest_sites = [
        min((km(point, site), site[1], site[0]) for site in sites) for point in points
    ]
    assert_same_rows(
        matched_df,
        [(index, *reversed(site)) for index, site in enumerate(nearest_sites)],
    )
    assert not [
        line
        for plan in write_plans
        for line in plan.splitlines()
        if "event_id" in line and "Scan" not in line
    ]


def test_nearest_cities_are_exact_worldwide_and_on_cell_boundaries(
    spark, data_root, tmp_path
):
    rng = random.Random(7)
    cities = pq.read_table(
        data_root / "sf0.001" / "geo_cities.parquet",
        columns=worlds.PLACE_SCHEMA.names[1:],
    )
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(20_000)]
    points += [
        (row * 2.25, column * 2.25)
        for row in range(-39, 40)
        for column in range(-80, 81)
    ]
    events = [worlds.message(1, point=point) for point in points]
    data_dir = worlds.write_dataset(
        tmp_path, events, [tuple(city.values()) for city in cities.to_pylist()]
    )
    for name in ("nearest_city", "nearest_three_cities"):
        assert_matches_sql(getattr(queries, name)(spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", ["nearest_city", "nearest_three_cities"])
def test_city_tie_breaking_is_consistent_across_methods(
    spark, awkward_dir, each_method, name
):
    assert_matches_sql(getattr(queries, name)(spark, awkward_dir), name, awkward_dir)


def test_nearest_users_at_same_location_break_ties_by_smallest_id(spark, each_method):
    users = random_points(120, 1, seed=4)
    expected = [
        (user[0], rank, name, distance)
        for user in users
        for rank, (distance, name) in enumerate(
            sorted((km(user, o), o[0]) for o in users if o is not user)[:5], 1
        )
    ]
    assert_same_rows(
        nearest_users(spark.createDataFrame(users, POINT_SCHEMA)), expected
    )


def test_equidistant_point_is_assigned_to_alphabetically_first_city(spark, two_cities):
    points = spark.createDataFrame(
        [(0.0, 0.5), (0.0, 0.5000001)], "lat double, lon double"
    )
    assert collect_rows(two_cities.zone(points).select("zone_id")) == [("A",), ("B",)]


def test_gazetteer_without_valid_rows_raises(spark):
    with pytest.raises(NoSitesError):
        worlds.gazetteer(spark, [(None, 0.0, 0.0, "UTC"), ("Lost", None, None, "UTC")])


@pytest.mark.parametrize(
    ("radius_km", "spread"), [(0, 0.01), (1, 0.03), (150, 4), (6000, 80), (25_000, 80)]
)
def test_distance_joins_find_every_pair_once(spark, as_if_huge, radius_km, spread):
    users = random_points(200, spread, seed=5)
    users_df = spark.createDataFrame(users, POINT_SCHEMA)
    expected = [
        (*sorted((a[0], b[0])), km(a, b))
        for a, b in combinations(users, 2)
        if km(a, b) <= radius_km
    ]
    assert_same_rows(pairs_within_radius(users_df, radius_km), expected)
    assert join_within_radius(users_df, users_df, radius_km).count() == 2 * len(
        expected
    ) + len(users)


@pytest.mark.parametrize("seed", range(3))
def test_position_clusters_with_gaps_near_radius_threshold(spark, tmp_path, seed):
    rng = random.Random(seed)
    # Gaps between the rings of users are within metres of the clustering radius; the last row is just beyond it.
    centres = [
        (lat, 20 + column * 0.0141)
        for lat in (40, 40.0108, 40.0216, 40.03242)
        for column in range(4)
    ]
    angles = [rng.uniform(0, math.tau) for _ in range(40 * len(centres))]
    points = [
        (lat + 0.00091 * math.sin(a), lon + 0.00119 * math.cos(a))
        for (lat, lon), a in zip(centres * 40, angles)
    ]
    data_dir = worlds.write_dataset(
        tmp_path,
        [worlds.message(user, point=point) for user, point in enumerate(points)],
    )
    clusters = queries.position_clusters(spark, data_dir)
    assert_matches_sql(clusters, "position_clusters", data_dir)
    assert 1 < clusters.select("cluster_id").distinct().count() < len(centres)


def test_refitted_centres_match_reference_k_means(spark):
    users = random_points(200, 6, seed=6)
    cities = [
        ("Idle", -50.0, -60.0),
        ("South", -80.0, 0.0),
        ("Line", -15.0, 178.0),
        ("North", 70.0, 0.0),
    ]
    cities += [("Twin", 1.0, 1.0), ("Also", 1.0, 1.0), ("East", 1.0, 3.0)]
    initial_centres = sorted({city[1:] for city in cities})
    centres = list(initial_centres)
    for _ in range(10):
        labels = np.array(
            [np.argmin([km(user, centre) for centre in centres]) for user in users]
        )
        for label in set(labels):
            x, y, z = unit_vectors(*list(zip(*users))[1:])[labels == label].sum(axis=0)
            centres[label] = (
                math.degrees(math.atan2(z, math.hypot(x, y))),
                math.degrees(math.atan2(y, x)),
            )
    names = [
        min(name for name, *point in cities if tuple(point) == centre)
        for centre in initial_centres
    ]
    cities_df = spark.createDataFrame(
        cities, "city_name string, city_lat double, city_lon double"
    )
    assert_same_rows(
        refit_zone_centres(spark.createDataFrame(users, POINT_SCHEMA), cities_df),
        [
            (n + 1, names[n], *centre, int(sum(labels == n)))
            for n, centre in enumerate(centres)
        ],
    )


def test_centre_is_unchanged_when_user_vectors_sum_to_zero(spark):
    users = spark.createDataFrame(
        [("here", 0.0, 0.0), ("opposite", 0.0, 180.0)], POINT_SCHEMA
    )
    single_city_df = worlds.gazetteer(spark, [("Only", 10.0, 20.0, "UTC")]).cities
    assert collect_rows(refit_zone_centres(users, single_city_df, steps=1)) == [
        (1, "Only", 10.0, 20.0, 2)
    ]
