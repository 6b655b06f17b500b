"""Exact DBSCAN clustering of user positions that avoids enumerating all pairs in dense areas.

Space is divided into a 3D grid of cubes small enough that all users in a cube are neighbours. A cube with
enough users is dense: its users are all core points in the same cluster. Neighbours are enumerated only for
users in sparse cubes, and clusters are the connected components of a graph of cubes rather than users. A
cube's id is its smallest user id.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.functions.geo import chord_length, unit_vector
from trailmart.operators.graph import symmetrize_edges, connected_components
from trailmart.operators.joins import lookup_join, pair_up
from trailmart.operators.proximity import (
    prepare_join_side,
    bounding_box,
    boxes_maybe_within_radius,
    join_within_radius,
    filter_within_radius,
    self_join_within_radius,
)
from trailmart.sources.scratch import materialize


def position_clusters(
    positions: DataFrame, radius_km: float = 1.0, min_neighbours: int = 4
) -> DataFrame:
    """Return user_id, member_kind (core, border or noise) and cluster_id (the cluster's smallest core user id).

    A core point has at least `min_neighbours` other users within the radius. A border point is within the
    radius of a core point and is assigned the smallest cluster_id among its core neighbours.
    """
    if radius_km <= 0:
        raise ValueError("the radius must be positive")
    users, cubes = _assign_cubes(positions, radius_km, min_neighbours)
    neighbours = materialize(
        join_within_radius(users.filter(~F.col("dense")), users, radius_km).select(
            F.col("a_user_id").alias("user_id"),
            F.col("a_cube").alias("cube"),
            F.col("b_user_id").alias("neighbour"),
        )
    )
    # The count includes each user's self-match, hence the strict inequality.
    sparse_cores = (
        neighbours.groupBy("user_id", "cube")
        .count()
        .filter(F.col("count") > min_neighbours)
        .drop("count")
    )
    cores = materialize(
        users.filter("dense").select("user_id", "cube").union(sparse_cores)
    )
    core_links = (
        neighbours.join(cores.toDF("neighbour", "core_cube"), "neighbour")
        .drop("neighbour")
        .distinct()
    )

    sparse_edges = core_links.join(cores, "user_id", "semi").select("cube", "core_cube")
    components = _cluster_cubes(users, cubes.filter("dense"), sparse_edges, radius_km)
    grouped = _with_group(cores, components)
    labelled = lookup_join(
        grouped,
        grouped.groupBy("group").agg(F.min("user_id").alias("cluster_id")),
        ["group"],
    )

    cube_clusters = labelled.select(
        F.col("cube").alias("core_cube"), "cluster_id"
    ).distinct()
    nearby = (
        core_links.join(cube_clusters, "core_cube")
        .groupBy("user_id")
        .agg(F.min("cluster_id").alias("nearby"))
    )
    is_core = F.col("cluster_id").isNotNull()
    is_near_core = F.col("nearby").isNotNull()
    member_kind = (
        F.when(is_core, "core").when(is_near_core, "border").otherwise("noise")
    )
    return (
        users.join(labelled.select("user_id", "cluster_id"), "user_id", "left")
        .join(nearby, "user_id", "left")
        .select(
            "user_id",
            member_kind.alias("member_kind"),
            F.coalesce("cluster_id", "nearby").alias("cluster_id"),
        )
    )


def _assign_cubes(
    positions: DataFrame, radius_km: float, min_neighbours: int
) -> tuple[DataFrame, DataFrame]:
    """Return users with their assigned cube, and cubes with their extreme points along each axis."""
    cube_size = chord_length(radius_km) / math.sqrt(3) * (1 - 1e-6)
    points = positions.select("user_id", "lat", "lon", *unit_vector())
    points = materialize(
        points.withColumn(
            "corner", F.struct(*[F.floor(F.col(a) / cube_size).alias(a) for a in "xyz"])
        )
    )
    cubes = points.groupBy("corner").agg(
        F.min("user_id").alias("cube"),
        (F.count("*") > min_neighbours).alias("dense"),
        *bounding_box(),
        F.array_distinct(
            F.array(
                *[
                    agg_fn(F.struct("lat", "lon"), axis)
                    for agg_fn in (F.min_by, F.max_by)
                    for axis in "xyz"
                ]
            )
        ).alias("outermost"),
    )
    cubes = materialize(cubes)
    return (
        materialize(
            lookup_join(points, cubes, ["corner"]).select(
                "user_id", "lat", "lon", "cube", "dense"
            )
        ),
        cubes,
    )


def _cluster_cubes(
    users: DataFrame, dense_cubes: DataFrame, sparse_edges: DataFrame, radius_km: float
) -> DataFrame:
    """Return the connected component of each cube with a core point that neighbours one in another cube.

    Comparing only extreme points connects nearly all adjacent dense cubes. The exhaustive comparison runs
    only for nearby cubes that are still in different components after that first pass.
    """
    extreme_points = dense_cubes.select("cube", F.inline("outermost"))
    initial_edges = self_join_within_radius(extreme_points, "cube", radius_km).select(
        "a_cube", "b_cube"
    )
    components = _find_cube_components(sparse_edges.union(initial_edges))

    cube_points = _with_group(dense_cubes, components).select(
        "*", F.inline(F.slice("outermost", 1, 1))
    )
    # Users in a cube are at most one radius apart, so users in directly connected cubes are at most three apart.
    nearby_pairs = self_join_within_radius(
        cube_points.select("cube", "group", "low", "high", "lat", "lon"),
        "cube",
        3 * radius_km,
    )
    candidates = nearby_pairs.filter(
        (F.col("a_group") != F.col("b_group"))
        & boxes_maybe_within_radius("a_low", "a_high", "b_low", "b_high", radius_km)
    )
    candidates = materialize(
        candidates.select(F.col("a_cube").alias("src"), F.col("b_cube").alias("dst"))
    )
    if candidates.isEmpty():
        return components
    extra_edges = materialize(
        _find_connected_cube_pairs(
            symmetrize_edges(candidates).toDF("cube", "other"),
            users,
            dense_cubes,
            radius_km,
        )
    )
    return (
        components
        if extra_edges.isEmpty()
        else _find_cube_components(components.union(extra_edges))
    )


def _find_connected_cube_pairs(
    candidates: DataFrame, users: DataFrame, dense_cubes: DataFrame, radius_km: float
) -> DataFrame:
    """Return the candidate cube pairs that are connected by two users within the radius.

    Only users within the radius of the other cube's bounding box are compared.
    """
    boxes = candidates.join(
        dense_cubes.select(F.col("cube").alias("other"), "low", "high"), "other"
    )
    points = lookup_join(users, boxes, ["cube"]).withColumn(
        "at", F.struct(*unit_vector())
    )
    points = points.filter(
        boxes_maybe_within_radius("at", "at", "low", "high", radius_km)
    )
    points = materialize(points.select("cube", "other", "lat", "lon").distinct())
    join_keys = ["cube", "other"]
    left = prepare_join_side(
        points.filter(F.col("cube") < F.col("other")), "a", join_keys
    )
    right = prepare_join_side(
        points.toDF("other", "cube", "lat", "lon"), "b", join_keys
    )
    return (
        filter_within_radius(pair_up(left, right, join_keys), radius_km)
        .select(*join_keys)
        .distinct()
    )


def _find_cube_components(edges: DataFrame) -> DataFrame:
    edges = edges.toDF("src", "dst").filter(F.col("src") != F.col("dst")).distinct()
    return materialize(connected_components(edges).drop("size").toDF("cube", "group"))


def _with_group(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each cube's connected component as `group`. An isolated cube is its own component."""
    return lookup_join(df, components, ["cube"], "left").withColumn(
        "group", F.coalesce("group", "cube")
    )
