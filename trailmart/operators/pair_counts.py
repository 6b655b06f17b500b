"""Exact counts of user pairs within a radius, without enumerating the pairs in dense areas.

Users are grouped into a hierarchy of spatial units: nested grid cubes, down to exact locations. If two units
lie entirely within the radius of each other, their pair count is computed from their user counts. Only unit
pairs that straddle the radius are subdivided, into smaller cubes while that saves work and then into locations.
"""

import functools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions.geo import EARTH_RADIUS_KM, chord_length, unit_vector
from trailmart.operators.joins import lookup_join, task_count
from trailmart.operators.proximity import (
    bounding_box,
    boxes_fully_within_radius,
    boxes_maybe_within_radius,
    join_within_radius,
    filter_within_radius,
)
from trailmart.sources.scratch import materialize, stored_rows

# The cube side length shrinks by this factor per level. It is a power of two so that cubes nest exactly.
REFINEMENT_FACTOR = 4
LEVELS = 6
# Cube pairs with at most this many location pairs are compared directly instead of being refined further.
FEW_PAIRS = 20_000
_EXACT_POINT_LEVEL = -1


def count_nearby_pairs_per_zone(positions: DataFrame, radius_km: float) -> DataFrame:
    """Return zone_id and nearby_pairs from materialized positions with a zone_id.

    Each pair is attributed to the zone of its smaller user_id.
    """
    cube_size = max(chord_length(radius_km) / 2, 1e-9)
    users = positions.select("user_id", "zone_id", "lat", "lon", *unit_vector())
    user_aggs = (
        F.count("*").alias("users"),
        F.min("user_id").alias("first"),
        F.max("user_id").alias("last"),
    )
    locations = materialize(users.groupBy(*users.columns[1:]).agg(*user_aggs))

    # Pad the radius: cubes are joined on a representative point, which may be a diagonal away from their other points.
    search_radius_km = (
        2
        * EARTH_RADIUS_KM
        * math.asin(min(chord_length(radius_km) / 2 + 2 * cube_size, 1))
    )
    cubes = materialize(_aggregate_cubes(locations, cube_size, 0))
    pairs = join_within_radius(cubes, cubes, search_radius_km).filter(
        "a_unit <= b_unit"
    )
    partial_counts = []
    for level in range(LEVELS):
        box_args = "a_low", "a_high", "b_low", "b_high", radius_km
        pairs = materialize(pairs.filter(boxes_maybe_within_radius(*box_args)))
        boundary_pairs = pairs.filter(~boxes_fully_within_radius(*box_args))
        should_refine = (
            F.col("a_spots").cast("double") * F.col("b_spots") > FEW_PAIRS
        ) & F.lit(level + 1 < LEVELS)
        location_units = locations.withColumns(
            {
                "parent": _unit_id(cube_size, level),
                "unit": _unit_id(cube_size, _EXACT_POINT_LEVEL),
            }
        )
        partial_counts.append(
            _count_unit_pairs(pairs.filter(boxes_fully_within_radius(*box_args)))
        )
        partial_counts.append(
            _count_unit_pairs(
                filter_within_radius(
                    _expand_to_child_pairs(
                        boundary_pairs.filter(~should_refine), location_units
                    ),
                    radius_km,
                )
            )
        )
        if boundary_pairs.filter(should_refine).isEmpty():
            break
        pairs = _expand_to_child_pairs(
            boundary_pairs.filter(should_refine),
            materialize(_aggregate_cubes(locations, cube_size, level + 1)),
        )

    pair_counts = functools.reduce(DataFrame.union, partial_counts).groupBy(
        "zone_id", "mixed"
    )
    pair_counts = materialize(pair_counts.agg(F.sum("pairs").alias("pairs")))
    zone_counts = pair_counts.filter(F.col("mixed").isNull()).drop("mixed")
    if stored_rows(
        mixed_pairs := materialize(pair_counts.dropna(subset="mixed").select("mixed"))
    ):
        unit_ids = F.array(
            *[
                _unit_id(cube_size, unit_level)
                for unit_level in range(_EXACT_POINT_LEVEL, level + 1)
            ]
        )
        zone_counts = zone_counts.union(
            _count_mixed_zone_pairs(
                mixed_pairs, users.select("user_id", F.explode(unit_ids).alias("unit"))
            )
        )
    return zone_counts.groupBy("zone_id").agg(F.sum("pairs").alias("nearby_pairs"))


def _unit_id(cube_size: float, level: int) -> Column:
    """Return the ID of a point's exact location, or of its cube at the given level. Units never span zones."""
    coords = (
        ["lat", "lon", "0"]
        if level == _EXACT_POINT_LEVEL
        else [
            f"floor({axis} / {cube_size / REFINEMENT_FACTOR**level!r}D)"
            for axis in "xyz"
        ]
    )
    fields = ", ".join(
        f"double({value}) AS {name}" for value, name in zip(coords, "ijk")
    )
    return F.expr(f"struct({fields}, {level} AS level, zone_id)")


def _aggregate_cubes(locations: DataFrame, cube_size: float, level: int) -> DataFrame:
    cubes = locations.groupBy(
        _unit_id(cube_size, max(level - 1, 0)).alias("parent"),
        _unit_id(cube_size, level).alias("unit"),
    )
    user_aggs = (
        F.sum("users").alias("users"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    representative_point = F.min("lat").alias("lat"), F.min_by("lon", "lat").alias(
        "lon"
    )
    return cubes.agg(
        *user_aggs, *representative_point, F.count("*").alias("spots"), *bounding_box()
    )


def _expand_to_child_pairs(pairs: DataFrame, children: DataFrame) -> DataFrame:
    """Expand unit pairs into the unique pairs of their children. Geometry bounds the fan-out of any one unit."""
    a, b = (
        children.toDF(*[f"{side}_{name}" for name in children.columns]) for side in "ab"
    )
    parents = pairs.select("a_unit", "b_unit").toDF("a_parent", "b_parent")
    return (
        parents.join(a, "a_parent")
        .join(b, "b_parent")
        .filter("a_parent != b_parent OR a_unit <= b_unit")
    )


def _count_unit_pairs(unit_pairs: DataFrame) -> DataFrame:
    """Count user pairs per unit pair and assign their zone. If it varies by user pair, `mixed` holds both unit IDs."""
    zone_sql = """CASE WHEN a_unit.zone_id = b_unit.zone_id OR a_last < b_first THEN a_unit.zone_id
                   WHEN b_last < a_first THEN b_unit.zone_id END"""
    return unit_pairs.selectExpr(
        f"{zone_sql} AS zone_id",
        f"if({zone_sql} IS NULL, array(a_unit, b_unit), NULL) AS mixed",
        "if(a_unit = b_unit, a_users * (a_users - 1) div 2, a_users * b_users) AS pairs",
    )


def _count_mixed_zone_pairs(
    mixed_pairs: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Count user pairs between units in different zones, attributing each to the zone of its smaller user_id.

    User IDs are range-partitioned and ranked per partition, so that no single task has to sort a dense unit.
    """
    members = lookup_join(
        memberships,
        mixed_pairs.select("mixed", F.posexplode("mixed").alias("side", "unit")),
        ["unit"],
    )
    members = members.drop("unit").repartitionByRange(
        task_count(mixed_pairs.sparkSession), "user_id"
    )
    members = materialize(members.withColumn("band", F.spark_partition_id()))
    partition_window = Window.partitionBy("mixed", "band").orderBy("user_id")
    a_count = F.sum(1 - F.col("side"))
    b_count = F.sum("side")
    partition_counts = members.withColumn(
        "led", a_count.over(partition_window) * F.col("side")
    ).groupBy("mixed", "band")
    partition_counts = partition_counts.agg(
        a_count.alias("firsts"), b_count.alias("seconds"), F.sum("led").alias("led")
    )
    preceding_a_count = F.sum("firsts").over(
        Window.partitionBy("mixed").orderBy("band")
    ) - F.col("firsts")
    totals = partition_counts.withColumn(
        "led", F.col("led") + preceding_a_count * F.col("seconds")
    ).groupBy("mixed")
    totals = totals.agg(
        F.array(F.sum("led"), F.sum("firsts") * F.sum("seconds") - F.sum("led")).alias(
            "pairs"
        )
    )
    return totals.select(F.inline(F.arrays_zip("mixed.zone_id", "pairs")))
