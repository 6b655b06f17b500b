"""Distance joins: all pairs of points within a radius, found through an equi-join on grid cells."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.functions.columns import ordered_pair
from trailmart.functions.geo import (
    EARTH_RADIUS_KM,
    chord_length,
    haversine_km,
    unit_vector,
)
from trailmart.operators.joins import pair_up

CELL_COLUMNS = ["cell_row", "cell_column"]
# Fall back to the haversine formula when a chord length is within this tolerance of the limit.
CHORD_TOLERANCE = 1e-12


class Grid:
    """Spatial grid for radius searches, with roughly square cells `cell_size` radii wide.

    Rows are latitude bands. Each has as many columns as fit around the globe at that latitude, so cells
    keep their size towards the poles and wrap at the antimeridian.
    """

    def __init__(self, radius_km: float, cell_size: float = 2.0):
        if not radius_km >= 0:
            raise ValueError("the radius must not be negative")
        self._reach = math.degrees((radius_km + 0.001) / EARTH_RADIUS_KM)
        self._height = self._reach * cell_size

    def place(self, points: DataFrame) -> DataFrame:
        """Add the grid cell that contains each point."""
        with_row = points.withColumn("cell_row", self._row(F.col("lat")))
        return with_row.withColumn(
            "cell_column",
            F.pmod(F.floor(F.col("lon") / 360 * self._columns()), self._columns()),
        )

    def cover(self, points: DataFrame, north_only: bool = False) -> DataFrame:
        """Explode each point into one row per cell that its search circle, or only the northern half, may intersect."""
        lat = F.col("lat")
        lon = F.col("lon")
        num_columns = F.col("_columns")
        lon_delta = F.degrees(
            F.asin(math.sin(math.radians(self._reach)) / F.cos(F.radians(lat)))
        )
        cell_rows = F.sequence(
            self._row(lat if north_only else lat - self._reach),
            self._row(lat + self._reach),
        )
        west, east = (
            F.floor((lon + sign * F.col("_sideways")) / 360 * num_columns)
            for sign in (-1, 1)
        )
        return (
            points.withColumn(
                "_sideways",
                F.when(F.abs(lat) + 2 * self._reach < 90, lon_delta).otherwise(180.0),
            )
            .withColumn("cell_row", F.explode(cell_rows))
            .withColumn("_columns", self._columns())
            .withColumn(
                "_column",
                F.explode(F.sequence(west, F.least(east, west + num_columns - 1))),
            )
            .select(
                *points.columns,
                "cell_row",
                F.pmod("_column", num_columns).alias("cell_column"),
            )
        )

    def _row(self, lat: Column) -> Column:
        return F.floor(lat / self._height)

    def _columns(self) -> Column:
        poleward_edge = F.least(
            (F.abs(F.col("cell_row") + 0.5) + 0.5) * self._height, F.lit(90.0)
        )
        return F.greatest(
            F.floor(F.cos(F.radians(poleward_edge)) * (360 / self._height)), F.lit(1)
        )


def prepare_join_side(
    points: DataFrame, prefix: str, shared_columns: Sequence[str] = ()
) -> DataFrame:
    """Prepare points for one side of a join: add their unit vectors and prefix all but the shared columns."""
    points = points.select("*", *unit_vector())
    return points.toDF(
        *[
            name if name in shared_columns else f"{prefix}_{name}"
            for name in points.columns
        ]
    )


def filter_within_radius(candidates: DataFrame, radius_km: float) -> DataFrame:
    """Keep candidate pairs whose `a` and `b` points are within the radius, and add distance_km.

    Comparing squared chord lengths resolves nearly every pair with three multiplications, so a count avoids trigonometry.
    """
    squared_chord = F.expr(
        " + ".join(f"(a_{axis} - b_{axis}) * (a_{axis} - b_{axis})" for axis in "xyz")
    )
    distance = haversine_km("a_lat", "a_lon", "b_lat", "b_lon")
    lower = max(chord_length(radius_km) - CHORD_TOLERANCE, 0)
    upper = chord_length(radius_km) + CHORD_TOLERANCE
    matches = candidates.filter(
        (squared_chord <= upper**2)
        & ((squared_chord < lower**2) | (distance <= radius_km))
    )
    return matches.withColumn("distance_km", distance)


def bounding_box() -> list[Column]:
    """Return the aggregates `low` and `high`, the bounding box corners of a group's unit vectors (x, y, z)."""
    corners = {"low": F.min, "high": F.max}
    return [
        F.struct(*[agg_fn(axis).alias(axis) for axis in "xyz"]).alias(name)
        for name, agg_fn in corners.items()
    ]


def boxes_maybe_within_radius(
    low: str, high: str, other_low: str, other_high: str, radius_km: float
) -> Column:
    """Check whether two bounding boxes may contain a pair within the radius. Pass a point as two equal corners."""
    gaps = [
        f"greatest({low}.{axis} - {other_high}.{axis}, {other_low}.{axis} - {high}.{axis}, 0)"
        for axis in "xyz"
    ]
    return (
        F.expr(" + ".join(f"{gap} * {gap}" for gap in gaps))
        <= (chord_length(radius_km) + CHORD_TOLERANCE) ** 2
    )


def boxes_fully_within_radius(
    low: str, high: str, other_low: str, other_high: str, radius_km: float
) -> Column:
    """Check whether every point of one box is guaranteed to be within the radius of every point of the other."""
    spans = [
        f"greatest({high}.{axis} - {other_low}.{axis}, {other_high}.{axis} - {low}.{axis})"
        for axis in "xyz"
    ]
    return (
        F.expr(" + ".join(f"{span} * {span}" for span in spans))
        < max(chord_length(radius_km) - CHORD_TOLERANCE, 0) ** 2
    )


def join_within_radius(
    probes: DataFrame, points: DataFrame, radius_km: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join probes (columns a_*) to points (b_*) within the radius that match on `on`. Both need valid coordinates."""
    return filter_within_radius(
        _join_on_grid_cells(probes, points, radius_km, on, north_only=False), radius_km
    )


def self_join_within_radius(
    points: DataFrame, id_column: str, radius_km: float, on: Sequence[str] = ()
) -> DataFrame:
    """Self-join like `join_within_radius`, returning each pair with different ids once, with the southern point as `a`."""
    a_lat, b_lat, a_id, b_id = map(
        F.col, ("a_lat", "b_lat", f"a_{id_column}", f"b_{id_column}")
    )
    is_ordered = F.when(a_lat == b_lat, a_id < b_id).otherwise(
        (a_lat < b_lat) & (a_id != b_id)
    )
    return filter_within_radius(
        _join_on_grid_cells(points, points, radius_km, on, north_only=True), radius_km
    ).filter(is_ordered)


def to_user_pairs(matches: DataFrame, *left_columns: str) -> DataFrame:
    """Convert matches to user_left, user_right and distance_km, plus `left_columns` taken from user_left."""
    a_is_left = F.col("a_user_id") < F.col("b_user_id")
    left_exprs = [
        F.when(a_is_left, F.col(f"a_{name}")).otherwise(F.col(f"b_{name}")).alias(name)
        for name in left_columns
    ]
    return matches.select(
        *ordered_pair("a_user_id", "b_user_id"), "distance_km", *left_exprs
    )


def _join_on_grid_cells(
    probes: DataFrame,
    points: DataFrame,
    radius_km: float,
    on: Sequence[str],
    north_only: bool,
) -> DataFrame:
    grid, keys = Grid(radius_km), [*CELL_COLUMNS, *on]
    return pair_up(
        prepare_join_side(grid.place(points), "b", keys),
        prepare_join_side(grid.cover(probes, north_only), "a", keys),
        keys,
    )
