"""Exact nearest-neighbour joins on the sphere, without a distance limit and without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.functions.columns import reusable
from trailmart.functions.geo import haversine_km, unit_vector
from trailmart.operators.kdtree import TIE_TOLERANCE
from trailmart.operators.ranking import top_n_per_key
from trailmart.operators.shortlists import (
    CANDIDATES_COLUMN,
    GridSiteIndex,
    TiledSiteIndex,
    KDTreeSiteIndex,
)
from trailmart.sources import scratch

# Grid index limits: site count, candidates per cell, and total candidates across all cells.
MAX_CELL_SITES = 400
MAX_SHORTLIST_LENGTH = 64
MAX_SHORTLIST_ENTRIES = 200_000
# Broadcast k-d tree limits: site count and in-memory size.
MAX_TREE_SITES = 250_000
MAX_TREE_BYTES = 32 * 2**20


class NoSitesError(ValueError):
    """Raised when there are no sites to search."""


class NearestSites:
    """Finds the `count` nearest sites to any point.

    Sites must have valid lat and lon columns. Distance ties are broken by the site columns, left to right.
    With `group_by`, only the nearest site for each value of that column is counted.

    The search has two steps. Candidates are attached to each point using an index chosen by the measured
    size of the sites table, and Spark then ranks the candidates by great-circle distance.
    """

    def __init__(self, sites: DataFrame, count: int = 1, group_by: str | None = None):
        self._count, self._group_by = count, group_by
        self._shortlists = self._choose_method(sites.select("*", *unit_vector()))

    def closest(
        self, points: DataFrame, name: str, distinct: bool = False
    ) -> DataFrame:
        """Add the nearest site as a struct, or null if the point has no location. `distinct` deduplicates flat rows."""
        with_nearest = _with_unambiguous_nearest(
            self._shortlists.attach(points, distinct)
        )
        site = F.coalesce(
            F.get(CANDIDATES_COLUMN, "_winner"),
            F.array_min(_shortlist_with_distances())["site"],
        )
        return with_nearest.select(*points.columns, site.alias(name))

    def ranked(self, points: DataFrame) -> DataFrame:
        """Return one row per nearest site of each point with a location, adding nth (1-based), site and distance_km."""
        ranked = self._shortlists.attach(points).withColumn(
            "_ranked", F.sort_array(_shortlist_with_distances())
        )
        nearest_sites = F.slice("_ranked", 1, self._count)
        if self._group_by:
            groups = F.col("_ranked")["site"][self._group_by]
            nearest_groups = F.slice(F.array_distinct(groups), 1, self._count)
            nearest_sites = F.transform(
                nearest_groups,
                lambda group: F.col("_ranked")[F.array_position(groups, group) - 1],
            )
        exploded = ranked.select(
            *points.columns, F.posexplode(nearest_sites).alias("_index", "_near")
        )
        return exploded.select(
            *points.columns,
            (F.col("_index") + 1).alias("nth"),
            "_near.site",
            "_near.distance_km",
        )

    def _choose_method(
        self, sites: DataFrame
    ) -> GridSiteIndex | KDTreeSiteIndex | TiledSiteIndex:
        head = sites.limit(MAX_CELL_SITES + 1).toArrow()
        if not len(head):
            raise NoSitesError("there is no usable site to measure distances to")
        if len(head) <= MAX_CELL_SITES:
            grid = GridSiteIndex(sites.sparkSession, head, self._count, self._group_by)
            if (
                grid.lengths.max() <= MAX_SHORTLIST_LENGTH
                and grid.lengths.sum() <= MAX_SHORTLIST_ENTRIES
            ):
                return grid
        num_candidates = self._sites_to_inspect(sites)
        # Only the first `num_candidates` sites at a location can be selected. Longitude is irrelevant at the poles.
        location_key = [F.col("lat"), F.when(F.abs("lat") < 90, F.col("lon"))]
        sites = scratch.materialize(
            top_n_per_key(sites, location_key, sites.columns, num_candidates).drop(
                "nth"
            )
        )
        num_sites = sites.count()
        if (
            num_sites <= MAX_TREE_SITES
            and scratch.in_memory_bytes(sites) <= MAX_TREE_BYTES
        ):
            return KDTreeSiteIndex(sites, num_candidates)
        return TiledSiteIndex(sites, num_sites, num_candidates)

    def _sites_to_inspect(self, sites: DataFrame) -> int:
        """Return the number of nearest sites needed to guarantee `count` distinct groups."""
        if not self._group_by:
            return self._count
        largest_groups = (
            sites.groupBy(self._group_by)
            .count()
            .orderBy(F.desc("count"))
            .take(self._count - 1)
        )
        return 1 + sum(group["count"] for group in largest_groups)


def _with_unambiguous_nearest(points: DataFrame) -> DataFrame:
    """Add the nearest site's index for points with at most three candidates and no near tie.

    This fast path covers almost all points with code-generated dot products. Spark interprets higher-order
    array functions, which is far slower.
    """
    dot_products = [
        " + ".join(
            f"_at.{axis} * get({CANDIDATES_COLUMN}, {i}).{axis}" for axis in "xyz"
        )
        for i in range(3)
    ]
    nearest_index_sql = f"""
        CASE WHEN size({CANDIDATES_COLUMN}) = 1 THEN 0
             WHEN size({CANDIDATES_COLUMN}) > 3 THEN NULL
             WHEN _first > greatest(_second, _third) + {TIE_TOLERANCE} THEN 0
             WHEN _second > greatest(_first, _third) + {TIE_TOLERANCE} THEN 1
             WHEN _third > greatest(_first, _second) + {TIE_TOLERANCE} THEN 2 END"""
    return (
        points.withColumn(
            "_at", F.when(F.size(CANDIDATES_COLUMN) > 1, F.struct(*unit_vector()))
        )
        .withColumns(
            dict(zip(("_first", "_second", "_third"), map(F.expr, dot_products)))
        )
        .withColumn("_winner", F.expr(nearest_index_sql))
    )


@reusable
def _shortlist_with_distances() -> Column:
    def add_distance(site: Column) -> Column:
        return F.struct(
            haversine_km("lat", "lon", site["lat"], site["lon"]).alias("distance_km"),
            site.alias("site"),
        )

    return F.transform(CANDIDATES_COLUMN, add_distance)
