"""Three spatial indexes that give each point a list of candidate sites guaranteed to include its nearest neighbours.

Points have lat and lon columns; sites also have a unit vector (x, y, z). Each index adds an array of
full site rows, which is null or empty for points without valid coordinates. Input rows are preserved
exactly, or deduplicated if `distinct` is set.
"""

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from trailmart.functions.columns import reusable
from trailmart.functions.geo import is_located, unit_vector
from trailmart.operators import joins, kdtree
from trailmart.operators.joins import (
    SALT_COLUMN,
    SaltedTable,
    lookup_join,
    materialize_if_expensive,
    task_count,
)
from trailmart.operators.kdtree import (
    TIE_TOLERANCE,
    KdTree,
    SiteTree,
    group_into_lists,
    unit_vectors,
)
from trailmart.sources.scratch import materialize

# Trees are captured in UDF closures, which Spark broadcasts. Pickle by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(kdtree)

CANDIDATES_COLUMN = "_shortlist"

REGION_DEGREES = 18
REGION_ROWS = 180 // REGION_DEGREES + 1
REGION_COLUMNS = 360 // REGION_DEGREES + 1
# Cells per side for regions with and without sites, respectively.
FINE_CELLS, COARSE_CELLS = 64, 8

SITES_PER_TILE = 25_000
SAMPLE_PER_TILE = 48
MAX_TILES = 8192
# A tile is sharded when its site count, including replicated sites, exceeds this multiple of SITES_PER_TILE.
TILES_PER_SHARD = 10
# Each salt bucket of a skewed tile needs its own copy of the sites, so make it this many times larger than a lookup join's.
LOOKUPS_PER_PART = 4


class GridSiteIndex:
    """Broadcast-joined global grid with precomputed candidates per cell, for up to a few hundred sites.

    Regions that contain a site use a fine grid and the rest a coarse one. Most cells have a single candidate,
    so most points are resolved without trigonometry, a shuffle or a Python UDF.
    """

    def __init__(
        self, spark: SparkSession, sites: pa.Table, count: int, group_by: str | None
    ):
        if count == 1:
            sites = _deduplicate_sites_by_location(sites)
        lat = np.asarray(sites["lat"])
        lon = np.asarray(sites["lon"])
        self._spark = spark
        self._sites = sites
        self._count = count
        self._vectors = unit_vectors(lat, lon)
        self._gaps = np.linalg.norm(self._vectors[:, None] - self._vectors, axis=2)
        self._groups = (
            np.unique(sites[group_by], return_inverse=True)[1]
            if group_by
            else np.arange(len(sites))
        )
        occupied_regions = set(
            zip((lat + 90) // REGION_DEGREES, (lon + 180) // REGION_DEGREES)
        )
        self._slots, self._lists = [], []
        for region in itertools.product(range(REGION_ROWS), range(REGION_COLUMNS)):
            list_indices, lists = self._divide(region, 1, np.arange(len(sites)))
            if len(lists[0]) > count:
                list_indices, lists = self._divide(
                    region,
                    FINE_CELLS if region in occupied_regions else COARSE_CELLS,
                    lists[0],
                )
            self._slots.append(list_indices)
            self._lists.append(lists)
        self.lengths = np.array(
            [len(candidates) for lists in self._lists for candidates in lists]
        )

    def attach(self, points: DataFrame, distinct: bool = False) -> DataFrame:
        """Add each point's candidate sites."""
        points = points.distinct() if distinct else points
        region, candidates = _cell_lookup()
        return points.join(self._regions, region == F.col("_region"), "left").select(
            *points.columns, candidates
        )

    def _divide(
        self, region: tuple[int, int], grid_size: int, sites: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Split a region into cells and return each cell's list index along with the distinct candidate lists.

        A site is pruned if every point in the cell is closer to all of the sites nearest to the cell's centre.
        """
        cell_degrees = REGION_DEGREES / grid_size
        row_offsets, column_offsets = np.divmod(
            np.arange(grid_size * grid_size), grid_size
        )
        rows = region[0] * grid_size + row_offsets
        columns = region[1] * grid_size + column_offsets
        centres = unit_vectors(
            (rows + 0.5) * cell_degrees - 90, (columns + 0.5) * cell_degrees - 180
        )
        similarity = np.einsum("ci,si->cs", centres, self._vectors[sites])
        cell_radius = math.radians(cell_degrees) / math.sqrt(2)
        groups, remaining, is_candidate = (
            self._groups[sites],
            similarity.copy(),
            np.zeros(similarity.shape, dtype=bool),
        )
        for _ in range(min(self._count, len(set(groups)))):
            nearest = remaining.argmax(axis=1)
            margin = remaining.max(axis=1)[:, None] - similarity
            is_candidate |= (
                margin
                <= self._gaps[sites[nearest][:, None], sites] * cell_radius
                + TIE_TOLERANCE
            )
            remaining[groups[nearest][:, None] == groups] = -np.inf
        _, first_cells, list_indices = np.unique(
            is_candidate.view(f"V{len(sites)}").ravel(),
            return_index=True,
            return_inverse=True,
        )
        return list_indices.astype(np.int32), [
            sites[is_candidate[cell]] for cell in first_cells
        ]

    @functools.cached_property
    def _regions(self) -> DataFrame:
        site_indices = np.concatenate(
            [candidates for lists in self._lists for candidates in lists]
        )
        site_rows = self._sites.to_struct_array().combine_chunks().take(site_indices)
        candidate_lists = pa.ListArray.from_arrays(
            np.cumsum([0, *self.lengths]), site_rows
        )
        table = pa.table(
            {
                "_region": np.arange(len(self._slots)),
                "_side": [
                    math.isqrt(len(list_indices)) for list_indices in self._slots
                ],
                "_slots": self._slots,
                "_lists": pa.ListArray.from_arrays(
                    np.cumsum([0, *map(len, self._lists)]), candidate_lists
                ),
            }
        )
        return F.broadcast(self._spark.createDataFrame(table))


@reusable
def _cell_lookup() -> tuple[Column, Column]:
    """Return expressions for a point's region join key and for its candidates in the joined region row."""
    grid_y = (F.col("lat") + 90) / REGION_DEGREES
    grid_x = (F.col("lon") + 180) / REGION_DEGREES
    grid_size = F.col("_side")
    region = F.when(is_located(), F.floor(grid_y) * REGION_COLUMNS + F.floor(grid_x))
    cell = (
        F.floor(grid_y * grid_size) % grid_size * grid_size
        + F.floor(grid_x * grid_size) % grid_size
    )
    return region, F.get("_lists", F.get("_slots", cell.cast("int"))).alias(
        CANDIDATES_COLUMN
    )


def _deduplicate_sites_by_location(sites: pa.Table) -> pa.Table:
    ordered = sites.sort_by(
        [(name, "ascending") for name in sites.column_names], null_placement="at_start"
    )
    return ordered.take(
        np.unique(
            np.column_stack([ordered["lat"], ordered["lon"]]), axis=0, return_index=True
        )[1]
    )


class KDTreeSiteIndex:
    """Broadcast k-d tree for sites that fit in executor memory, searched in Arrow batches without a shuffle."""

    def __init__(self, sites: DataFrame, count: int):
        tree = SiteTree(sites.toArrow(), count)

        @F.arrow_udf(ArrayType(sites.schema))
        def search(lat: pa.Array, lon: pa.Array) -> pa.Array:
            return tree.shortlist(lat, lon)

        self._search = search

    def attach(self, points: DataFrame, distinct: bool = False) -> DataFrame:
        """Add each point's candidate sites."""
        points = points.distinct() if distinct else points
        return points.withColumn(
            CANDIDATES_COLUMN, self._search(*_coordinates_or_null())
        )


class TiledSiteIndex:
    """Partitioned index for any number of sites. Both sides are shuffled into tiles with roughly equal site counts.

    Tiles are built from a bounded sample. Because sampled sites are real sites, they also give an upper bound
    on each point's search radius. Sites within that radius are replicated from other tiles, so every point is
    resolved in its own tile. An oversized tile's sites are split into shards, whose candidate lists are concatenated.

    Points are scanned to find which sites to replicate, then shuffled once with only their tile id added.
    """

    def __init__(self, sites: DataFrame, num_sites: int, count: int):
        leaf_size = max(SAMPLE_PER_TILE, count)
        sample_size = (
            1.25
            * leaf_size
            * min(2 ** (num_sites // SITES_PER_TILE).bit_length(), MAX_TILES)
        )
        sample = (
            sites.select("lat", "lon")
            .sample(fraction=min(sample_size / num_sites, 1.0), seed=0)
            .toArrow()
        )
        if len(sample) < count:
            sample = sites.select("lat", "lon").limit(count).toArrow()
        self._count, self._site_type = count, sites.schema
        self._tiles = KdTree(unit_vectors(sample["lat"], sample["lon"]), leaf_size)
        self._sites = materialize(sites.withColumn("_tile", self._home_tile()))
        extents = [agg_fn(axis) for agg_fn in (F.min, F.max) for axis in "xyz"]
        boxes = np.array(self._sites.groupBy("_tile").agg(*extents).collect())
        self._tiles.widen(boxes[:, 0].astype(int), boxes[:, 1:4], boxes[:, 4:])

    def attach(self, points: DataFrame, distinct: bool = False) -> DataFrame:
        """Add each point's candidate sites. Duplicate rows share a tile, so deduplication needs no extra shuffle."""
        points = materialize_if_expensive(points)
        tile_sites = self._sites.unionByName(
            materialize(self._borrowed_sites(points))
        ).drop(*"xyz")
        shards = SaltedTable(
            tile_sites, ["_tile"], rows_per_task=TILES_PER_SHARD * SITES_PER_TILE
        )
        is_sharded = SALT_COLUMN in shards.keys
        count = self._count
        site_columns = self._site_type.names
        point_columns = (
            [*points.columns, "_row"] if is_sharded and not distinct else points.columns
        )

        def deduplicate(table: pa.Table) -> pa.Table:
            return table.group_by(table.column_names, use_threads=False).aggregate([])

        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from deduplicate(pa.table(batch)).to_batches()

        def search(tile_points: pa.Table, sites: pa.Table) -> pa.Table:
            tile_points = tile_points.select(point_columns)
            sites = sites.select(site_columns)
            tile_points = deduplicate(tile_points) if distinct else tile_points
            if len(tile_points) and len(sites):
                tree = SiteTree(sites, count)
                batches = tile_points.to_batches(max_chunksize=10_000)
                candidates = pa.chunked_array(
                    [tree.shortlist(batch["lat"], batch["lon"]) for batch in batches]
                )
            else:
                candidates = pa.nulls(
                    len(tile_points), pa.list_(pa.struct(list(sites.schema)))
                )
            return tile_points.append_column(CANDIDATES_COLUMN, candidates)

        # Duplicate rows could exhaust a task's memory. Drop most early, or add row ids so salting spreads them across tasks.
        if distinct:
            probes = points.mapInArrow(deduplicate_batches, points.schema)
            salt = None
        else:
            probes = points.withColumn("_row", F.monotonically_increasing_id())
            salt = "_row"
        probes = shards.replicate(
            probes.withColumn("_tile", self._home_tile())
        ).withColumnRenamed(SALT_COLUMN, "_shard")
        rows_per_task = LOOKUPS_PER_PART * joins.LOOKUP_ROWS_PER_TASK
        salted_probes = SaltedTable(
            probes,
            ["_tile", "_shard"] if is_sharded else ["_tile"],
            rows_per_task,
            salt,
        )
        keys = salted_probes.keys
        num_tasks = task_count(points.sparkSession, points.count())
        probes = salted_probes.rows.select(*point_columns, *keys).repartition(
            num_tasks, *keys
        )
        replicated_sites = salted_probes.replicate(
            shards.rows.withColumnRenamed(SALT_COLUMN, "_shard")
        ).repartition(num_tasks, *keys)
        cogrouped = probes.groupBy(*keys).cogroup(
            replicated_sites.select("*", *unit_vector()).groupBy(*keys)
        )
        schema = StructType(
            [
                *probes.select(*point_columns).schema,
                StructField(CANDIDATES_COLUMN, ArrayType(self._site_type)),
            ]
        )
        result = cogrouped.applyInArrow(search, schema)
        if is_sharded:
            row_keys = points.columns if distinct else ["_row"]
            first_values = [
                F.first(name).alias(name)
                for name in points.columns
                if name not in row_keys
            ]
            result = result.groupBy(*row_keys).agg(
                *first_values,
                F.flatten(F.collect_list(CANDIDATES_COLUMN)).alias(CANDIDATES_COLUMN),
            )
        return result.drop("_row")

    def _borrowed_sites(self, points: DataFrame) -> DataFrame:
        """For each tile, return the sites from other tiles that lie in the bounding box of its points' search ranges."""
        routed = points.select("lat", "lon", self._route().alias("_route")).select(
            "lat", "lon", "_route.*"
        )
        radius = F.col("_reach")
        ranges = [
            F.array(F.min(F.col(axis) - radius), F.max(F.col(axis) + radius)).alias(
                f"_{axis}"
            )
            for axis in "xyz"
        ]
        search_areas = routed.select(
            F.col("_tile").alias("_borrower"), radius, *unit_vector(), "_other_tiles"
        )
        boxes = (
            search_areas.withColumn("_tile", F.explode("_other_tiles"))
            .groupBy("_borrower", "_tile")
            .agg(*ranges)
        )
        candidates = lookup_join(self._sites, boxes, ["_tile"])
        for axis in "xyz":
            candidates = candidates.filter(
                F.col(axis).between(F.col(f"_{axis}")[0], F.col(f"_{axis}")[1])
            )
        return candidates.select(
            *self._site_type.names, F.col("_borrower").alias("_tile")
        )

    def _home_tile(self) -> Column:
        tiles = self._tiles

        @F.arrow_udf("long")
        def assign_tile(lat: pa.Array, lon: pa.Array) -> pa.Array:
            leaves = tiles.leaf_of(unit_vectors(lat.fill_null(0), lon.fill_null(0)))
            return pa.array(leaves, mask=np.asarray(lat.is_null()))

        return assign_tile(*_coordinates_or_null())

    def _route(self) -> Column:
        """Return a geolocated point's tile, its search radius as a chord length, and the other tiles within that radius."""
        tiles, count = self._tiles, self._count

        @F.arrow_udf("_tile long, _reach double, _other_tiles array<long>")
        def route(lat: pa.Array, lon: pa.Array) -> pa.Array:
            queries = unit_vectors(lat.fill_null(0), lon.fill_null(0))
            tile_ids = tiles.leaf_of(queries)
            query_ids, leaves, radii = tiles.leaves_near(queries, count)
            is_other_tile = leaves != tile_ids[query_ids]
            fields = [
                pa.array(tile_ids),
                pa.array(radii),
                group_into_lists(
                    query_ids[is_other_tile], pa.array(leaves[is_other_tile]), len(lat)
                ),
            ]
            return pa.StructArray.from_arrays(
                fields, ["_tile", "_reach", "_other_tiles"], mask=lat.is_null()
            )

        # Mark the UDF nondeterministic so the optimizer doesn't repeat the search for each use of its result.
        return route.asNondeterministic()(*_coordinates_or_null())


def _coordinates_or_null() -> list[Column]:
    """Return lat and lon, both null unless the point has valid coordinates."""
    return [F.when(is_located(), F.col(name)) for name in ("lat", "lon")]
