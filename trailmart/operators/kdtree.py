"""A vectorised k-d tree over unit vectors, used inside tasks to find nearest-site candidates.

This module is pickled by value for executors, so it must import nothing else from the package.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Chord distances within this tolerance are treated as ties, which Spark breaks later.
TIE_TOLERANCE = 1e-12
# A query batch that would visit more nodes at once is split, bounding memory use regardless of geometry.
MAX_VISITS = 200_000


def unit_vectors(lat, lon) -> np.ndarray:
    """Convert coordinates in degrees to unit vectors, one (x, y, z) row per point."""
    lat = np.radians(np.asarray(lat))
    lon = np.radians(np.asarray(lon))
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
    )


def group_into_lists(
    group_ids: np.ndarray, values: pa.Array, length: int
) -> pa.ListArray:
    """Collect values into one list per group. The input must already be sorted by group ID."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(length + 1)).astype(np.int32), values
    )


def _norm(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i->...", vectors, vectors))


def _chord_bounds(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the chord distance from each query to the points in its paired box.

    On the far side of the globe all chords are nearly equal, so direct bounds are too loose. There they are derived
    from the distance to the query's antipode: the two chords are the legs of a right triangle on a diameter.
    """

    def compute_bounds(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        below, above = low - points, points - high
        return _norm(np.maximum(np.maximum(below, above), 0)), _norm(
            np.minimum(below, above)
        )

    (min_dist, max_dist), (min_antipode_dist, max_antipode_dist) = compute_bounds(
        queries
    ), compute_bounds(-queries)
    is_far = max_antipode_dist < 1
    min_dist[is_far], max_dist[is_far] = np.sqrt(
        4 - max_antipode_dist[is_far] ** 2
    ), np.sqrt(4 - min_antipode_dist[is_far] ** 2)
    return min_dist, max_dist


class KdTree:
    """A balanced k-d tree. Leaves hold at least `leaf_size` points, so each can bound a search for that many."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        num_points = len(points)
        self.depth = max(num_points // leaf_size, 1).bit_length() - 1
        self._splits = []
        order = np.arange(num_points)
        for level in range(self.depth + 1):
            offsets = np.arange(2**level + 1) * num_points >> level
            sorted_points = points[order]
            low = np.minimum.reduceat(sorted_points, offsets[:-1])
            high = np.maximum.reduceat(sorted_points, offsets[:-1])
            if level < self.depth:
                axes = (high - low).argmax(axis=1)
                nodes = np.repeat(np.arange(2**level), np.diff(offsets))
                order = order[
                    np.lexsort(
                        (sorted_points[np.arange(num_points), axes[nodes]], nodes)
                    )
                ]
                median_offsets = np.arange(1, 2 ** (level + 1), 2) * num_points >> (
                    level + 1
                )
                self._splits.append((axes, points[order[median_offsets], axes]))
        slots = offsets[:-1, None] + np.arange(np.diff(offsets).max())
        self._members = order[np.minimum(slots, num_points - 1)]
        self._leaf_points = np.where(
            (slots < offsets[1:, None])[..., None], points[self._members], np.inf
        )
        self._set_boxes(low, high)

    def widen(self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Expand the leaf bounding boxes of a tree built from a sample to cover all points assigned to them."""
        all_low, all_high = self._boxes[-1]
        all_low[leaves], all_high[leaves] = np.minimum(
            all_low[leaves], low
        ), np.maximum(all_high[leaves], high)
        self._set_boxes(all_low, all_high)

    def leaf_of(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each query."""
        query_ids = np.arange(len(queries))
        nodes = np.zeros(len(queries), dtype=np.int64)
        for axes, split_values in self._splits:
            nodes = 2 * nodes + (queries[query_ids, axes[nodes]] >= split_values[nodes])
        return nodes

    def leaves_near(
        self, queries: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query, leaf) pairs covering each query's `count` nearest points, and each query's search radius."""
        batches = [
            (start + query_ids, leaves, radius)
            for start, query_ids, leaves, radius in self._search(queries, count)
        ]
        return tuple(map(np.concatenate, zip(*batches)))

    def nearest(self, queries: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, point) index pairs for the `count` nearest points, including ties, sorted by query."""
        batches = []
        for start, query_ids, leaves, radius in self._search(queries, count):
            chords = _norm(self._leaf_points[leaves] - queries[start + query_ids, None])
            pair_ids, slots = np.nonzero(chords <= radius[query_ids, None])
            query_ids = query_ids[pair_ids]
            point_ids = self._members[leaves[pair_ids], slots]
            chords = chords[pair_ids, slots]
            offsets = np.searchsorted(query_ids, np.arange(len(radius) + 1))
            cutoff = chords[np.lexsort((chords, query_ids))][
                np.minimum(offsets[:-1] + count, offsets[1:]) - 1
            ]
            within_cutoff = chords <= cutoff[query_ids] + TIE_TOLERANCE
            batches.append((start + query_ids[within_cutoff], point_ids[within_cutoff]))
        return tuple(map(np.concatenate, zip(*batches)))

    def _search(
        self, queries: np.ndarray, count: int, start: int = 0
    ) -> Iterator[tuple]:
        """Yield the start offset, (query, leaf) pairs and search radii for each consecutive batch of queries."""
        all_query_ids = np.arange(len(queries))
        query_leaves = self.leaf_of(queries)
        radius = self._radius_by_leaf(queries, query_leaves, count)
        query_ids = nodes = min_dist = np.empty(0, dtype=np.int64)
        for level, (axes, split_values) in enumerate(self._splits):
            path_nodes = query_leaves >> (self.depth - level - 1)
            crosses_split = (
                np.abs(
                    queries[all_query_ids, axes[path_nodes >> 1]]
                    - split_values[path_nodes >> 1]
                )
                <= radius
            )
            query_ids = np.concatenate(
                [query_ids, query_ids, all_query_ids[crosses_split]]
            )
            nodes = np.concatenate(
                [2 * nodes, 2 * nodes + 1, path_nodes[crosses_split] ^ 1]
            )
            if len(query_ids) > MAX_VISITS and (midpoint := len(queries) // 2):
                yield from self._search(queries[:midpoint], count, start)
                yield from self._search(queries[midpoint:], count, start + midpoint)
                return
            low, high = self._boxes[level + 1]
            min_dist, max_dist = _chord_bounds(
                queries[query_ids], low[nodes], high[nodes]
            )
            # Every box holds at least `count` points, so its maximum distance also bounds the search radius.
            np.minimum.at(radius, query_ids, max_dist + TIE_TOLERANCE)
            within_radius = min_dist <= radius[query_ids]
            query_ids = query_ids[within_radius]
            nodes = nodes[within_radius]
            min_dist = min_dist[within_radius]
        # A distant query's own leaf gives a loose bound. The nearest other leaf usually prunes most of the rest.
        distance_order = np.argsort(min_dist)
        unique_query_ids, first_indices = np.unique(
            query_ids[distance_order], return_index=True
        )
        np.minimum.at(
            radius,
            unique_query_ids,
            self._radius_by_leaf(
                queries[unique_query_ids], nodes[distance_order[first_indices]], count
            ),
        )
        within_radius = min_dist <= radius[query_ids]
        query_ids = np.concatenate([all_query_ids, query_ids[within_radius]])
        nodes = np.concatenate([query_leaves, nodes[within_radius]])
        order = np.argsort(query_ids, kind="stable")
        yield start, query_ids[order], nodes[order], radius

    def _radius_by_leaf(
        self, queries: np.ndarray, leaves: np.ndarray, count: int
    ) -> np.ndarray:
        """Return the radius around each query that contains `count` points of the given leaf."""
        chords = _norm(self._leaf_points[leaves] - queries[:, None])
        kth = min(count, chords.shape[1]) - 1
        return np.partition(chords, kth, axis=1)[:, kth] + TIE_TOLERANCE

    def _set_boxes(self, low: np.ndarray, high: np.ndarray) -> None:
        self._boxes = [
            (
                low.reshape(2**level, -1, 3).min(axis=1),
                high.reshape(2**level, -1, 3).max(axis=1),
            )
            for level in range(self.depth + 1)
        ]


class SiteTree:
    """A nearest-neighbour index over rows with lat and lon columns."""

    def __init__(self, sites: pa.Table, count: int):
        self._rows = sites.to_struct_array().combine_chunks()
        self._tree = KdTree(
            unit_vectors(sites["lat"], sites["lon"]), leaf_size=max(8, 2 * count)
        )
        self._count = count

    def shortlist(self, lat: pa.Array, lon: pa.Array) -> pa.ListArray:
        """Return each point's nearest rows, including ties (empty for null points). Duplicates are searched once."""
        points = lat.to_numpy(zero_copy_only=False) + 1j * lon.to_numpy(
            zero_copy_only=False
        )
        unique_points, inverse = np.unique(points, return_inverse=True)
        valid_indices = np.flatnonzero(~np.isnan(unique_points))
        query_ids, site_ids = self._tree.nearest(
            unit_vectors(
                unique_points[valid_indices].real, unique_points[valid_indices].imag
            ),
            self._count,
        )
        return group_into_lists(
            valid_indices[query_ids], self._rows.take(site_ids), len(unique_points)
        ).take(inverse)
