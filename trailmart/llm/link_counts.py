"""Count links between near-duplicates without materializing a row per link.

Each component's sets are hash-partitioned into blocks, almost always just one. A task receives the sets of a
block pair once, computes all their overlaps by matrix multiplication, and returns one count per set.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.llm.batches import runs
from trailmart.operators.joins import lookup_join, task_count
from trailmart.sources.scratch import materialize

# Target sets per block. Blocks hold fewer sets if their total shingle count would exceed BLOCK_SHINGLES.
BLOCK_SETS = 2048
BLOCK_SHINGLES = 2**20
# Target shingles per task, and maximum shingles (columns) per incidence matrix.
TASK_SHINGLES = 2**23
STRIPE_SHINGLES = 1024


def with_block_counts(members: DataFrame) -> DataFrame:
    """Add the component's block count, `blocks`, to each text (node, size, copies, leader) and materialize."""
    n_blocks = F.ceil(
        F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)
    )
    return materialize(
        lookup_join(
            members, members.groupBy("leader").agg(n_blocks.alias("blocks")), ["leader"]
        )
    )


def count_links_in_blocks(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return partial counts (node, n) that sum, per node, to the total `copies` of the other members it links to.

    `members` is the output of `with_block_counts`, and `sets` holds each node's tokens.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def count_links(table: pa.Table) -> pa.Table:
        left, right = (
            table.filter(pc.equal(table["block"], table[side]))
            for side in ("low", "high")
        )
        overlaps = _intersection_sizes(
            left["tokens"].combine_chunks(), right["tokens"].combine_chunks()
        )
        overlaps *= numerator + denominator
        adjacency = overlaps >= np.add.outer(
            left["size"].to_numpy() * numerator, right["size"].to_numpy() * numerator
        )
        if table["low"][0] == table["high"][0]:
            adjacency = np.triu(adjacency, 1)
        counts = (
            adjacency @ right["copies"].to_numpy(),
            left["copies"].to_numpy() @ adjacency,
        )
        return pa.table(
            {
                "node": np.concatenate([left["node"], right["node"]]),
                "n": np.concatenate(counts),
            }
        )

    shuffled_shingles = (
        members.agg(F.sum(F.col("size") * F.col("blocks"))).first()[0] or 0
    )
    n_partitions = max(
        task_count(members.sparkSession), shuffled_shingles // TASK_SHINGLES
    )
    block_sets = lookup_join(sets, members, ["node"]).withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks")
    )
    block_sets = block_sets.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    block_sets = block_sets.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    group_keys = ["leader", "low", "high"]
    return (
        block_sets.repartition(n_partitions, *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(count_links, "node long, n long")
    )


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between each left set and each right set."""
    common = pc.unique(left.flatten())
    common = common.filter(pc.is_in(common, right.flatten()))
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for (rows, x), (columns, y) in zip(
        _iter_incidence_matrices(left, common), _iter_incidence_matrices(right, common)
    ):
        overlaps[np.ix_(rows, columns)] += (x @ y.T).astype(np.int32)
    return overlaps


def _iter_incidence_matrices(
    sets: pa.ListArray, tokens: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each stripe of tokens, yield the indices of the sets containing any of them and their incidence matrix."""
    token_indices = np.asarray(pc.index_in(sets.flatten(), tokens).fill_null(-1))
    order = np.argsort(token_indices)[np.count_nonzero(token_indices < 0) :]
    token_indices = token_indices[order]
    parent_indices = np.asarray(pc.list_parent_indices(sets))[order]
    for stripe in runs(token_indices // STRIPE_SHINGLES):
        set_indices, rows = np.unique(parent_indices[stripe], return_inverse=True)
        matrix = np.zeros(
            (len(set_indices), min(len(tokens), STRIPE_SHINGLES)), np.float32
        )
        matrix[rows, token_indices[stripe] % STRIPE_SHINGLES] = 1
        yield set_indices, matrix
