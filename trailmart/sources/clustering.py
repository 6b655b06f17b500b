"""Cluster rows by a numeric id on write, so that reads can skip the Parquet pages of other clusters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLUSTER_COLUMN = "cluster"
NUM_BUCKETS = 2**16
ROWS_PER_PAGE = 1000
# Maximum number of range predicates per filter. Beyond this, the closest ranges are merged.
MAX_RANGES = 64

# Sorted ids of the clusters to read, or None for all clusters.
Clusters = Sequence[int] | None


def hash_bucket(*columns: str) -> Column:
    """Hash the key columns to a cluster id, so that equal keys share a cluster."""
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_BUCKETS))


def write_clustered(df: DataFrame, cluster: Column, folder: str) -> None:
    """Write Parquet sorted by cluster id within each partition, without a shuffle."""
    sorted_df = df.withColumn(
        CLUSTER_COLUMN, cluster.cast("long")
    ).sortWithinPartitions(CLUSTER_COLUMN)
    sorted_df.write.option("parquet.page.row.count.limit", ROWS_PER_PAGE).parquet(
        folder
    )


def collect_clusters(df: DataFrame, cluster: Column) -> Clusters:
    """Collect the sorted, distinct cluster ids, or return None if there are more than NUM_BUCKETS."""
    cluster_ids = df.select(cluster).distinct().limit(NUM_BUCKETS + 1).toArrow()[0]
    return sorted(cluster_ids.to_pylist()) if len(cluster_ids) <= NUM_BUCKETS else None


def prune_to_clusters(df: DataFrame, clusters: Clusters) -> DataFrame:
    """Filter stored rows to the given clusters using predicate pushdown. The result may include other clusters."""
    if not clusters:
        return df if clusters is None else df.filter(F.lit(False))
    gaps = sorted(zip(clusters, clusters[1:]), key=lambda gap: gap[0] - gap[1])[
        : MAX_RANGES - 1
    ]
    if (
        2 * sum(gap_end - gap_start - 1 for gap_start, gap_end in gaps)
        < clusters[-1] - clusters[0]
    ):
        gaps = []
    bounds = sorted(
        [clusters[0], *(bound for gap in gaps for bound in gap), clusters[-1]]
    )
    predicates = (
        f"{CLUSTER_COLUMN} >= {low} AND {CLUSTER_COLUMN} <= {high}"
        for low, high in zip(bounds[::2], bounds[1::2])
    )
    return df.filter(" OR ".join(predicates))
