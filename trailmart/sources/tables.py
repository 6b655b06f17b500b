"""Plain Parquet tables updated incrementally in numbered batches.

Each batch writes only its changes to a new folder (a part), and is committed once the manifest references it.
Batch writes are idempotent, so a job can fail at any point and retry its last step. The newest parts
are compacted periodically. A table with a `cluster` expression supports pruning reads by cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailmart.operators.joins import join_null_safe
from trailmart.operators.ranking import first_per_key
from trailmart.sources import files
from trailmart.sources.clustering import (
    CLUSTER_COLUMN,
    Clusters,
    prune_to_clusters,
    write_clustered,
)
from trailmart.sources.manifest import Manifest

# Maximum number of parts that a reader has to open.
MAX_PARTS = 16
DELETED_COLUMN = "is_deleted"


class _Table:
    def __init__(
        self, spark: SparkSession, path: str, schema: str, cluster: Column | None = None
    ):
        self._spark = spark
        self._path = path
        self._cluster = cluster
        self._columns = StructType.fromDDL(schema).names
        self._schema = (
            f"{schema}, {DELETED_COLUMN} boolean, batch bigint, {CLUSTER_COLUMN} bigint"
        )
        self._manifest = Manifest(spark, path, parts=[], runs_of_batches=[])

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return any(
            first <= batch_id <= last
            for first, last in self._manifest["runs_of_batches"]
        )

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        return [
            batch_id
            for first, last in self._manifest["runs_of_batches"]
            for batch_id in range(first, last + 1)
        ]

    def _add(self, batch_id: int, df: DataFrame) -> None:
        parts = self._manifest["parts"]
        ranges = self._manifest["runs_of_batches"]
        if self.has(batch_id):
            return
        if ranges and batch_id < ranges[-1][1]:
            raise ValueError(
                f"batch {batch_id} is older than the newest batch of {self._path}"
            )
        if len(parts) >= MAX_PARTS:
            parts = self._merge_newest(parts)
        part = self._write(
            df.withColumn("batch", F.lit(batch_id).cast("long")), batch_id, batch_id
        )
        ranges = (
            [*ranges[:-1], [ranges[-1][0], batch_id]]
            if self.has(batch_id - 1)
            else [*ranges, [batch_id, batch_id]]
        )
        self._manifest.commit(parts=[*parts, part], runs_of_batches=ranges)

    def _merge_newest(self, parts: list[dict]) -> list[dict]:
        """Compact from the first part that is no larger than all later parts combined, or else the last two parts.

        Replaced parts are retained until the next compaction.
        """
        self._manifest.remove_unused([part["name"] for part in parts])
        sizes = [part["bytes"] for part in parts]
        start = next(
            (i for i in range(len(parts) - 1) if sizes[i] <= sum(sizes[i + 1 :])),
            len(parts) - 2,
        )
        df = self._merged(self._read(parts[start:]), is_whole=start == 0)
        df = df if self._cluster is None else df.hint("rebalance", CLUSTER_COLUMN)
        return [
            *parts[:start],
            self._write(df, parts[start]["first"], parts[-1]["last"]),
        ]

    def _merged(self, df: DataFrame, is_whole: bool) -> DataFrame:
        return df

    def _write(self, df: DataFrame, first: int, last: int) -> dict:
        folder = f"{self._path}/{(name := self._manifest.new_name())}"
        if self._cluster is None:
            df.write.parquet(folder)
        else:
            write_clustered(df, self._cluster, folder)
        return {
            "name": name,
            "first": first,
            "last": last,
            "bytes": files.size_in_bytes(self._spark, folder),
        }

    def _parts(self, through: int | None) -> list[dict]:
        parts = [
            part
            for part in self._manifest["parts"]
            if through is None or part["first"] <= through
        ]
        if parts and through is not None and parts[-1]["last"] > through:
            raise ValueError(
                f"batch {through} of {self._path} has been merged with later ones"
            )
        return parts

    def _read(self, parts: Sequence[dict], clusters: Clusters = None) -> DataFrame:
        folders = [f"{self._path}/{part['name']}" for part in parts]
        return prune_to_clusters(
            self._spark.read.schema(self._schema).parquet(*folders), clusters
        )

    def _read_batch(self, batch_id: int) -> DataFrame:
        parts = [
            part
            for part in self._manifest["parts"]
            if part["first"] <= batch_id <= part["last"]
        ]
        return self._read(parts).filter(F.col("batch") == batch_id)


class AppendTable(_Table):
    """An append-only table."""

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append rows as the given batch, unless it is already committed, and return the stored batch."""
        self._add(batch_id, df.select(*self._columns))
        return self.read_batch(batch_id)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single committed batch."""
        return self._read_batch(batch_id).select(*self._columns)

    def read_between(
        self, after: int, before: int, clusters: Clusters = None
    ) -> DataFrame:
        """Read batches strictly between `after` and `before`, even if compacted, covering at least the given clusters."""
        parts = [
            part
            for part in self._manifest["parts"]
            if part["last"] > after and part["first"] < before
        ]
        return (
            self._read(parts, clusters)
            .filter(F.col("batch").between(after + 1, before - 1))
            .select(*self._columns)
        )

    def read(self, through: int | None = None, clusters: Clusters = None) -> DataFrame:
        """Read the table, optionally as of a recent batch, covering at least the given clusters."""
        return self._read(self._parts(through), clusters).select(*self._columns)


class KeyedTable(_Table):
    """A merge-on-read table with one row per key, including null keys, stored as a snapshot plus later changes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        cluster: Column | None = None,
    ):
        super().__init__(spark, path, schema, cluster)
        self._keys = list(keys)

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert rows by key as the given batch, unless it is already committed."""
        self.merge(batch_id, df.withColumn(DELETED_COLUMN, F.lit(False)))

    def replace(self, batch_id: int, old: DataFrame, new: DataFrame) -> None:
        """Replace the stored rows in `old` with the recomputed rows in `new`, writing only the differences."""
        sides = [
            df.select(
                F.struct(*self._keys).alias("key"), F.struct(*self._columns).alias(side)
            )
            for side, df in (("old", old), ("new", new))
        ]
        diff = (
            sides[0]
            .join(sides[1], "key", "full")
            .filter(~F.col("old").eqNullSafe(F.col("new")))
        )
        changes = diff.select(
            F.coalesce("new", "old").alias("row"),
            F.col("new").isNull().alias(DELETED_COLUMN),
        )
        self.merge(batch_id, changes.select("row.*", DELETED_COLUMN))

    def merge(self, batch_id: int, changes: DataFrame) -> None:
        """Apply one change per key as the given batch: a delete where is_deleted is true, otherwise an upsert."""
        self._add(batch_id, changes.select(*self._columns, DELETED_COLUMN))

    def upserted_in(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by a recent batch."""
        return (
            self._read_batch(batch_id)
            .filter(~F.col(DELETED_COLUMN))
            .select(*self._columns)
        )

    def read(self, through: int | None = None, clusters: Clusters = None) -> DataFrame:
        """Read the table, optionally as of a recent batch.

        If a key can change cluster, `clusters` must include every cluster it can move to.
        """
        parts = self._parts(through)
        df = self._read(parts[:1], clusters)
        if len(parts) > 1:
            changes = self._read(parts[1:], clusters)
            latest = (
                self._merged(changes, is_whole=False) if len(parts) > 2 else changes
            )
            df = join_null_safe(
                df, changes.select(*self._keys), self._keys, "anti"
            ).unionByName(latest)
        return df.filter(~F.col(DELETED_COLUMN)).select(*self._columns)

    def _merged(self, df: DataFrame, is_whole: bool) -> DataFrame:
        latest = first_per_key(df, self._keys, [F.desc("batch")])
        return latest.filter(~F.col(DELETED_COLUMN)) if is_whole else latest
