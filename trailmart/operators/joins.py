"""Equi-joins that keep partitions balanced when join keys are skewed."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.sources import scratch

# Maximum in-memory size of a hash table that `lookup_join` broadcasts, and its per-row overhead.
BROADCAST_BYTES = 16 * 2**20
HASH_ENTRY_BYTES = 48
# Target rows per task for a single key, in many-to-one and many-to-many joins respectively.
LOOKUP_ROWS_PER_TASK = 250_000
PAIRING_ROWS_PER_TASK = 250
# Target rows per sort task, across all keys.
SORTED_ROWS_PER_TASK = 500_000
# The key sampling fraction is chosen so that one task's rows yield about this many samples.
SAMPLED_ROWS_PER_TASK = 25
# Only the hottest keys are salted. Any other key has under 1/10,000 of the rows, which hash partitioning balances.
MAX_SALTED_KEYS = 10_000

SALT_COLUMN = "_part"
_EXPENSIVE_OPERATOR_PATTERN = re.compile(
    r"^[ :+-]*(Join|Aggregate|Window|Sort|Re(partition|balance)|\w*(Arrow|Python|Pandas))",
    re.M,
)


def task_count(spark: SparkSession, rows: int = 0) -> int:
    """Return a partition count for a compute-heavy stage that Spark would under-partition based on input size.

    If the stage's row count is given, the result is also large enough for each partition to be sorted in memory.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions,
        spark.sparkContext.defaultParallelism,
        rows // SORTED_ROWS_PER_TASK,
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping the key columns from the left side."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


class SaltedTable:
    """A table with its hot keys split into salt buckets, reusable across joins.

    The constructor samples the keys. Only hot keys are salted, each in proportion to its row count, so the
    other side of a join is replicated for those keys alone. A row's bucket is a hash of the `salt` column,
    or of the whole row by default, so the assignment is deterministic across task retries.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        rows_per_task: int | None = None,
        salt: str | None = None,
    ):
        rows_per_task = rows_per_task or LOOKUP_ROWS_PER_TASK
        samples_per_task = min(SAMPLED_ROWS_PER_TASK, rows_per_task)
        key_sample = rows.select(*keys).sample(
            fraction=samples_per_task / rows_per_task, seed=0
        )
        num_buckets = (
            F.ceil(F.count("*") / samples_per_task).cast("int").alias("_parts")
        )
        skewed_keys = (
            key_sample.groupBy(*keys).agg(num_buckets).where(F.col("_parts") > 1)
        )
        keys_to_salt = (
            skewed_keys.orderBy(F.desc("_parts")).limit(MAX_SALTED_KEYS).toArrow()
        )
        self._natural_keys = list(keys)
        self._parts = (
            F.broadcast(rows.sparkSession.createDataFrame(keys_to_salt))
            if len(keys_to_salt)
            else None
        )
        self.keys = [*keys, SALT_COLUMN] if len(keys_to_salt) else list(keys)
        self.rows = self._with_part(
            rows, F.pmod(F.xxhash64(salt or "*"), "_parts").cast("int")
        )

    def replicate(self, other: DataFrame) -> DataFrame:
        """Replicate each row of the other join side once per salt bucket of its key."""
        return self._with_part(
            other, F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
        )

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join with this table on the left. Supports inner, left, semi and anti joins."""
        return self.rows.join(self.replicate(other), self.keys, how).drop(SALT_COLUMN)

    def _with_part(self, rows: DataFrame, salt_expr: Column) -> DataFrame:
        if self._parts is None:
            return rows
        with_bucket_counts = join_null_safe(
            rows, self._parts, self._natural_keys, "left"
        ).fillna(1, "_parts")
        return with_bucket_counts.withColumn(SALT_COLUMN, salt_expr).drop("_parts")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table is small enough to broadcast as an uncompressed hash table."""
    return (
        scratch.in_memory_bytes(table) + HASH_ENTRY_BYTES * scratch.stored_rows(table)
        < BROADCAST_BYTES
    )


def materialize_if_expensive(rows: DataFrame) -> DataFrame:
    """Materialize `rows` if its plan is expensive to recompute. Simple scans are returned unchanged."""
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    return (
        scratch.materialize(rows) if _EXPENSIVE_OPERATOR_PATTERN.search(plan) else rows
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt: str | None = None,
) -> DataFrame:
    """Join skewed rows to a lookup table that has few rows per key.

    The lookup table is materialized, then broadcast if it is small enough. Otherwise hot keys are salted,
    and `rows` is materialized first if it is expensive, so that sampling its keys does not recompute it.
    """
    table = scratch.materialize(table)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return SaltedTable(materialize_if_expensive(rows), keys, salt=salt).join(table, how)


def pair_up(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, salted to balance work across the cluster. `left` is read twice."""
    salted = SaltedTable(left, keys, PAIRING_ROWS_PER_TASK)
    num_partitions = task_count(left.sparkSession)
    left, right = (
        side.repartition(num_partitions, *salted.keys)
        for side in (salted.rows, salted.replicate(right))
    )
    # Force a sort-merge join: Spark estimates exploded rows at their source's size and might broadcast them.
    return left.join(right.hint("merge"), salted.keys).drop(SALT_COLUMN)


def exclude_existing_keys(
    new: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `new` whose key is not in `existing`, which may be much larger.

    A direct anti join would shuffle every existing key. A semi join against the new keys first lets Spark
    broadcast them, if they are few, and only scan the existing side.
    """
    duplicate_keys = (
        existing.select(*keys).join(new.select(*keys), list(keys), "semi").distinct()
    )
    return new.join(duplicate_keys, list(keys), "anti").select(*new.columns)
