"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Writing a table truncates its lineage in a way that survives executor loss. It also gives the table's
actual size, whereas estimates propagated through joins and aggregations are unreliable.
Only folders named by this module and written by this process are ever deleted.
"""

import contextlib
import contextvars
import functools
import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from trailmart.concurrency import run_concurrently
from trailmart.functions.columns import quote_identifier
from trailmart.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class _MaterializedInfo(NamedTuple):
    folder: str
    size: Observation


_stored: weakref.WeakKeyDictionary[DataFrame, _MaterializedInfo] = (
    weakref.WeakKeyDictionary()
)
_scoped_folders: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar(
    "scratch_folders", default=None
)
_local_folder_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    with _local_folder_lock:
        return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path on shared storage and register it with the current scope, if any."""
    folder = f"{shared_folder(spark)}/trailmart/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"
    if (scope_folders := _scoped_folders.get()) is not None:
        scope_folders.append(folder)
    return folder


@contextlib.contextmanager
def scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], str]]:
    """Delete the scratch folders created within the block on exit. Write or collect results before then.

    Yields a function that transfers a table materialized in this scope to the parent scope and returns its folder.
    """
    scope_folders: list[str] = []
    parent_scope_folders = _scoped_folders.get()

    def retain_table(stored: DataFrame) -> str:
        scope_folders.remove(folder := _stored[stored].folder)
        if parent_scope_folders is not None:
            parent_scope_folders.append(folder)
        return folder

    token = _scoped_folders.set(scope_folders)
    try:
        yield retain_table
    finally:
        _scoped_folders.reset(token)
        for folder in scope_folders:
            files.remove(spark, folder)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back. Return it unchanged if it is already materialized."""
    if is_materialized(rows):
        return rows
    spark = rows.sparkSession
    info = _MaterializedInfo(new_scratch_path(spark, "table"), Observation())
    row_size_sql = " + ".join(
        _value_size_sql(quote_identifier(field.name), field.dataType)
        for field in rows.schema
    )
    metrics = F.expr("count(*) AS rows"), F.expr(
        f"coalesce(sum({row_size_sql}), 0) AS bytes"
    )
    rows.observe(info.size, *metrics).write.parquet(
        info.folder, partitionBy=partition_by
    )
    stored = spark.read.schema(rows.schema).parquet(info.folder)
    _stored[stored] = info
    return stored


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize independent tables concurrently."""
    return run_concurrently(
        tables[0].sparkSession, *[functools.partial(materialize, df) for df in tables]
    )


def is_materialized(rows: DataFrame) -> bool:
    """Return whether this DataFrame was produced by `materialize`."""
    return rows in _stored


def stored_rows(stored: DataFrame) -> int:
    """Return the row count of a materialized table, as observed during the write."""
    return _stored[stored].size.get["rows"]


def in_memory_bytes(stored: DataFrame) -> int:
    """Return the in-memory size of a materialized table, which can be a hundred times its size on disk."""
    return _stored[stored].size.get["bytes"]


def discard(stored: DataFrame) -> None:
    """Delete a materialized table's files. The table must not be read afterwards."""
    files.remove(stored.sparkSession, _stored.pop(stored).folder)


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return this process's temporary folder, which is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="trailmart-", ignore_cleanup_errors=True)


def _value_size_sql(expr: str, data_type: DataType) -> str:
    """Build SQL for a value's size in Spark's row format: an eight-byte slot plus any variable-length data."""
    match data_type:
        case StringType() | BinaryType():
            size_sql = f"octet_length({expr})"
        case StructType():
            size_sql = " + ".join(
                _value_size_sql(
                    f"{expr}.{quote_identifier(field.name)}", field.dataType
                )
                for field in data_type
            )
        case ArrayType(
            elementType=StringType()
            | BinaryType()
            | StructType()
            | ArrayType()
            | MapType() as element
        ):
            size_sql = f"aggregate({expr}, 0L, (total, item) -> total + {_value_size_sql('item', element)})"
        case ArrayType():
            size_sql = f"8L * array_size({expr})"
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return _value_size_sql(f"map_entries({expr})", ArrayType(entry_type))
        case _:
            return "8L"
    return f"8L + coalesce({size_sql}, 0)"
