"""Overwrite published Parquet tables through a staging folder."""

import contextlib
import datetime as dt
import uuid
from collections.abc import Iterator, Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame, SparkSession

from trailmart.sources import files


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back.

    The data is written once, to a hidden staging folder, which is then renamed. On failure, the previous version
    is kept or restored. Old versions are never deleted: they are archived in `.<name>.replaced` for the owner to prune.
    """
    spark = df.sparkSession
    with staging_folder(spark, path) as staging_path:
        df.write.parquet(staging_path, partitionBy=partition_by)
        promote_staged_folder(spark, staging_path, path)
    return spark.read.schema(df.schema).parquet(files.qualify_path(spark, path))


@contextlib.contextmanager
def staging_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a unique, hidden staging path next to `path`. Anything left there is deleted on exit."""
    parent, _, name = files.qualify_path(spark, path).rpartition("/")
    staging_path = f"{parent}/.{name}.new-{uuid.uuid4().hex}"
    try:
        yield staging_path
    finally:
        files.remove(spark, staging_path)


def promote_staged_folder(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a completed staging folder to `path`, backing up the previous version and restoring it on failure."""
    parent, _, name = (path := files.qualify_path(spark, path)).rpartition("/")
    backup_path = f"{parent}/.{name}.replaced/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    try:
        if files.exists(spark, path):
            files.move(spark, path, backup_path)
        files.move(spark, staging_path, path)
    except BaseException:
        if files.exists(spark, backup_path) and not files.exists(spark, path):
            files.move(spark, backup_path, path)
        raise


def require_disjoint_paths(
    spark: SparkSession, inputs: Sequence[str | None], outputs: Sequence[str | None]
) -> None:
    """Raise ValueError if an output overlaps an input or another output, since overwriting one would remove the other."""

    def normalize_paths(paths: Sequence[str | None]) -> list[str]:
        return [
            files.qualify_path(spark, path).rstrip("/") + "/" for path in paths if path
        ]

    for output, other in [
        *combinations(normalize_paths(outputs), 2),
        *product(normalize_paths(outputs), normalize_paths(inputs)),
    ]:
        if output.startswith(other) or other.startswith(output):
            raise ValueError(f"the output {output} overlaps {other}")
