"""Temporary session config overrides that operators apply while running their own jobs. None affects results."""

import contextlib

from pyspark.sql import SparkSession

from trailmart.session import changed_settings


def small_arrow_batches(spark: SparkSession) -> contextlib.AbstractContextManager:
    """Cap Arrow batches at 4 MB. Long tasks fill Spark's default batches, and both the JVM and Python hold copies."""
    return changed_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


def shuffle_file_cleanup(spark: SparkSession) -> contextlib.AbstractContextManager:
    """Have Spark delete a query's shuffle files when it finishes instead of waiting for garbage collection."""
    return changed_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
