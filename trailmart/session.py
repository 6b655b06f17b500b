"""Spark session setup for command-line jobs, and temporary configuration overrides for operators."""

import contextlib
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Applied only to keys that are not already configured.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The streams have no watermark, so their state is unbounded. Keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def get_session(app_name: str) -> SparkSession:
    """Return the active session, or create one from the spark-submit configuration."""
    # Every batch runs the same plans, which generate more classes than the default codegen cache holds.
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.codegen.cache.maxEntries", 2000)
        .getOrCreate()
    )
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextlib.contextmanager
def changed_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Overrides are visible to other threads, so they must not affect results."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
