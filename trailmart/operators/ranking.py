"""Top-N rows per key, and global row numbering without a single-partition window."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions.columns import ColumnOrName


def top_n_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows for each key, with a 1-based row number in `nth`.

    Spark also applies the limit before the shuffle, so a skewed key shuffles only `n` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("nth", row_number).filter(F.col("nth") <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key."""
    return top_n_per_key(df, keys, order, 1).drop("nth")


def with_global_row_number(
    df: DataFrame, name: str, band: Column, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 1-based global row number, ordered by `band` and then by `order`.

    `band` must be numeric and non-null, with at most a few thousand distinct values. Each band is numbered
    in its own window partition and offset by the total row count of the preceding bands.
    """
    banded = df.withColumn("_band", band)
    bands = banded.groupBy("_band").count().toArrow().sort_by("_band")
    counts = np.asarray(bands["count"])
    offsets = df.sparkSession.createDataFrame(
        pa.table({"_band": bands["_band"], "_before": counts.cumsum() - counts})
    )
    row_number = F.col("_before") + F.row_number().over(
        Window.partitionBy("_band").orderBy(*order)
    )
    return banded.join(F.broadcast(offsets), "_band").select(
        *df.columns, row_number.alias(name)
    )
