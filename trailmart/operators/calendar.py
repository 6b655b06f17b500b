"""Fill gaps in sparse time series using a calendar table."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forward_fill(
    changes: DataFrame, keys: Sequence[str], period_col: str, calendar: DataFrame
) -> DataFrame:
    """Forward-fill each row across calendar periods until the next row for its key. `carried` flags filled rows.

    `changes` must have at most one row per key and period, and `calendar` must contain all of those periods. Periods
    are dates, so their count depends on the time span rather than the data volume and they are safe to broadcast.
    """
    periods = calendar.select(period_col).distinct().toArrow().sort_by(period_col)
    indexed_periods = periods.append_column(
        "_number", pa.array(np.arange(len(periods)))
    )
    period_lookup = F.broadcast(changes.sparkSession.createDataFrame(indexed_periods))
    end_index = (
        F.lead("_number", 1, len(periods)).over(
            Window.partitionBy(*keys).orderBy("_number")
        )
        - 1
    )
    return (
        changes.join(period_lookup, period_col)
        .withColumns({"_from": F.col("_number"), "_until": end_index})
        .withColumn("_number", F.explode(F.sequence("_from", "_until")))
        .drop(period_col)
        .join(period_lookup, "_number")
        .select(*changes.columns, (F.col("_number") > F.col("_from")).alias("carried"))
    )
