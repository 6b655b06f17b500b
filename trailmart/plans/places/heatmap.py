"""Event and user counts aggregated on a latitude/longitude grid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.functions.geo import is_located


def activity_heatmap(
    events: DataFrame, cells_per_degree: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Count rows and exact distinct users per grid cell at each zoom level. Every level must divide the finest.

    Events are pre-aggregated by user and finest cell, so only that smaller table is exploded per zoom level.
    """
    max_level = max(cells_per_degree)
    if any(max_level % level for level in cells_per_degree):
        raise ValueError("every zoom level must divide the finest one")
    fine_cell = [
        F.floor(F.col("lat") * max_level).alias("cell_y"),
        F.floor(F.col("lon") * max_level).alias("cell_x"),
    ]
    scaled_cell = {
        c: F.floor(F.col(c) * F.col("cells_per_degree") / max_level).cast("int")
        for c in ("cell_y", "cell_x")
    }
    cell_keys = ["cells_per_degree", "cell_y", "cell_x"]
    return (
        events.filter(is_located())
        .groupBy(*fine_cell, "user_id")
        .count()
        .withColumn("cells_per_degree", F.explode(F.lit(list(cells_per_degree))))
        .withColumns(scaled_cell)
        .groupBy(*cell_keys, "user_id")
        .agg(F.sum("count").alias("count"))
        .groupBy(*cell_keys)
        .agg(F.sum("count").alias("event_count"), F.count("user_id").alias("users"))
    )
