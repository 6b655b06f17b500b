"""User segmentation by activity level and travel behaviour."""

import statistics

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions.events import in_event_order
from trailmart.functions.times import day_of
from trailmart.operators.joins import task_count
from trailmart.operators.timeline import (
    SLICE_COLUMN,
    changes_in_slice,
    deduplicate_events,
)
from trailmart.sources.scratch import materialize

FEATURES = ["points", "active_days", "cities", "travel_count"]
# A feature with a standard deviation below this is constant up to floating-point error.
MIN_SPREAD = 1e-9


def mobility_features(trajectory: DataFrame) -> DataFrame:
    """Count each user's events, active days, cities and arrivals, shuffling the trajectory only once.

    The collected sets of days and cities are bounded by the date range and the size of the city dictionary.
    """
    slice_stats = (
        deduplicate_events(trajectory)
        .withColumn("arrives", changes_in_slice("city_name"))
        .groupBy("user_id", SLICE_COLUMN)
        .agg(
            F.count("*").alias("points"),
            F.collect_set(day_of()).alias("active_days"),
            F.collect_set("city_name").alias("cities"),
            F.count_if("arrives").alias("stops"),
            F.min_by("city_name", in_event_order()).alias("first_city"),
            F.max_by("city_name", in_event_order()).alias("last_city"),
        )
    )
    previous_city = F.lag("last_city").over(
        Window.partitionBy("user_id").orderBy(SLICE_COLUMN)
    )

    def count_distinct_elements(name: str) -> Column:
        return (
            F.size(F.array_distinct(F.flatten(F.collect_list(name))))
            .cast("long")
            .alias(name)
        )

    return (
        slice_stats.withColumn(
            "continues", previous_city.eqNullSafe(F.col("first_city")).cast("int")
        )
        .groupBy("user_id")
        .agg(
            F.sum("points").alias("points"),
            count_distinct_elements("active_days"),
            count_distinct_elements("cities"),
            F.sum(F.col("stops") - F.col("continues")).alias("travel_count"),
        )
    )


def segment_users(
    features: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Add `segment` using k-means on standardised log features, numbered from least to most active."""
    features = materialize(features)
    moments = features.agg(
        *[F.array(F.avg(F.log(name)), F.stddev_pop(F.log(name))) for name in FEATURES]
    ).first()
    scaled = [
        (F.log(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, moments)
        if stddev is not None and stddev > MIN_SPREAD
    ]
    if not scaled:
        return features.withColumn("segment", F.lit(0))
    vectors = features.withColumn("features", array_to_vector(F.array(*scaled)))
    # Seeded initialisation samples rows by position, so a fixed order makes the segments depend only on the features.
    sorted_vectors = vectors.repartition(
        task_count(features.sparkSession), "user_id"
    ).sortWithinPartitions("user_id")
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(
        sorted_vectors
    )
    activity_levels = [
        (statistics.fmean(centre), index)
        for index, centre in enumerate(model.clusterCenters())
    ]
    segment_ids = F.lit(
        [sorted(activity_levels).index(entry) for entry in activity_levels]
    )
    return model.transform(vectors).select(
        *features.columns, F.get(segment_ids, "prediction").alias("segment")
    )
