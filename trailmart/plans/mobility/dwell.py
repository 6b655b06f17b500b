"""Stop detection: where and how long users dwelled, based only on their event coordinates and times."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions.events import EVENT_ORDER, event_sort_key
from trailmart.functions.geo import chord_length, haversine_km, unit_vector
from trailmart.functions.times import seconds_between
from trailmart.operators import timeline
from trailmart.operators.gazetteer import Gazetteer
from trailmart.operators.joins import lookup_join
from trailmart.operators.timeline import SLICE_COLUMN


def dwell_stops(
    trajectory: DataFrame,
    gazetteer: Gazetteer,
    radius_km: float = 1.0,
    min_minutes: float = 30.0,
) -> DataFrame:
    """Return each user's stops, numbered in order, with starting coordinates, city, time range and event count.

    Events are clustered sequentially. An event joins the current cluster if it is within `radius_km` of the
    cluster's first event (its anchor); otherwise it starts a new one. A cluster lasting at least `min_minutes`
    is a stop, regardless of gaps between its events.
    """
    anchor = F.when(
        F.col("event_id") == F.col("anchor"), F.struct("lat", "lon", SLICE_COLUMN)
    )
    clusters = (
        _with_anchor_id(_with_leg_id(trajectory, radius_km), radius_km)
        .groupBy("user_id", "anchor")
        .agg(
            *[F.max(anchor[name]).alias(name) for name in ("lat", "lon", SLICE_COLUMN)],
            F.min("datetime").alias("datetime"),
            F.max("datetime").alias("last_seen"),
            F.count("*").alias("points"),
        )
    )
    stops = clusters.filter(
        seconds_between("datetime", "last_seen") >= 60 * min_minutes
    )
    stops = gazetteer.zone(
        timeline.with_event_number(
            stops.withColumnRenamed("anchor", "event_id"), "stop_no"
        ),
        "city_name",
    )
    time_columns = F.col("datetime").alias("first_seen"), "last_seen"
    return stops.select(
        "user_id", "stop_no", "lat", "lon", "city_name", *time_columns, "points"
    )


def _with_leg_id(trajectory: DataFrame, radius_km: float) -> DataFrame:
    """Split high-volume users' trajectories into independent legs that separate tasks can cluster in parallel.

    A hop longer than twice the radius always ends the current cluster, wherever its anchor is. The first such hop
    in each time slice starts a new leg. Other users have only slice 0, and therefore a single leg.
    """
    hop_km = haversine_km(
        *[F.lag(axis).over(timeline.within_slice()) for axis in ("lat", "lon")],
        "lat",
        "lon",
    )
    skewed_events = trajectory.filter(F.col(SLICE_COLUMN) > 0).withColumn(
        "cut", F.when(hop_km > 2.001 * radius_km + 1e-6, event_sort_key())
    )
    preceding_slices = (
        Window.partitionBy("user_id")
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_leg_id = F.max(F.when(F.col("cut").isNotNull(), F.col(SLICE_COLUMN))).over(
        preceding_slices
    )
    boundaries = (
        skewed_events.groupBy("user_id", SLICE_COLUMN)
        .agg(F.min("cut").alias("cut"))
        .withColumn("open_leg", previous_leg_id)
    )
    leg_id = F.when(event_sort_key() >= F.col("cut"), F.col(SLICE_COLUMN)).otherwise(
        F.col("open_leg")
    )
    return lookup_join(
        trajectory, boundaries, ["user_id", SLICE_COLUMN], "left"
    ).select(*trajectory.columns, leg_id.alias("leg"))


def _with_anchor_id(legs: DataFrame, radius_km: float) -> DataFrame:
    """Deduplicate events and add their anchor ID. Each anchor depends on the previous one, so legs are streamed."""
    max_chord_length = chord_length(radius_km)
    output_columns = ["user_id", SLICE_COLUMN, *EVENT_ORDER, "lat", "lon"]

    def assign_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_leg_key = anchor_id = anchor_point = previous_event_id = None
        for batch in batches:
            anchor_ids = []
            columns = batch.select(["user_id", "leg", "event_id", *"xyz"]).to_pydict()
            for user_id, leg_id, event_id, *point in zip(*columns.values()):
                if (user_id, leg_id) != current_leg_key or math.dist(
                    point, anchor_point
                ) > max_chord_length:
                    current_leg_key = (user_id, leg_id)
                    anchor_id = event_id
                    anchor_point = point
                anchor_ids.append(None if event_id == previous_event_id else anchor_id)
                previous_event_id = event_id
            yield batch.select(output_columns).append_column(
                "anchor", pa.array(anchor_ids, pa.int64())
            )

    partitioned_events = legs.select(*output_columns, "leg").repartition(
        "user_id", "leg"
    )
    sorted_events = partitioned_events.sortWithinPartitions(
        "user_id", "leg", *EVENT_ORDER
    )
    schema = legs.select(
        *output_columns, F.lit(None).cast("long").alias("anchor")
    ).schema
    return (
        sorted_events.select("*", *unit_vector())
        .mapInArrow(assign_anchors, schema)
        .dropna(subset="anchor")
    )
