"""Streaming encounter detection: two users sending messages from nearly the same place at nearly the same time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.functions.columns import ordered_pair
from trailmart.functions.events import MESSAGE
from trailmart.functions.geo import unit_vector
from trailmart.functions.times import seconds_between, time_bucket
from trailmart.operators import joins
from trailmart.operators.joins import lookup_join, materialize_if_expensive, task_count
from trailmart.operators.proximity import (
    CELL_COLUMNS,
    Grid,
    prepare_join_side,
    bounding_box,
    boxes_maybe_within_radius,
    filter_within_radius,
)
from trailmart.plans.mobility.trails import get_point_observations
from trailmart.plans.social.edges import PAIR_COLUMNS
from trailmart.plans.social.nearby import RADIUS_KM
from trailmart.session import changed_settings
from trailmart.sources.clustering import hash_bucket, collect_clusters
from trailmart.sources.events import filter_by_type
from trailmart.sources.scratch import materialize
from trailmart.sources.tables import AppendTable, KeyedTable

MAX_TIME_GAP_SECONDS = 10 * 60
# Spatiotemporal blocks are a few times the search range, so each message probes only about four of them.
PERIOD_SECONDS = 2 * MAX_TIME_GAP_SECONDS
CELL_SIZE = 4
# Regions are many times the search range, so most messages probe only their own. They are hashed into few enough
# buckets that any list of regions can be broadcast.
REGION_SECONDS = 12 * PERIOD_SECONDS
REGION_SIZE = 64
NUM_REGION_BUCKETS = 2**18
PARTITION_KEYS = ["region", "part"]
BLOCK_KEYS = [*PARTITION_KEYS, "period", *CELL_COLUMNS]
VISIT_KEYS = [*BLOCK_KEYS, "b_user_id"]
# Let rows partitioned by region be joined by block without another shuffle. Constraint propagation is disabled
# because the two joins would infer different filters, which prevents exchange reuse.
COPARTITIONED_JOIN_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}
LOCATED_MESSAGE_SCHEMA = "user_id string, datetime timestamp, lat double, lon double"
ENCOUNTER_SCHEMA = "user_left string, user_right string, first_met timestamp, last_met timestamp, closest_km double"


class LiveEncounters:
    """User pairs who sent messages within 1 km and ten minutes, with first and last encounter times and minimum distance."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._messages = AppendTable(
            spark,
            f"{path}/messages",
            LOCATED_MESSAGE_SCHEMA,
            time_bucket(PERIOD_SECONDS),
        )
        self._pairs = KeyedTable(
            spark,
            f"{path}/pairs",
            ENCOUNTER_SCHEMA,
            PAIR_COLUMNS,
            hash_bucket(*PAIR_COLUMNS),
        )

    def apply(self, batch_id: int, events: DataFrame) -> None:
        """Match the batch's messages with each other and with stored messages from nearby periods, and upsert the pairs."""
        if self._pairs.has(batch_id):
            return
        messages = get_point_observations(filter_by_type(events, MESSAGE)).select(
            "user_id", "datetime", "lat", "lon"
        )
        new_messages = self._messages.append(batch_id, messages.distinct())
        new_pairs = encounters(
            new_messages,
            self._messages.read(
                clusters=collect_clusters(new_messages, _explode_candidate_periods())
            ),
        )
        stored_pairs = self._pairs.read(
            clusters=collect_clusters(new_pairs, hash_bucket(*PAIR_COLUMNS))
        )
        stored_pairs = stored_pairs.toDF(
            *PAIR_COLUMNS, "stored_first", "stored_last", "stored_km"
        )
        merged_columns = {
            "first_met": F.least("first_met", "stored_first"),
            "last_met": F.greatest("last_met", "stored_last"),
            "closest_km": F.least("closest_km", "stored_km"),
        }
        self._pairs.upsert(
            batch_id,
            new_pairs.join(stored_pairs, PAIR_COLUMNS, "left").withColumns(
                merged_columns
            ),
        )

    def read(self) -> DataFrame:
        """Return all user pairs detected so far."""
        return self._pairs.read()


def encounters(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Aggregate encounters between new and stored messages by user pair, and materialize the result.

    Each side is shuffled once, by region, before it is assigned to blocks. A new message is first compared
    with one summary row per other user in a block, and only then with that user's messages. This avoids
    pairing a high-volume account's messages with each other.
    """
    new_df, stored_df = _copartition_by_region(
        materialize_if_expensive(new_df), materialize_if_expensive(stored_df)
    )
    probes = Grid(RADIUS_KM, CELL_SIZE).cover(
        new_df.withColumn("period", _explode_candidate_periods())
    )
    stored_with_blocks = _assign_blocks(stored_df)
    visits = (
        stored_with_blocks.select("*", *unit_vector())
        .groupBy(*BLOCK_KEYS, F.col("user_id").alias("b_user_id"))
        .agg(
            F.min("datetime").alias("came"),
            F.max("datetime").alias("left"),
            *bounding_box(),
        )
    )
    candidates = (
        probes.join(visits.hint("merge"), BLOCK_KEYS)
        .filter(
            F.greatest(
                seconds_between("datetime", "came"), seconds_between("left", "datetime")
            )
            <= MAX_TIME_GAP_SECONDS
        )
        .withColumn("at", F.struct(*unit_vector()))
        .filter(
            (F.col("user_id") != F.col("b_user_id"))
            & boxes_maybe_within_radius("at", "at", "low", "high", RADIUS_KM)
        )
        .select("user_id", "datetime", "lat", "lon", *VISIT_KEYS)
    )
    message_pairs = prepare_join_side(stored_with_blocks, "b", BLOCK_KEYS).join(
        prepare_join_side(candidates, "a", VISIT_KEYS).hint("merge"), VISIT_KEYS
    )
    matches = filter_within_radius(
        message_pairs.filter(
            F.abs(seconds_between("a_datetime", "b_datetime")) <= MAX_TIME_GAP_SECONDS
        ),
        RADIUS_KM,
    )
    encounter_time = F.greatest("a_datetime", "b_datetime")
    user_pairs = matches.groupBy(*ordered_pair("a_user_id", "b_user_id")).agg(
        F.min(encounter_time).alias("first_met"),
        F.max(encounter_time).alias("last_met"),
        F.min("distance_km").alias("closest_km"),
    )
    with changed_settings(user_pairs.sparkSession, COPARTITIONED_JOIN_CONF):
        return materialize(user_pairs)


def _copartition_by_region(
    new_df: DataFrame, stored_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Co-partition both sides by region, replicating each new message to every region in its search range.

    In a skewed region, new messages are salted and stored messages are replicated to every salt value.
    """
    grid = Grid(RADIUS_KM, REGION_SIZE)
    num_partitions = task_count(new_df.sparkSession, new_df.count() + stored_df.count())
    region = F.pmod(
        F.xxhash64("period", *CELL_COLUMNS), F.lit(NUM_REGION_BUCKETS)
    ).alias("region")
    new_df = grid.cover(
        new_df.withColumn("period", _explode_candidate_periods(REGION_SECONDS))
    ).select(*new_df.columns, region)
    stored_df = grid.place(
        stored_df.withColumn("period", time_bucket(REGION_SECONDS))
    ).select(*stored_df.columns, region)
    # Filter out stored messages in regions with no new messages at the scan, before the shuffle.
    stored_df = lookup_join(
        stored_df, new_df.select("region").distinct(), ["region"], "semi"
    )
    skewed_regions = materialize(_find_skewed_regions(new_df))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(
            F.broadcast(skewed_regions), "region", "left"
        ).fillna(1, "parts")
        return (
            with_salt_counts.withColumn("part", salt)
            .drop("parts")
            .repartition(num_partitions, *PARTITION_KEYS)
        )

    all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return salt_and_repartition(
        new_df, F.pmod(F.xxhash64(*new_df.columns), "parts")
    ), salt_and_repartition(stored_df, all_salts)


def _find_skewed_regions(messages: DataFrame) -> DataFrame:
    """Return each skewed `region` and the number of salt values it needs (`parts`).

    A region is skewed if a sample shows more users in one block, or more messages in total, than one task should handle.
    """
    fraction = min(joins.SAMPLED_ROWS_PER_TASK / joins.PAIRING_ROWS_PER_TASK, 1.0)
    sample = _assign_blocks(messages.sample(fraction=fraction, seed=0)).repartition(
        "region"
    )
    block_counts = sample.groupBy("region", "period", *CELL_COLUMNS).agg(
        F.count_distinct("user_id").alias("users"), F.count("*").alias("messages")
    )
    load_factor = F.greatest(
        F.max("users") / joins.PAIRING_ROWS_PER_TASK,
        F.sum("messages") / joins.LOOKUP_ROWS_PER_TASK,
    )
    return (
        block_counts.groupBy("region")
        .agg(F.ceil(load_factor / fraction).alias("parts"))
        .filter("parts > 1")
    )


def _assign_blocks(messages: DataFrame) -> DataFrame:
    return Grid(RADIUS_KM, CELL_SIZE).place(
        messages.withColumn("period", time_bucket(PERIOD_SECONDS))
    )


def _explode_candidate_periods(period_seconds: int = PERIOD_SECONDS) -> Column:
    """Explode a message into one row per period of the given length that could contain a match."""
    bounds = [
        F.floor(
            (F.unix_seconds("datetime") + sign * MAX_TIME_GAP_SECONDS) / period_seconds
        )
        for sign in (-1, 1)
    ]
    return F.explode(F.sequence(*bounds))
