"""Test encounter detection against a brute-force reference and check its shuffle volume. All messages are synthetic."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.conditions import track_rows_shuffled
from tests.test_crowds import km
from trailmart.sources.scratch import materialize
from trailmart.streaming.encounters import LOCATED_MESSAGE_SCHEMA, encounters


@pytest.mark.parametrize("split", [False, True])
def test_finds_encounters_across_region_boundaries(request, spark, split):
    if split:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(2)
    messages = []
    matches_by_pair = defaultdict(list)
    for _ in range(600):
        lat, lon = rng.choice([(0, 0), (0, 180), (-89.99, rng.uniform(-180, 180))])
        point = (
            lat + rng.uniform(-0.01, 0.01),
            (lon + rng.uniform(-0.01, 0.01) + 180) % 360 - 180,
        )
        event_time = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(
            minutes=rng.randint(-25, 25)
        )
        messages.append(
            (rng.choice(["busy", str(rng.randrange(150))]), event_time, *point)
        )
    for user_id, event_time, *point in messages[:400]:
        for other_id, other_time, *other_point in messages:
            if (
                user_id != other_id
                and abs(event_time - other_time).total_seconds() <= 600
                and km(*point, *other_point) <= 1
            ):
                encounter_time = max(event_time, other_time).replace(tzinfo=None)
                matches_by_pair[min(user_id, other_id), max(user_id, other_id)].append(
                    (encounter_time, km(*point, *other_point))
                )
    expected = [
        (
            *pair,
            min(matches)[0],
            max(matches)[0],
            min(distance for _, distance in matches),
        )
        for pair, matches in matches_by_pair.items()
    ]
    new_df, all_df = (
        materialize(spark.createDataFrame(rows, LOCATED_MESSAGE_SCHEMA))
        for rows in (messages[:400], messages)
    )
    assert_same_rows(encounters(new_df, all_df), expected)


def test_each_join_side_is_shuffled_about_once(spark):
    num_messages = 40_000
    messages_df = spark.range(num_messages, numPartitions=2).select(
        F.col("id").cast("string").alias("user_id"),
        F.timestamp_seconds(1_700_000_000 + 5 * F.col("id")).alias("datetime"),
        (F.rand(1) / 2).alias("lat"),
        (F.rand(7) / 2).alias("lon"),
    )
    messages_df = materialize(messages_df)
    with track_rows_shuffled(spark) as rows_shuffled:
        assert encounters(messages_df, messages_df).count()
    assert 2 * num_messages <= rows_shuffled() < 3 * num_messages
