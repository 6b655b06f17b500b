"""Next-city prediction for users leaving a city.

Three predictors each propose a candidate: the user's previous city, the user's most frequent destination from
the current city, and the most frequent destination from it across all users. The choice of predictor depends on
which have a prediction and which agree, and is learned on a validation period just before the cutoff.
"""

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.concurrency import run_concurrently
from trailmart.functions.times import midnight
from trailmart.operators.joins import lookup_join
from trailmart.operators.ranking import first_per_key
from trailmart.operators.timeline import with_lag_lead
from trailmart.sources.scratch import materialize

PREDICTORS = ["way_back", "own_habit", "common_habit"]
VALIDATION_PERIOD = dt.timedelta(days=30)


def predict_moves(arrivals: DataFrame, cities: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return every move from the cutoff onwards, with the actual to_city and a predicted_city that is never from_city."""
    moves = with_lag_lead(
        arrivals.filter(F.col("from_city").isNotNull()), {"way_back": ("from_city", -1)}
    )
    moves = materialize(moves.withColumnRenamed("city_name", "to_city"))
    best_predictors, candidates = run_concurrently(
        moves.sparkSession,
        lambda: _select_best_predictors(
            _with_candidate_predictions(
                moves.filter(F.col("datetime") < midnight(cutoff)),
                cutoff - VALIDATION_PERIOD,
            )
        ),
        lambda: _with_candidate_predictions(moves, cutoff),
    )
    first_city, last_city = cities.agg(F.min("city_name"), F.max("city_name")).first()
    fallback_city = F.when(F.col("from_city") != first_city, first_city).otherwise(
        last_city
    )
    predicted_city = F.coalesce(
        F.get(F.array(*PREDICTORS), "adviser"), *PREDICTORS, fallback_city
    ).alias("predicted_city")
    with_predictor = lookup_join(candidates, best_predictors, ["situation"], "left")
    return with_predictor.select(
        "event_id", "user_id", "from_city", "to_city", predicted_city
    )


def _with_candidate_predictions(moves: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return the moves from the cutoff onwards, with candidate predictions based on earlier moves."""
    is_past = F.col("datetime") < midnight(cutoff)
    history = moves.filter(is_past)
    holdout = moves.filter(~is_past)
    for predictor, keys in (
        ("own_habit", ["user_id", "from_city"]),
        ("common_habit", ["from_city"]),
    ):
        top_destinations = first_per_key(
            history.groupBy(*keys, "to_city").count(),
            keys,
            [F.desc("count"), "to_city"],
        )
        holdout = lookup_join(
            holdout,
            top_destinations.toDF(*keys, predictor, f"{predictor}_moves"),
            keys,
            "left",
        )
    situation = F.array(
        F.col("way_back").isNull(),
        *[
            F.coalesce(F.col("own_habit_moves") >= min_moves, F.lit(False))
            for min_moves in (1, 3)
        ],
        *[
            F.col(left).eqNullSafe(F.col(right))
            for left, right in combinations(PREDICTORS, 2)
        ],
    )
    return holdout.withColumn("situation", situation)


def _select_best_predictors(candidates: DataFrame) -> DataFrame:
    """Return the index of the most accurate predictor for each `situation`."""
    predictions = candidates.select(
        "situation",
        "to_city",
        F.posexplode(F.array(*PREDICTORS)).alias("adviser", "advice"),
    )
    hit_counts = (
        predictions.filter(F.col("advice") == F.col("to_city"))
        .groupBy("situation", "adviser")
        .count()
    )
    return materialize(
        first_per_key(hit_counts, ["situation"], [F.desc("count"), "adviser"]).drop(
            "count"
        )
    )
