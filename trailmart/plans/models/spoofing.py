"""Detection of users with spoofed or proxied locations.

Every device occasionally reports a bad location, so a single anomaly is not conclusive. The model estimates
each anomaly's baseline rate among normal users, and scores a user by how unlikely their counts would be
at those rates (a one-sided binomial log-likelihood ratio: only rates above the baseline contribute).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.plans.mobility.hops import hops, is_impossible_hop
from trailmart.sources.scratch import materialize

# Log-likelihood ratio at which the score is 0.5: the counts are then about 3,000 times more likely for a spoofer.
EVIDENCE_THRESHOLD = 8.0
FITTING_PASSES = 3


def spoofing_scores(trajectory: DataFrame) -> DataFrame:
    """Return each user's anomaly counts, a score from 0 (normal) towards 1, and main_symptom for scores above 0.5."""
    anomaly_conditions = {
        "impossible_jumps": is_impossible_hop(),
        "frozen_points": F.col("distance_km") == 0,
        "placeholder_points": F.col("on_city")
        | ((F.col("lat") == 0) & (F.col("lon") == 0)),
    }
    user_counts = materialize(
        hops(trajectory.withColumn("on_city", F.col("city_km") == 0))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("points"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in anomaly_conditions.items()
            ]
        )
    )
    # Spoofers inflate the initial estimate, so refit the rates with suspected users excluded.
    inliers = user_counts
    for _ in range(FITTING_PASSES):
        evidence = {
            name: _log_likelihood_ratio(name, rate)
            for name, rate in _estimate_baseline_rates(
                inliers, list(anomaly_conditions)
            ).items()
        }
        total_evidence = sum(evidence.values())
        inliers = user_counts.filter(total_evidence <= EVIDENCE_THRESHOLD)
    evidence_structs = [
        F.struct(value.alias("evidence"), F.lit(name).alias("symptom"))
        for name, value in evidence.items()
    ]
    main_symptom = F.when(
        total_evidence > EVIDENCE_THRESHOLD, F.greatest(*evidence_structs)["symptom"]
    )
    return user_counts.withColumns(
        {
            "score": total_evidence / (total_evidence + EVIDENCE_THRESHOLD),
            "main_symptom": main_symptom,
        }
    )


def _estimate_baseline_rates(
    user_counts: DataFrame, anomaly_cols: list[str]
) -> dict[str, float]:
    """Estimate each anomaly's per-event rate as the mean of per-user rates, so service accounts do not dominate.

    Laplace smoothing (one pseudo-event with the anomaly and one without) keeps the rate strictly between 0 and 1.
    """
    rate_exprs = [F.avg(F.col(name) / F.col("points")) for name in anomaly_cols]
    event_count, *means = (
        value or 0 for value in user_counts.agg(F.sum("points"), *rate_exprs).first()
    )
    return {
        name: (mean * event_count + 1) / (event_count + 2)
        for name, mean in zip(anomaly_cols, means)
    }


def _log_likelihood_ratio(anomaly_col: str, baseline_rate: float) -> Column:
    anomaly_count = F.col(anomaly_col)
    point_count = F.col("points")
    user_rate = anomaly_count / point_count
    non_anomaly_term = F.when(
        user_rate < 1,
        (point_count - anomaly_count) * F.log((1 - user_rate) / (1 - baseline_rate)),
    ).otherwise(0.0)
    return F.when(
        user_rate > baseline_rate,
        anomaly_count * F.log(user_rate / baseline_rate) + non_anomaly_term,
    ).otherwise(0.0)
