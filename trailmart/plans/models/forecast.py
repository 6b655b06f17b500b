"""Forecast of daily active users per city, modelled as level times trend times weekday factor.

The full history is used, with exponentially decaying weights. The level is the city's weighted median, which
is robust to one-day spikes. Trend and weekly seasonality are fitted across all cities, because most cities
are too small to estimate them reliably.
"""

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmart.sources.scratch import materialize


def forecast_daily_users(
    daily_users: DataFrame,
    cutoff: dt.date,
    horizon_days: int = 14,
    half_life_days: float = 21.0,
    damping: float = 0.99,
) -> DataFrame:
    """Return daily forecast_users and actual_users from the cutoff onwards, for each city seen before it.

    The trend is damped: each day further from the last observed day adds `damping` times the previous day's
    growth. Days with no users in any city are treated as missing data rather than zeros.
    """
    daily_users = materialize(
        daily_users.select(
            "zone_id", F.datediff("event_date", F.lit(cutoff)).alias("day"), "users"
        )
    )
    history = daily_users.filter(F.col("day") < 0)
    days, totals = (
        np.asarray(values)
        for values in history.groupBy("day")
        .sum("users")
        .toArrow()
        .sort_by("day")
        .columns
    )
    last_day = int(days[-1]) if len(days) else -1
    weights = 0.5 ** ((last_day - days) / half_life_days)
    growth, weekday_effects = _fit_trend_and_seasonality(
        days,
        np.log(totals),
        weights,
        (damping ** (last_day - days) - 1) / (1 - damping),
    )

    offset = F.col("day") - last_day
    damped_offset = (
        F.signum(offset) * (1 - F.pow(damping, F.abs(offset))) / (1 - damping)
    )
    factor = F.exp(
        growth * damped_offset + F.get(F.lit(weekday_effects), F.pmod("day", F.lit(7)))
    )
    adjusted = history.withColumns(
        {
            "level": F.col("users") / factor,
            "weight": F.pow(2.0, offset / half_life_days),
        }
    )
    # Sum weights in descending order, so days without a row make up the remainder. If that is over half, the level is 0.
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("zone_id").orderBy(F.desc("level"))
    )
    median_candidate = F.when(
        cumulative_weight >= float(weights.sum()) / 2, F.col("level")
    ).otherwise(0.0)
    levels = (
        adjusted.withColumn("level", median_candidate)
        .groupBy("zone_id")
        .agg(F.max("level").alias("level"))
    )

    forecast_days = levels.withColumn(
        "day", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
    )
    return forecast_days.join(daily_users, ["zone_id", "day"], "left").select(
        "zone_id",
        F.date_add(F.lit(cutoff), "day").alias("event_date"),
        (F.col("level") * factor).alias("forecast_users"),
        F.zeroifnull("users").alias("actual_users"),
    )


def _fit_trend_and_seasonality(
    days: np.ndarray,
    log_totals: np.ndarray,
    weights: np.ndarray,
    damped_offsets: np.ndarray,
) -> tuple[float, list]:
    """Fit daily growth and weekday effects (indexed from the cutoff's weekday) by weighted least squares.

    Each is regularised towards 0 by one pseudo-observation: a month with no growth or a weekday with no effect.
    """
    design = (
        np.column_stack([np.ones(len(days)), damped_offsets, np.eye(7)[days % 7]])
        * np.sqrt(weights)[:, None]
    )
    penalty = np.diag([0, 30, *[1] * 7])
    targets = np.concatenate([log_totals * np.sqrt(weights), np.zeros(len(penalty))])
    _, growth, *weekday_effects = np.linalg.lstsq(
        np.vstack([design, penalty]), targets
    )[0].tolist()
    return growth, weekday_effects
