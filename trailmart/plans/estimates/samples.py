"""Estimates from a random sample of the event log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.functions.events import is_located_message
from trailmart.functions.times import day_of, start_of_month
from trailmart.operators.gazetteer import Gazetteer
from trailmart.sources.events import filter_dated_events, flatten_events, sample_events


def estimate_monthly_messages(
    raw_events: DataFrame, gazetteer: Gazetteer, scale_factor: int = 10, seed: int = 42
) -> DataFrame:
    """Estimate messages per month and city from a 1/`scale_factor` sample of raw events, with binomial standard errors."""
    messages = filter_dated_events(
        flatten_events(sample_events(raw_events, 1 / scale_factor, seed)).filter(
            is_located_message()
        )
    )
    sample_count = F.count("*")
    return (
        gazetteer.zone(messages)
        .groupBy(start_of_month(day_of()).alias("month"), "zone_id")
        .agg(
            sample_count.alias("sampled"),
            (sample_count * scale_factor).alias("estimate"),
            F.sqrt(sample_count * (scale_factor * (scale_factor - 1))).alias(
                "std_error"
            ),
        )
    )
