"""Named queries for event and user locations."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.dataset import Dataset
from trailmart.plans.places import (
    centres,
    clusters,
    dictionary,
    heatmap,
    positions,
    tagging,
)


def nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every event with its nearest city, that city's time zone and the local time."""
    dataset = Dataset(spark, data_dir)
    tagged = tagging.nearest_city(dataset.events, dataset.gazetteer)
    return tagged.select(
        "event_id",
        "event_type",
        "user_id",
        "datetime",
        "city_name",
        "city_timezone",
        "local_time",
    )


def nearest_three_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each event's three nearest cities to show how ambiguous its zone assignment is."""
    dataset = Dataset(spark, data_dir)
    return tagging.rank_nearest_cities(dataset.events, dataset.gazetteer, count=3)


def nearest_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every geolocated event to its nearest suburb or village."""
    dataset = Dataset(spark, data_dir)
    return tagging.nearest_locality(dataset.events, dataset.localities)


def current_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's last known position and current city."""
    dataset = Dataset(spark, data_dir)
    return positions.current_city(dataset.events, dataset.gazetteer)


def inherit_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each non-message event the coordinates of its user's latest geolocated message."""
    events = positions.inherit_coordinates(Dataset(spark, data_dir).events)
    return events.select("event_id", "event_type", "user_id", "lat", "lon")


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users on a map grid at three zoom levels."""
    return heatmap.activity_heatmap(Dataset(spark, data_dir).events)


def position_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user positions into neighbourhoods with DBSCAN, without using the city dictionary."""
    return clusters.position_clusters(
        positions.user_points(Dataset(spark, data_dir).events)
    )


def refit_zone_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose better zone centres by fitting the dictionary's coordinates to user positions."""
    dataset = Dataset(spark, data_dir)
    return centres.refit_zone_centres(
        positions.user_points(dataset.events), dataset.gazetteer.cities
    )


def city_dictionary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List data quality issues in the city dictionary, with the number of events each entry affects."""
    dataset = Dataset(spark, data_dir)
    return dictionary.audit_cities(dataset.cities, dataset.events)


def missing_city_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a new dictionary entry for each cluster of users who are far from every city."""
    dataset = Dataset(spark, data_dir)
    return dictionary.find_missing_cities(
        positions.user_points(dataset.events), dataset.gazetteer
    )
