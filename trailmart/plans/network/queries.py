"""Named queries about the contact graph."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.dataset import Dataset
from trailmart.plans.network import diffusion, structure


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the contact graph."""
    return structure.components(Dataset(spark, data_dir).events)


def contact_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users who mostly message each other."""
    return structure.detect_communities(Dataset(spark, data_dir).events)


def contact_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    return structure.triangles(Dataset(spark, data_dir).events)


def message_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by PageRank over the direct message graph."""
    return structure.compute_influence(Dataset(spark, data_dir).events)


def channel_reach_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops from each user to the nearest subscriber of the largest channel."""
    return diffusion.channel_reach(Dataset(spark, data_dir).events)


def infer_city_from_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a city for users who never sent a geotagged message, based on their contacts' cities."""
    data = Dataset(spark, data_dir)
    return diffusion.infer_cities(data.events, data.gazetteer)
