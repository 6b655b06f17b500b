"""Structural analysis of the contact graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.functions.events import is_direct_message
from trailmart.operators import graph
from trailmart.operators.joins import lookup_join
from trailmart.plans.social.edges import build_contact_graph
from trailmart.sources.scratch import materialize


def components(events: DataFrame) -> DataFrame:
    """Find the connected components of the contact graph, each identified by its smallest user id."""
    return _nodes_to_users(
        graph.connected_components(build_contact_graph(events)),
        "component_id",
        "component_size",
    )


def detect_communities(events: DataFrame, iterations: int = 10) -> DataFrame:
    """Detect communities of users who mostly message each other, using label propagation."""
    labels = materialize(
        _nodes_to_users(
            graph.propagate_labels(build_contact_graph(events), iterations),
            "community_id",
        )
    )
    sizes = labels.groupBy("community_id").agg(F.count("*").alias("community_size"))
    return lookup_join(labels, sizes, ["community_id"]).select(
        "user_id", "community_id", "community_size"
    )


def triangles(events: DataFrame) -> DataFrame:
    """Return each user's contact count, triangle count and local clustering coefficient."""
    triangle_counts = _nodes_to_users(
        graph.count_triangles(build_contact_graph(events)), "contacts", "triangles"
    )
    max_triangles = F.col("contacts") * (F.col("contacts") - 1.0) / 2
    return triangle_counts.withColumn(
        "clustering",
        F.when(max_triangles > 0, F.col("triangles") / max_triangles).otherwise(0.0),
    )


def compute_influence(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank over the direct message graph, weighted by message count."""
    message_counts = (
        events.filter(is_direct_message())
        .groupBy("message_from", "message_to")
        .agg(F.count_distinct("event_id"))
    )
    return _nodes_to_users(
        graph.page_rank(message_counts.toDF("src", "dst", "weight"), iterations),
        "score",
    )


def _nodes_to_users(nodes: DataFrame, *columns: str) -> DataFrame:
    return nodes.withColumn("node", F.col("node").cast("string")).toDF(
        "user_id", *columns
    )
