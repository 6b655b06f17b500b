"""Graph algorithms over a DataFrame of edges with the columns src and dst.

Undirected algorithms expect each edge once, in either direction, with no self-loops. Edges are materialized
and high-degree nodes salted once. Iterative state is checkpointed to shared storage every few iterations.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.operators.joins import SaltedTable, lookup_join
from trailmart.sources import scratch
from trailmart.sources.scratch import materialize

CHECKPOINT_INTERVAL = 5
# A BFS still running at this depth is traversing long chains, so it prunes edges to visited nodes.
FIRST_PRUNING_STEP = 8
# Pointers a node follows beyond its own. Each hop costs a node join but saves passes over the much larger edge table.
MAX_POINTER_HOPS = 3
_POOL = -1


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse in a single pass over the input."""
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(F.inline(F.array(F.struct("src", "dst"), reversed_edge)))


def iterate_with_checkpoints(
    state: DataFrame, step_fn: Callable[[DataFrame], DataFrame], steps: int
) -> DataFrame:
    """Apply `step_fn` repeatedly, checkpointing periodically to truncate lineage and limit recomputation."""
    checkpoint = None
    for iteration in range(steps):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            state = materialize(state)
            if checkpoint is not None:
                scratch.discard(checkpoint)
            checkpoint = state
        state = step_fn(state)
    return state


def find_component_leaders(edges: DataFrame) -> DataFrame:
    """Return each node and its leader, an arbitrary representative of its connected component.

    Each iteration contracts nodes that share a local leader, until no edges remain. The graph shrinks by a
    constant factor regardless of its diameter (based on Bögeholz, Brand and Todor, "In-database Connected Component
    Analysis", ICDE 2020).
    """
    src, dst = F.col("src"), F.col("dst")
    links = materialize(symmetrize_edges(edges))
    leader_mappings = []
    while not leader_mappings or scratch.stored_rows(links):
        leader_mappings.append(_nearby_leaders(links, seed=len(leader_mappings)))
        # Edges are symmetric, so relabelling the source and reversing the edge, twice, relabels both endpoints.
        relabelled = links
        for _ in range(2):
            relabelled = (
                lookup_join(relabelled, leader_mappings[-1], ["src"])
                .select("dst", "leader")
                .toDF("src", "dst")
            )
        contracted = materialize(relabelled.filter(src != dst).distinct())
        scratch.discard(links)
        links = contracted

    roots = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        resolved = lookup_join(leaders.toDF("node", "src"), roots, ["src"], "left")
        roots = resolved.select("node", F.coalesce("leader", "src")).toDF(
            "src", "leader"
        )
    return materialize(roots.toDF("node", "leader"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node with its component (the smallest node ID as a string) and the component's size."""
    leaders = find_component_leaders(edges)
    component_id = F.min(F.col("node").cast("string")).alias("component")
    components = leaders.groupBy("leader").agg(component_id, F.count("*").alias("size"))
    return lookup_join(leaders, components, ["leader"]).select(
        "node", "component", "size"
    )


def page_rank(edges: DataFrame, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Return node and score after exactly `steps` iterations over distinct directed edges with positive weights.

    The scores of sinks (nodes without outgoing edges) are redistributed uniformly. Their total is tracked as
    the score of a virtual node, `_POOL`, which receives a copy of every contribution to a sink. Each iteration
    is then a single join and aggregation, with no separate pass to compute that total.
    """
    edges = materialize(edges)
    endpoints = F.array(
        F.struct("src", "weight"),
        F.struct(F.col("dst").alias("src"), F.lit(None).alias("weight")),
    )
    out_weights = (
        edges.select(F.inline(endpoints))
        .groupBy(F.col("src").alias("node"))
        .agg(F.sum("weight").alias("sent"))
    )
    nodes = materialize(
        out_weights.withColumn("number", F.monotonically_increasing_id())
    )
    num_nodes, num_non_sinks = nodes.agg(F.count("*"), F.count("sent")).first()
    virtual_node = edges.sparkSession.range(_POOL, _POOL + 1, numPartitions=1)
    uniform_score = 1 / max(num_nodes, 1)
    initial_scores = nodes.select("number", F.lit(uniform_score)).union(
        virtual_node.select("id", F.lit((num_nodes - num_non_sinks) * uniform_score))
    )
    initial_scores = initial_scores.toDF("src", "score")

    indexed_edges = lookup_join(edges, nodes.toDF("src", "sent", "sender"), ["src"])
    indexed_edges = lookup_join(
        indexed_edges, nodes.toDF("dst", "passes_on", "receiver"), ["dst"]
    )
    targets = F.when(
        F.col("passes_on").isNull(), F.array("receiver", F.lit(_POOL))
    ).otherwise(F.array("receiver"))
    edge_transitions = indexed_edges.select(
        "sender", F.explode(targets), F.col("weight") / F.col("sent"), F.lit(0.0)
    )
    teleports = initial_scores.select(
        F.lit(_POOL), "src", "score", (1 - damping) * F.col("score")
    )
    salted_edges = SaltedTable(
        materialize(
            edge_transitions.union(teleports).toDF("src", "dst", "share", "bonus")
        ),
        ["src"],
    )

    def update_scores(scores: DataFrame) -> DataFrame:
        new_score = F.sum(damping * F.col("score") * F.col("share") + F.col("bonus"))
        return (
            salted_edges.join(scores)
            .groupBy(F.col("dst").alias("src"))
            .agg(new_score.alias("score"))
        )

    return (
        iterate_with_checkpoints(initial_scores, update_scores, steps)
        .toDF("number", "score")
        .join(nodes, "number")
        .select("node", "score")
    )


def propagate_labels(edges: DataFrame, steps: int = 10) -> DataFrame:
    """Return node and label after exactly `steps` iterations of synchronous label propagation.

    Each node starts with its own ID as a string, then adopts the most frequent label among itself and its
    neighbours. Ties go to the smallest label.
    """
    links = symmetrize_edges(edges)
    with_self_loops = materialize(
        links.select("src", F.explode(F.array("dst", "src")).alias("dst")).distinct()
    )
    salted_edges = SaltedTable(with_self_loops, ["src"])

    def update_labels(labels: DataFrame) -> DataFrame:
        return _select_plurality_label(salted_edges.join(labels)).drop("votes")

    initial_labels = with_self_loops.filter(F.col("src") == F.col("dst")).select(
        "src", F.col("src").cast("string").alias("label")
    )
    return iterate_with_checkpoints(initial_labels, update_labels, steps).toDF(
        "node", "label"
    )


def multi_source_bfs(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Run a breadth-first search from seeds (node, label) until the frontier is empty.

    Returns node, label, votes and step for every reachable node, with step 0 for the seeds. A node takes the
    most frequent label among its neighbours in the previous layer. Ties go to the smallest label.
    """
    spark = edges.sparkSession
    links = materialize(symmetrize_edges(edges))
    salted_edges = SaltedTable(links, ["src"])
    layers_path = scratch.new_scratch_path(spark, "layers")
    layer = seeds.select(
        F.col("node").alias("src"), "label", F.lit(None).cast("long").alias("votes")
    )
    reader = spark.read.schema(layer.schema)
    step, next_pruning_step = 0, FIRST_PRUNING_STEP
    while True:
        layer.write.parquet(f"{layers_path}/step={step}")
        frontier = reader.parquet(f"{layers_path}/step={step}")
        if frontier.isEmpty():
            return reader.parquet(layers_path).withColumnRenamed("src", "node")
        if step == next_pruning_step:
            visited = reader.parquet(layers_path).select(F.col("src").alias("dst"))
            links = materialize(lookup_join(links, visited, ["dst"], "anti"))
            salted_edges = SaltedTable(links, ["src"])
            next_pruning_step = 2 * step
        # A neighbour of this layer is either unvisited or in one of the last two layers.
        recent_layers = reader.parquet(
            *[f"{layers_path}/step={depth}" for depth in {max(step - 1, 0), step}]
        )
        layer = _select_plurality_label(salted_edges.join(frontier.drop("votes"))).join(
            recent_layers, "src", "anti"
        )
        step += 1


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return each node with its degree and exact triangle count.

    Each edge is oriented towards its higher-degree endpoint. Hubs then have almost no outgoing edges,
    and out-degree is bounded by the square root of twice the number of edges.
    """
    links = materialize(symmetrize_edges(edges))
    degrees = materialize(links.groupBy("src").agg(F.count("*").alias("degree")))
    reversed_edges = lookup_join(links, degrees, ["src"]).toDF(
        "dst", "src", "dst_degree"
    )
    dst_ranks_higher = F.when(
        F.col("degree") == F.col("dst_degree"), F.col("src") < F.col("dst")
    ).otherwise(F.col("degree") < F.col("dst_degree"))
    adjacency = (
        lookup_join(reversed_edges, degrees, ["src"])
        .filter(dst_ranks_higher)
        .groupBy("src")
        .agg(F.collect_list("dst").alias("above"))
    )
    adjacency = materialize(adjacency)

    oriented_edges = adjacency.toDF("lowest", "above_lowest").withColumn(
        "src", F.explode("above_lowest")
    )
    triangles = lookup_join(oriented_edges, adjacency, ["src"]).withColumn(
        "top", F.explode(F.array_intersect("above", "above_lowest"))
    )
    triangle_nodes = triangles.select(
        F.explode(F.array("lowest", "src", "top")).alias("src")
    )
    triangle_counts = triangle_nodes.groupBy("src").agg(F.count("*").alias("triangles"))
    return (
        degrees.join(triangle_counts, "src", "left")
        .fillna(0, "triangles")
        .withColumnRenamed("src", "node")
    )


def _nearby_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Return a materialized mapping from each src to a `leader` in the same component.

    Each node points to its neighbour with the smallest hash. Following the pointers leads to a two-node cycle,
    whose smaller-hash node is the leader. No node points to itself, so a hub merges with all its leaves in one pass.
    """

    def hash_node(column: str) -> Column:
        return F.xxhash64(column, F.lit(seed))

    pointers = materialize(
        links.groupBy("src").agg(F.min_by("dst", hash_node("dst")).alias("dst"))
    )
    walks = pointers.toDF("node", "dst")
    for _ in range(MAX_POINTER_HOPS):
        walks = lookup_join(
            walks.select("node", "dst").toDF("node", "src"), pointers, ["src"]
        )
    leader = F.when(hash_node("src") < hash_node("dst"), F.col("src")).otherwise(
        F.col("dst")
    )
    leaders = materialize(walks.select("node", leader).toDF("src", "leader"))
    scratch.discard(pointers)
    return leaders


def _select_plurality_label(votes: DataFrame) -> DataFrame:
    """Return the most frequent label per dst as src, label and votes. Both aggregations combine hub rows map-side."""
    label_counts = votes.groupBy("dst", "label").agg((-F.count("*")).alias("deficit"))
    top_labels = label_counts.groupBy(F.col("dst").alias("src")).agg(
        F.min(F.struct("deficit", "label")).alias("winner")
    )
    return top_labels.select(
        "src", "winner.label", (-F.col("winner.deficit")).alias("votes")
    )
