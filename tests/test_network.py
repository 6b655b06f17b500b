"""Tests for graph queries against reference implementations, on a graph with a hub, a chain and isolated components."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests import worlds
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.worlds import NOWHERE, A, B, message, subscription
from trailmart.operators import graph
from trailmart.plans.network import queries

_rng = random.Random(3)
MESSAGE_EDGES = [(9, user) for user in range(10, 60)] + [
    tuple(_rng.sample(range(5, 70), 2)) for _ in range(120)
]
MESSAGE_EDGES += [
    *pairwise([69, *range(200, 210)]),
    (300, 301),
    (301, 302),
    (400, 401),
    *MESSAGE_EDGES[:20],
]
USER_LOCATIONS = {5: B, 11: A, 12: B, 30: A, 400: B}
SUBSCRIPTIONS = {7: ["5", "12", "no contacts"], 8: ["300", "301", "302"], 3: ["9"]}

NEIGHBOURS = defaultdict(set)
for _sender, _recipient in MESSAGE_EDGES:
    NEIGHBOURS[str(_sender)].add(str(_recipient))
    NEIGHBOURS[str(_recipient)].add(str(_sender))


@pytest.fixture(scope="module")
def graph_dir(tmp_path_factory) -> str:
    rows = [
        message(sender, None, NOWHERE, to=recipient)
        for sender, recipient in MESSAGE_EDGES
    ]
    rows += [message(user, point=point) for user, point in USER_LOCATIONS.items()]
    rows += [
        subscription(user, channel)
        for channel, users in SUBSCRIPTIONS.items()
        for user in users
    ]
    rows += [message(500, point=NOWHERE, to=500), rows[0] | {"event_id": 1}]
    return worlds.write_dataset(tmp_path_factory.mktemp("graph"), rows)


@pytest.fixture(params=["small", "huge"], autouse=True)
def either_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


def winner(votes: list[str]) -> tuple[str, int]:
    return min(Counter(votes).items(), key=lambda entry: (-entry[1], entry[0]))


def spread(seed_labels: dict[str, str]) -> dict[str, tuple]:
    visited = {user: (label, 0, None) for user, label in seed_labels.items()}
    for hop in range(1, len(NEIGHBOURS)):
        unvisited = NEIGHBOURS.keys() - visited.keys()
        votes_by_user = {
            user: [
                visited[neighbour][0] for neighbour in NEIGHBOURS[user] & visited.keys()
            ]
            for user in unvisited
        }
        visited |= {
            user: (winner(votes)[0], hop, winner(votes)[1])
            for user, votes in votes_by_user.items()
            if votes
        }
    return dict.fromkeys(NEIGHBOURS, (None, None, None)) | visited


@pytest.mark.parametrize("name", ["contact_components", "contact_triangles"])
def test_graph_structure_matches_sql(spark, graph_dir, name):
    assert_matches_sql(getattr(queries, name)(spark, graph_dir), name, graph_dir)


def test_long_chain_is_single_connected_component(spark):
    chain_edges_df = spark.range(2000).selectExpr("id AS src", "id + 1 AS dst")
    assert_same_rows(
        graph.connected_components(chain_edges_df),
        [(node, "0", 2001) for node in range(2001)],
    )


def test_connected_components_converges_in_one_iteration_on_star_graphs(
    spark, monkeypatch
):
    calls, original_fn = [], graph._nearby_leaders
    monkeypatch.setattr(
        graph,
        "_nearby_leaders",
        lambda edges, seed: calls.append(seed) or original_fn(edges, seed),
    )
    star_edges_df = spark.range(2, 2000).selectExpr("id % 2 AS src", "id AS dst")
    assert_same_rows(
        graph.connected_components(star_edges_df),
        [(node, str(node % 2), 1000) for node in range(2000)],
    )
    assert len(calls) == 1


def test_influence_matches_twenty_pagerank_iterations(spark, graph_dir):
    out_degree = Counter(str(sender) for sender, _ in MESSAGE_EDGES)
    scores = dict.fromkeys(NEIGHBOURS, 1 / len(NEIGHBOURS))
    for _ in range(20):
        contributions = dict.fromkeys(
            scores,
            sum(score for user, score in scores.items() if user not in out_degree)
            / len(scores),
        )
        for sender, recipient in MESSAGE_EDGES:
            contributions[str(recipient)] += (
                scores[str(sender)] / out_degree[str(sender)]
            )
        scores = {
            user: 0.15 / len(scores) + 0.85 * contribution
            for user, contribution in contributions.items()
        }
    assert dict(
        collect_rows(queries.message_influence(spark, graph_dir))
    ) == pytest.approx(scores, rel=1e-11)


def test_communities_match_ten_label_propagation_iterations(spark, graph_dir):
    labels = {user: user for user in NEIGHBOURS}
    for _ in range(10):
        labels = {
            user: winner([labels[node] for node in {user, *neighbours}])[0]
            for user, neighbours in NEIGHBOURS.items()
        }
    community_sizes = Counter(labels.values())
    expected = [(user, label, community_sizes[label]) for user, label in labels.items()]
    assert_same_rows(queries.contact_communities(spark, graph_dir), expected)


def test_channel_reach_breaks_largest_channel_tie_by_lowest_id(spark, graph_dir):
    expected = [
        (user, 7, hops)
        for user, (_, hops, _) in spread(dict.fromkeys(SUBSCRIPTIONS[7], "")).items()
    ]
    assert_same_rows(queries.channel_reach_hops(spark, graph_dir), expected)


def test_channel_reach_is_empty_without_subscribers(spark, tmp_path):
    assert queries.channel_reach_hops(
        spark, worlds.write_dataset(tmp_path, [message(1, to=2)])
    ).isEmpty()


def test_city_is_inferred_by_majority_vote_of_contacts(spark, graph_dir):
    assignments = spread(
        {
            str(user): "A" if point == A else "B"
            for user, point in USER_LOCATIONS.items()
        }
    )
    expected = [
        (user, *assignment)
        for user, assignment in assignments.items()
        if assignment[1] != 0
    ]
    assert_same_rows(queries.infer_city_from_contacts(spark, graph_dir), expected)
