"""Tests for graph algorithms against dense matrix references and graphs with known structure."""

from itertools import combinations

import numpy as np
import pytest

from meterhouse import network
from meterhouse.operators.graph import shortest_paths, successor_components
from meterhouse.operators.modularity import refine_communities
from tests.comparison import query_layers, values

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["awkward", "medium"], indirect=True
)


def build_flow_matrix(data_dir):
    """Return lookup zones sorted by ID and their origin-destination matrix of record counts."""
    zones = sorted(
        query_layers(data_dir, "FROM zone_lookup"), key=lambda zone: zone["locationid"]
    )
    zone_index = {zone["locationid"]: position for position, zone in enumerate(zones)}
    flows = np.zeros((len(zones), len(zones)))
    routes_sql = "SELECT pickup_location_id, dropoff_location_id FROM records"
    for route in query_layers(data_dir, routes_sql):
        source, target = route.values()
        if source in zone_index and target in zone_index:
            flows[zone_index[source], zone_index[target]] += 1
    return zones, flows


@parametrize_datasets
def test_flow_rank_solves_the_pagerank_equations(spark, data_dir):
    zones, flows = build_flow_matrix(data_dir)
    size = len(zones)
    weights = np.where(flows.sum(axis=1, keepdims=True) > 0, flows, 1)
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix.T, np.full(size, 0.15 / size)
    )

    result = sorted(network.zone_flow_rank(spark, data_dir).collect())
    assert [row.location_id for row in result] == [zone["locationid"] for zone in zones]
    assert [row.in_weight for row in result] == flows.sum(axis=0).tolist()
    assert [row.out_weight for row in result] == flows.sum(axis=1).tolist()
    np.testing.assert_allclose([row.score for row in result], scores, rtol=1e-7)


@parametrize_datasets
def test_community_modularity_is_locally_optimal_and_at_least_borough_baseline(
    spark, data_dir
):
    zones, flows = build_flow_matrix(data_dir)
    weights = (flows + flows.T) * (1 - np.eye(len(zones)))
    has_edges = weights.any(axis=0)
    zones, weights = np.array(zones)[has_edges], weights[np.ix_(has_edges, has_edges)]
    strength = weights.sum(axis=0)
    modularity_matrix = (
        weights - np.outer(strength, strength) / strength.sum()
    ) / strength.sum()

    def modularity(labels):
        return modularity_matrix[labels[:, None] == labels].sum()

    result = sorted(network.zone_communities(spark, data_dir).collect())
    assert [row[:2] for row in result] == [
        (z["locationid"], s) for z, s in zip(zones, strength)
    ]
    ids, _, labels = np.array(result).T
    communities = set(labels)
    assert all(ids[labels == label].min() == label for label in communities)

    score = modularity(labels)
    assert (
        score >= modularity(np.array([repr(zone["borough"]) for zone in zones])) - 1e-12
    )
    moves = [(ids == node, label) for node in ids for label in communities]
    moves += [
        (labels == source, target) for source, target in combinations(communities, 2)
    ]
    assert (
        max(modularity(np.where(mask, target, labels)) for mask, target in moves)
        <= score + 1e-3
    )


def test_refine_communities_finds_two_triangles_from_singletons(spark):
    pairs = [(1, 2), (2, 3), (1, 3), (3, 4), (4, 5), (5, 6), (4, 6)]
    edges = [(*endpoints, 1) for pair in pairs for endpoints in (pair, pair[::-1])]
    membership_df = refine_communities(
        spark.createDataFrame(
            edges, "source bigint, target bigint, weight bigint"
        ).checkpoint(),
        spark.range(1, 7).selectExpr("id AS node", "id AS community"),
    )
    labels = [label for _, label in values(membership_df, "node", "community")]
    assert labels == [labels[0]] * 3 + [labels[3]] * 3 and labels[0] != labels[3]


def test_shortest_paths_minimise_cost_then_hop_count(spark):
    edges = [(1, 2, 5), (2, 3, 5), (1, 3, 10), (3, 4, 1), (1, 4, 99), (4, 3, 1)]
    paths_df = shortest_paths(
        spark.createDataFrame(edges, "source int, target int, cost bigint")
    )
    assert values(paths_df, "source", "target", "cost", "legs") == [
        (1, 2, 5, 1),
        (1, 3, 10, 1),
        (1, 4, 11, 2),
        (2, 3, 5, 1),
        (2, 4, 6, 2),
        (3, 4, 1, 1),
        (4, 3, 1, 1),
    ]


def test_successor_components_handle_long_chains_and_cycles(spark):
    case_sql = "CASE WHEN id = 39 THEN 20 WHEN id IN (40, 41) THEN NULL WHEN id > 41 THEN id - 1"
    nodes_df = spark.range(60).selectExpr(
        "id AS node", f"{case_sql} ELSE id + 1 END AS successor"
    )
    components_df = successor_components(nodes_df).drop("node").distinct()
    assert values(components_df, "component", "component_size") == [
        (0, 40),
        (40, 1),
        (41, 19),
    ]
