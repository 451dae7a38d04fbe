"""Tests for graph operators on difficult topologies: long chains, cliques, nested cycles and high-degree hubs."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from gaugeloom.operators.graph import (
    cohesion,
    components,
    neighbourhoods,
    paths,
    ranking,
    similarity,
)
from gaugeloom.operators.graph.communities import detect_communities
from gaugeloom.operators.graph.network import PartitionedGraph
from tests import brute_force
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.expectations import (
    assert_shortest_path,
    expected_bow_tie_rows,
    expected_component_rows,
)
from tests.inputs import create_dataframe


def graph(spark, edges):
    return create_dataframe(spark, edges, "src bigint, dst bigint")


def make_cycle_edges(nodes):
    return list(pairwise([*nodes, nodes[0]]))


def test_partitioned_graph_is_recomputed_after_cache_is_cleared(spark_as_if_large):
    spark = spark_as_if_large
    state_df = create_dataframe(
        spark, [(0, 5), (1, 7), (500, 9)], "node bigint, score int"
    )
    expected = [(0, 5), (1, 12), *((node, 5) for node in range(2, 100)), (500, 9)]
    with PartitionedGraph(
        graph(spark, [(0, node) for node in range(1, 100)])
    ) as partitioned_graph:
        assert_same_rows(
            partitioned_graph.step(state_df, score=F.sum("score")), expected
        )
        spark.catalog.clearCache()
        assert_same_rows(
            partitioned_graph.step(state_df, score=F.sum("score")), expected
        )


def test_connected_components_on_long_chain(spark):
    edges = [*pairwise(range(300)), *make_cycle_edges(range(400, 440)), (999, 999)]
    assert_same_rows(
        components.connected_components(graph(spark, edges)),
        expected_component_rows(edges),
    )


def test_bow_tie_core_can_exclude_highest_degree_node(spark):
    hub_edges = [
        edge for page in range(100, 110) for edge in ((page, 50), (50, page + 100))
    ]
    edges = [
        *make_cycle_edges(range(1, 8)),
        *make_cycle_edges(range(10, 17)),
        (3, 10),
        *make_cycle_edges([20, 21]),
        (20, 1),
        (20, 50),
        *hub_edges,
        (12, 30),
    ]
    assert_same_rows(
        components.strongly_connected_components(graph(spark, edges)),
        expected_bow_tie_rows(edges),
    )


def test_core_numbers_above_first_degree_range(spark):
    edges = [
        *combinations(range(40), 2),
        *combinations(range(38, 57), 2),
        *combinations(range(60, 77), 2),
    ]
    edges += [*pairwise([0, *range(100, 108)]), (200, 200)]
    adjacency = brute_force.build_undirected_adjacency(edges)
    expected = [
        (node, len(adjacency[node]), core)
        for node, core in brute_force.core_numbers(adjacency).items()
    ]
    assert_same_rows(cohesion.compute_core_numbers(graph(spark, edges)), expected)


def test_shortest_paths_on_graph_with_hub(spark):
    edges = [
        *((leaf, 0) for leaf in range(100, 140)),
        *make_cycle_edges(range(9)),
        *pairwise([4, 20, 21]),
        (50, 51),
    ]
    node_pairs = [(100, 21), (21, 100), (100, 101), (0, 1), (0, 50), (2, 7)]
    pairs_df = create_dataframe(
        spark,
        [(n, *endpoints) for n, endpoints in enumerate(node_pairs)],
        "pair int, from_id bigint, to_id bigint",
    )
    paths_by_pair = {
        row[1:3]: row[3:]
        for row in collect_sorted_rows(
            paths.shortest_paths(graph(spark, edges), pairs_df)
        )
    }
    for endpoints in node_pairs:
        assert_shortest_path(
            brute_force.build_undirected_adjacency(edges),
            *endpoints,
            *paths_by_pair.get(endpoints, (None, None)),
        )


def test_pagerank_meets_error_bound_on_cycles_unsuited_to_extrapolation(spark):
    edges = [
        *((leaf, 0) for leaf in range(100, 400)),
        (0, 1),
        *make_cycle_edges(range(1, 5)),
        (0, 9),
    ]
    scores = dict(collect_sorted_rows(ranking.pagerank(graph(spark, edges))))
    assert scores == pytest.approx(brute_force.pagerank(edges), rel=0.01, abs=0)


def test_detect_communities_separates_loosely_connected_cliques(spark):
    clique_starts = range(0, 40, 10)
    edges = [
        *(
            edge
            for start in clique_starts
            for edge in combinations(range(start, start + 10), 2)
        ),
        *make_cycle_edges(clique_starts),
    ]
    assert_same_rows(
        detect_communities(graph(spark, edges)),
        [(node, node // 10 * 10, 10) for node in range(40)],
    )


def test_disconnected_components_do_not_stop_coarsening(spark):
    edges = make_cycle_edges(range(200))
    isolated_edges = [(node, node + 1) for node in range(1000, 3000, 2)]
    assignments = collect_sorted_rows(
        detect_communities(graph(spark, edges + isolated_edges))
    )
    assert {size for node, _, size in assignments if node >= 1000} == {2}
    # Merging two adjacent segments of the cycle increases modularity unless the product of their sizes is at least 600.
    assert len({community for node, community, _ in assignments if node < 1000}) <= 9


def test_two_hop_neighbours_with_100_hubs(spark_as_if_large):
    rng = Random(2)
    edges = [
        (node, hub) for hub in range(100) for node in rng.sample(range(100, 200), 6)
    ]
    edges += [(hub, -node) for node, hub in edges]
    edges += [(rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(600)]
    expected_counts = defaultdict(list)
    for successors in (
        brute_force.build_directed_adjacency(edges),
        brute_force.build_directed_adjacency([edge[::-1] for edge in edges]),
    ):
        for node in successors:
            distance_counts = Counter(
                brute_force.compute_distances(successors, node).values()
            )
            expected_counts[node] += distance_counts[1], distance_counts[2]
    counts_df = neighbourhoods.count_two_hop_neighbours(graph(spark_as_if_large, edges))
    assert_same_rows(
        counts_df, [(node, *counts) for node, counts in expected_counts.items()]
    )


class TestAHubWithTooManyPairsToList:
    N = 100_000

    @pytest.fixture
    def edges(self, spark):
        leaves_df = spark.range(1, self.N + 1)
        hub_edges_df = leaves_df.selectExpr("0L AS src", "id AS dst").union(
            leaves_df.selectExpr("-id", "0L")
        )
        return hub_edges_df.union(graph(spark, [(-1, 1), (-1, 2)]))

    def test_triangles(self, edges):
        counts_df = (
            cohesion.count_triangles(edges)
            .filter("n_triangles > 0")
            .select("node", "n_triangles")
        )
        assert_same_rows(counts_df, [(0, 2), (-1, 2), (1, 1), (2, 1)])

    def test_co_citations(self, edges):
        assert_same_rows(similarity.compute_co_citations(edges), [(1, 2, 2, 1.0)])

    def test_two_hop_neighbours(self, edges):
        counts_df = neighbourhoods.count_two_hop_neighbours(edges).agg(
            F.sum("out_2"), F.sum("in_2")
        )
        assert_same_rows(counts_df, [(self.N**2 - 2, self.N**2 - 2)])
