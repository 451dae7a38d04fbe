"""Tests for the size of the subgraph processed in later iterations of k-core peeling."""

from itertools import combinations

from gaugeloom.operators.graph import cohesion
from gaugeloom.operators.graph.network import repeat
from gaugeloom.session import HOT_KEY_ROWS_SETTING
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.inputs import create_dataframe


def test_late_peeling_iterations_exclude_converged_nodes(spark, monkeypatch):
    session, node_counts = spark.newSession(), []
    session.conf.set(HOT_KEY_ROWS_SETTING, "100")

    def counting_repeat(step, df):
        node_counts.append(df.count())
        return repeat(step, df)

    monkeypatch.setattr(cohesion, "repeat", counting_repeat)
    triangle_strip = [(node, node + offset) for node in range(20) for offset in (1, 2)]
    edges = [
        *triangle_strip,
        *combinations(range(100, 119), 2),
        *((100, leaf) for leaf in range(1000, 1500)),
    ]
    adjacency = brute_force.build_undirected_adjacency(edges)
    expected = [
        (node, len(adjacency[node]), core)
        for node, core in brute_force.core_numbers(adjacency).items()
    ]
    assert_same_rows(
        cohesion.compute_core_numbers(
            create_dataframe(session, edges, "src bigint, dst bigint")
        ),
        expected,
    )
    assert max(node_counts[1:]) <= 22 + 19
