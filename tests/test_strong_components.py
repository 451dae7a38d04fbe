"""Tests that the strongly connected components search limits label propagation to a small subgraph."""

from gaugeloom.operators.graph import components
from tests.comparison import assert_same_rows
from tests.expectations import expected_bow_tie_rows
from tests.inputs import create_dataframe


def test_label_propagation_skips_edges_inside_giant_component(spark, monkeypatch):
    original_reach_labels = components._reach_labels
    edge_counts = []

    def spy_reach_labels(edges):
        edge_counts.append(edges.count())
        return original_reach_labels(edges)

    monkeypatch.setattr(components, "_reach_labels", spy_reach_labels)
    giant_component_edges = [
        edge for page in range(100) for edge in ((500, page), (page, 500))
    ]
    edges = [*giant_component_edges, (600, 1), (2, 700), (600, 800)]
    assert_same_rows(
        components.strongly_connected_components(
            create_dataframe(spark, edges, "src bigint, dst bigint")
        ),
        expected_bow_tie_rows(edges),
    )
    assert max(edge_counts) <= 4
