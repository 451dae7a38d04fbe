"""Tests for the shuffle keys used in each iteration of community detection."""

import re

from gaugeloom.operators.graph import communities
from gaugeloom.operators.graph.network import replace_state
from tests.comparison import assert_same_rows
from tests.inputs import create_dataframe


def test_messages_are_partitioned_by_destination_node_not_community(
    spark, monkeypatch, capsys
):
    def explain_and_replace_state(old_state, df, **metrics):
        df.explain()
        return replace_state(old_state, df, **metrics)

    monkeypatch.setattr(communities, "replace_state", explain_and_replace_state)
    result_df = communities.detect_communities(
        create_dataframe(spark, [(1, 2)], "src bigint, dst bigint")
    )
    assert_same_rows(result_df, [(1, 1, 2), (2, 1, 2)])
    shuffles = re.findall(
        r"Exchange hashpartitioning\((node.*)", capsys.readouterr().out
    )
    assert shuffles and not any("community" in keys for keys in shuffles)
