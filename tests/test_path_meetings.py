"""Tests for the size of the intermediate state saved by the bidirectional shortest-path search."""

from gaugeloom.operators.graph import paths
from gaugeloom.scratch import save
from gaugeloom.session import HOT_KEY_ROWS_SETTING
from tests.inputs import create_dataframe


def test_hubs_are_not_expanded_when_frontiers_meet_between_them(spark, monkeypatch):
    session, visit_counts = spark.newSession(), []
    session.conf.set(HOT_KEY_ROWS_SETTING, "500")

    def counting_save(df, **metrics):
        checkpoint = save(df, **metrics)
        if "age" in df.columns:
            visit_counts.append(checkpoint.count)
        return checkpoint

    monkeypatch.setattr(paths, "save", counting_save)
    edges = [
        (1, 2),
        *((leaf, 1) for leaf in range(1000, 1400)),
        *((leaf, 2) for leaf in range(2000, 2500)),
    ]
    pairs_df = create_dataframe(
        session,
        [(0, 1000, 2000), (1, 2001, 1001)],
        "pair int, from_id bigint, to_id bigint",
    )
    result_df = paths.shortest_paths(
        create_dataframe(session, edges, "src bigint, dst bigint"), pairs_df
    )
    assert {row.pair: row.chain for row in result_df.collect()} == {
        0: [1000, 1, 2, 2000],
        1: [2001, 2, 1, 1001],
    }
    assert max(visit_counts) <= 8
