"""Tests that tuning settings do not change the output of queries with multiple valid results."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from gaugeloom.operators.clustering import ConvergenceError, k_means
from gaugeloom.operators.graph.paths import shortest_paths
from gaugeloom.plans import citations, climate, traffic
from gaugeloom.session import HOT_KEY_ROWS_SETTING
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.inputs import create_dataframe

NON_UNIQUE_RESULT_JOBS = (
    citations.link_prediction,
    citations.communities,
    citations.shortest_paths,
    citations.betweenness_approx,
    climate.zone_clusters,
    traffic.profile_clusters,
)


@pytest.fixture(scope="module")
def outcomes(run_ahead, spark, spark_as_if_large, awkward_dir):
    def compare_results(query):
        assert_same_rows(
            query(spark_as_if_large, awkward_dir),
            collect_sorted_rows(query(spark, awkward_dir)),
        )

    return run_ahead(compare_results)


@pytest.mark.parametrize("case", NON_UNIQUE_RESULT_JOBS)
def test_large_data_thresholds_do_not_change_results(outcomes, case):
    outcomes[case].result()


def test_shortest_path_is_same_for_single_and_batched_requests(spark):
    hypercube_df = create_dataframe(
        spark,
        [(node, node ^ 1 << bit) for node in range(32) for bit in range(5)],
        "src bigint, dst bigint",
    )

    def find_paths(node_pairs):
        pairs_df = create_dataframe(
            spark,
            [(n, *endpoints) for n, endpoints in enumerate(node_pairs)],
            "pair int, from_id bigint, to_id bigint",
        )
        return {
            row[1:3]: row[4]
            for row in collect_sorted_rows(shortest_paths(hypercube_df, pairs_df))
        }

    assert (
        find_paths([(0, 31)])[0, 31] == find_paths(product(range(32), repeat=2))[0, 31]
    )


def test_edge_bucket_count_does_not_change_shortest_paths(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "100")
    expected = collect_sorted_rows(citations.shortest_paths(spark, awkward_dir))
    assert_same_rows(citations.shortest_paths(session, awkward_dir), expected)


def test_k_means_raises_when_not_converged(spark):
    points_df = spark.range(40).select(
        "id", F.array(F.col("id").cast("double")).alias("place")
    )
    with pytest.raises(ConvergenceError):
        k_means(points_df, "place", 1, 2, F.col("id") == 0, max_steps=1)
