import math

import numpy as np
import pytest

from gaugeloom.llm import queries
from gaugeloom.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from gaugeloom.llm.neighbours import find_nearest_neighbours
from tests.llm.corpus import create_dataframe, with_conflicting_columns


def search(spark, rows, query_stride, **options):
    vectors_df = with_conflicting_columns(
        create_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    )
    return sorted(
        map(
            tuple,
            find_nearest_neighbours(
                vectors_df, vectors_df.filter(f"vec_id % {query_stride} = 0"), **options
            ).collect(),
        )
    )


def dot_product(a, b):
    return float(np.cumsum([x * y for x, y in zip(a, b)])[-1])


def brute_force_neighbours(vectors, query_stride, k):
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % query_stride == 0):
        ranked = sorted(
            (-dot_product(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def assert_close_to_brute_force(actual, vectors, query_stride, k):
    expected = list(brute_force_neighbours(vectors, query_stride, k))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == dot_product(vectors[query_id], vectors[vec_id])
        for query_id, _, vec_id, score in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_fast_transform_matches_hadamard_matrix():
    signs = (-1.0) ** np.bitwise_count(np.arange(16)[:, None] & np.arange(16))
    assert hadamard_transform(np.eye(16)) == pytest.approx(signs / 4)


def test_probes_cover_all_buckets_in_stable_order():
    hasher = CrossPolytopeHash(20, 2, 9)
    vectors = np.random.default_rng(0).normal(size=(30, 20))
    all_probes = hasher.probes(vectors, 512)
    assert (np.sort(all_probes.reshape(30, -1)) == np.arange(1024)).all()
    assert all(
        (hasher.probes(vectors, n_probes) == all_probes[:, :, :n_probes]).all()
        for n_probes in (1, 7, 100)
    )


def test_recall_with_varying_norms_and_duplicate_vectors(spark_as_if_large):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1500, 12)) * rng.lognormal(0, 0.5, (1500, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    actual = search(spark_as_if_large, list(vectors.items()), 20, k=10, bucket_rows=8)
    assert_close_to_brute_force(actual, vectors, 20, 10)


def test_handles_edge_case_rows(spark):
    valid_vectors = {
        0: [1.0, 0.0],
        1: [1.0, 0.0],
        2: [1.0, 5.0],
        3: [-1.0, 0.0],
        4: [2.0],
        5: [0.0, 1e-30, 1.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (0, [1.0, 0.0]),
        (2, [9.0, 9.0]),
        (None, [1.0, 1.0]),
        *zip(range(10, 30, 2), invalid_vectors),
    ]
    assert search(spark, rows, 2) == list(brute_force_neighbours(valid_vectors, 2, 20))


def test_returns_no_rows_without_queries_or_candidates(spark):
    assert (
        search(spark, [], 2)
        == search(spark, [(1, [1.0])], 2)
        == search(spark, [(0, [1.0])], 2)
        == []
    )


def test_query_meets_recall_target(spark, sample_dir):
    vectors = dict(
        queries.read(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    actual = sorted(
        map(tuple, queries.approximate_neighbours(spark, sample_dir).collect())
    )
    assert_close_to_brute_force(actual, vectors, 20, 20)
