"""Tests for nearest-neighbour search across multiple regions and tiles."""

import numpy as np

from gaugeloom.operators import nearest
from gaugeloom.scratch import save
from tests.comparison import assert_same_rows


def test_finds_nearest_points_without_pairwise_join(spark, monkeypatch, capsys):
    monkeypatch.setattr(nearest, "_CELLS_PER_REGION", 4)
    monkeypatch.setattr(nearest, "_TILE_SIDE", 40)
    # Integer coordinates produce duplicate points and ties, which are broken by the lowest name.
    points, queries = np.random.default_rng(0).integers(0, 6, (2, 300, 4)).astype(float)
    points_df = spark.createDataFrame(
        [(f"{n:03}", point) for n, point in enumerate(points.tolist())],
        ["name", "vector"],
    )
    queries_df = spark.createDataFrame(
        list(enumerate(queries.tolist())), ["query", "vector"]
    )
    result_df = nearest.find_nearest_points(queries_df, save(points_df), 4)
    distances = np.linalg.norm(queries[:, None] - points, axis=2)
    assert_same_rows(
        result_df,
        [
            (n, float(row.min()), f"{row.argmin():03}")
            for n, row in enumerate(distances)
        ],
    )
    result_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
