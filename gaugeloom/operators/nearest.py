"""Nearest-neighbour search by Euclidean distance.

A sample of the points serves as pivots, and every point is assigned to the Voronoi cell of its nearest
pivot. A query's nearest pivot is its initial candidate. Another cell is searched only if the hyperplane
bisecting the two pivots is closer than that candidate, since all points of the cell lie beyond it.

Neighbouring cells are grouped into regions. A query is replicated once per region in which it has cells to
search. Tasks compare queries and points by matrix multiplication, so pairs are never materialized as rows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.functions.numbers import TOLERANCE
from gaugeloom.operators.joins import partition_by_tile
from gaugeloom.scratch import Checkpoint, save
from gaugeloom.session import get_shuffle_partitions

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The pivots are shipped to every task. With more points than this cap squared, the cells grow instead.
_MOST_PIVOTS = 2_048
_CELLS_PER_REGION = 128
_TILE_SIDE = 100_000
_PAIRS_AT_ONCE = 1 << 16


def distance(left: Column, right: Column, n_features: int) -> Column:
    """Return the Euclidean distance between two array columns of length ``n_features``."""
    diffs = [left[index] - right[index] for index in range(n_features)]
    return F.sqrt(sum(diff * diff for diff in diffs))


def find_nearest_points(
    queries: DataFrame, points: Checkpoint, n_features: int, approx_factor: float = 1.0
) -> DataFrame:
    """Replace each query's ``vector`` with the ``name`` and ``distance`` of its match in ``points`` (name, vector).

    The match is at most ``approx_factor`` times as far as the true nearest neighbour. The other columns of
    ``queries`` must form a unique key. The result is empty if there are no points.
    """
    keys = [name for name in queries.columns if name != "vector"]
    null_name = F.lit(None).cast(points.rows.schema["name"].dataType)
    empty_result = queries.select(
        *keys, null_name.alias("name"), F.lit(None).cast("double").alias("distance")
    ).limit(0)
    if not points.count:
        return empty_result
    distinct_points = save(
        points.rows.groupBy("vector").agg(F.min("name").alias("name"))
    )
    pivot_rows = distinct_points.rows.orderBy(F.xxhash64("name"), "name").take(
        min(math.isqrt(distinct_points.count), _MOST_PIVOTS)
    )
    pivots = np.array([row.vector for row in pivot_rows], float)

    def search_tile(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
        point_table = point_table.sort_by("name")
        query_cells = query_table["cells"].combine_chunks()
        point_cells = point_table["cells"].combine_chunks().flatten().to_numpy()
        probes = (
            query_cells.value_parent_indices().to_numpy(),
            query_cells.flatten().to_numpy(),
        )
        nearest_indices, distances = _find_nearest_in_cells(
            _to_matrix(query_table, n_features),
            *probes,
            _to_matrix(point_table, n_features),
            point_cells,
        )
        matched_indices = np.flatnonzero(nearest_indices < len(point_table))
        matches = (
            query_table.select(keys)
            .take(matched_indices)
            .append_column(
                "name", point_table["name"].take(nearest_indices[matched_indices])
            )
        )
        return matches.append_column("distance", pa.array(distances[matched_indices]))

    queries_by_region = save(
        _assign_regions(
            queries.repartition(get_shuffle_partitions(queries.sparkSession), *keys),
            pivots,
            approx_factor,
        )
    )
    points_by_region = save(_assign_regions(distinct_points.rows, pivots, None))
    left, right, tile_keys = partition_by_tile(
        queries_by_region.rows, points_by_region.rows, "region", _TILE_SIDE
    )
    candidates = (
        left.groupBy(*tile_keys)
        .cogroup(right.groupBy(*tile_keys))
        .applyInArrow(search_tile, empty_result.schema)
    )
    return (
        candidates.groupBy(*keys)
        .agg(F.min(F.struct("distance", "name")).alias("best"))
        .select(*keys, "best.*")
    )


def _assign_regions(
    rows: DataFrame, pivots: np.ndarray, approx_factor: float | None
) -> DataFrame:
    """Emit each row once per ``region`` it must search, with the ``cells`` to search there.

    If ``approx_factor`` is None, each row is assigned only to its own cell.
    """
    regions = _split_into_regions(pivots, np.arange(len(pivots), dtype=np.int16))

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inter_pivot_distances = _compute_distances(pivots[:, None], pivots)
        for batch in batches:
            vectors = _to_matrix(pa.table(batch), pivots.shape[1])
            probe_mask = np.zeros((len(vectors), len(pivots)), bool)
            for chunk in _iter_chunks(np.arange(len(vectors)), len(pivots)):
                distances = _compute_distances(vectors[chunk, None], pivots)
                nearest_pivot = distances.argmin(1)
                min_distance = distances.min(1, keepdims=True)
                if approx_factor is not None:
                    probe_mask[chunk] = (
                        approx_factor
                        * (distances * distances - min_distance * min_distance)
                        <= 2 * inter_pivot_distances[nearest_pivot] * min_distance
                    )
                probe_mask[chunk, nearest_pivot] = True
            for region, cells in enumerate(regions):
                cell_counts = probe_mask[:, cells].sum(1)
                row_indices = np.flatnonzero(cell_counts)
                offsets = np.append(0, cell_counts[row_indices].cumsum()).astype(
                    np.int32
                )
                cell_lists = pa.ListArray.from_arrays(
                    offsets, cells[probe_mask[:, cells].nonzero()[1]]
                )
                region_batch = batch.take(row_indices).append_column(
                    "region", pa.array(np.full(len(row_indices), region, np.int32))
                )
                yield region_batch.append_column("cells", cell_lists)

    return rows.mapInArrow(
        assign_batches, f"{rows.schema.toDDL()}, region int, cells array<smallint>"
    )


def _split_into_regions(pivots: np.ndarray, cells: np.ndarray) -> list[np.ndarray]:
    """Split ``cells`` into small groups by recursive bisection along their pivots' principal axis."""
    if len(cells) <= _CELLS_PER_REGION:
        return [cells]
    centred = np.nan_to_num(pivots[cells] - pivots[cells].mean(0))
    projections = centred @ np.linalg.svd(centred, full_matrices=False)[2][0]
    return [
        region
        for half in np.array_split(cells[projections.argsort()], 2)
        for region in _split_into_regions(pivots, half)
    ]


def _find_nearest_in_cells(
    queries: np.ndarray,
    probe_queries: np.ndarray,
    probe_cells: np.ndarray,
    points: np.ndarray,
    point_cells: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and distance of each query's nearest point, breaking ties by lowest index.

    Query ``probe_queries[i]`` searches cell ``probe_cells[i]``. The matrix product only shortlists candidates,
    since its rounding varies between batches. A query with no points in its cells gets the index ``len(points)``.
    """
    best_indices = np.full(len(queries), len(points))
    best_distances = np.full(len(queries), np.inf)
    query_sq_norms = np.square(queries).sum(1)
    point_sq_norms = np.square(points).sum(1)
    left = np.column_stack([queries, query_sq_norms, np.ones(len(queries))])
    right = np.column_stack([-2 * points, np.ones(len(points)), point_sq_norms])
    for cell in np.unique(point_cells):
        member_indices = np.flatnonzero(point_cells == cell)
        cell_matrix = right[member_indices].T
        max_sq_norm = point_sq_norms[member_indices].max()
        for chunk in _iter_chunks(
            probe_queries[probe_cells == cell], len(member_indices)
        ):
            sq_distances = left[chunk] @ cell_matrix
            min_sq_distances = sq_distances.min(1)
            cutoff = np.minimum(
                min_sq_distances, np.square(best_distances[chunk])
            ) + TOLERANCE * (query_sq_norms[chunk] + max_sq_norm)
            candidate_rows = np.flatnonzero(min_sq_distances <= cutoff)
            rows, columns = np.nonzero(
                sq_distances[candidate_rows] <= cutoff[candidate_rows, None]
            )
            query_indices = chunk[candidate_rows[rows]]
            point_indices = member_indices[columns]
            distances = _compute_distances(
                queries[query_indices], points[point_indices]
            )
            order = np.lexsort((point_indices, distances, query_indices))
            best_per_query = order[
                np.unique(query_indices[order], return_index=True)[1]
            ]
            query_indices = query_indices[best_per_query]
            point_indices = point_indices[best_per_query]
            distances = distances[best_per_query]
            is_better = (distances < best_distances[query_indices]) | (
                (distances == best_distances[query_indices])
                & (point_indices < best_indices[query_indices])
            )
            (
                best_indices[query_indices[is_better]],
                best_distances[query_indices[is_better]],
            ) = (point_indices[is_better], distances[is_better])
    return best_indices, best_distances


def _compute_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute distances along the last axis, summing in the same order as ``distance`` so that rounding matches."""
    return np.sqrt(
        sum(
            np.square(left[..., index] - right[..., index])
            for index in range(left.shape[-1])
        )
    )


def _iter_chunks(rows: np.ndarray, pairs_per_row: int) -> Iterator[np.ndarray]:
    chunk_size = max(_PAIRS_AT_ONCE // pairs_per_row, 1)
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )


def _to_matrix(rows: pa.Table, n_features: int) -> np.ndarray:
    return (
        rows["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, n_features)
    )
