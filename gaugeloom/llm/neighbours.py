"""Approximate nearest neighbours by inner product, with cross-polytope LSH and exact reranking.

Indexed vectors are augmented with one extra coordinate so that they all have the same norm, which reduces
maximum inner product search to angular search. Each vector is assigned to one bucket per hash table. The
probe count is tuned so that a sample of the queries reaches a target recall against brute force. Each bucket
is scored against its queries with a matrix product, and oversized buckets are split into tiles. A query's
primary buckets are searched first, giving a score threshold that prunes candidates from later probes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeloom.llm.arrays import get_run_positions
from gaugeloom.llm.cross_polytope import CrossPolytopeHash
from gaugeloom.operators.joins import attach, partition_by_tile
from gaugeloom.scratch import Checkpoint, save, checkpoint_with_cleanup

_MATCH_SCHEMA = "query string, vec_id bigint, score double"
_TILE_SIDE = 8_192
# Maximum number of cells in any matrix that a task processes at once.
_MAX_CELLS_PER_BATCH = 1 << 21


class _LshIndex(NamedTuple):
    """LSH tables for vectors of up to ``n_dimensions``, where ``longest`` is the maximum L2 norm."""

    hashing: CrossPolytopeHash
    n_dimensions: int
    longest: float

    def in_blocks(
        self, vectors: pa.Array | pa.ChunkedArray, n_probes: int
    ) -> Iterator[np.ndarray]:
        """Split ``vectors`` into matrices small enough to hash with ``n_probes`` probes."""
        batch_size = max(
            1,
            _MAX_CELLS_PER_BATCH
            // (self.hashing.n_tables * (n_probes + 8 * self.n_dimensions)),
        )
        return (
            _to_padded_matrix(vectors.slice(start, batch_size), self.n_dimensions)
            for start in range(0, len(vectors), batch_size)
        )

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket of each indexed vector in each hash table."""
        scaled = vectors / self.longest
        extra_coordinate = np.sqrt((1 - (scaled**2).sum(axis=1)).clip(min=0))
        return self.hashing.probes(np.column_stack([scaled, extra_coordinate]), 1)[
            :, :, 0
        ]

    def probes(self, queries: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the buckets to probe for each query in each hash table."""
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        return self.hashing.probes(
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True), n_probes
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 20,
    target_recall: float = 0.96,
    n_tables: int = 8,
    bucket_rows: int = 512,
    n_tuning_queries: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` ``vec_id`` matches found per ``query_id``, with a 1-based ``rank`` and exact ``score``.

    The score is the inner product in double precision. Ties go to the smaller id, and a query's own id is
    never returned. A query gets fewer rows only if there are fewer candidates. At most ``n_tuning_queries``
    queries are also evaluated by brute force to tune the probe count.

    Rows are skipped if their integer id is null, or their vector is null, empty, zero, or has a null or
    non-finite component. Shorter vectors are zero-padded. Rows with the same id are deduplicated by keeping
    the lexicographically smallest vector. Other columns are ignored.
    """
    # Identical queries are searched once. Fetch k + 1 neighbours because one may be a self-match.
    prepared_queries = save(_prepare_vectors(queries, id_col, vector_col))
    matches = checkpoint_with_cleanup(
        lambda: _search(
            _prepare_vectors(vectors, id_col, vector_col),
            prepared_queries,
            k + 1,
            target_recall,
            n_tables,
            bucket_rows,
            n_tuning_queries,
        )
    )
    query_ids = prepared_queries.rows.select(
        F.col("digest").alias("query"), F.col("vec_id").alias("query_id")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        attach(query_ids, matches, ["query"])
        .filter(F.col("vec_id") != F.col("query_id"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Drop invalid rows, deduplicate by ``vec_id`` and add a hash of each ``vector`` as ``digest``."""
    vector = F.col("vector")
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    return (
        df.select(
            F.col(id_col).cast("long").alias("vec_id"),
            F.col(vector_col).alias("vector"),
        )
        .filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists(vector, lambda component: component != 0)
        )
        .groupBy("vec_id")
        .agg(F.min(vector).alias("vector"))
        .withColumn(
            "digest", F.concat_ws(" ", F.hex(F.xxhash64(vector)), F.hex(F.hash(vector)))
        )
    )


def _search(
    vectors: DataFrame,
    prepared_queries: Checkpoint,
    k: int,
    target_recall: float,
    n_tables: int,
    bucket_rows: int,
    n_tuning_queries: int,
) -> DataFrame:
    """Return the top ``k`` matches found for each distinct ``query``."""
    # Among duplicate vectors, only those with the k smallest ids can appear in a result.
    duplicate_rank = F.row_number().over(Window.partitionBy("digest").orderBy("vec_id"))
    norm = F.aggregate("vector", F.lit(0.0), F.hypot)
    max_dimensions = F.max(F.size("vector"))
    indexed = save(
        vectors.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k)
        .select("vec_id", "vector"),
        width=max_dimensions,
        longest=F.max(norm),
    )
    queries = save(
        prepared_queries.rows.select(
            F.col("digest").alias("query"), "vector"
        ).dropDuplicates(["query"]),
        width=max_dimensions,
    )
    if not indexed.count or not queries.count:
        return vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA)

    n_dimensions = max(indexed.facts["width"], queries.facts["width"])
    n_bits = max(4, round(math.log2(indexed.count / bucket_rows)))
    index = _LshIndex(
        CrossPolytopeHash(n_dimensions + 1, n_tables, n_bits),
        n_dimensions,
        indexed.facts["longest"],
    )
    bucketed_vectors = save(
        indexed.rows.withColumn("buckets", _assign_buckets(index))
    ).rows
    sample = (
        queries.rows.orderBy(F.xxhash64("query"), "query")
        .limit(n_tuning_queries)
        .toArrow()
    )
    n_tuned_probes = _tune_probe_count(
        index, bucketed_vectors, sample, k, target_recall
    )

    active_queries = queries.rows.withColumn("floor", F.lit(-math.inf))
    probe_ranks = range(1)
    top_matches = None
    while True:
        new_matches = _rerank(
            index,
            bucketed_vectors,
            save(
                active_queries.withColumn(
                    "buckets", _assign_buckets(index, probe_ranks)
                )
            ).rows,
            k,
        )
        top_matches = save(
            _top_k_matches(
                (
                    new_matches
                    if top_matches is None
                    else new_matches.union(top_matches.rows)
                ),
                k,
            )
        )
        reached_tuned_count = probe_ranks.stop >= n_tuned_probes
        if (
            probe_ranks.stop >= index.hashing.n_buckets
            or reached_tuned_count
            and top_matches.count == queries.count * min(k, indexed.count)
        ):
            return top_matches.rows
        min_scores = top_matches.rows.groupBy("query").agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )
        active_queries = queries.rows.join(min_scores, "query", "left")
        # Past the tuned probe count, only keep probing for queries that have fewer than k neighbours.
        active_queries = (
            active_queries.filter(F.col("floor").isNull())
            if reached_tuned_count
            else active_queries
        ).fillna({"floor": -math.inf})
        probe_ranks = range(
            probe_ranks.stop,
            min(
                index.hashing.n_buckets,
                8 * probe_ranks.stop if reached_tuned_count else n_tuned_probes,
            ),
        )


def _tune_probe_count(
    index: _LshIndex,
    bucketed_vectors: DataFrame,
    sample: pa.Table,
    k: int,
    target_recall: float,
) -> int:
    """Return the minimum number of probes per table that reaches ``target_recall`` on the query ``sample``."""

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        unbounded_queries = sample.append_column(
            "floor", pa.array(np.full(len(sample), -math.inf))
        )
        for batch in batches:
            yield from _top_k_inner_products(
                unbounded_queries, pa.table(batch), index.n_dimensions, k
            ).to_batches()

    # Small enough to broadcast: at most k rows per sampled query.
    ground_truth = F.broadcast(
        _top_k_matches(
            bucketed_vectors.drop("buckets").mapInArrow(
                search_brute_force, _MATCH_SCHEMA
            ),
            k,
        )
    )
    true_neighbours = (
        bucketed_vectors.join(ground_truth, "vec_id")
        .select("query", "buckets")
        .toArrow()
    )
    query_indices = pc.index_in(true_neighbours["query"], sample["query"]).to_numpy()
    neighbour_buckets, n_probes = np.array(true_neighbours["buckets"].to_pylist()), 16
    while True:
        probes_by_block = (
            index.probes(block, n_probes)
            for block in index.in_blocks(sample["vector"], n_probes)
        )
        probe_counts = [
            min(np.nonzero(probes == buckets[:, None])[1], default=math.inf) + 1
            for query_index, probes in enumerate(chain.from_iterable(probes_by_block))
            for buckets in neighbour_buckets[query_indices == query_index]
        ]
        n_required_probes = sorted(probe_counts)[
            math.ceil(target_recall * len(probe_counts)) - 1
        ]
        if n_required_probes < math.inf:
            return int(n_required_probes)
        n_probes *= 4


def _assign_buckets(index: _LshIndex, probe_ranks: range | None = None) -> Column:
    """Return the index buckets of ``vector``, or the buckets it probes as a query if ``probe_ranks`` is given."""

    @F.arrow_udf("array<bigint>")
    def compute_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in index.in_blocks(
                batch, 1 if probe_ranks is None else probe_ranks.stop
            ):
                buckets = (
                    index.homes(block)
                    if probe_ranks is None
                    else index.probes(block, probe_ranks.stop)[
                        :, :, probe_ranks.start :
                    ]
                )
                yield pa.array(
                    list(buckets.reshape(len(block), -1)), pa.list_(pa.int64())
                )

    return compute_buckets("vector")


def _rerank(
    index: _LshIndex, bucketed_vectors: DataFrame, bucketed_queries: DataFrame, k: int
) -> DataFrame:
    """Score candidates exactly and return each query's top matches in every bucket it probes."""

    def score_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _top_k_inner_products(queries, candidates, index.n_dimensions, k)

    exploded_dfs = (
        df.withColumn("bucket", F.explode("buckets")).drop("buckets")
        for df in (bucketed_queries, bucketed_vectors)
    )
    tiled_queries, tiled_vectors, tile_keys = partition_by_tile(
        *exploded_dfs, "bucket", _TILE_SIDE
    )
    return (
        tiled_queries.groupBy(*tile_keys)
        .cogroup(tiled_vectors.groupBy(*tile_keys))
        .applyInArrow(score_tile, _MATCH_SCHEMA)
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct matches per query. Spark applies the limit in each task before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return (
        matches.withColumn("place", rank)
        .filter(F.col("place") <= k)
        .drop("place")
        .distinct()
    )


def _top_k_inner_products(
    queries: pa.Table, candidates: pa.Table, n_dimensions: int, k: int
) -> pa.Table:
    """Return the top ``k`` candidates per query among those that meet its score threshold, ``floor``."""
    query_matrix = _to_padded_matrix(queries["vector"], n_dimensions)
    candidate_matrix = _to_padded_matrix(candidates["vector"], n_dimensions)
    candidate_ids = candidates["vec_id"].to_numpy()
    min_scores = queries["floor"].to_numpy()
    # Rounding in a matrix product varies by position, so use it only to shortlist, with a tolerance for that error.
    tolerances = (
        1e-12
        * np.abs(query_matrix).sum(axis=1)
        * np.abs(candidate_matrix).max(initial=0)
    )
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    batch_size = max(
        1, _MAX_CELLS_PER_BATCH // max(len(candidate_matrix), k * n_dimensions)
    )
    for start in range(
        0, len(query_matrix) if len(candidate_matrix) else 0, batch_size
    ):
        batch = slice(start, start + batch_size)
        products = query_matrix[batch] @ candidate_matrix.T
        kth = -min(k, len(candidate_matrix))
        thresholds = (
            np.maximum(np.partition(products, kth)[:, kth], min_scores[batch])
            - tolerances[batch]
        )
        rows, columns = np.nonzero(products >= thresholds[:, None])
        scores = np.zeros(len(rows))
        for query_components, candidate_components in zip(
            query_matrix[batch].T, candidate_matrix.T
        ):
            scores += query_components[rows] * candidate_components[columns]
        top_indices = np.lexsort((candidate_ids[columns], -scores, rows))[
            get_run_positions(rows)[0] < k
        ]
        results.append(
            (
                start + rows[top_indices],
                candidate_ids[columns[top_indices]],
                scores[top_indices],
            )
        )
    rows, vec_ids, scores = map(np.concatenate, zip(*results))
    return pa.table(
        {"query": queries["query"].take(rows), "vec_id": vec_ids, "score": scores}
    )


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, n_dimensions: int
) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix of doubles, with one row per list."""
    matrix = np.zeros((len(vectors), n_dimensions))
    matrix[
        np.arange(n_dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = pc.list_flatten(vectors)
    return matrix
