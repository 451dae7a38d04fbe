"""Deterministic k-means over an array column.

MLlib's k-means initialises its centroids by sampling partitions, so its result depends on how the data
is partitioned. This implementation starts from a cluster assignment that the caller derives from the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.functions.numbers import TOLERANCE
from gaugeloom.scratch import save

Centroids = dict[int, Sequence[float]]

# Floating-point summation order affects the last digits of a mean; rounding keeps results reproducible.
_DIGITS = 10


class ConvergenceError(RuntimeError):
    """Raised when the iteration limit is reached before cluster assignments converge."""


def standardise_features(
    df: DataFrame,
    features_col: str,
    n_features: int,
    stddev_func: Callable[[Column], Column] = F.stddev_pop,
) -> Column:
    """Scale ``features_col`` to zero mean and unit variance over ``df``; constant features become zero."""
    features = [F.col(features_col)[index] for index in range(n_features)]
    means, stddevs = df.select(
        F.array(*(F.zeroifnull(F.avg(feature)) for feature in features)),
        F.array(*(F.zeroifnull(stddev_func(feature)) for feature in features)),
    ).first()
    scale_factors = [1 / stddev if stddev > TOLERANCE else 0.0 for stddev in stddevs]
    centred = F.zip_with(
        features_col, _vector_literal(means), lambda value, mean: value - mean
    )
    return F.zip_with(
        centred, _vector_literal(scale_factors), lambda value, factor: value * factor
    )


def k_means(
    df: DataFrame,
    features_col: str,
    n_features: int,
    k: int,
    first_guess: Column,
    *,
    min_stable_fraction: float = 0.99,
    max_steps: int = 1_000,
) -> DataFrame:
    """Run k-means from the initial assignment ``first_guess`` and add ``cluster_no`` (0 to ``k - 1``).

    Each iteration computes ``k`` centroids in one aggregation. The algorithm converges when at least
    ``min_stable_fraction`` of the rows are nearest to their own cluster's centroid. An empty cluster is
    reseeded with the row farthest from its nearest centroid. Raises ``ConvergenceError`` if it does not
    converge within ``max_steps`` iterations.
    """
    checkpoint = save(df.withColumn("_guess", first_guess.cast("int")))
    vector = F.col(features_col)
    assignment = F.col("_guess")
    centroids, _ = _compute_centroids(
        checkpoint.rows, vector, n_features, assignment, assignment
    )
    for step in count() if centroids else ():
        if step == max_steps:
            raise ConvergenceError(f"k-means has not settled after {max_steps} steps")
        reseeded = _reseed_empty_clusters(checkpoint.rows, vector, centroids, k)
        next_assignment = _nearest_centroid(vector, reseeded)["cluster_no"]
        next_centroids, n_moved = _compute_centroids(
            checkpoint.rows, vector, n_features, next_assignment, assignment
        )
        if (
            len(reseeded) == len(centroids)
            and n_moved <= (1 - min_stable_fraction) * checkpoint.count
        ):
            break
        assignment = next_assignment
        centroids = next_centroids
    return checkpoint.rows.withColumn("cluster_no", assignment).drop("_guess")


def _compute_centroids(
    df: DataFrame,
    vector: Column,
    n_features: int,
    assignment: Column,
    prev_assignment: Column,
) -> tuple[Centroids, int]:
    """Return the centroids for ``assignment`` and the number of rows reassigned since ``prev_assignment``."""
    clusters = (
        df.select(
            assignment.alias("cluster_no"),
            prev_assignment.alias("previous"),
            vector.alias("vector"),
        )
        .groupBy("cluster_no")
        .agg(
            F.array(
                *(F.avg(F.col("vector")[index]) for index in range(n_features))
            ).alias("centre"),
            F.count_if(F.col("cluster_no") != F.col("previous")).alias("n_moved"),
        )
        .collect()
    )
    return {row.cluster_no: row.centre for row in clusters}, sum(
        row.n_moved for row in clusters
    )


def _reseed_empty_clusters(
    df: DataFrame, vector: Column, centroids: Centroids, k: int
) -> Centroids:
    centroids = dict(centroids)
    for cluster_no in sorted(set(range(k)) - set(centroids)):
        candidate = F.struct(_nearest_centroid(vector, centroids)["distance"], vector)
        distance, farthest_vector = df.select(F.max(candidate)).first()[0]
        if distance <= TOLERANCE:
            break
        centroids[cluster_no] = farthest_vector
    return centroids


def _nearest_centroid(vector: Column, centroids: Centroids) -> Column:
    """Return a struct with the squared ``distance`` to the nearest centroid and its ``cluster_no``."""

    def squared_distance(centroid: Sequence[float]) -> Column:
        diffs = F.zip_with(
            vector, _vector_literal(centroid), lambda value, mean: value - mean
        )
        return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)

    candidates = (
        F.struct(
            squared_distance(centroid).alias("distance"),
            F.lit(cluster_no).alias("cluster_no"),
        )
        for cluster_no, centroid in sorted(centroids.items())
    )
    return F.array_min(F.array(*candidates))


def _vector_literal(values: Sequence[float]) -> Column:
    elements = ", ".join(f"{value:.{_DIGITS}e}" for value in values)
    return F.expr(f"array({elements})")
