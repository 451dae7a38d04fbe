"""Link-analysis scores. Edges are deduplicated; self-loops count like any other edge."""

from __future__ import annotations

import math
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeloom.operators.graph.edges import explode_endpoints, reverse_edges
from gaugeloom.operators.graph.network import (
    PartitionedGraph,
    is_self_message,
    previous_value,
    repeat,
    replace_state,
)
from gaugeloom.scratch import Checkpoint, save

# A multiple of the common cycle lengths 2 and 3, so that score circulating in such cycles decays by a single factor.
_PAGERANK_STEPS_PER_CHECKPOINT = 6
_HITS_ITERATIONS_PER_CHECKPOINT = 3


def pagerank(
    edges: DataFrame, damping: float = 0.85, relative_error: float = 0.01
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` to within ``relative_error`` of its exact value.

    Dangling nodes distribute their score uniformly, which only rescales the solution of
    x = 1 + damping * P x. That equation is therefore iterated and the result normalized once at the end.

    Iteration stops on an error bound rather than a fixed count. Let a node's baseline (``yardstick``) be
    its score after m steps from zero. If m steps from any scores add between the fractions a <= 0 and
    b >= 0 of each baseline, then every score is below its limit by a fraction between a and b. After every
    second checkpoint, the slowest-converging component is extrapolated to its limit (power extrapolation;
    Haveliwala et al., 2003).
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges = save(edges.select("src", "dst").distinct()).rows
    score = F.col("score")
    decay = damping**_PAGERANK_STEPS_PER_CHECKPOINT
    # With a slower decay, extrapolation could overshoot by more than the following steps correct.
    extrapolation_weight = decay / (1 - decay) if decay < 0.4 else 0.0
    updated_score = 1 + damping * F.sum(
        F.when(is_self_message(), 0.0).otherwise(score / F.col("n_out"))
    )
    relative_change = (score - F.col("previous")) / F.col("yardstick")

    with PartitionedGraph(edges) as graph:

        def run_step(scores: DataFrame) -> DataFrame:
            passthrough_cols = {
                name: previous_value(name)
                for name in scores.columns
                if name not in ("node", "score")
            }
            return graph.step(scores, score=updated_score, **passthrough_cols)

        initial_scores = (
            explode_endpoints(edges)
            .groupBy("node")
            .agg(F.count_if("is_out").alias("n_out"), F.lit(1.0).alias("score"))
        )
        state = save(
            repeat(
                run_step, initial_scores, _PAGERANK_STEPS_PER_CHECKPOINT - 1
            ).withColumn("yardstick", score)
        )
        scores = state.rows
        for weight in cycle((extrapolation_weight, 0.0)):
            scores = repeat(
                run_step,
                scores.withColumn("previous", score),
                _PAGERANK_STEPS_PER_CHECKPOINT,
            )
            state = replace_state(
                state,
                scores,
                least=F.min(relative_change),
                most=F.max(relative_change),
                total=F.sum(score),
            )
            if (
                not state.count
                or _normalized_error_bound(state.facts["least"], state.facts["most"])
                < relative_error
            ):
                return _normalize_scores(state).select("node", "score")
            scores = state.rows.withColumn(
                "score", score + weight * (score - F.col("previous"))
            )


def compute_hits(edges: DataFrame, iterations: int = 20) -> DataFrame:
    """Run ``iterations`` of Kleinberg's HITS and return ``hub_score`` and ``authority_score``, each summing to 1."""
    edges = save(edges.select("src", "dst").distinct()).rows
    total_score = F.sum("score")

    def propagate_scores(graph: PartitionedGraph, scores: DataFrame) -> DataFrame:
        return (
            graph.messages(scores)
            .filter(~is_self_message())
            .groupBy("node")
            .agg(total_score.alias("score"))
        )

    with PartitionedGraph(edges) as forward_graph, PartitionedGraph(
        reverse_edges(edges)
    ) as reverse_graph:

        def run_iteration(authorities: DataFrame) -> DataFrame:
            return propagate_scores(
                forward_graph, propagate_scores(reverse_graph, authorities)
            )

        # With uniform initial hub scores, the first authority scores are the in-degrees.
        in_degrees = edges.groupBy(F.col("dst").alias("node")).agg(
            F.count("*").cast("double").alias("score")
        )
        authorities = save(in_degrees, total=total_score)
        for n_completed in range(1, iterations, _HITS_ITERATIONS_PER_CHECKPOINT):
            n_steps = min(_HITS_ITERATIONS_PER_CHECKPOINT, iterations - n_completed)
            authorities = replace_state(
                authorities,
                repeat(run_iteration, _normalize_scores(authorities), n_steps),
                total=total_score,
            )
        hubs = save(
            propagate_scores(reverse_graph, _normalize_scores(authorities)),
            total=total_score,
        )

    return (
        _normalize_scores(hubs)
        .withColumnRenamed("score", "hub_score")
        .join(
            _normalize_scores(authorities).withColumnRenamed(
                "score", "authority_score"
            ),
            "node",
            "full",
        )
        .fillna(0.0, ["hub_score", "authority_score"])
    )


def _normalize_scores(scores: Checkpoint) -> DataFrame:
    return scores.rows.withColumn(
        "score", F.col("score") / F.lit(scores.facts["total"])
    )


def _normalized_error_bound(lower: float, upper: float) -> float:
    """Bound the relative error after normalizing scores that are below their limits by a fraction in [lower, upper]."""
    lower, upper = min(lower, 0.0), max(upper, 0.0)
    return (upper - lower) / (1 - upper) if upper < 1 else math.inf
