"""Undirected shortest paths between given node pairs, and betweenness centrality estimated from them.

Runs a bidirectional BFS for all pairs at once. Each step expands the side whose frontier has fewer
edges, so a search meets at a hub rather than expanding it, and terminates early when one endpoint
lies in a small component. The side is chosen per pair, so a pair's path does not depend on other
pairs or on any configuration.

The search state is a table of *visits*, one per pair and node. A visit holds the ``side`` (0 or 1) that
reached the node, its ``age`` in BFS levels and the number of shortest ``paths`` to the node. Its ``parent``
is set only in the step that creates it. Only the last two levels of each side are retained: in an undirected
graph, a frontier has no edges to earlier levels. Paths of connected pairs are reconstructed from the parents.

The step in which the two sides meet has by far the largest fan-out, and only its meeting nodes are needed.
So before a large step, a lookahead finds the edges between a pair's two frontiers, checking each edge from
its lower-degree endpoint. If any exist, only those are followed, which avoids expanding hub adjacency lists.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import ExitStack
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeloom.functions.numbers import uniform_hash
from gaugeloom.operators.graph.arc_buckets import ArcBuckets
from gaugeloom.operators.graph.distances import MAX_HOPS
from gaugeloom.operators.graph.edges import (
    symmetrize_edges,
    count_neighbours,
    drop_self_loops,
)
from gaugeloom.operators.graph.network import PartitionedGraph
from gaugeloom.operators.joins import attach
from gaugeloom.operators.scans import count_before, with_running_aggregates
from gaugeloom.scratch import Checkpoint, save, checkpoint_with_cleanup
from gaugeloom.session import get_hot_key_threshold

_SIDES = (0, 1)
_FRONTIER, _BEHIND = 0, 1


def shortest_paths(
    edges: DataFrame, pairs: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Add ``hops`` and one shortest path, ``chain``, to ``pairs`` (unique ``pair``, ``from_id``, ``to_id``).

    Pairs with null, unknown or identical endpoints, or with no path within ``max_hops``, are dropped. If
    several shortest paths exist, one is sampled uniformly, and deterministically for the same endpoints.
    """

    def find_paths() -> DataFrame:
        arcs = save(symmetrize_edges(edges))
        endpoints = pairs.filter(F.col("from_id") != F.col("to_id")).select(
            "pair",
            F.xxhash64("from_id", "to_id").alias("seed"),
            F.posexplode(F.array("from_id", "to_id")).alias("side", "node"),
        )
        return _run_bidirectional_bfs(
            arcs, save(count_neighbours(arcs.rows)), endpoints, max_hops
        )

    return pairs.join(
        checkpoint_with_cleanup(find_paths).rows.select(
            "pair", (F.size("chain") - 1).alias("hops"), "chain"
        ),
        "pair",
    )


def betweenness(
    edges: DataFrame,
    max_hops: int = MAX_HOPS,
    max_error: float = 0.02,
    failure_prob: float = 0.01,
) -> DataFrame:
    """Estimate each ``node``'s ``betweenness``: the probability that it is on a shortest path between two others.

    Samples enough random pairs for all estimates to be within ``max_error``, except with probability
    ``failure_prob``. The sample size depends on the maximum path length, not on the size of the graph
    (Riondato and Kornaropoulos, 2016).
    """
    n_samples = math.ceil(
        (math.floor(math.log2(max(max_hops - 1, 1))) + 1 + math.log(1 / failure_prob))
        / (2 * max_error**2)
    )
    arcs = save(symmetrize_edges(edges))
    degrees = save(count_neighbours(arcs.rows))
    if degrees.count < 3:
        return degrees.rows.select("node", F.lit(0.0).alias("betweenness"))

    from_index = F.floor(uniform_hash("id", F.lit("from")) * degrees.count)
    to_index = (
        from_index + 1 + F.floor(uniform_hash("id", F.lit("to")) * (degrees.count - 1))
    ) % degrees.count
    sampled_indices = edges.sparkSession.range(n_samples).select(
        F.col("id").alias("pair"),
        F.posexplode(F.array(from_index, to_index)).alias("side", "index"),
    )
    sampled_nodes = attach(
        with_running_aggregates(degrees, F.col("node"), index=count_before()),
        sampled_indices,
        ["index"],
    )
    endpoints = sampled_nodes.select(
        "pair", F.col("pair").alias("seed"), "side", "node"
    )
    scores = (
        checkpoint_with_cleanup(
            lambda: _run_bidirectional_bfs(arcs, degrees, endpoints, max_hops)
        )
        .rows.select(F.explode(F.slice("chain", 2, F.size("chain") - 2)).alias("node"))
        .groupBy("node")
        .agg((F.count("*") / n_samples).alias("betweenness"))
    )
    return (
        degrees.rows.select("node")
        .join(scores, "node", "left")
        .fillna(0.0, ["betweenness"])
    )


def _run_bidirectional_bfs(
    arcs: Checkpoint, degrees: Checkpoint, endpoints: DataFrame, max_hops: int
) -> DataFrame:
    """Return ``pair`` and ``chain`` for each connected pair in ``endpoints`` (pair, seed, side, node)."""
    null_parent = F.lit(None).cast("long").alias("parent")
    initial_cols = {
        "age": F.lit(_FRONTIER),
        "paths": F.lit(1.0),
        "parent": null_parent,
        "is_met": F.lit(False),
    }
    is_frontier = F.col("age") == _FRONTIER
    metrics = {
        "n_met": F.count_if("is_met"),
        "n_ahead": F.zeroifnull(F.sum(F.when(is_frontier, F.col("degree")))),
    }
    start_nodes = endpoints.join(
        degrees.select("node", degree="n_neighbours").rows, "node"
    )
    steps = [save(start_nodes.withColumns(initial_cols), **metrics)]

    is_active_side = F.col("side") == F.col("turn")
    common_cols = ("pair", "seed", "side", "paths")
    retained_cols = (
        *common_cols,
        "node",
        "degree",
        (F.col("age") + is_active_side.cast("int")).alias("age"),
        null_parent,
    )
    message_cols = *common_cols, "dst", "onward", F.lit(_FRONTIER), "node"
    is_sender = is_active_side & is_frontier
    merge_aggs = _visit_merge_aggs()
    windowed_side = _choose_side_to_expand(
        lambda agg: agg.over(Window.partitionBy("pair"))
    )
    side_agg = _choose_side_to_expand(lambda agg: agg)
    expansion_cost = F.least(*_frontier_cost_aggs())
    # The lookahead traverses about half the average degree in edges from each node of both frontiers.
    lookahead_savings = (
        expansion_cost - F.count_if(is_frontier) * (arcs.count / max(degrees.count, 1))
    ).alias("avoidable")
    has_savings = F.col("avoidable") > 0
    hot_key_threshold = get_hot_key_threshold(endpoints.sparkSession)

    arcs_with_degree = attach(
        drop_self_loops(arcs.rows),
        degrees.select(dst="node", onward="n_neighbours"),
        ["dst"],
    )
    arcs_with_degree = (
        arcs_with_degree if degrees.fits_broadcast else save(arcs_with_degree).rows
    )
    get_buckets = cache(lambda: ArcBuckets(arcs_with_degree, arcs.count))
    with ExitStack() as stack:
        get_graph = cache(
            lambda: stack.enter_context(PartitionedGraph(arcs_with_degree))
        )
        get_oriented_graph = cache(
            lambda: stack.enter_context(
                PartitionedGraph(
                    save(_orient_by_degree(arcs_with_degree, degrees)).rows
                )
            )
        )
        while (visits := steps[-1]).count and len(steps) <= max_hops:
            if visits.fits_broadcast and visits.facts["n_ahead"] <= hot_key_threshold:
                active_visits, use_lookahead = (
                    visits.rows.coalesce(1).withColumn("turn", windowed_side),
                    False,
                )
            else:
                active_sides = (
                    visits.rows.groupBy("pair")
                    .agg(side_agg, lookahead_savings)
                    .filter(F.col("turn").isNotNull())
                )
                active_sides = save(
                    active_sides,
                    avoidable=F.zeroifnull(
                        F.sum(F.when(has_savings, F.col("avoidable")))
                    ),
                )
                active_visits, use_lookahead = (
                    attach(visits.rows, active_sides, ["pair"]),
                    active_sides.facts["avoidable"] > hot_key_threshold,
                )
            senders, parts = active_visits.filter(is_sender), [
                active_visits.filter(F.col("turn").isNotNull()).select(*retained_cols)
            ]
            if use_lookahead:
                crossings = save(
                    _find_frontier_crossings(
                        get_oriented_graph(),
                        active_visits.filter(has_savings & is_frontier),
                    )
                )
                connected_pairs = steps[0].reduced(
                    crossings.rows.select("pair").distinct()
                )
                senders = attach(senders, connected_pairs, ["pair"], "left_anti")
                parts.append(crossings.rows.select(*message_cols))
            # A small visit table probes the arcs without shuffling them and reads only the matching buckets.
            parts.append(
                (get_buckets() if visits.fits_broadcast else get_graph())
                .arcs_from(senders)
                .select(*message_cols)
            )
            next_visits = (
                reduce(DataFrame.union, parts)
                .groupBy("pair", "seed", "node", "degree")
                .agg(*merge_aggs)
            )
            steps.append(save(next_visits.filter(F.col("age") <= _BEHIND), **metrics))
    return _reconstruct_paths(steps)


def _frontier_cost_aggs() -> list[Column]:
    """Return one aggregate per side that sums the degrees of its frontier nodes."""
    frontier_conditions = (
        (F.col("side") == side) & (F.col("age") == _FRONTIER) for side in _SIDES
    )
    return [
        F.sum(F.when(condition, F.col("degree"))) for condition in frontier_conditions
    ]


def _choose_side_to_expand(per_pair: Callable[[Column], Column]) -> Column:
    """Return the side with fewer frontier edges, or null if the pair's search has finished."""
    costs = [per_pair(cost) for cost in _frontier_cost_aggs()]
    is_active = ~per_pair(F.max("is_met")) & (costs[0] > 0) & (costs[1] > 0)
    return F.when(is_active, (costs[1] < costs[0]).cast("int")).alias("turn")


def _orient_by_degree(arcs_with_degree: DataFrame, degrees: Checkpoint) -> DataFrame:
    """Return each edge once, directed towards its higher-degree endpoint, or the greater id on a tie."""
    with_both_degrees = attach(
        arcs_with_degree, degrees.select(src="node", degree="n_neighbours"), ["src"]
    )
    return with_both_degrees.filter(
        F.array("degree", "src") < F.array("onward", "dst")
    ).select("src", "dst")


def _find_frontier_crossings(
    oriented_graph: PartitionedGraph, frontiers: DataFrame
) -> DataFrame:
    """Return the messages that the expanding side (``turn``) would send to the opposite frontier."""
    endpoint_cols = "node", "paths", "degree"
    opposite = frontiers.select(
        "pair",
        (1 - F.col("side")).alias("side"),
        F.col("node").alias("dst"),
        *endpoint_cols,
    )
    opposite = opposite.withColumnsRenamed(
        {name: f"far_{name}" for name in endpoint_cols}
    )
    joined = oriented_graph.arcs_from(frontiers).join(
        opposite.hint("merge"), ["pair", "side", "dst"]
    )

    def get_side_col(side: Column, name: str) -> Column:
        return F.when(F.col("side") == side, F.col(name)).otherwise(
            F.col(f"far_{name}")
        )

    active_side = F.col("turn")
    sender_cols = (
        active_side.alias("side"),
        get_side_col(active_side, "node").alias("node"),
        get_side_col(active_side, "paths").alias("paths"),
    )
    receiver_cols = get_side_col(1 - active_side, "node").alias("dst"), get_side_col(
        1 - active_side, "degree"
    ).alias("onward")
    return joined.select("pair", "seed", *sender_cols, *receiver_cols)


def _visit_merge_aggs() -> list[Column]:
    """Return the aggregates that merge a pair's existing visit to a node with its incoming messages.

    The existing visit takes precedence. Messages from the opposite side mark the node as a meeting
    node: its ``parent`` then comes from that side, and the path counts are multiplied.
    """
    is_new = F.col("parent").isNotNull()
    is_met = F.min("side") != F.max("side")
    existing = {name: F.max(F.when(~is_new, F.col(name))) for name in ("side", "paths")}
    new_paths = F.sum(F.when(is_new, F.col("paths")))
    parent = F.min_by(
        "parent", F.when(is_new, _weighted_sample_key("seed", "parent", "node"))
    )
    return [
        F.coalesce(existing["side"], F.max("side")).alias("side"),
        F.max("age").alias("age"),
        F.when(is_met, existing["paths"] * new_paths)
        .otherwise(F.coalesce(existing["paths"], new_paths))
        .alias("paths"),
        F.when(is_met | existing["side"].isNull(), parent).alias("parent"),
        is_met.alias("is_met"),
    ]


def _reconstruct_paths(steps: list[Checkpoint]) -> DataFrame:
    """Sample one meeting node per pair and backtrack through the parents to both endpoints, latest step first."""
    meeting_steps = [
        index for index, step in enumerate(steps) if step.facts.get("n_met")
    ] or [0]
    meeting_nodes = reduce(
        DataFrame.unionByName,
        (steps[index].rows.filter("is_met") for index in meeting_steps),
    )
    sample_aggs = [
        F.min_by(name, _weighted_sample_key("seed", "node")).alias(name)
        for name in ("side", "node", "parent")
    ]
    stacked_sides = F.stack(
        F.lit(2), "side", "node", 1 - F.col("side"), "parent"
    ).alias("side", "node")
    start_nodes = save(
        meeting_nodes.groupBy("pair").agg(*sample_aggs).select("pair", stacked_sides)
    )

    partial_paths = start_nodes.rows.withColumn("trail", F.array("node"))
    parent = F.max("parent")
    side = F.max("side").alias("side")
    path = F.array_compact(F.array_prepend(F.max("trail"), parent)).alias("trail")
    for step in reversed(steps[1 : meeting_steps[-1]]):
        parents = step.rows.filter("parent IS NOT NULL AND NOT is_met").select(
            "pair", "node", "parent"
        )
        combined = partial_paths.unionByName(parents, allowMissingColumns=True)
        combined = (
            combined.coalesce(1)
            if step.fits_broadcast and start_nodes.fits_broadcast
            else combined
        )
        extended = (
            combined.groupBy("pair", "node").agg(side, path).filter("side IS NOT NULL")
        )
        partial_paths = extended.withColumn("node", F.col("trail")[0])
    first_half, second_half = (
        F.max(F.when(F.col("side") == side, F.col("trail"))) for side in _SIDES
    )
    return partial_paths.groupBy("pair").agg(
        F.concat(first_half, F.reverse(second_half)).alias("chain")
    )


def _weighted_sample_key(*seed: str) -> Column:
    """Return a sampling key that is its group's minimum with probability proportional to the row's ``paths``."""
    return -F.log(uniform_hash(*seed)) / F.col("paths")
