"""Graph cohesion metrics: triangle counts, disruption index and core numbers."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.operators.graph.edges import (
    get_induced_subgraph,
    symmetrize_edges,
    explode_endpoints,
    count_neighbours,
    drop_self_loops,
)
from gaugeloom.operators.graph.network import (
    PartitionedGraph,
    is_self_message,
    previous_value,
    repeat,
    replace_state,
)
from gaugeloom.operators.joins import attach
from gaugeloom.scratch import Checkpoint, save
from gaugeloom.session import get_hot_key_threshold

# Core numbers are computed in bands of this many levels; each step keeps one counter per active level.
_LEVELS_PER_BAND = 16
# Prune the graph to its active nodes once they make up at most this fraction of it.
_WORTH_SHRINKING = 0.6


def count_triangles(edges: DataFrame) -> DataFrame:
    """Compute each ``node``'s degree, triangle count and local ``clustering`` coefficient.

    Adjacency lists hold only higher-degree neighbours. With m edges, no list is longer than sqrt(2m),
    hubs have the shortest lists, and each triangle is found exactly once by intersecting two lists.
    """
    arcs = save(symmetrize_edges(edges)).rows
    degrees = save(count_neighbours(arcs))
    adjacency = save(
        _orient_by_degree(arcs, degrees)
        .groupBy("src")
        .agg(F.collect_list("dst").alias("higher"))
    )
    oriented_arcs = adjacency.rows.withColumn("dst", F.explode("higher"))
    triangles = (
        attach(oriented_arcs, adjacency.select(dst="src", above_dst="higher"), ["dst"])
        .select(
            "src",
            "dst",
            F.explode(F.array_intersect("higher", "above_dst")).alias("apex"),
        )
        .select(F.explode(F.array("src", "dst", "apex")).alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("n_triangles"))
    )
    degree = F.col("n_neighbours").cast("double")
    node_stats = degrees.rows.join(triangles, "node", "left").fillna(0, ["n_triangles"])
    return node_stats.withColumn(
        "clustering", F.try_divide("n_triangles", degree * (degree - 1) / 2)
    )


def disruption(edges: DataFrame) -> DataFrame:
    """Compute ``n_out``, ``n_in``, ``n_continuing`` and the ``disruption`` index for each ``node`` with in-neighbours.

    An in-neighbour is *continuing* if it also links to one of the node's out-neighbours. The index ranges
    from -1 (all in-neighbours are continuing) to 1 (none are), and is null for nodes without out-neighbours.
    The three nodes form a triangle, so they are found as in ``count_triangles``, which avoids long
    adjacency lists for hubs.
    """
    edges = save(drop_self_loops(edges).select("src", "dst").distinct()).rows
    arcs = explode_endpoints(edges).toDF("src", "dst", "is_out")
    is_out = F.col("is_out")
    degree_aggs = (
        F.count_if(is_out).alias("n_out"),
        F.count_if(~is_out).alias("n_in"),
        F.count("*").alias("n_neighbours"),
    )
    degrees = save(explode_endpoints(edges).groupBy("node").agg(*degree_aggs))
    list_aggs = (
        F.collect_list(F.when(cond, F.col("dst"))).alias(name)
        for name, cond in (("to", is_out), ("by", ~is_out))
    )
    adjacency = save(_orient_by_degree(arcs, degrees).groupBy("src").agg(*list_aggs))
    for endpoint in ("src", "dst"):
        edges = attach(
            edges,
            adjacency.select(
                **{endpoint: "src", f"{endpoint}_to": "to", f"{endpoint}_by": "by"}
            ),
            [endpoint],
        )

    def make_pair(source: Column | str, node: Column | str) -> Column:
        return F.array(source, node)

    # The apex (highest-degree node) is the shared out-neighbour, the continuing in-neighbour, or the focal node.
    continuing_pairs = F.concat(
        F.array_repeat(
            make_pair("src", "dst"), F.arrays_overlap("src_to", "dst_to").cast("int")
        ),
        F.transform(
            F.array_intersect("src_by", "dst_by"), lambda apex: make_pair(apex, "src")
        ),
        F.transform(
            F.array_intersect("src_to", "dst_by"), lambda apex: make_pair("src", apex)
        ),
    )
    pairs = edges.select(F.explode(continuing_pairs).alias("pair")).distinct()
    counts = pairs.groupBy(F.col("pair")[1].alias("node")).agg(
        F.count("*").alias("n_continuing")
    )
    n_in = F.col("n_in")
    cited = (
        degrees.rows.filter(n_in > 0)
        .drop("n_neighbours")
        .join(counts, "node", "left")
        .fillna(0, ["n_continuing"])
    )
    return cited.withColumn(
        "disruption",
        F.when(F.col("n_out") > 0, (n_in - 2 * F.col("n_continuing")) / n_in),
    )


def compute_core_numbers(edges: DataFrame) -> DataFrame:
    """Compute each ``node``'s ``n_neighbours`` and exact ``core_number`` by k-core decomposition.

    The k-core is the subgraph left after repeatedly removing nodes with fewer than k neighbours. A whole
    band of levels is peeled at once: each node tracks its remaining degree per level, and sends a message
    only when it has just been removed from a core. Nodes still in the core at the band's highest level
    carry over to the next band.

    Peeling the innermost core can take hundreds of steps, so finalised nodes and their arcs are pruned
    from the graph as the algorithm runs.
    """
    arcs = save(symmetrize_edges(edges))
    degrees = save(count_neighbours(arcs.rows))
    level = F.col("level")
    prev_level = F.col("previous")
    finalised = []
    remaining = degrees.rows.withColumnRenamed("n_neighbours", "n_remaining")
    floor = 0
    n_nodes = degrees.count
    with ExitStack() as stack:
        graph = stack.enter_context(PartitionedGraph(drop_self_loops(arcs.rows)))
        while floor is not None:
            ceiling = floor + _LEVELS_PER_BAND
            active_levels = list(range(floor + 1, ceiling + 1))
            state, rows = None, _init_peeling_state(remaining, active_levels)
            while active_levels:
                n_active = (
                    n_nodes
                    if state is None
                    else state.facts[f"n_in_{active_levels[0]}"]
                )
                if (
                    n_active <= _WORTH_SHRINKING * n_nodes
                    and arcs.count > get_hot_key_threshold(edges.sparkSession)
                ):
                    finalised.append(rows.filter(prev_level < active_levels[0]))
                    state = save(rows.filter(prev_level >= active_levels[0]))
                    arcs = replace_state(
                        arcs,
                        get_induced_subgraph(
                            arcs.rows, save(state.rows.select("node"))
                        ),
                    )
                    stack.close()
                    graph = stack.enter_context(
                        PartitionedGraph(drop_self_loops(arcs.rows))
                    )
                    rows, n_nodes = state.rows, state.count
                state, active_levels = _run_peeling_steps(
                    graph, state, rows, active_levels, floor
                )
                rows = state.rows
            finalised.append(rows.filter(level < ceiling))
            remaining = rows.filter(level == ceiling).select(
                "node", _support_col(ceiling).alias("n_remaining")
            )
            floor = state.facts["next_floor"]
    core_numbers = (df.select("node", level.alias("core_number")) for df in finalised)
    return degrees.rows.join(reduce(DataFrame.union, core_numbers), "node")


def _init_peeling_state(nodes: DataFrame, levels: list[int]) -> DataFrame:
    """Build the initial state for a band of ``levels``; ``nodes`` must form the core just below the band."""
    n_remaining = F.col("n_remaining")
    ceiling = F.lit(levels[-1])
    return nodes.select(
        "node",
        ceiling.alias("previous"),
        F.least(n_remaining, ceiling).cast("int").alias("level"),
        *(n_remaining.alias(f"support_{k}") for k in levels),
    )


def _run_peeling_steps(
    graph: PartitionedGraph,
    state: Checkpoint | None,
    rows: DataFrame,
    active_levels: list[int],
    floor: int,
) -> tuple[Checkpoint, list[int]]:
    """Run a few peeling steps on the band above ``floor``; return the new state and the levels still active.

    A core that lost no nodes in the last step has converged, so its counter is dropped at the next checkpoint.
    """
    level = F.col("level")
    prev_level = F.col("previous")
    ceiling = floor + _LEVELS_PER_BAND
    # Bitmask of the levels above the floor that the node was removed from in the last step.
    removed_mask = (F.pow(2, prev_level - floor) - F.pow(2, level - floor)).cast("long")
    state = replace_state(
        state,
        repeat(_make_peeling_step(graph, sorted({*active_levels, ceiling})), rows),
        just_left=F.zeroifnull(F.bit_or(removed_mask)),
        next_floor=F.min(F.when(level == ceiling, _support_col(ceiling))),
        **{f"n_in_{k}": F.count_if(prev_level >= k) for k in active_levels},
    )
    return state, [
        k for k in active_levels if state.facts["just_left"] >> (k - floor - 1) & 1
    ]


def _make_peeling_step(
    graph: PartitionedGraph, levels: list[int]
) -> Callable[[DataFrame], DataFrame]:
    """Build a step that subtracts newly removed neighbours and lowers the level of nodes with too few left."""
    level = F.col("level")
    prev_level = F.col("previous")
    supports = {
        k: F.sum(
            F.when(is_self_message(), _support_col(k)).when(
                (level < k) & (prev_level >= k), -1
            )
        )
        for k in levels
    }
    aggregates = {
        "previous": previous_value("level"),
        "level": F.least(
            previous_value("level"),
            *(F.when(support < k, k - 1) for k, support in supports.items()),
        ),
        **{f"support_{k}": support for k, support in supports.items()},
    }
    return lambda rows: graph.step(rows, level < prev_level, **aggregates).filter(
        prev_level.isNotNull()
    )


def _support_col(level: int) -> Column:
    return F.col(f"support_{level}")


def _orient_by_degree(arcs: DataFrame, degrees: Checkpoint) -> DataFrame:
    """Keep the arcs that point to a higher-degree node, breaking ties by higher node id."""
    for endpoint in ("src", "dst"):
        arcs = attach(
            arcs,
            degrees.select(**{endpoint: "node", f"{endpoint}_degree": "n_neighbours"}),
            [endpoint],
        )
    return arcs.filter(F.array("src_degree", "src") < F.array("dst_degree", "dst"))
