"""Modularity-based community detection using a parallel Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain. Communities are then contracted
into the nodes of a coarser graph, and this repeats until no merge improves modularity. Finally, refinement
passes on the original graph reassign nodes that an early merge placed in the wrong community.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeloom.functions.numbers import TOLERANCE, uniform_hash
from gaugeloom.operators.graph.edges import (
    symmetrize_edges,
    contract_edges,
    drop_self_loops,
)
from gaugeloom.operators.graph.network import (
    PartitionedGraph,
    is_self_message,
    replace_state,
)
from gaugeloom.operators.joins import attach
from gaugeloom.scratch import Checkpoint, save, checkpoint_with_cleanup
from gaugeloom.session import get_hot_key_threshold

# Fraction of nodes allowed to move per pass. If all moved at once, neighbours would keep swapping communities.
_MOVING_SHARE = 0.7
# End a level's passes once the potential gain falls to this fraction of the first pass's, or stops decreasing.
_REMAINING_GAIN = 0.15


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return each ``node``'s ``community`` (smallest member id) and its size ``n_nodes``, ignoring edge direction."""
    members = checkpoint_with_cleanup(lambda: _assign_communities(edges))
    summaries = members.rows.groupBy("group").agg(
        F.min("node").alias("community"), F.count("*").alias("n_nodes")
    )
    return attach(members.rows, members.reduced(summaries), ["group"]).drop("group")


def _assign_communities(edges: DataFrame) -> DataFrame:
    """Run multilevel Louvain and return each ``node`` with its community label in ``group``."""
    original_arcs = save(
        symmetrize_edges(edges).withColumn(
            "weight", (F.col("src") != F.col("dst")).cast("long")
        )
    )
    arcs, levels = original_arcs, []
    while True:
        level, has_gain = _run_local_moving(arcs, seed=len(levels))
        levels.append(level)
        if not has_gain:
            break
        prev_arcs = arcs
        arcs = _coarsen_graph(arcs, level)
        if prev_arcs is not original_arcs:
            prev_arcs.discard()

    members = levels.pop().select("node", "community")
    for level in reversed(levels):
        parents = members.select("community", group="node")
        members = level.reduced(
            attach(
                level.select("node", group="community").rows, parents, ["group"]
            ).drop("group")
        )
    refined, _ = _run_local_moving(original_arcs, seed=-1, start=members.rows)
    return refined.select("node", group="community").rows


def _run_local_moving(
    arcs: Checkpoint, seed: int, start: DataFrame | None = None
) -> tuple[Checkpoint, bool]:
    """Run local moving passes from the assignment ``start``, or from singleton communities if it is ``None``.

    Returns each ``node``'s ``community`` and whether any move could improve modularity in the first pass.
    """
    strengths = save(
        arcs.rows.groupBy(F.col("src").alias("node")).agg(
            F.sum("weight").alias("strength")
        ),
        total=F.sum("strength"),
    )
    total = float(strengths.facts["total"] or 1)
    singletons = strengths.rows.withColumn("community", F.col("node"))
    state = save(singletons if start is None else strengths.rows.join(start, "node"))
    gains = []
    is_hub = F.col("dst_strength") > get_hot_key_threshold(arcs.rows.sparkSession)
    hubs = save(
        strengths.select(dst="node", dst_strength="strength").rows.filter(is_hub)
    )
    with PartitionedGraph(
        attach(drop_self_loops(arcs.rows), hubs, ["dst"], "left")
    ) as graph:
        while not gains or _REMAINING_GAIN * gains[0] < gains[-1] < min(
            gains[:-1], default=math.inf
        ):
            next_state = _run_local_moving_pass(
                graph, state, total, f"{seed}/{len(gains)}", has_hubs=hubs.count > 0
            )
            state = replace_state(state, next_state, gain=F.sum("gain"))
            gains.append(float(state.facts["gain"] or 0))
    return state, gains[0] > 0


def _run_local_moving_pass(
    graph: PartitionedGraph, state: Checkpoint, total: float, seed: str, has_hubs: bool
) -> DataFrame:
    """Move sampled nodes to the community that most improves modularity, and add each node's potential ``gain``.

    Messages are shuffled once, by receiving node, whose self-message supplies its strength. Every message
    to a hub carries the hub's strength, so those messages can be salted by community and scored across tasks.
    """
    volumes = state.reduced(
        state.rows.groupBy("community").agg(F.sum("strength").alias("volume"))
    )
    can_move = uniform_hash("node", F.lit(seed)) < _MOVING_SHARE
    strength = F.col("strength")
    receiver_strength = (
        F.when(is_self_message(), strength)
        .otherwise(F.col("dst_strength"))
        .alias("strength")
    )
    messages = graph.messages(attach(state.rows, volumes, ["community"]))
    messages = messages.select(
        "node", "community", "volume", "weight", receiver_strength, "is_own"
    )
    partition_keys = ["node"]
    if has_hubs:
        n_salts = F.greatest(
            F.ceil(strength / get_hot_key_threshold(messages.sparkSession)), F.lit(1)
        )
        messages = messages.withColumn("part", F.pmod(F.xxhash64("community"), n_salts))
        partition_keys = ["node", "part"]

    expected_weight = (
        strength
        / total
        * F.when(is_self_message(), F.col("volume") - strength).otherwise(
            F.col("volume")
        )
    )
    tie_break = TOLERANCE * F.when(is_self_message(), 1.0).otherwise(
        uniform_hash("community")
    )
    best_move_aggs = [
        F.max_by("community", "worth").alias("community"),
        *(
            F.max(name).alias(name)
            for name in ("strength", "worth", "own_community", "own_worth")
        ),
    ]
    best_moves = (
        messages.repartition(*partition_keys)
        .groupBy(*partition_keys, "community", "volume")
        .agg(
            F.sum("weight").alias("links"),
            F.max(is_self_message()).alias("is_own"),
            F.max(strength).alias("strength"),
        )
        .withColumn(
            "strength", F.max(strength).over(Window.partitionBy(*partition_keys))
        )
        .withColumn("worth", F.zeroifnull("links") - expected_weight + tie_break)
        .withColumns(
            {
                f"own_{name}": F.when(is_self_message(), F.col(name))
                for name in ("community", "worth")
            }
        )
        .groupBy(*partition_keys)
        .agg(*best_move_aggs)
    )
    return (
        best_moves.groupBy("node").agg(*best_move_aggs) if has_hubs else best_moves
    ).select(
        "node",
        "strength",
        F.when(can_move, F.col("community"))
        .otherwise(F.col("own_community"))
        .alias("community"),
        # Cast to decimal so that the sum does not depend on row order.
        (F.col("worth") - F.col("own_worth")).cast("decimal(20, 6)").alias("gain"),
    )


def _coarsen_graph(arcs: Checkpoint, members: Checkpoint) -> Checkpoint:
    """Contract each community into a single node. Intra-community arcs become a self-loop."""
    contracted = contract_edges(arcs.rows, members.select("node", group="community"))
    return save(contracted.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))
