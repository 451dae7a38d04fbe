"""Weakly and strongly connected components.

Both operators use minimum-label propagation. Labels are hashed node ids, because raw ids often
increase along chains and would then be overwritten in every iteration. The minimum possible label is
assigned to a well-connected pivot, so the giant component converges in a few iterations.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.functions.numbers import percent
from gaugeloom.operators.graph.edges import (
    contract_edges,
    explode_endpoints,
    get_nodes,
    drop_self_loops,
)
from gaugeloom.operators.graph.network import (
    STEPS_PER_CHECKPOINT,
    PartitionedGraph,
    replace_state,
    propagate_minimum,
)
from gaugeloom.operators.joins import attach
from gaugeloom.scratch import Checkpoint, save, checkpoint_with_cleanup

_LEAST_LABEL = -(2**63)
# Trimming continues while each pass retains at most this fraction of the edges.
_WORTH_TRIMMING = 0.8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (minimum node id) and that component's ``n_nodes`` and ``n_edges``."""

    def assign_node_groups() -> DataFrame:
        distinct_edges = save(edges.select("src", "dst").distinct()).rows
        nodes = _checkpoint_nodes_with_pivot(distinct_edges)
        pivot = nodes.facts["pivot"]
        groups = _label_connected_components(_label_edges(distinct_edges, pivot))
        return nodes.rows.withColumn("label", _node_label("node", pivot)).join(
            groups.rows, "label"
        )

    node_groups = checkpoint_with_cleanup(assign_node_groups)
    summaries = node_groups.rows.groupBy("group").agg(
        F.min("node").alias("component"),
        F.count("*").alias("n_nodes"),
        F.sum("n_out").alias("n_edges"),
    )
    return attach(node_groups.rows, node_groups.reduced(summaries), ["group"]).select(
        "node", "component", "n_nodes", "n_edges"
    )


def compute_cumulative_connectivity(
    edges: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute size and component statistics for each ``cut``, using the edges with ``edge_no <= cut``.

    ``linked_pct`` is the percentage of node pairs that are connected. All subgraphs are processed at once
    as a disjoint union; if each cutoff doubles the previous one, this costs under three times the last alone.
    """
    first_edges = save(
        edges.groupBy("src", "dst").agg(F.min("edge_no").alias("edge_no"))
    ).rows
    # Unlike its id, a node's first position in the edge list leaves room in 64 bits for the cutoff index.
    base_id = F.min(2 * F.col("edge_no") + F.col("is_out").cast("int")) * len(cutoffs)
    base_ids = save(
        explode_endpoints(first_edges).groupBy("node").agg(base_id.alias("group"))
    )
    exploded_cutoffs = F.posexplode(F.lit(list(cutoffs)).cast("array<bigint>")).alias(
        "cut_no", "cut"
    )
    edges_by_cutoff = (
        contract_edges(first_edges, base_ids)
        .select("*", exploded_cutoffs)
        .filter(F.col("edge_no") <= F.col("cut"))
    )
    subgraph_edges = edges_by_cutoff.select(
        *(
            (F.col(endpoint) + F.col("cut_no")).alias(endpoint)
            for endpoint in ("src", "dst")
        )
    )

    size = F.col("n_nodes")
    count_aggs = {
        "n_edges": F.sum("n_edges"),
        "n_nodes": F.sum(size),
        "n_components": F.count("*"),
        "largest_size": F.max(size),
    }
    linked_pct = percent(F.sum(size * (size - 1.0)), F.sum(size) * (F.sum(size) - 1.0))
    summaries = (
        connected_components(subgraph_edges)
        .filter(F.col("node") == F.col("component"))
        .groupBy((F.col("node") % len(cutoffs)).alias("cut_no"))
        .agg(
            *(count.alias(name) for name, count in count_aggs.items()),
            linked_pct.alias("linked_pct"),
        )
    )
    cutoffs_df = edges.sparkSession.range(1, numPartitions=1).select(exploded_cutoffs)
    return (
        cutoffs_df.join(summaries, "cut_no", "left")
        .fillna(0, list(count_aggs))
        .drop("cut_no")
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its strongly connected ``component``, component size and ``bow_tie`` region.

    The largest component is the ``core``. Nodes that reach it are ``in``, nodes reachable from it are
    ``out``, and the rest are ``other``. Most of the pivot's component is contracted into the pivot before
    label propagation, so the many iterations needed at the periphery process only the remaining nodes.
    """
    edges = save(edges.select("src", "dst").distinct()).rows
    nodes = _checkpoint_nodes_with_pivot(edges)
    pivot = nodes.facts["pivot"]
    is_pivot = F.col("node") == F.lit(pivot)
    contracted_nodes, nodes, edges = _contract_pivot_component(
        edges, nodes.rows.select("node"), pivot
    )
    reachability = _reach_labels(_label_edges(edges, pivot))
    node_groups = save(
        nodes.rows.withColumn("label", _node_label("node", pivot))
        .join(
            _label_cyclic_components(
                _label_edges(drop_self_loops(edges), pivot), reachability
            ),
            "label",
            "left",
        )
        .select("node", F.coalesce("group", "label").alias("group"))
    ).rows
    summaries = save(
        _summarize_components(
            node_groups.unionByName(
                contracted_nodes.withColumn("group", F.lit(_LEAST_LABEL))
            )
        ),
        core=F.min_by("component", F.struct(-F.col("component_size"), "component")),
        of_pivot=F.max(F.when(F.col("group") == _LEAST_LABEL, F.col("component"))),
    )
    if summaries.facts["core"] != summaries.facts["of_pivot"]:
        pivot = summaries.facts["core"]
        reachability = _reach_labels(_label_edges(edges, pivot))

    from_core = F.col("upstream") == _LEAST_LABEL
    to_core = F.col("downstream") == _LEAST_LABEL
    bow_tie = (
        F.when(from_core & to_core, "core")
        .when(to_core, "in")
        .when(from_core, "out")
        .otherwise("other")
    )
    classified = (
        attach(node_groups, summaries, ["group"])
        .withColumn("label", _node_label("node", pivot))
        .join(reachability.rows, "label")
        .select("node", "component", "component_size", bow_tie.alias("bow_tie"))
    )
    classified = save(
        classified,
        **{
            name: F.max(F.when(is_pivot, F.col(name)))
            for name in classified.columns[1:]
        },
    )
    return classified.rows.unionByName(
        contracted_nodes.withColumns(
            {name: F.lit(value) for name, value in classified.facts.items()}
        )
    )


def find_cycle_members(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a multi-node cycle, with its strongly connected ``component`` and component size.

    Optimized for graphs with few cycles, where trimming removes most edges before label propagation.
    """
    trimmed_edges = _trim_sources_and_sinks(
        drop_self_loops(edges).select("src", "dst").distinct()
    ).rows
    labelled_edges = _label_edges(trimmed_edges, None)
    node_groups = save(
        get_nodes(trimmed_edges)
        .withColumn("label", _node_label("node", None))
        .join(
            _label_cyclic_components(labelled_edges, _reach_labels(labelled_edges)),
            "label",
        )
    )
    summaries = node_groups.reduced(
        _summarize_components(node_groups.rows).filter(F.col("component_size") > 1)
    )
    return attach(node_groups.rows, summaries, ["group"]).select(
        "node", "component", "component_size"
    )


def _contract_pivot_component(
    edges: DataFrame, nodes: DataFrame, pivot: int | None
) -> tuple[DataFrame, Checkpoint, DataFrame]:
    """Contract nodes within a few hops both to and from the pivot; return them, the remaining nodes and the new edges.

    Nodes in a strongly connected component share ancestors and descendants, so contraction preserves reachability.
    """
    pivot_id = F.lit(pivot).cast("long")
    initial_state = nodes.filter(F.col("node") == pivot_id).withColumns(
        dict.fromkeys(_build_reachability_messages(), F.lit(True))
    )
    with PartitionedGraph(
        explode_endpoints(edges).toDF("src", "dst", "is_forward")
    ) as graph:
        nearby_nodes = propagate_minimum(
            graph,
            initial_state,
            _build_reachability_messages(),
            max_steps=2 * STEPS_PER_CHECKPOINT,
        ).rows
        contracted_nodes = nearby_nodes.filter(
            F.col("upstream") & F.col("downstream") & (F.col("node") != pivot_id)
        ).select("node")
        remaining_nodes = save(nodes.join(contracted_nodes, "node", "left_anti"))
        arcs = attach(
            graph.arcs_from(remaining_nodes.rows),
            remaining_nodes.select(dst="node", other="node"),
            ["dst"],
            "left",
        )
        endpoints = F.array("node", F.coalesce("other", pivot_id))
        endpoints = F.when(F.col("is_forward"), endpoints).otherwise(
            F.reverse(endpoints)
        )
        return (
            contracted_nodes,
            remaining_nodes,
            save(
                arcs.select(
                    endpoints[0].alias("src"), endpoints[1].alias("dst")
                ).distinct()
            ).rows,
        )


def _summarize_components(node_groups: DataFrame) -> DataFrame:
    return node_groups.groupBy("group").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )


def _label_connected_components(edges: DataFrame) -> Checkpoint:
    """Assign each ``label`` a ``group`` that identifies its connected component.

    After a few propagation steps, contract nodes that share a label and recurse on the contracted
    graph. Even a chain shrinks about tenfold per round.
    """
    groups = _propagate_labels(edges, {"group": F.col("group")}, STEPS_PER_CHECKPOINT)
    cross_group_edges = save(
        drop_self_loops(
            contract_edges(edges, groups.select("group", node="label"))
        ).distinct()
    )
    if not cross_group_edges.count:
        return groups
    merged_groups = _label_connected_components(cross_group_edges.rows).select(
        group="label", merged="group"
    )
    cross_group_edges.discard()
    regrouped = attach(groups.rows, merged_groups, ["group"], "left")
    return groups.reduced(
        regrouped.select("label", F.coalesce("merged", "group").alias("group"))
    )


def _label_cyclic_components(edges: DataFrame, reachability: Checkpoint) -> DataFrame:
    """Assign a ``group`` to every ``label`` on a cycle. Other labels may also be included.

    A node whose minimum upstream and downstream labels are equal belongs to that label's component.
    Nodes in a component share both labels, so an edge whose endpoints differ cannot be on a cycle.
    Dropping those edges splits the graph into progressively smaller subgraphs, processed in parallel.
    """
    is_resolved = F.col("upstream") == F.col("downstream")
    resolved_dfs, previous_edges = [], None
    while True:
        resolved_dfs.append(
            reachability.rows.filter(is_resolved).select(
                "label", F.col("upstream").alias("group")
            )
        )
        unresolved_edges = attach(
            edges, reachability.select("upstream", "downstream", src="label"), ["src"]
        ).filter(~is_resolved)
        dst_labels = reachability.select("upstream", "downstream", dst="label")
        remaining_edges = _trim_sources_and_sinks(
            attach(
                unresolved_edges, dst_labels, dst_labels.rows.columns, "left_semi"
            ).select("src", "dst")
        )
        if previous_edges is not None:
            previous_edges.discard()
        if not remaining_edges.count:
            return reduce(DataFrame.union, resolved_dfs)
        edges = remaining_edges.rows
        previous_edges = remaining_edges
        reachability = _reach_labels(edges)


def _trim_sources_and_sinks(edges: DataFrame) -> Checkpoint:
    """Repeatedly drop the edges of source and sink nodes until a pass removes too few to justify another."""
    current = save(edges)
    while current.count:
        n_before = current.count
        node_flags = (
            explode_endpoints(current.rows)
            .groupBy("node")
            .agg((F.max("is_out") != F.min("is_out")).alias("has_both"))
        )
        internal_nodes = save(node_flags.filter("has_both"))
        trimmed_edges = current.rows
        for endpoint in ("src", "dst"):
            trimmed_edges = attach(
                trimmed_edges,
                internal_nodes.select(**{endpoint: "node"}),
                [endpoint],
                "left_semi",
            )
        current = replace_state(current, trimmed_edges)
        if current.count > _WORTH_TRIMMING * n_before:
            break
    return current


def _reach_labels(edges: DataFrame) -> Checkpoint:
    """Return, for each ``label``, the minimum label that reaches it and the minimum label reachable from it."""
    return _propagate_labels(edges, _build_reachability_messages())


def _build_reachability_messages() -> dict[str, Column]:
    return {
        "upstream": F.when(F.col("is_forward"), F.col("upstream")),
        "downstream": F.when(~F.col("is_forward"), F.col("downstream")),
    }


def _propagate_labels(
    edges: DataFrame, message_exprs: dict[str, Column], max_steps: int | None = None
) -> Checkpoint:
    arcs = explode_endpoints(edges).toDF("src", "dst", "is_forward")
    initial_state = get_nodes(edges).withColumns(
        dict.fromkeys(message_exprs, F.col("node"))
    )
    with PartitionedGraph(arcs) as graph:
        labels = propagate_minimum(
            graph,
            initial_state,
            message_exprs,
            max_steps=max_steps,
            values_are_nodes=True,
        )
    return labels.select(*message_exprs, label="node")


def _checkpoint_nodes_with_pivot(edges: DataFrame) -> Checkpoint:
    degrees = (
        explode_endpoints(edges)
        .groupBy("node")
        .agg(
            F.count_if("is_out").alias("n_out"),
            F.count_if(~F.col("is_out")).alias("n_in"),
        )
    )
    degree_product = F.col("n_in").cast("double") * F.col("n_out")
    return save(degrees, pivot=F.max_by("node", F.struct(degree_product, "node")))


def _node_label(col_name: str, pivot: int | None) -> Column:
    """Hash a node id into a label. The hash is a bijection on 64-bit values, so labels cannot collide."""
    xor_mask = F.xxhash64(F.lit(pivot).cast("long")).bitwiseXOR(F.lit(_LEAST_LABEL))
    return F.xxhash64(col_name).bitwiseXOR(xor_mask)


def _label_edges(edges: DataFrame, pivot: int | None) -> DataFrame:
    return edges.select(
        *(_node_label(endpoint, pivot).alias(endpoint) for endpoint in ("src", "dst"))
    )
