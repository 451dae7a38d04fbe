"""One-hop and two-hop neighbourhoods, both incoming and outgoing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.operators.graph.edges import explode_endpoints, drop_self_loops
from gaugeloom.operators.joins import attach, tiled_join
from gaugeloom.scratch import Checkpoint, save, ensure_checkpointed
from gaugeloom.session import get_hot_key_threshold


def get_neighbour_rows(edges: DataFrame, targets: DataFrame | Checkpoint) -> DataFrame:
    """Return one row (``node``, ``other``, ``is_out``) per neighbour of the distinct ``targets`` (``node``)."""
    edges = edges.select("src", "dst")
    targets = ensure_checkpointed(targets)
    if targets.fits_broadcast:
        return attach(
            explode_endpoints(edges), targets, ["node"], "left_semi"
        ).distinct()
    # Salting cannot spread identical edges across partitions, so deduplicate before the shuffle join.
    return attach(explode_endpoints(edges.distinct()), targets, ["node"], "left_semi")


def get_neighbour_lists(edges: DataFrame, targets: DataFrame | Checkpoint) -> DataFrame:
    """Return sorted ``outgoing`` and ``incoming`` neighbour arrays for each target in the graph.

    Each array must fit in one row; for nodes with many millions of neighbours, use ``get_neighbour_rows``.
    """
    neighbours = get_neighbour_rows(edges, targets)
    return neighbours.groupBy("node").agg(
        *_sorted_neighbour_aggs("outgoing", "incoming")
    )


def count_two_hop_neighbours(edges: DataFrame) -> DataFrame:
    """Count the nodes exactly one and two hops from each ``node``: ``out_1``, ``out_2``, ``in_1``, ``in_2``.

    A *junction*, a node with very high in-degree times out-degree, connects too many pairs to enumerate.
    Those pairs are counted by equivalence classes of nodes adjacent to the same junctions, with no limit on
    the number of junctions. All other pairs are enumerated, and the count is adjusted for any overlap.
    """
    edges = save(edges.select("src", "dst").distinct()).rows
    non_loop_edges = drop_self_loops(edges)
    is_out = F.col("is_out")
    is_non_loop = F.col("node") != F.col("other")
    degrees = save(
        explode_endpoints(edges)
        .groupBy("node")
        .agg(
            F.count_if(is_non_loop & is_out).alias("out_1"),
            F.count_if(is_non_loop & ~is_out).alias("in_1"),
        )
    )
    n_walks = F.col("out_1").cast("double") * F.col("in_1")
    is_junction = (n_walks > get_hot_key_threshold(edges.sparkSession)) & (
        F.least("out_1", "in_1") > 1
    )
    junctions = degrees.reduced(degrees.rows.filter(is_junction).select("node"))
    junction_edges = attach(
        explode_endpoints(non_loop_edges),
        junctions.select(other="node"),
        ["other"],
        "left_semi",
    )
    # Collect the junctions among each node's successors and predecessors.
    adjacent_junctions = save(
        junction_edges.groupBy("node").agg(*_sorted_neighbour_aggs("into", "out_of"))
    )

    count_deltas = _compute_pair_adjustments(
        non_loop_edges, junctions, adjacent_junctions
    ).union(_count_reachable_via_junctions(adjacent_junctions))
    two_hop_counts = count_deltas.groupBy("node").agg(
        F.sum(F.when(is_out, F.col("gain"))).alias("out_2"),
        F.sum(F.when(~is_out, F.col("gain"))).alias("in_2"),
    )
    return (
        degrees.rows.join(two_hop_counts, "node", "left")
        .fillna(0)
        .select("node", "out_1", "out_2", "in_1", "in_2")
    )


def _sorted_neighbour_aggs(outgoing_col: str, incoming_col: str) -> list[Column]:
    """Build aggregates over endpoint rows that collect ``other`` into a named, sorted array per direction."""
    direction_filters = {outgoing_col: F.col("is_out"), incoming_col: ~F.col("is_out")}
    return [
        F.sort_array(F.collect_list(F.when(condition, F.col("other")))).alias(name)
        for name, condition in direction_filters.items()
    ]


def _compute_pair_adjustments(
    edges: DataFrame, junctions: Checkpoint, adjacent_junctions: Checkpoint
) -> DataFrame:
    """Return +1 for two-hop pairs not counted via a junction, and -1 for counted pairs under two hops apart."""
    annotated_edges = attach(
        edges, adjacent_junctions.select("into", src="node"), ["src"], "left"
    )
    annotated_edges = save(
        attach(
            annotated_edges,
            adjacent_junctions.select("out_of", dst="node"),
            ["dst"],
            "left",
        )
    ).rows
    first_hop = attach(
        annotated_edges.drop("out_of"),
        junctions.select(dst="node"),
        ["dst"],
        "left_anti",
    )
    second_hop = annotated_edges.drop("into")
    walks = tiled_join(
        first_hop.withColumnRenamed("dst", "via"),
        second_hop.withColumnRenamed("src", "via"),
        "via",
    )
    direct_or_self_pairs = annotated_edges.unionByName(
        adjacent_junctions.select("into", "out_of", src="node", dst="node").rows
    )

    is_counted = F.arrays_overlap("into", "out_of").eqNullSafe(True).alias("is_counted")
    pairs = (
        walks.select(
            "src", "dst", is_counted, (F.col("src") != F.col("dst")).alias("is_new")
        )
        .union(direct_or_self_pairs.select("src", "dst", is_counted, F.lit(False)))
        .groupBy("src", "dst", "is_counted")
        .agg(
            (F.min("is_new").cast("long") - F.col("is_counted").cast("long")).alias(
                "gain"
            )
        )
    )
    return explode_endpoints(pairs).select("node", "is_out", "gain")


def _count_reachable_via_junctions(adjacent_junctions: Checkpoint) -> DataFrame:
    """Count the nodes reachable in two hops through a junction, per node and direction."""
    directions = F.stack(F.lit(2), F.lit(True), "into", F.lit(False), "out_of").alias(
        "is_out", "junctions"
    )
    members = adjacent_junctions.rows.select("node", directions).filter(
        F.size("junctions") > 0
    )
    # Identify each equivalence class by its minimum node id.
    classes = save(
        members.groupBy("is_out", "junctions").agg(
            F.min("node").alias("name"), F.count("*").alias("size")
        )
    )

    def explode_junctions(is_out: bool, endpoint: str) -> DataFrame:
        filtered_classes = classes.rows.filter(F.col("is_out") == is_out)
        return filtered_classes.select(F.explode("junctions"), "name", "size").toDF(
            "junction", endpoint, f"n_{endpoint}"
        )

    class_pairs = (
        tiled_join(
            explode_junctions(True, "src"), explode_junctions(False, "dst"), "junction"
        )
        .drop("junction")
        .distinct()
    )
    other_class_size = F.when(F.col("is_out"), F.col("n_dst")).otherwise(F.col("n_src"))
    totals = (
        explode_endpoints(class_pairs)
        .groupBy(F.col("node").alias("name"), "is_out")
        .agg(F.sum(other_class_size).alias("gain"))
    )
    counts_by_class = classes.reduced(
        classes.rows.drop("size").join(totals, ["name", "is_out"])
    )
    return attach(members, counts_by_class, ["is_out", "junctions"]).select(
        "node", "is_out", "gain"
    )
