"""Basic transformations of an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.operators.joins import attach
from gaugeloom.scratch import Checkpoint


def from_citations(citations: DataFrame, *extra_cols: str) -> DataFrame:
    """Build edges from citing to cited patents, dropping rows with a null id and keeping duplicates."""
    edges = citations.select(
        F.col("citing").alias("src"), F.col("cited").alias("dst"), *extra_cols
    )
    return edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())


def explode_endpoints(edges: DataFrame) -> DataFrame:
    """Return one row per edge endpoint, with ``node``, ``other``, ``is_out`` and any extra columns."""

    def build_endpoint(node_col: str, other_col: str, is_out: bool) -> Column:
        return F.struct(
            F.col(node_col).alias("node"),
            F.col(other_col).alias("other"),
            F.lit(is_out).alias("is_out"),
        )

    return edges.select(
        "*",
        F.inline(
            F.array(
                build_endpoint("src", "dst", True), build_endpoint("dst", "src", False)
            )
        ),
    ).drop("src", "dst")


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct endpoint ids as ``node``."""
    return explode_endpoints(edges).select("node").distinct()


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Keep only edges between two different nodes."""
    return edges.filter(F.col("src") != F.col("dst"))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the ``src`` and ``dst`` of each edge."""
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return one edge in each direction for every pair of adjacent nodes. Self-loops are kept."""
    return (
        explode_endpoints(edges)
        .select(F.col("node").alias("src"), F.col("other").alias("dst"))
        .distinct()
    )


def contract_edges(edges: DataFrame, groups: Checkpoint) -> DataFrame:
    """Replace each endpoint with its group. ``groups`` must map every ``node`` to a ``group``."""
    for endpoint in ("src", "dst"):
        edges = attach(
            edges,
            groups.select(**{endpoint: "node", f"{endpoint}_group": "group"}),
            [endpoint],
        )
    return edges.drop("src", "dst").withColumnsRenamed(
        {"src_group": "src", "dst_group": "dst"}
    )


def get_induced_subgraph(edges: DataFrame, nodes: Checkpoint) -> DataFrame:
    """Return the edges with both endpoints in the ``node`` column of ``nodes``."""
    for endpoint in ("src", "dst"):
        edges = attach(
            edges, nodes.select(**{endpoint: "node"}), [endpoint], "left_semi"
        )
    return edges


def count_neighbours(symmetric_edges: DataFrame) -> DataFrame:
    """Return ``n_neighbours`` per ``node``, excluding self-loops, from the output of ``symmetrize_edges``."""
    n_neighbours = F.count_if(F.col("src") != F.col("dst"))
    return symmetric_edges.groupBy(F.col("src").alias("node")).agg(
        n_neighbours.alias("n_neighbours")
    )
