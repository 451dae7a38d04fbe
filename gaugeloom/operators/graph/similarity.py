"""Node similarity: co-citation, and Jaccard similarity of destination sets.

Both operators are exact. They use prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): if all sets
are sorted in one global order, rarest elements first, two sets with enough overlap must share an element
in their prefixes. The highest-degree nodes sort last and so are excluded from candidate generation.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.functions.numbers import uniform_hash
from gaugeloom.operators.graph.edges import drop_self_loops
from gaugeloom.operators.joins import attach, tiled_join
from gaugeloom.operators.scans import count_before, with_running_aggregates
from gaugeloom.scratch import Checkpoint, save
from gaugeloom.session import get_hot_key_threshold


def compute_co_citations(edges: DataFrame) -> DataFrame:
    """Return pairs ``node_a`` < ``node_b`` that share at least two sources, with their cosine ``strength``.

    A source with a very high out-degree would generate a huge number of pairs that share no other source.
    Each node therefore excludes its largest such source from the self-join. A pair with two common sources
    still matches on the smaller one, and the excluded sources are then looked up for the candidate pairs only.
    """
    edges = save(drop_self_loops(edges).select("src", "dst").distinct())
    degree_threshold = math.isqrt(get_hot_key_threshold(edges.rows.sparkSession))
    hot_sources = save(
        edges.rows.groupBy("src")
        .agg(F.count("*").alias("n_out"))
        .filter(F.col("n_out") > degree_threshold)
    )
    largest_source = F.max_by(
        "src", F.when(F.col("n_out").isNotNull(), F.struct("n_out", "src"))
    )
    targets = (
        attach(edges.rows, hot_sources, ["src"], "left")
        .groupBy("dst")
        .agg(F.count("*").alias("n_in"), largest_source.alias("aside"))
        .filter(F.col("n_in") > 1)
    )
    prefix_edges = save(
        attach(edges.rows, targets, ["dst"]).filter(
            ~F.col("src").eqNullSafe(F.col("aside"))
        )
    ).rows
    citations = prefix_edges.withColumnRenamed("dst", "node")
    matches = _join_pairs_on_key(citations, citations, "src").filter(
        F.col("node_a") < F.col("node_b")
    )
    pairs = matches.groupBy(*matches.drop("src").columns).agg(
        F.count("*").alias("n_shared")
    )
    if hot_sources.count:
        pairs = _add_excluded_source_counts(pairs, edges)
    strength = F.col("n_shared") / F.sqrt(
        F.col("n_in_a").cast("double") * F.col("n_in_b")
    )
    return pairs.filter(F.col("n_shared") > 1).select(
        "node_a", "node_b", "n_shared", strength.alias("strength")
    )


def find_similar_sources(
    edges: DataFrame, threshold: Fraction = Fraction(7, 10), min_size: int = 5
) -> DataFrame:
    """Return pairs ``node_a`` < ``node_b`` whose destination sets have a Jaccard ``similarity`` >= ``threshold``.

    Nodes with fewer than ``min_size`` destinations are skipped. The sets are never collected.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    edges = save(
        drop_self_loops(edges).select(F.col("src").alias("node"), "dst").distinct()
    )
    sizes = (
        edges.rows.groupBy("node")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_size)
    )
    frequencies = edges.rows.groupBy("dst").agg(F.count("*").alias("frequency"))
    elements = attach(
        attach(edges.rows, edges.reduced(sizes), ["node"]),
        edges.reduced(frequencies),
        ["dst"],
    )
    ranked = with_running_aggregates(
        elements,
        F.col("frequency") + uniform_hash("dst"),
        keys=["node"],
        ties=["dst"],
        n_rarer=count_before(),
    )

    # If this is a pair's first common element, the overlap is at most ``n_left``. That restricts
    # the element to a short prefix of the larger set, and an even shorter prefix of the smaller one.
    size = F.col("size")
    n_remaining = F.col("n_left")
    n_shared = F.col("n_shared")
    positions = ranked.select(
        "node", "dst", size, (size - F.col("n_rarer")).alias("n_left")
    )
    larger_set_prefixes = save(
        positions.filter(n_remaining * denominator >= size * numerator)
    ).rows
    smaller_set_prefixes = larger_set_prefixes.filter(
        n_remaining * (numerator + denominator) >= size * 2 * numerator
    )

    def union_size(overlap: Column) -> Column:
        return F.col("size_a") + F.col("size_b") - overlap

    def meets_threshold(overlap: Column) -> Column:
        return overlap * denominator >= union_size(overlap) * numerator

    pair_cols = ("node_a", "node_b", "size_a", "size_b")
    candidates = save(
        _join_pairs_on_key(smaller_set_prefixes, larger_set_prefixes, "dst")
        .filter(F.array("size_a", "node_a") < F.array("size_b", "node_b"))
        .filter(meets_threshold(F.least("n_left_a", "n_left_b")))
        .select(*pair_cols)
        .distinct()
    )
    elements_a = tiled_join(
        candidates.rows, edges.select("dst", node_a="node").rows, "node_a"
    )
    return (
        attach(
            elements_a,
            edges.select("dst", node_b="node"),
            ["node_b", "dst"],
            "left_semi",
        )
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("n_shared"))
        .filter(meets_threshold(n_shared))
        .select(
            F.least("node_a", "node_b").alias("node_a"),
            F.greatest("node_a", "node_b").alias("node_b"),
            n_shared,
            (n_shared / union_size(n_shared)).alias("similarity"),
        )
    )


def _add_excluded_source_counts(pairs: DataFrame, edges: Checkpoint) -> DataFrame:
    """Increment ``n_shared`` for each node's excluded source that also links to the other node."""
    n_shared = F.col("n_shared")
    pairs = pairs.withColumn("aside_b", F.nullif("aside_b", "aside_a"))
    for excluded_col, other_node_col in (("aside_a", "node_b"), ("aside_b", "node_a")):
        candidates = save(
            pairs.filter((n_shared > 1) | F.coalesce("aside_a", "aside_b").isNotNull())
        ).rows
        joined = attach(
            candidates,
            edges.select(
                **{excluded_col: "src", other_node_col: "dst", "found": "src"}
            ),
            [excluded_col, other_node_col],
            "left",
        )
        pairs = joined.withColumn(
            "n_shared", n_shared + F.col("found").isNotNull().cast("long")
        ).drop("found")
    return pairs


def _join_pairs_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join on ``key``, suffixing the other columns with ``_a`` (left) and ``_b`` (right)."""

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in df.columns if name != key}
        )

    return tiled_join(add_suffix(left, "a"), add_suffix(right, "b"), key)
