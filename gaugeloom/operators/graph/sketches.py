"""Low-cost edge table statistics that shuffle sketches instead of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeloom.operators.joins import attach
from gaugeloom.scratch import save

# 2^14 registers give a standard error of 0.8%.
_LOG_REGISTERS = 14


def estimate_distinct_counts(edges: DataFrame, group_col: str) -> DataFrame:
    """Estimate distinct sources, destinations, nodes and edges per ``group_col`` and overall (null group).

    The edges are scanned once: overall totals and node counts come from unions of HyperLogLog sketches.
    """
    sketch_inputs = {
        "sources": F.col("src"),
        "destinations": F.col("dst"),
        "pairs": F.xxhash64("src", "dst"),
    }
    group_sketches = edges.groupBy(group_col).agg(
        F.count("*").alias("n_links"),
        *(
            F.hll_sketch_agg(value, _LOG_REGISTERS).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    with_totals = group_sketches.rollup(group_col).agg(
        F.sum("n_links").alias("n_links"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_inputs),
    )
    sketch_cols = ("sources", "destinations", "pages", "pairs")
    estimates = (
        F.hll_sketch_estimate(name).alias(f"est_{name}") for name in sketch_cols
    )
    return with_totals.withColumn(
        "pages", F.hll_union("sources", "destinations")
    ).select(group_col, "n_links", *estimates)


def find_heavy_hitters(edges: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Find destinations that receive at least 1 / ``inverse_support`` of the edges, without a counter per node.

    A fixed-size frequent-items sketch yields candidates with no false negatives. A second pass counts
    only those candidates, so the reported degrees are exact.
    """
    frequent_items = edges.stat.freqItems(["dst"], support=0.5 / inverse_support)
    candidates = frequent_items.select(
        F.explode("dst_freqItems").alias("dst")
    ).withColumn("candidate", F.col("dst"))
    counts = save(
        attach(edges, candidates, ["dst"], "left")
        .groupBy(F.col("candidate").alias("dst"))
        .agg(F.count("*").alias("est_in_degree")),
        n_links=F.sum("est_in_degree"),
    )
    n_links = F.lit(counts.facts["n_links"]).cast("long")
    is_heavy_hitter = F.col("dst").isNotNull() & (
        F.col("est_in_degree") * inverse_support >= n_links
    )
    return counts.rows.filter(is_heavy_hitter).withColumn("n_links", n_links)
