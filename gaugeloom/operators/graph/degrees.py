"""Node degrees, hubs and degree distribution statistics. Duplicate edges are counted separately."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeloom.functions.numbers import percent
from gaugeloom.operators.graph.edges import explode_endpoints
from gaugeloom.operators.joins import attach
from gaugeloom.operators.rows import get_top_k
from gaugeloom.operators.scans import count_before, with_running_aggregates, sum_before
from gaugeloom.scratch import Checkpoint, save

_DEGREES_PER_CHUNK = 1_024


def compute_in_degrees(edges: DataFrame) -> DataFrame:
    """Return the ``in_degree`` of each ``dst``. Nodes with no incoming edges are omitted."""
    return edges.groupBy("dst").agg(F.count("*").alias("in_degree"))


def checkpoint_in_degrees(edges: DataFrame) -> Checkpoint:
    """Checkpoint the result of ``compute_in_degrees`` for reuse, with the edge count in ``facts["n_links"]``."""
    return save(compute_in_degrees(edges), n_links=F.zeroifnull(F.sum("in_degree")))


def compute_degree_distribution(degrees: DataFrame) -> DataFrame:
    """Return ``num_nodes`` for each observed ``in_degree``."""
    return degrees.groupBy("in_degree").agg(F.count("*").alias("num_nodes"))


def get_top_hubs(degrees: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` nodes by in-degree with their ``rank``, breaking ties by ascending id."""
    return get_top_k(degrees, k, F.desc("in_degree"), "dst")


def collect_hub_ids(edges: DataFrame, k: int) -> list[int]:
    """Collect the ids of the top ``k`` hubs in descending order of in-degree."""
    return [
        row.dst
        for row in compute_in_degrees(edges).orderBy(F.desc("in_degree"), "dst").take(k)
    ]


def with_hub_share(ranked_hubs: DataFrame, n_links: int) -> DataFrame:
    """Add ``n_links`` and the percentage of those links that point to any of the hubs."""
    total = F.lit(n_links).cast("long")
    share = percent(F.sum("in_degree").over(Window.partitionBy()), total)
    return ranked_hubs.withColumns({"n_links": total, "hub_share_pct": share})


def get_hub_links(edges: DataFrame, k: int) -> DataFrame:
    """Return the incoming edges of the top ``k`` hubs, with each hub's in-degree and rank."""
    return attach(edges, get_top_hubs(compute_in_degrees(edges), k), ["dst"]).select(
        *edges.columns, "in_degree", "rank"
    )


def compute_node_degrees(edges: DataFrame) -> DataFrame:
    """Count edges and distinct neighbours per ``node`` and direction, plus mutual neighbours other than itself."""
    n_in, n_out = F.col("n_in"), F.col("n_out")
    return (
        explode_endpoints(edges)
        .groupBy("node", "other")
        .agg(
            F.count_if(~F.col("is_out")).alias("n_in"),
            F.count_if("is_out").alias("n_out"),
        )
        .groupBy("node")
        .agg(
            F.sum(n_in).alias("in_degree"),
            F.sum(n_out).alias("out_degree"),
            F.count_if(n_in > 0).alias("distinct_in"),
            F.count_if(n_out > 0).alias("distinct_out"),
            F.count_if(
                (n_in > 0) & (n_out > 0) & (F.col("node") != F.col("other"))
            ).alias("n_mutual"),
        )
    )


def rank_by_in_degree(edges: DataFrame) -> DataFrame:
    """Rank all destinations by in-degree, with the cumulative count and percentage of edges.

    Most nodes have one of a few small degrees, so partitioning by degree alone would be skewed. Ties are
    numbered by id within each degree, then offset by the distribution's totals for all higher degrees.
    """
    degrees = checkpoint_in_degrees(edges)
    degree = F.col("in_degree")
    n_nodes = F.col("num_nodes")
    degree_offsets = with_running_aggregates(
        compute_degree_distribution(degrees.rows),
        -degree,
        nodes_above=sum_before(n_nodes),
        links_above=sum_before(degree * n_nodes),
    )
    numbered = with_running_aggregates(
        degrees, F.col("dst"), keys=["in_degree"], ties_before=count_before()
    )
    rank_within_degree = F.col("ties_before") + 1
    cumulative_links = F.col("links_above") + rank_within_degree * degree
    return attach(numbered, degree_offsets, ["in_degree"]).select(
        "dst",
        "in_degree",
        (F.col("nodes_above") + rank_within_degree).alias("rank"),
        cumulative_links.alias("cumulative_links"),
        percent(cumulative_links, F.lit(degrees.facts["n_links"])).alias(
            "cumulative_pct"
        ),
    )


def fit_power_laws(
    degree_distribution: DataFrame, min_tail_size: int = 50
) -> DataFrame:
    """Fit a power law for each candidate tail cutoff ``d_min`` and flag the best fit.

    The exponent is the maximum-likelihood estimate and goodness of fit is the Kolmogorov-Smirnov distance,
    as in Clauset, Shalizi and Newman (2009). A graph with m edges has at most sqrt(2m) distinct degrees,
    so comparing every cutoff with the degrees above it, in chunks, is still linear in m.
    """
    degree = F.col("in_degree")
    n_nodes = F.col("num_nodes")
    weighted_log = n_nodes * F.log(degree)
    tails = save(
        with_running_aggregates(
            degree_distribution,
            -degree,
            n_above=sum_before(n_nodes),
            logs_above=sum_before(weighted_log),
            index=count_before(),
        ).select(
            degree.alias("d_min"),
            (F.col("n_above") + n_nodes).alias("n_tail"),
            (F.col("logs_above") + weighted_log).alias("log_sum"),
            F.floor(F.col("index") / _DEGREES_PER_CHUNK).alias("chunk"),
        )
    ).rows
    chunks = tails.groupBy("chunk").agg(
        F.collect_list(F.struct("d_min", "n_tail")).alias("steps")
    )
    d_min, n_tail = F.col("d_min"), F.col("n_tail")

    def compute_ccdf_error(point: Column) -> Column:
        model_ccdf = F.pow((point["d_min"] - 0.5) / (d_min - 0.5), 1 - F.col("alpha"))
        return F.when(
            point["d_min"] >= d_min, F.abs(point["n_tail"] / n_tail - model_ccdf)
        )

    candidates = (
        tails.filter(n_tail >= min_tail_size)
        .withColumn(
            "alpha", 1 + n_tail / (F.col("log_sum") - n_tail * F.log(d_min - 0.5))
        )
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), "chunk")))
    )
    fits = save(
        attach(candidates, chunks, ["chunk"])
        .groupBy("d_min", "n_tail", "alpha")
        .agg(
            F.max(F.array_max(F.transform("steps", compute_ccdf_error))).alias(
                "ks_distance"
            )
        ),
        best=F.min_by("d_min", F.struct("ks_distance", "d_min")),
    )
    return fits.rows.withColumn("is_best", d_min == F.lit(fits.facts["best"]))
