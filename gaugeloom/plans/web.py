"""Web-graph queries over the table ``web_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeloom.jobs import web as jobs
from gaugeloom.operators.graph import cohesion, components, degrees, ranking, sketches
from gaugeloom.operators.graph.edge_lists import links
from gaugeloom.scratch import create_scratch_folder
from gaugeloom.sources.lines import strip_bom, write_lines
from gaugeloom.sources.tables import read_table
from gaugeloom.streaming.graphs import InDegrees
from gaugeloom.streaming.replay import replay_files


def in_degree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the in-degree report on the archived crawl files and return the top destinations and their link share."""
    folder = create_scratch_folder(spark, "crawl")
    write_lines(read_table(spark, data_dir, "web_lines"), (folder / "links").path)
    return jobs.report_in_degrees(
        spark, (folder / "links").path, (folder / "report").path
    )


def in_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages by in-degree."""
    return degrees.compute_degree_distribution(
        degrees.compute_in_degrees(_read_links(spark, data_dir))
    )


def in_degree_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all destinations by in-degree, with the cumulative share of links at each rank."""
    return degrees.rank_by_in_degree(_read_links(spark, data_dir))


def hub_links(
    spark: SparkSession, data_dir: str, k: int = jobs.TOP_DESTINATIONS
) -> DataFrame:
    """Return all links to the top ``k`` destinations, with each destination's rank."""
    return degrees.get_hub_links(_read_links(spark, data_dir), k)


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's in-degree, out-degree and mutual link count."""
    return _rename_node_to_page(
        degrees.compute_node_degrees(_read_links(spark, data_dir))
    )


def power_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit power laws to the tail of the in-degree distribution and flag the best lower cutoff."""
    return degrees.fit_power_laws(in_degree_distribution(spark, data_dir))


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of sources, destinations, pages and links, per file and overall."""
    return sketches.estimate_distinct_counts(_read_links(spark, data_dir), "file_name")


def heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destinations that receive at least 0.2% of all links."""
    return sketches.find_heavy_hitters(_read_links(spark, data_dir))


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's triangle count and local clustering coefficient."""
    return _rename_node_to_page(cohesion.count_triangles(_read_links(spark, data_dir)))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank to within 1%."""
    return _rename_node_to_page(ranking.pagerank(_read_links(spark, data_dir)))


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's HITS hub and authority scores."""
    return _rename_node_to_page(ranking.compute_hits(_read_links(spark, data_dir)))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the crawl's strongly connected components and bow-tie structure."""
    return _rename_node_to_page(
        components.strongly_connected_components(_read_links(spark, data_dir))
    )


def in_degree_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the crawl files in micro-batches and return the final in-degree table."""
    job = InDegrees(spark, create_scratch_folder(spark, "degrees").path)
    return replay_files(read_table(spark, data_dir, "web_lines"), job)


def edge_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by category for each crawl file and citation dump file."""
    web_lines, citation_lines = (
        read_table(spark, data_dir, f"{source}_lines").withColumn(
            "source", F.lit(source)
        )
        for source in ("web", "citation")
    )
    return jobs.audit_edge_lists(
        web_lines.union(citation_lines), create_scratch_folder(spark, "quarantine").path
    )


def _read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return links(strip_bom(read_table(spark, data_dir, "web_lines")))


def _rename_node_to_page(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed("node", "page")
