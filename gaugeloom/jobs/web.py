"""Jobs that process the edge-list files of a web crawl."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeloom.operators.graph import degrees, edge_lists
from gaugeloom.scratch import save
from gaugeloom.sources.csv_files import write_csv_report
from gaugeloom.sources.lines import strip_bom, read_text
from gaugeloom.sources.stored_table import overwrite_table

log = logging.getLogger(__name__)

TOP_DESTINATIONS = 50


def report_in_degrees(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    k: int = TOP_DESTINATIONS,
) -> DataFrame:
    """Write a crawl's in-degree distribution and top ``k`` destinations; return the latter with their link share.

    The input is scanned once, and everything else is derived from the degree table. Each report is a single
    CSV file, overwritten on rerun; m links produce at most sqrt(2m) distinct degrees.
    """
    in_degrees = degrees.checkpoint_in_degrees(
        edge_lists.links(read_text(spark, input_folder))
    )
    n_links = in_degrees.facts["n_links"]
    hubs = save(
        degrees.with_hub_share(degrees.get_top_hubs(in_degrees.rows, k), n_links)
    ).rows
    write_csv_report(
        degrees.compute_degree_distribution(in_degrees.rows),
        f"{output_folder}/in_degree_distribution.csv",
        "in_degree",
    )
    write_csv_report(
        hubs.select("dst", "in_degree", "rank"),
        f"{output_folder}/top{k}_destinations.csv",
        "rank",
    )
    log.info(
        "read %d links to %d destinations from %s",
        n_links,
        in_degrees.count,
        input_folder,
    )
    return hubs


def audit_edge_lists(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Count lines by class for each ``source`` and file, and quarantine the malformed ones."""
    line_counts = save(
        edge_lists.aggregate_lines(edge_lists.classify_lines(strip_bom(lines)))
    ).rows
    malformed = line_counts.filter(edge_lists.is_malformed())
    overwrite_table(
        malformed.select(*lines.columns, F.col("line_class").alias("reason")),
        quarantine_path,
    )
    return edge_lists.count_line_classes(line_counts, "source", "file_name")
