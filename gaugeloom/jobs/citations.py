"""Jobs that extract patent citations from a dump, store them as a graph and analyse it."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeloom.functions.text import to_integer, trim_whitespace
from gaugeloom.operators.graph import degrees, edge_lists
from gaugeloom.operators.graph.components import compute_cumulative_connectivity
from gaugeloom.operators.graph.edges import from_citations
from gaugeloom.operators.graph.neighbourhoods import get_neighbour_lists
from gaugeloom.operators.graph.paths import shortest_paths
from gaugeloom.operators.joins import attach
from gaugeloom.operators.rows import with_columns_evaluated_once
from gaugeloom.scratch import save, short_lived
from gaugeloom.sources.csv_files import read_csv, write_csv, write_csv_report
from gaugeloom.sources.lines import (
    take_in_file_order,
    number_in_file_order,
    read_lines,
    read_text,
)
from gaugeloom.sources.stored_table import (
    IntegrityError,
    WriterOffset,
    StoredTable,
    overwrite_table,
)

log = logging.getLogger(__name__)

EDGE_COLUMNS = ("citing", "cited")
SUBSET_SIZE = 5_000
TOP_PATENTS = 10


class GraphCounts(NamedTuple):
    """Patent and citation counts of a stored graph."""

    n_patents: int
    n_citations: int


class CitationGraph:
    """Deduplicated patent and citation tables, plus a quarantine table for rejected rows.

    If input batches are numbered, each row's ``load_no`` identifies the batch that first loaded it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.patents = StoredTable(
            spark, f"{folder}/patents", "patent bigint, load_no int", ["patent"]
        )
        self.citations = StoredTable(
            spark,
            f"{folder}/citations",
            "citing bigint, cited bigint, load_no int",
            EDGE_COLUMNS,
        )
        self.rejected = StoredTable(
            spark,
            f"{folder}/rejected",
            "citing string, cited string, load_no int, n_rows bigint",
            [*EDGE_COLUMNS, "load_no"],
        )

    def edges(self) -> DataFrame:
        """Return the stored citations as an edge list with ``src`` and ``dst`` columns."""
        return from_citations(self.citations.read())

    @short_lived()
    def merge(self, df: DataFrame, offset: WriterOffset | None = None) -> None:
        """Insert the patents and citations in ``df`` (citing, cited, load_no) that are not already stored.

        Ids may be strings. Rows with a missing or non-integer id are quarantined and add nothing to the graph.
        Patents are written before citations, so an interrupted merge leaves no dangling edges.
        """
        id_exprs = {
            f"{column}_id": to_integer(trim_whitespace(F.col(column).cast("string")))
            for column in EDGE_COLUMNS
        }
        is_valid = F.col("citing_id").isNotNull() & F.col("cited_id").isNotNull()
        # Keep the raw text only for rejected rows, so the input is read once and the checkpoint stays small.
        raw_text_exprs = {
            column: F.when(~is_valid, F.col(column).cast("string"))
            for column in EDGE_COLUMNS
        }
        parsed = save(
            with_columns_evaluated_once(df, **id_exprs).withColumns(raw_text_exprs),
            n_refused=F.count_if(~is_valid),
        )

        if parsed.facts["n_refused"]:
            rejected_groups = (
                parsed.rows.filter(~is_valid)
                .fillna("")
                .groupBy(*EDGE_COLUMNS, "load_no")
            )
            self.rejected.insert_missing(
                rejected_groups.agg(F.count("*").alias("n_rows")), offset
            )
        pairs = (
            parsed.rows.filter(is_valid)
            .select(*id_exprs, "load_no")
            .toDF(*EDGE_COLUMNS, "load_no")
        )
        endpoints = pairs.select(
            F.explode(F.array(*EDGE_COLUMNS)).alias("patent"), "load_no"
        )
        first_load = F.min("load_no").alias("load_no")
        self.patents.insert_missing(endpoints.groupBy("patent").agg(first_load), offset)
        self.citations.insert_missing(
            pairs.groupBy(*EDGE_COLUMNS).agg(first_load), offset
        )

    def verify(self) -> GraphCounts:
        """Count patents and citations; raise ``IntegrityError`` if a patent is duplicated, or referenced but missing."""
        stored_ids = self.patents.read().select(
            "patent", F.lit(True).alias("is_stored")
        )
        referenced_ids = self.citations.read().select(
            F.explode(F.array(*EDGE_COLUMNS)), F.lit(False)
        )
        n_stored = F.col("n_stored")
        n_patents, n_endpoints, n_duplicates, n_missing = (
            stored_ids.union(referenced_ids)
            .groupBy("patent")
            .agg(
                F.count_if("is_stored").alias("n_stored"),
                F.count_if(~F.col("is_stored")).alias("n_ends"),
            )
            .agg(
                F.sum(n_stored),
                F.sum("n_ends"),
                F.count_if(n_stored > 1),
                F.count_if(n_stored == 0),
            )
            .fillna(0)
            .first()
        )
        if n_duplicates or n_missing:
            raise IntegrityError(
                f"{n_duplicates} patents are stored twice and {n_missing} are cited but not stored"
            )
        return GraphCounts(n_patents, n_endpoints // 2)


def extract_subset(
    spark: SparkSession, source: str, output_path: str, n_edges: int = SUBSET_SIZE
) -> DataFrame:
    """Write the first ``n_edges`` pairs of a plain or compressed dump, in file order, as one CSV file."""
    first_pairs = take_in_file_order(spark, source, n_edges, edge_lists.pairs)
    subset = first_pairs.rows.select(
        F.col("rank").cast("long").alias("edge_no"), *EDGE_COLUMNS
    )
    write_csv_report(subset, output_path, "edge_no", EDGE_COLUMNS)
    n_patents = subset.select(F.explode(F.array(*EDGE_COLUMNS))).distinct().count()
    is_short = first_pairs.count < n_edges
    if is_short:
        log.warning(
            "%s holds only %d of the %d edges asked for",
            source,
            first_pairs.count,
            n_edges,
        )
    log.info(
        "wrote %d edges between %d patents to %s",
        first_pairs.count,
        n_patents,
        output_path,
    )
    return subset.withColumns(
        {"n_patents": F.lit(n_patents).cast("long"), "is_short": F.lit(is_short)}
    )


def measure_connectivity(
    spark: SparkSession, source: str, output_path: str, first_cut: int = SUBSET_SIZE
) -> DataFrame:
    """Write all pairs of a dump, numbered in file order, and report graph connectivity at increasing cutoffs.

    Returns one row for the first ``first_cut`` pairs, for each doubling of that cutoff, and for the full dump.
    This shows how large a subset must be before paths between its patents are likely to exist.
    """
    if first_cut < 1:
        raise ValueError("the first cut must hold at least one pair")
    table = StoredTable(
        spark, output_path, "edge_no bigint, citing string, cited string"
    )
    with short_lived():
        pairs = save(edge_lists.pairs(read_lines(spark, source)))
        table.replace(number_in_file_order(pairs, "edge_no"))
    if pairs.count < first_cut:
        log.warning(
            "%s holds only %d pairs, fewer than the first cut of %d",
            source,
            pairs.count,
            first_cut,
        )
    cutoffs = sorted(
        {min(first_cut << exponent, pairs.count) for exponent in range(64)} - {0}
    )
    edges = from_citations(
        table.read().withColumns(
            {column: to_integer(F.col(column)) for column in EDGE_COLUMNS}
        ),
        "edge_no",
    )
    column_mapping = {
        "cut": "n_pairs",
        "n_edges": "n_citations",
        "n_nodes": "n_patents",
    }
    return compute_cumulative_connectivity(edges, cutoffs).withColumnsRenamed(
        column_mapping
    )


def import_csv(spark: SparkSession, csv_path: str, graph_folder: str) -> GraphCounts:
    """Merge CSV rows with the header ``citing,cited`` into a stored graph, verify it and return its counts."""
    graph = CitationGraph(spark, graph_folder)
    graph.merge(
        read_csv(spark, csv_path, EDGE_COLUMNS).withColumn(
            "load_no", F.lit(None).cast("int")
        )
    )
    counts = graph.verify()
    log.info("%s holds %d patents and %d citations", graph_folder, *counts)
    return counts


def analyse_dump(
    spark: SparkSession, source: str, output_folder: str, k: int = TOP_PATENTS
) -> DataFrame:
    """Import a full dump into a stored graph and write a report on its ``k`` most-cited patents."""
    csv_path = write_csv(
        edge_lists.pairs(read_text(spark, source)), f"{output_folder}/pairs"
    )
    import_csv(spark, csv_path, f"{output_folder}/graph")
    edges = CitationGraph(spark, f"{output_folder}/graph").edges()
    return overwrite_table(describe_most_cited(edges, k), f"{output_folder}/most_cited")


def get_most_cited(edges: DataFrame, k: int = TOP_PATENTS) -> DataFrame:
    """Return ``patent``, ``in_degree`` and ``rank`` for the top ``k`` patents by in-degree."""
    return degrees.get_top_hubs(degrees.compute_in_degrees(edges), k).withColumnRenamed(
        "dst", "patent"
    )


def describe_most_cited(edges: DataFrame, k: int = TOP_PATENTS) -> DataFrame:
    """Return the most-cited patents with their neighbours and a shortest path to ``far_patent``.

    ``far_patent`` is the lowest id with outgoing but no incoming citations. It represents the graph's periphery.
    """
    top_patents = save(get_most_cited(edges, k))
    uncited = edges.select("src").distinct().subtract(edges.select("dst").distinct())
    far_patent = F.lit(uncited.agg(F.min("src")).first()[0]).cast("long")
    pairs = top_patents.select(pair="patent", from_id="patent").rows.withColumn(
        "to_id", far_patent
    )
    paths = (
        shortest_paths(edges, pairs)
        .select("pair", "hops", "chain")
        .toDF("patent", "hops", "linkage_chain")
    )
    neighbours = get_neighbour_lists(edges, top_patents.select(node="patent")).toDF(
        "patent", "references_out", "cited_by"
    )
    report = attach(neighbours, top_patents, ["patent"]).select(
        "patent", "rank", "in_degree", "references_out", "cited_by"
    )
    return report.withColumn("far_patent", far_patent).join(paths, "patent", "left")
