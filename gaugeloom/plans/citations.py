"""Patent queries over ``citation_lines``, ``citations``, ``patent_targets`` and ``path_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeloom.jobs import citations as jobs
from gaugeloom.jobs.citations import EDGE_COLUMNS, TOP_PATENTS
from gaugeloom.operators.graph import (
    cohesion,
    distances,
    neighbourhoods,
    paths,
    similarity,
)
from gaugeloom.operators.graph.communities import detect_communities
from gaugeloom.operators.graph.components import (
    connected_components,
    find_cycle_members,
)
from gaugeloom.operators.graph.degrees import collect_hub_ids
from gaugeloom.operators.graph.edges import from_citations
from gaugeloom.operators.graph.suggestions import suggest_edges
from gaugeloom.operators.rows import find_duplicate_keys
from gaugeloom.scratch import create_scratch_folder
from gaugeloom.sources.csv_files import write_csv
from gaugeloom.sources.lines import write_lines
from gaugeloom.sources.tables import read_table
from gaugeloom.streaming.graphs import CitationDeliveries
from gaugeloom.streaming.replay import replay


def subset_extract(
    spark: SparkSession, data_dir: str, n_edges: int = jobs.SUBSET_SIZE
) -> DataFrame:
    """Extract the first ``n_edges`` citations of the archived dump, in file order, and return them as written for import."""
    output = create_scratch_folder(spark, "subset") / "citations.csv"
    return jobs.extract_subset(
        spark, _restore_dump(spark, data_dir), output.path, n_edges
    )


def dump_connectivity(
    spark: SparkSession, data_dir: str, first_cut: int = jobs.SUBSET_SIZE
) -> DataFrame:
    """Measure graph connectivity over growing prefixes of the archived dump, to help choose a subset size."""
    output_path = create_scratch_folder(spark, "pairs").path
    return jobs.measure_connectivity(
        spark, _restore_dump(spark, data_dir), output_path, first_cut
    )


def dump_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the full archived dump and summarize its most-cited patents."""
    return jobs.analyse_dump(
        spark,
        _restore_dump(spark, data_dir),
        create_scratch_folder(spark, "study").path,
    )


def graph_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the citation rows via CSV; return the stored citations and the verified counts."""
    folder = create_scratch_folder(spark, "import")
    csv_path = write_csv(
        _read_citations(spark, data_dir).select(*EDGE_COLUMNS), (folder / "csv").path
    )
    counts = jobs.import_csv(spark, csv_path, (folder / "graph").path)
    stored_df = jobs.CitationGraph(spark, (folder / "graph").path).citations.read()
    return stored_df.select(
        *EDGE_COLUMNS,
        *(F.lit(n).cast("long").alias(name) for name, n in counts._asdict().items()),
    )


def incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the loads as a stream and report what each one added to the stored graph."""
    job = CitationDeliveries(spark, create_scratch_folder(spark, "deliveries").path)
    return replay(_read_citations(spark, data_dir), F.col("load_no"), job)


def duplicate_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate citations and summarize the loads they appear in."""
    return find_duplicate_keys(
        _read_citations(spark, data_dir).dropna(subset=list(EDGE_COLUMNS)),
        EDGE_COLUMNS,
        F.count_distinct("load_no").alias("n_loads"),
        F.min("load_no").alias("first_load"),
        F.max("load_no").alias("last_load"),
    )


def top_cited(spark: SparkSession, data_dir: str, k: int = TOP_PATENTS) -> DataFrame:
    """Return the ``k`` most-cited patents."""
    return jobs.get_most_cited(_read_edges(spark, data_dir).distinct(), k)


def neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the outgoing and incoming citations of each requested patent."""
    adjacency_df = neighbourhoods.get_neighbour_lists(
        _read_edges(spark, data_dir), _read_targets(spark, data_dir)
    )
    return adjacency_df.toDF("patent", "references_out", "cited_by")


def neighbour_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per neighbour of each requested patent, for hubs whose adjacency lists are too large for one row."""
    neighbours_df = neighbourhoods.get_neighbour_rows(
        _read_edges(spark, data_dir), _read_targets(spark, data_dir)
    )
    direction = F.when(F.col("is_out"), "references_out").otherwise("cited_by")
    return neighbours_df.select("node", direction, "other").toDF(
        "patent", "direction", "neighbour"
    )


def disruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patent's disruption index: whether it is cited instead of its references (disruptive) or alongside them."""
    disruption_df = cohesion.disruption(_read_edges(spark, data_dir))
    return disruption_df.toDF(
        "patent", "n_references", "n_citers", "n_continuing", "disruption"
    )


def second_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each patent's one-hop and two-hop references and citers."""
    counts_df = neighbourhoods.count_two_hop_neighbours(_read_edges(spark, data_dir))
    return counts_df.toDF(
        "patent", "references_1", "references_2", "citers_1", "citers_2"
    )


def shortest_paths(
    spark: SparkSession, data_dir: str, max_hops: int = distances.MAX_HOPS
) -> DataFrame:
    """Find a shortest undirected citation path for each requested pair of patents."""
    requests_df = read_table(spark, data_dir, "path_requests").withColumnRenamed(
        "request_id", "pair"
    )
    paths_df = paths.shortest_paths(_read_edges(spark, data_dir), requests_df, max_hops)
    return paths_df.withColumnsRenamed({"pair": "request_id", "chain": "linkage_chain"})


def hub_distances(spark: SparkSession, data_dir: str, n_hubs: int = 5) -> DataFrame:
    """Find each patent's nearest hub among the most-cited patents, and its distance in hops."""
    edges_df = _read_edges(spark, data_dir)
    return distances.nearest_origins(
        edges_df, collect_hub_ids(edges_df.distinct(), n_hubs)
    ).toDF("patent", "nearest_hub", "hops")


def influence_generations(
    spark: SparkSession, data_dir: str, n_hubs: int = TOP_PATENTS
) -> DataFrame:
    """Count the patents reachable from each of the most-cited patents, by citation generation."""
    edges_df = _read_edges(spark, data_dir)
    generations_df = distances.generations(
        edges_df, collect_hub_ids(edges_df.distinct(), n_hubs)
    )
    return generations_df.toDF("hub", "generation", "n_patents", "cumulative_patents")


def hop_plot_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of patent pairs within each hop count."""
    return distances.hop_plot(_read_edges(spark, data_dir)).withColumnRenamed(
        "n_nodes", "n_patents"
    )


def betweenness_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate betweenness centrality: the share of shortest paths that pass through each patent."""
    return paths.betweenness(_read_edges(spark, data_dir)).toDF(
        "patent", "est_betweenness"
    )


def components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patent's connected component and the size of that component."""
    return connected_components(_read_edges(spark, data_dir)).toDF(
        "patent", "component", "n_patents", "n_citations"
    )


def cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of patents that form citation cycles, which indicate incorrect IDs or swapped columns."""
    return find_cycle_members(_read_edges(spark, data_dir)).toDF(
        "patent", "cycle_group", "n_patents"
    )


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patent's core number in the k-core decomposition of the graph."""
    return cohesion.compute_core_numbers(
        _read_edges(spark, data_dir)
    ).withColumnRenamed("node", "patent")


def communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities (technology fields): groups of patents with far more internal than external citations."""
    return detect_communities(_read_edges(spark, data_dir)).toDF(
        "patent", "community", "n_patents"
    )


def co_citation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of patents that are repeatedly cited together."""
    return similarity.compute_co_citations(_read_edges(spark, data_dir)).toDF(
        "patent_a", "patent_b", "n_shared", "strength"
    )


def similar_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of patents with nearly identical references, such as continuations."""
    pairs_df = similarity.find_similar_sources(_read_edges(spark, data_dir))
    return pairs_df.toDF("patent_a", "patent_b", "n_shared", "similarity")


def link_prediction(
    spark: SparkSession, data_dir: str, last_known_load: int = 10
) -> DataFrame:
    """Predict ten references per patent from loads up to ``last_known_load``, and flag those found in later loads."""
    citations_df = _read_citations(spark, data_dir)
    is_training = F.col("load_no") <= last_known_load
    holdout_df = (
        from_citations(citations_df.filter(~is_training))
        .distinct()
        .withColumn("is_hit", F.lit(True))
    )
    predictions_df = (
        suggest_edges(from_citations(citations_df.filter(is_training)))
        .join(holdout_df, ["src", "dst"], "left")
        .fillna(False)
    )
    return predictions_df.select(
        F.col("src").alias("patent"), "rank", F.col("dst").alias("suggested"), "is_hit"
    )


def _read_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "citations")


def _read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return from_citations(_read_citations(spark, data_dir))


def _read_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "patent_targets")
        .select(F.col("patent_id").alias("node"))
        .distinct()
    )


def _restore_dump(spark: SparkSession, data_dir: str) -> str:
    """Write the archived dump to a scratch folder as text files, gzipping those named ``*.gz``, and return its path."""
    lines_df = read_table(spark, data_dir, "citation_lines")
    dump_dir = create_scratch_folder(spark, "dump").path
    is_compressed = F.col("file_name").endswith(".gz")
    write_lines(lines_df.filter(~is_compressed), dump_dir)
    write_lines(lines_df.filter(is_compressed), dump_dir, compression="gzip")
    return dump_dir
