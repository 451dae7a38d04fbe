"""CLI subcommands. Each function's signature defines its arguments, and its docstring is the help text."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gaugeloom.jobs import citations, climate, traffic, web
from gaugeloom.operators.climate.series import (
    PROJECTIONS_END,
    RECORD_START,
    get_latest_points,
)
from gaugeloom.operators.graph.distances import MAX_HOPS
from gaugeloom.operators.graph.neighbourhoods import get_neighbour_lists
from gaugeloom.operators.graph.paths import shortest_paths
from gaugeloom.operators.traffic.messages import TOPIC_PARTITIONS
from gaugeloom.operators.traffic.windows import WATERMARK_DELAY, WINDOW_DURATION
from gaugeloom.plans.catalogue import QUERIES
from gaugeloom.sources.csv_files import read_csv
from gaugeloom.sources.lines import stream_text
from gaugeloom.sources.stored_table import read_stored_table
from gaugeloom.sources.tables import stream_with_schema
from gaugeloom.sources.topics import open_topic
from gaugeloom.streaming import climate as climate_streams
from gaugeloom.streaming import traffic as traffic_streams
from gaugeloom.streaming.base import StreamJob
from gaugeloom.streaming.graphs import CitationDeliveries, InDegrees

Command = Callable[..., DataFrame | None]
COMMANDS: dict[str, Command] = {}

CLIMATE_STREAMS = {
    "rollups": climate_streams.HourlyRollups,
    "alerts": climate_streams.AnomalyAlerts,
    "latest": climate_streams.LatestValues,
}
TRAFFIC_STREAMS = {
    "corrected": traffic_streams.CorrectedTotals,
    "sliding": traffic_streams.SlidingTotals,
    "partition-aware": traffic_streams.PartitionAwareTotals,
    "dedup": traffic_streams.FirstCopies,
    "sessions": traffic_streams.SensorSessions,
}


class UsageError(ValueError):
    """Raised when a command is given an unknown job or query name."""


def command(function: Command) -> Command:
    """Register ``function`` as a CLI subcommand."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def climate_ingest(
    spark: SparkSession, csv_folder: str, table: str, *, sites: str = ""
) -> DataFrame:
    """Load climate CSV exports into a raw table and show the rejected files. SITES is a CSV of file_name,site."""
    return climate.ingest_exports(
        spark, csv_folder, table, _read_sites(spark, sites)
    ).refused_files


@command
def climate_study(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    *,
    as_of: datetime,
    sites: str = "",
) -> DataFrame:
    """Load exports, then write hourly means, monthly rollups and two-sigma anomalies; show the anomalies."""
    return climate.run_climate_pipeline(
        spark, csv_folder, output, as_of, _read_sites(spark, sites)
    )["anomalies_beyond_2_sigma"]


@command
def climate_merge(spark: SparkSession, writes: str, table: str, refused: str) -> None:
    """Upsert a batch of point writes into a table, keeping the latest write for each point."""
    points_table = climate.sequenced_table(spark, table)
    climate.merge_writes(climate.read_writes(spark, writes), points_table, refused)
    points_table.verify_unique()


@command
def climate_downsample(
    spark: SparkSession, source: str, downsampled: str, *, run_time: datetime
) -> None:
    """Upsert means for the hours completed since the last run. SOURCE is a raw table or a write log."""
    climate.run_hourly_task(
        climate.read_writes(spark, source),
        climate.downsampled_table(spark, downsampled),
        run_time,
    )


@command
def climate_backfill(
    spark: SparkSession,
    source: str,
    downsampled: str,
    *,
    start: datetime = RECORD_START,
    stop: datetime = PROJECTIONS_END,
) -> None:
    """Backfill calendar-month means. SOURCE is a raw table or a write log."""
    points = get_latest_points(climate.read_writes(spark, source), start, stop)
    climate.backfill_months(points, climate.downsampled_table(spark, downsampled))


@command
def climate_repair(
    spark: SparkSession,
    writes: str,
    downsampled: str,
    *,
    stop: datetime,
    start: datetime = RECORD_START,
) -> DataFrame:
    """Update and show the hourly means affected by late-arriving writes."""
    table = climate.downsampled_table(spark, downsampled)
    return climate.repair_hours(climate.read_writes(spark, writes), table, start, stop)


@command
def climate_expire(
    spark: SparkSession,
    downsampled: str,
    *,
    as_of: datetime,
    retention: timedelta = climate.RETENTION,
) -> None:
    """Delete expired rollups from the downsampled table and print unreferenced paths left by earlier runs."""
    for path in climate.expire_rollups(
        climate.downsampled_table(spark, downsampled), as_of, retention
    ):
        print(path)


@command
def climate_check(
    spark: SparkSession, downsampled: str, *, per_series: int = 10
) -> DataFrame:
    """Show the earliest stored rollups for each series."""
    return climate.preview_rollups(
        climate.downsampled_table(spark, downsampled), per_series
    )


@command
def climate_stream(
    spark: SparkSession, job: str, inbox: str, output: str, *, follow: bool = False
) -> DataFrame:
    """Run a streaming JOB on a directory of point writes: rollups, alerts or latest."""
    return _run(
        _resolve_choice(CLIMATE_STREAMS, job)(spark, output),
        stream_with_schema(spark, inbox, "climate_points"),
        follow,
    )


@command
def traffic_publish(
    spark: SparkSession,
    csv_folder: str,
    topic: str,
    *,
    partitions: int = TOPIC_PARTITIONS,
) -> DataFrame:
    """Publish vehicle-count exports to a directory or to kafka://SERVERS/NAME, and show the rejected files."""
    return traffic.publish_exports(spark, csv_folder, topic, partitions).refused_files


@command
def traffic_totals(
    spark: SparkSession,
    topic: str,
    output: str,
    *,
    window: timedelta = WINDOW_DURATION,
    disorder: timedelta = WATERMARK_DELAY,
    console: bool = False,
    follow: bool = False,
) -> DataFrame:
    """Write each sensor's vehicle total once per event-time window, when the window closes."""
    job = traffic_streams.WindowTotals(spark, output, window, disorder, console=console)
    return _run(job, open_topic(topic).subscribe(spark), follow)


@command
def traffic_replay(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    *,
    window: timedelta = WINDOW_DURATION,
    disorder: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Replay vehicle-count exports through the streaming totals job in event-time order."""
    return traffic.replay_exports(spark, csv_folder, output, window, disorder)


@command
def traffic_ledger(spark: SparkSession, csv_folder: str, output: str) -> DataFrame:
    """Replay exports through a topic, deduplication and aggregation, and show a reconciliation of all readings."""
    return traffic.reconcile_exports(spark, csv_folder, output)


@command
def traffic_daily(
    spark: SparkSession, csv_folder: str, archive: str, output: str
) -> DataFrame:
    """Write each sensor's average weekday and weekend traffic, computed from exports and the topic archive."""
    return traffic.report_daily_traffic(spark, csv_folder, archive, output)


@command
def traffic_stream(
    spark: SparkSession, job: str, topic: str, output: str, *, follow: bool = False
) -> DataFrame:
    """Run a streaming JOB on the topic: corrected, sliding, partition-aware, dedup or sessions."""
    return _run(
        _resolve_choice(TRAFFIC_STREAMS, job)(spark, output),
        open_topic(topic).subscribe(spark),
        follow,
    )


@command
def web_in_degree(
    spark: SparkSession, links: str, output: str, *, top: int = web.TOP_DESTINATIONS
) -> DataFrame:
    """Write a crawl's in-degree distribution and top destinations as CSV, and show each top destination's share."""
    return web.report_in_degrees(spark, links, output, top)


@command
def web_stream(
    spark: SparkSession, inbox: str, output: str, *, follow: bool = False
) -> DataFrame:
    """Incrementally update in-degrees and top destinations as crawl files arrive in a directory."""
    return _run(InDegrees(spark, output), stream_text(spark, inbox), follow)


@command
def citation_subset(
    spark: SparkSession, dump: str, csv_file: str, *, edges: int = citations.SUBSET_SIZE
) -> None:
    """Write the first citations of a plain or compressed dump as a CSV file for import."""
    citations.extract_subset(spark, dump, csv_file, edges)


@command
def citation_connectivity(
    spark: SparkSession,
    dump: str,
    output: str,
    *,
    first_cut: int = citations.SUBSET_SIZE,
) -> DataFrame:
    """Write a dump's numbered citation pairs and show graph connectivity at increasing subset sizes."""
    return citations.measure_connectivity(spark, dump, output, first_cut)


@command
def citation_import(spark: SparkSession, csv_path: str, graph: str) -> None:
    """Merge CSV rows of citing,cited into a stored graph and verify its integrity."""
    citations.import_csv(spark, csv_path, graph)


@command
def citation_stream(
    spark: SparkSession, inbox: str, output: str, *, follow: bool = False
) -> DataFrame:
    """Merge numbered batches of citations into the stored graph OUTPUT/graph, and show the merge log."""
    return _run(
        CitationDeliveries(spark, output),
        stream_with_schema(spark, inbox, "citations"),
        follow,
    )


@command
def citation_top(
    spark: SparkSession, graph: str, *, top: int = citations.TOP_PATENTS
) -> DataFrame:
    """Show the most-cited patents in a stored graph."""
    return citations.get_most_cited(citations.CitationGraph(spark, graph).edges(), top)


@command
def citation_neighbours(spark: SparkSession, graph: str, patent: int) -> DataFrame:
    """Show a patent's outgoing and incoming citations."""
    target = spark.sql("SELECT bigint(?) AS node", [patent])
    neighbours = get_neighbour_lists(
        citations.CitationGraph(spark, graph).edges(), target
    )
    return neighbours.toDF("patent", "references_out", "cited_by")


@command
def citation_path(
    spark: SparkSession, graph: str, start: int, end: int, *, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Show a shortest citation path between two patents, ignoring edge direction."""
    pair = spark.sql(
        "SELECT 1 AS pair, bigint(?) AS from_id, bigint(?) AS to_id", [start, end]
    )
    paths = shortest_paths(
        citations.CitationGraph(spark, graph).edges(), pair, max_hops
    )
    return paths.select("hops", "chain").toDF("hops", "linkage_chain")


@command
def citation_study(
    spark: SparkSession, dump: str, output: str, *, top: int = citations.TOP_PATENTS
) -> DataFrame:
    """Import a full dump and report on its most-cited patents."""
    return citations.analyse_dump(spark, dump, output, top)


@command
def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query, such as web.pagerank, on a directory of Parquet tables."""
    return _resolve_choice(QUERIES, name)(spark, data_dir)


@command
def show(spark: SparkSession, table: str) -> DataFrame:
    """Show the current rows of a stored table."""
    return read_stored_table(spark, table)


def _resolve_choice(choices: dict[str, Callable], name: str) -> Callable:
    if name not in choices:
        raise UsageError(f"{name} is not one of: {', '.join(choices)}")
    return choices[name]


def _read_sites(spark: SparkSession, path: str) -> DataFrame | None:
    return read_csv(spark, path, ("file_name", "site")) if path else None


def _run(job: StreamJob, stream: DataFrame, follow: bool) -> DataFrame:
    if follow:
        job.start(stream)
        job.spark.streams.awaitAnyTermination()
    else:
        job.catch_up(stream)
    return job.result()
