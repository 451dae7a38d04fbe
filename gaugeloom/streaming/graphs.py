"""Streaming jobs that incrementally update graphs and their degrees as files and loads arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugeloom.jobs.citations import CitationGraph
from gaugeloom.jobs.web import TOP_DESTINATIONS
from gaugeloom.operators.graph.degrees import get_top_hubs
from gaugeloom.operators.graph.edge_lists import links
from gaugeloom.operators.joins import attach
from gaugeloom.operators.scans import with_running_aggregates, sum_before
from gaugeloom.scratch import save
from gaugeloom.sources.lines import extract_file_name
from gaugeloom.sources.stored_table import WriterOffset
from gaugeloom.streaming.base import TableJob


class InDegrees(TableJob):
    """Maintains in-degrees and the top-k destinations from a ``stream_text`` stream.

    A file never spans batches, so per-page file counts are additive and old files are never reread.
    Every batch links to pages throughout the table, so it only appends its own counts, which are summed
    on read and compacted every ``batches_per_fold`` batches. Degrees never decrease, so the only top-k
    candidates are the previous top k and the pages in the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        k: int = TOP_DESTINATIONS,
        batches_per_fold: int = 100,
    ):
        super().__init__(spark, folder)
        self.k = k
        self.batches_per_fold = batches_per_fold
        self.counts = self.table(
            "counts", "dst bigint, in_degree bigint, n_files bigint", ["dst"]
        )
        self.top = self.table("top", "dst bigint, in_degree bigint, rank int")

    def apply(self, batch: DataFrame, offset: WriterOffset) -> None:
        batch_counts = save(
            links(batch)
            .groupBy("dst", "file_path")
            .agg(F.count("*").alias("n_links"))
            .groupBy("dst")
            .agg(
                F.sum("n_links").alias("in_degree"),
                F.count_distinct(extract_file_name(F.col("file_path"))).alias(
                    "n_files"
                ),
            )
        )
        should_compact = (offset.position + 1) % self.batches_per_fold == 0
        (self.counts.accumulate if should_compact else self.counts.append)(
            batch_counts.rows, offset
        )
        candidates = batch_counts.rows.select("dst").union(
            self.top.read().select("dst")
        )
        self.top.replace(
            get_top_hubs(
                _sum_counts(
                    attach(self.counts.read(), candidates, ["dst"], "left_semi")
                ),
                self.k,
            ),
            offset,
        )

    def result(self) -> DataFrame:
        return _sum_counts(self.counts.read())


class CitationDeliveries(TableJob):
    """Merges numbered loads of citation rows into a stored graph and logs what each load added.

    Loads arrive in order, as files that may span several batches. A *part* is one file's rows for one load,
    identified by the sum of their hashes. The log aggregates deduplicated parts, so it is unchanged if files
    are redelivered, or if a whole load is redelivered in one batch as different files. Its other metrics are
    computed from the stored graph, so the two stay consistent wherever the job is interrupted.
    """

    _PART = ("load_no", "digest", "n_rows", "n_rejected")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.graph = CitationGraph(spark, (self.folder / "graph").path)
        counts_schema = "n_rows bigint, n_rejected bigint"
        self.parts = self.table(
            "parts",
            f"load_no int, digest decimal(38, 0), {counts_schema}, n_copies bigint",
            self._PART,
        )
        self.log = self.table(
            "log",
            f"load_no int, {counts_schema}, new_citations bigint, new_patents bigint",
            ["load_no"],
        )

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        return super().writers(
            stream.withColumn("file_path", F.col("_metadata.file_path"))
        )

    def apply(self, batch: DataFrame, offset: WriterOffset) -> None:
        batch_parts = save(self._parts_of(batch), first=F.min("load_no"))
        is_recent = F.col("load_no") >= F.lit(batch_parts.facts["first"])
        self.graph.merge(batch.drop("file_path"), offset)

        duplicate_loads = self._deliveries(batch_parts.rows).intersect(
            self._deliveries(self.parts.read().filter(is_recent))
        )
        max_copies = F.max("n_copies").alias("n_copies")
        parts_to_merge = batch_parts.rows.join(duplicate_loads, "load_no", "left_anti")
        self.parts.merge(
            parts_to_merge,
            lambda combined: combined.groupBy(*self._PART).agg(max_copies),
            offset,
        )

        log_entries = self._deliveries(self.parts.read().filter(is_recent))
        for table, name in (
            (self.graph.citations, "new_citations"),
            (self.graph.patents, "new_patents"),
        ):
            insert_counts = (
                table.read()
                .filter(is_recent)
                .groupBy("load_no")
                .agg(F.count("*").alias(name))
            )
            log_entries = log_entries.join(insert_counts, "load_no", "left").fillna(
                0, [name]
            )
        self.log.upsert(log_entries, offset)

    def result(self) -> DataFrame:
        """Return the load log with cumulative citation and patent counts after each load."""
        increments = {
            "total_citations": F.col("new_citations"),
            "total_patents": F.col("new_patents"),
        }
        prior_totals = with_running_aggregates(
            self.log.read(),
            F.col("load_no"),
            **{name: sum_before(increment) for name, increment in increments.items()},
        )
        return prior_totals.withColumns(
            {name: F.col(name) + increment for name, increment in increments.items()}
        )

    def _parts_of(self, batch: DataFrame) -> DataFrame:
        row_hash = F.xxhash64("citing", "cited", F.isnull("citing")).cast(
            "decimal(28, 0)"
        )
        n_rejected = F.count_if(F.isnull("citing") | F.isnull("cited"))
        return (
            batch.groupBy("load_no", "file_path")
            .agg(
                F.sum(row_hash).alias("digest"),
                F.count("*").alias("n_rows"),
                n_rejected.alias("n_rejected"),
            )
            .groupBy(*self._PART)
            .agg(F.count("*").alias("n_copies"))
        )

    def _deliveries(self, parts: DataFrame) -> DataFrame:
        sums = (
            F.sum(F.col(name) * F.col("n_copies")).alias(name)
            for name in self._PART[1:]
        )
        return parts.groupBy("load_no").agg(*sums)


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("dst").agg(
        F.sum("in_degree").alias("in_degree"), F.sum("n_files").alias("n_files")
    )
