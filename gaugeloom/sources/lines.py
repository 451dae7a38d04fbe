"""Read and write text files as DataFrames of numbered lines.

A folder may contain plain files, compressed files and *split files*. A split file is a partition directory
``file_name=<name>`` whose part files, in name order, form one logical file. This lets multiple tasks write
one large file in parallel. File names must be unique within the folder and its subfolders.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeloom.functions.text import strip_byte_order_mark
from gaugeloom.operators.joins import attach
from gaugeloom.operators.rows import get_top_k
from gaugeloom.scratch import Checkpoint, save
from gaugeloom.session import (
    get_hot_key_threshold,
    configure_session,
    get_shuffle_partitions,
)
from gaugeloom.sources.filesystem import build_file_stream_reader

_GROUP_GROWTH_FACTOR = 8


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_text`` from all files under ``path``, with no guarantee of line order."""
    return _read_text_files(spark, path).select(F.col("value").alias("line_text"))


def stream_text(spark: SparkSession, folder: str, *, bounded: bool = True) -> DataFrame:
    """Stream ``file_path`` and ``line_text`` from ``folder``, reading each file within one micro-batch.

    A ``bounded`` stream raises an error on split files, since their parts could span micro-batches.
    """
    path = F.col("_metadata.file_path")
    if bounded:
        path = F.when(
            path.contains("/file_name="),
            F.raise_error("split files need bounded=False"),
        ).otherwise(path)
    text_df = build_file_stream_reader(spark, bounded=bounded).text(folder)
    return text_df.select(path.alias("file_path"), F.col("value").alias("line_text"))


def take_in_file_order(
    spark: SparkSession, path: str, n: int, parse: Callable[[DataFrame], DataFrame]
) -> Checkpoint:
    """Apply ``parse`` to the lines under ``path`` and return the first ``n`` rows with their ``rank``.

    Files are read in order, in increasingly large groups, until there are enough rows. Each task returns
    only its own first rows, which avoids numbering or shuffling the input lines.
    """
    text_df = _read_text_files(spark, path)
    position_cols = ("part", "split", "line_id")
    pending_files = sorted(
        ("/".join(uri.split("/")[-2:]) for uri in text_df.inputFiles()),
        key=_file_sort_key,
    )
    result, group_size = None, 1
    while result is None or pending_files and result.count < n:
        group = pending_files[:group_size]
        pending_files = pending_files[group_size:]
        offset = result.count if result else 0
        # Spark uses the path filter to prune files before opening any of them.
        parsed_df = parse(
            _with_split_metadata(
                text_df.filter(
                    F.substring_index("_metadata.file_path", "/", -2).isin(group)
                )
            )
        )
        if len(group) == 1 and group[0].endswith(".gz"):
            # Gzip is not splittable, so a single task reads the file in order and can stop early.
            parsed_df = parsed_df.limit(n - offset)
        with_file_name = parsed_df.withColumn(
            "file_name", extract_file_name(F.col("part"))
        )
        ranked_df = get_top_k(
            with_file_name, n - offset, "file_name", F.length("part"), *position_cols
        ).drop(*position_cols)
        if result is None:
            result = save(ranked_df)
        else:
            previous = result
            result = save(
                result.rows.union(ranked_df.withColumn("rank", F.col("rank") + offset))
            )
            previous.discard()
        group_size *= _GROUP_GROWTH_FACTOR
    return result


def number_in_file_order(lines: Checkpoint, output_col: str) -> DataFrame:
    """Add consecutive 1-based row numbers ordered by (``file_name``, ``line_no``) and return rows in that order.

    The input may be a subset of each file's lines. Offsets come from per-chunk row counts, so only
    those counts are shuffled to a single partition.
    """
    spark = lines.rows.sparkSession
    chunk_keys = ["file_name", "_stretch"]
    chunked_df = lines.rows.withColumn(
        "_stretch", F.floor(F.col("line_no") / get_hot_key_threshold(spark))
    )
    chunk_offset = F.sum("count").over(Window.orderBy(*chunk_keys)) - F.col("count")
    offsets = lines.reduced(
        chunked_df.groupBy(*chunk_keys)
        .count()
        .select(*chunk_keys, chunk_offset.alias("_before"))
    )
    n_partitions = get_shuffle_partitions(spark)
    running_window = (
        Window.partitionBy("_task")
        .orderBy("_before", "line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        attach(chunked_df, offsets, chunk_keys)
        .withColumn(
            "_task", (F.col("_before") / max(lines.count, 1) * n_partitions).cast("int")
        )
        .repartitionById(n_partitions, "_task")
        .withColumn(
            output_col,
            F.min("_before").over(running_window) + F.row_number().over(running_window),
        )
        .drop("_stretch", "_before", "_task")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name``, ``line_no`` and ``line_text`` from a file or from all files in a folder.

    Large files are read in multiple input splits. Lines are numbered within each split, then joined to a
    table of per-split offsets to get their line number in the file.
    """
    # Checkpoint because the generated IDs are not stable across scans; this also decompresses each file only once.
    lines = save(_with_split_metadata(_read_text_files(spark, path))).rows
    running_window = Window.partitionBy("file_name").orderBy(
        F.length("part"), "part", "split"
    )
    split_offsets = (
        lines.groupBy("part", "split")
        .agg(F.max("line_id").alias("last_id"), F.count("*").alias("n_lines"))
        .withColumn("file_name", extract_file_name(F.col("part")))
        .select(
            "part",
            "split",
            "file_name",
            (F.sum("n_lines").over(running_window) - F.col("last_id")).alias("shift"),
        )
    )
    return attach(lines, split_offsets, ["part", "split"]).select(
        "file_name", (F.col("line_id") + F.col("shift")).alias("line_no"), "line_text"
    )


def write_lines(
    lines: DataFrame,
    folder: str,
    *,
    compression: str | None = None,
    subfolders: Sequence[str] = (),
) -> None:
    """Append numbered lines to ``folder`` as split files, partitioned by ``subfolders`` and ``file_name``."""
    partition_cols = [*subfolders, "file_name"]
    (
        lines.withColumn("file_name", F.url_encode("file_name"))
        .repartitionByRange(*partition_cols, "line_no")
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line_text")
        .write.mode("append")
        .partitionBy(*partition_cols)
        .text(folder, compression=compression)
    )


def strip_bom(lines: DataFrame) -> DataFrame:
    """Remove any leading byte order mark from the first line of each file."""
    return lines.withColumn(
        "line_text", strip_byte_order_mark(F.col("line_text"), F.col("line_no"))
    )


def extract_file_name(file_path: Column) -> Column:
    """Extract the file name from a path. For a part of a split file, return the logical file name."""

    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    folder = F.substring_index(F.substring_index(file_path, "/", -2), "/", 1)
    # The name is encoded three times: by ``write_lines``, by Spark's writer, and as part of a URI.
    split_file_name = F.url_decode(
        percent_decode(percent_decode(F.substring_index(folder, "=", -1)))
    )
    plain_file_name = percent_decode(F.substring_index(file_path, "/", -1))
    return F.when(folder.startswith("file_name="), split_file_name).otherwise(
        plain_file_name
    )


def _file_sort_key(folder_and_name: str) -> tuple[str, int, str]:
    """Return a sort key for ``folder/name``: the file name as in ``extract_file_name``, then the part number."""
    folder, _, name = folder_and_name.partition("/")
    if folder.startswith("file_name="):
        return (
            unquote_plus(unquote(unquote(folder.rpartition("=")[2]))),
            len(name),
            name,
        )
    return unquote(name), 0, ""


def _read_text_files(spark: SparkSession, path: str) -> DataFrame:
    return configure_session(spark).read.text(path, recursiveFileLookup=True)


def _with_split_metadata(text_df: DataFrame) -> DataFrame:
    """Add each line's source path, input split offset and an ID that increases monotonically within the split."""
    return text_df.select(
        F.col("_metadata.file_path").alias("part"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line_text"),
    )
