"""Replay recorded data through a streaming job, for backfills and for testing against an archive.

The rows are split into batches and written to a queue folder in one pass. Batches are then moved, one
at a time, into the job's input folder, and the job is run after each move. Queue creation and the
moves are atomic, so an interrupted replay can be restarted without cleanup. Each batch is bounded
in size and internally unordered, so it is always processed as a single micro-batch.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.operators.scans import with_quantile_block
from gaugeloom.session import get_max_batch_rows, get_shuffle_partitions
from gaugeloom.sources.filesystem import build_file_stream_reader
from gaugeloom.sources.lines import stream_text, write_lines
from gaugeloom.streaming.base import StreamJob

_MIN_ROWS_PER_FILE = 10_000


def replay(
    rows: DataFrame, order_by: Column, job: StreamJob, n_batches: int | None = None
) -> DataFrame:
    """Stream ``rows`` through ``job`` in ascending ``order_by`` order and return the job's result.

    Rows with the same ``order_by`` value are always in the same batch. By default, ``n_batches``
    scales with the row count and is at least two.
    """

    def write_batches(folder: str) -> None:
        n_rows = rows.count()
        # Multiple files per batch let the job read in parallel even if the archive is a single file.
        rows_per_file = max(
            _MIN_ROWS_PER_FILE, n_rows // (2 * get_shuffle_partitions(job.spark))
        )
        writer = _assign_batches(rows, n_rows, order_by, n_batches).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.partitionBy("delivery").parquet(folder)

    return _run_replay(
        write_batches,
        lambda input_dir: build_file_stream_reader(job.spark, bounded=False)
        .schema(rows.schema)
        .parquet(input_dir),
        job,
    )


def replay_files(
    lines: DataFrame, job: StreamJob, n_batches: int | None = None
) -> DataFrame:
    """Rebuild text files from numbered ``lines`` and stream them through ``job``. A file never spans batches."""

    def write_batches(folder: str) -> None:
        batched_lines = _assign_batches(
            lines, lines.count(), F.xxhash64("file_name"), n_batches
        )
        write_lines(batched_lines, folder, subfolders=["delivery"])

    return _run_replay(
        write_batches,
        lambda input_dir: stream_text(job.spark, input_dir, bounded=False),
        job,
    )


def _assign_batches(
    rows: DataFrame, n_rows: int, order_by: Column, n_batches: int | None
) -> DataFrame:
    n_batches = n_batches or max(
        2, math.ceil(n_rows / get_max_batch_rows(rows.sparkSession))
    )
    return with_quantile_block(rows, n_rows, order_by, n_batches, "delivery")


def _run_replay(
    write_batches: Callable[[str], None],
    read_stream: Callable[[str], DataFrame],
    job: StreamJob,
) -> DataFrame:
    queue_dir = job.folder / "queue"
    input_dir = job.folder / "inbox"
    if not queue_dir.exists():
        staging_dir = job.folder.fresh_folder("_draft")
        write_batches(staging_dir.path)
        staging_dir.move_to(queue_dir)
    input_dir.make_folder()
    pending_batches = sorted(
        queue_dir.entries(), key=lambda name: int(name.partition("=")[2])
    )
    for name in pending_batches:
        (queue_dir / name).move_to(input_dir / name.replace("=", "-"))
        job.catch_up(read_stream(input_dir.path))
    if not pending_batches:
        job.catch_up(read_stream(input_dir.path))
    return job.result()
