"""Intermediate results stored as Parquet in the cluster's shared checkpoint directory.

Checkpointing a result truncates its lineage and lets it survive executor loss. Metrics are collected
during the write, so later steps can choose a join strategy or end a loop without another scan.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from gaugeloom.session import get_broadcast_threshold
from gaugeloom.sources.filesystem import Location, ManagedFolder

_application_folders: dict[tuple[str, str], str] = {}
_scoped_folders: ContextVar[list[ManagedFolder]] = ContextVar("short_lived_folders")


@dataclass(frozen=True)
class Checkpoint:
    """A materialized DataFrame with its row count, estimated in-memory size and observed metrics (``facts``)."""

    rows: DataFrame
    count: int
    size: int
    facts: dict[str, Any]
    folder: ManagedFolder

    @property
    def fits_broadcast(self) -> bool:
        """Whether the measured size is within the session's broadcast threshold."""
        return self.size <= get_broadcast_threshold(self.rows.sparkSession)

    def select(self, *columns: str, **aliases: str) -> Checkpoint:
        """Select columns, renaming those passed as ``new="old"``. The original size is kept as an upper bound."""
        aliased_cols = (F.col(old).alias(new) for new, old in aliases.items())
        return replace(self, rows=self.rows.select(*columns, *aliased_cols))

    def reduced(self, lookup_df: DataFrame) -> Checkpoint:
        """Return a checkpoint for ``lookup_df``, which must be derived from these rows and be no larger.

        If this checkpoint can be broadcast, so can the lookup, and it is not materialized or measured.
        """
        return replace(self, rows=lookup_df) if self.fits_broadcast else save(lookup_df)

    def discard(self) -> None:
        """Delete the checkpoint files. Nothing derived from ``rows`` may be evaluated afterwards."""
        self.folder.remove()


def save(
    rows: DataFrame, *, folder_by: str | None = None, **metrics: Column
) -> Checkpoint:
    """Materialize ``rows`` as a checkpoint, computing the aggregates in ``metrics`` in the same pass.

    If ``folder_by`` is given, partition the output by that column to enable partition pruning.
    """
    spark, schema = rows.sparkSession, rows.schema
    if folder_by:
        rows = rows.hint("rebalance", folder_by)
    folder = create_scratch_folder(spark, "step")
    _scoped_folders.get([]).append(folder)
    observation = Observation()
    metric_exprs = {
        "_count": F.count("*"),
        "_size": F.sum(_estimate_row_bytes(schema)),
        **metrics,
    }
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    observed_df.write.parquet(folder.path, partitionBy=folder_by)
    metric_values = dict(observation.get)
    count = metric_values.pop("_count")
    size = metric_values.pop("_size") or 0
    return Checkpoint(
        spark.read.schema(schema).parquet(folder.path),
        count,
        size,
        metric_values,
        folder,
    )


def ensure_checkpointed(rows: DataFrame | Checkpoint) -> Checkpoint:
    """Return ``rows`` as a checkpoint, saving it only if it is not one already."""
    return rows if isinstance(rows, Checkpoint) else save(rows)


@contextmanager
def short_lived() -> Iterator[None]:
    """On exit, delete checkpoints created in the block so they do not accumulate in long-running jobs."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def checkpoint_with_cleanup(
    build_df: Callable[[], DataFrame], **metrics: Column
) -> Checkpoint:
    """Checkpoint the result of ``build_df`` and delete any intermediate checkpoints it created."""
    with short_lived():
        checkpoint = save(build_df(), **metrics)
        _scoped_folders.get().remove(checkpoint.folder)
    _scoped_folders.get([]).append(checkpoint.folder)
    return checkpoint


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a unique temporary folder accessible to all executors. It is deleted on application exit."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    cache_key = spark.sparkContext.applicationId, checkpoint_dir
    if cache_key not in _application_folders:
        folder = Location(spark, checkpoint_dir).fresh_folder("gaugeloom")
        folder.remove_at_exit()
        _application_folders[cache_key] = folder.path
    return Location(spark, _application_folders[cache_key]).fresh_folder(prefix)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeloom-"))
    return sc.getCheckpointDir()


def _estimate_row_bytes(
    schema: StructType, get_field: Callable[[str], Column] = F.col
) -> Column:
    """Estimate a row's in-memory size in bytes: a fixed-width slot per field plus variable-length data."""
    size = F.lit(8 * (len(schema) + 1)).cast("long")
    for field in schema:
        column = get_field(field.name)
        data_type = field.dataType
        if isinstance(data_type, (StringType, BinaryType)):
            payload_bytes = F.octet_length(column)
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            payload_bytes = F.array_size(column).cast("long") * 8
        elif isinstance(data_type, StructType):
            payload_bytes = _estimate_row_bytes(data_type, column.getField)
        elif isinstance(data_type, (ArrayType, MapType)):
            payload_bytes = F.octet_length(F.to_json(column))
        else:
            continue
        size += F.zeroifnull(payload_bytes)
    return size
