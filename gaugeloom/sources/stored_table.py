"""Partitioned Parquet tables with atomic commits, which stay readable if a job fails mid-write.

Overwriting a partition in place deletes it before the new rows are durable. Instead, each commit writes
the affected partitions once, to a new folder, and then publishes a small manifest listing the location
of every partition. Until then, readers see the previous snapshot. A table supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeloom.operators.joins import equi_join
from gaugeloom.operators.rows import find_duplicate_keys, get_latest_per_key
from gaugeloom.scratch import save, short_lived
from gaugeloom.session import configure_session
from gaugeloom.sources.filesystem import Location, ManagedFolder

IS_CHANGE = "is_change"

# Partition folders written by this run, keyed by table. Only these are ever deleted.
_own_folders: dict[str, dict[str, ManagedFolder]] = {}


class IntegrityError(RuntimeError):
    """Raised when a stored table violates an integrity constraint."""


class WriterOffset(NamedTuple):
    """A writer's position, used for idempotent writes. Writes at or below the committed offset are skipped."""

    writer: str
    position: int


@dataclass(frozen=True)
class _Manifest:
    """A table snapshot: its ``folders``, each ``<commit>/part=<partition>``, and the committed writer offsets."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)
    schema: dict | None = None

    def covers(self, offset: WriterOffset | None) -> bool:
        return (
            offset is not None
            and offset.writer in self.marks
            and self.marks[offset.writer] >= offset.position
        )

    def folders_of(self, partitions: Collection[int]) -> list[str]:
        return [
            folder
            for folder in self.folders
            if int(folder.rpartition("=")[2]) in partitions
        ]


class StoredTable:
    """A Parquet table at ``path``, empty until the first commit.

    ``partition`` is a non-null integer expression derived from ``keys``, such as a time period.
    It must not change for the lifetime of the table. If omitted, the table has a single partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        partition: Column | None = None,
    ):
        self.spark = configure_session(spark)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = tuple(keys)
        self._is_partitioned = partition is not None
        self._partition = (F.lit(0) if partition is None else partition).alias("part")
        self._root = Location(spark, path)
        self._own = _own_folders.setdefault((self._root / "data").path, {})
        self._known = _Manifest()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._current().number > 0

    def read(self) -> DataFrame:
        """Return the current snapshot. It stays readable until the second commit after this call."""
        return self._scan(self._current().folders)

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` map to."""
        manifest = self._current()
        return self._scan(
            manifest.folders_of(self._sizes(rows))
            if self._is_partitioned
            else manifest.folders
        )

    def position(self, writer_id: str) -> int | None:
        """Return the last position committed by ``writer_id``, if any."""
        return self._current().marks.get(writer_id)

    def append(self, rows: DataFrame, offset: WriterOffset | None = None) -> int:
        """Append ``rows`` without checking for existing keys, and return the number of rows written."""
        manifest = self._current()
        return (
            0 if manifest.covers(offset) else self._commit(manifest, rows, (), offset)
        )

    def replace(self, rows: DataFrame, offset: WriterOffset | None = None) -> None:
        """Overwrite the whole table with ``rows``."""
        manifest = self._current()
        if not manifest.covers(offset):
            self._commit(manifest, rows, manifest.folders, offset)

    @short_lived()
    def insert_missing(
        self, rows: DataFrame, offset: WriterOffset | None = None
    ) -> None:
        """Insert the rows whose key is not yet in the table. ``rows`` must be unique by key."""
        manifest = self._current()
        if manifest.folders and not manifest.covers(offset):
            incoming = save(rows)
            existing_keys = self.read_beside(incoming.rows).select(*self.keys)
            if incoming.fits_broadcast:
                existing_keys = equi_join(
                    existing_keys,
                    F.broadcast(incoming.rows),
                    self.keys,
                    "left_semi",
                    nulls_match=True,
                )
            rows = equi_join(
                incoming.rows, existing_keys, self.keys, "left_anti", nulls_match=True
            )
        self.append(rows, offset)

    def upsert(self, rows: DataFrame, offset: WriterOffset | None = None) -> int:
        """Upsert ``rows``, which must be unique by key, and return the number of rows upserted."""
        return self._merge_unique(
            rows,
            lambda combined: get_latest_per_key(combined, self.keys, IS_CHANGE),
            offset,
        )

    def accumulate(self, rows: DataFrame, offset: WriterOffset | None = None) -> None:
        """Add the values in ``rows``, which must be unique by key, to the stored values for the same key."""
        sums = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        self._merge_unique(
            rows, lambda combined: combined.groupBy(*self.keys).agg(*sums), offset
        )

    @short_lived()
    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        offset: WriterOffset | None = None,
        find_affected: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> int:
        """Rewrite the partitions that ``changes`` map to, and return the number of change rows.

        ``merge_fn`` receives the union of those partitions and the changes, distinguished by the
        ``is_change`` column, and returns the replacement rows. ``find_affected`` selects any additional
        stored rows that the changes affect; their partitions are rewritten too.
        """
        manifest = self._current()
        if manifest.covers(offset):
            return 0
        changes = self._conformed(changes).persist()
        try:
            change_counts = self._sizes(changes)
            affected_counts = (
                self._sizes(find_affected(self.read(), changes))
                if find_affected and manifest.folders
                else {}
            )
            folders_to_rewrite = manifest.folders_of(change_counts | affected_counts)
            existing = self._scan(folders_to_rewrite).withColumn(
                IS_CHANGE, F.lit(False)
            )
            self._commit(
                manifest,
                merge_fn(changes.withColumn(IS_CHANGE, F.lit(True)).union(existing)),
                folders_to_rewrite,
                offset,
            )
            return sum(change_counts.values())
        finally:
            changes.unpersist()

    def delete(self, condition: Column) -> None:
        """Delete the rows matching ``condition``, rewriting only the partitions that contain a match."""
        manifest = self._current()
        folders_to_rewrite = manifest.folders_of(
            self._sizes(self.read().filter(condition))
        )
        if folders_to_rewrite:
            self._commit(
                manifest,
                self._scan(folders_to_rewrite).filter(~condition.eqNullSafe(True)),
                folders_to_rewrite,
                None,
            )

    def free_unused(self) -> list[str]:
        """Delete unreferenced partition folders written by this run, and return the paths of those from earlier runs."""
        data_dir = self._root / "data"
        active_folders = set(self._current().folders)
        self._remove_own_except(active_folders)
        all_folders = (
            f"{commit}/{partition}"
            for commit in data_dir.entries()
            for partition in (data_dir / commit).entries()
        )
        return [
            (data_dir / folder).path
            for folder in all_folders
            if "/part=" in folder and folder not in active_folders
        ]

    def verify_unique(self) -> None:
        """Raise ``IntegrityError`` if the table contains duplicate keys."""
        duplicate = find_duplicate_keys(self.read(), self.keys).first()
        if duplicate is not None:
            raise IntegrityError(
                f"{self._root.path} holds a key more than once: {duplicate}"
            )

    def _current(self) -> _Manifest:
        self._known = _find_latest_manifest(self._root, self._known)
        return self._known

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            null_columns = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in self.schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        paths = ((self._root / "data" / folder).path for folder in folders)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names).to(self.schema.toNullable())

    def _sizes(self, rows: DataFrame) -> dict[int, int]:
        """Count ``rows`` per table partition."""
        return dict(rows.groupBy(self._partition).count().collect())

    def _merge_unique(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        offset: WriterOffset | None,
    ) -> int:
        return (
            self.merge(rows, merge_fn, offset)
            if self._current().folders
            else self.append(rows, offset)
        )

    def _commit(
        self,
        base: _Manifest,
        rows: DataFrame,
        replaced_folders: Collection[str],
        offset: WriterOffset | None,
    ) -> int:
        version = base.number + 1
        commit_dir = (self._root / "data").fresh_folder(f"{version:08d}")
        observation = Observation()
        if self._is_partitioned:
            rebalanced = (
                self._conformed(rows)
                .select("*", self._partition)
                .hint("rebalance", "part")
            )
            rebalanced.observe(
                observation, F.count("*").alias("n_rows")
            ).write.partitionBy("part").parquet(commit_dir.path)
        else:
            observed = self._conformed(rows).observe(
                observation, F.count("*").alias("n_rows")
            )
            observed.write.parquet((commit_dir / "part=0").path)
        n_rows = observation.get["n_rows"]
        if not n_rows:
            commit_dir.remove()
        new_folders = {
            f"{commit_dir.name}/{partition}": commit_dir
            for partition in commit_dir.entries()
        }
        self._own |= new_folders

        folders = sorted(
            set(base.folders).difference(replaced_folders).union(new_folders)
        )
        manifest = _Manifest(
            version,
            folders,
            base.marks | dict([offset] if offset else []),
            self.schema.jsonValue(),
        )
        _manifest_path(self._root, version).create_text(json.dumps(asdict(manifest)))
        self._known = manifest
        self._remove_own_except({*base.folders, *folders})
        return n_rows

    def _remove_own_except(self, retained_folders: set[str]) -> None:
        for folder in self._own.keys() - retained_folders:
            self._own.pop(folder).remove(folder.partition("/")[2])


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the new snapshot."""
    table = StoredTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the table at ``path``, using the schema in its manifest."""
    schema = _find_latest_manifest(Location(spark, path), _Manifest()).schema
    if schema is None:
        raise FileNotFoundError(f"no stored table at {path}")
    return StoredTable(spark, path, StructType.fromJson(schema)).read()


def _manifest_path(root: Location, version: int) -> Location:
    return root / "pointers" / f"{version:012d}.json"


def _find_latest_manifest(root: Location, cached: _Manifest) -> _Manifest:
    """Return the latest manifest. Versions are contiguous, so an exponential search finds it in a few probes."""
    version, stride = cached.number, 1
    while stride:
        if _manifest_path(root, version + stride).exists():
            version, stride = version + stride, 2 * stride
        else:
            stride //= 2
    return (
        cached
        if version == cached.number
        else _Manifest(**json.loads(_manifest_path(root, version).read_text()))
    )
