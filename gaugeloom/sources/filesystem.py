"""Path utilities for Hadoop-compatible file systems (HDFS, object stores, local disk)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from gaugeloom.session import get_max_batch_bytes, configure_session


@dataclass(frozen=True)
class Location:
    """A file or folder path with file system operations that DataFrame readers and writers lack."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def entries(self) -> dict[str, int]:
        """Return the names and sizes of this folder's entries, excluding those Spark treats as hidden."""
        if not self.exists():
            return {}
        listing = self._file_system.listStatus(self._hadoop_path)
        sizes = {status.getPath().getName(): status.getLen() for status in listing}
        return {
            name: sizes[name]
            for name in sorted(sizes)
            if not name.startswith(("_", "."))
        }

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"could not move {self.path} to {target.path}")

    def copy_to(self, target: Location) -> None:
        """Copy this file to ``target``, overwriting any existing file."""
        source = self._file_system.open(self._hadoop_path)
        sink = target._file_system.create(target._hadoop_path, True)
        getattr(self.spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes(
            source, sink, 1 << 16, True
        )

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a new text file atomically by writing a temporary file and renaming it."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        )
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def fresh_folder(self, prefix: str) -> ManagedFolder:
        """Return a uniquely named subfolder without creating it."""
        return ManagedFolder(self.spark, (self / f"{prefix}-{uuid4().hex}").path)


class ManagedFolder(Location):
    """A folder created and owned by this run. The library never deletes any other folder."""

    def remove(self, name: str | None = None) -> None:
        """Recursively delete the folder, or only the entry ``name`` if given."""
        target = self if name is None else self / name
        self._file_system.delete(target._hadoop_path, True)

    def date_in_name_order(self) -> None:
        """Set modification times 1 ms apart so a file stream reads the files in numeric name order."""
        names = sorted(self.entries(), key=lambda name: (len(name), name))
        folder_mtime = self._file_system.getFileStatus(
            self._hadoop_path
        ).getModificationTime()
        for mtime, name in enumerate(names, folder_mtime - len(names)):
            self._file_system.setTimes((self / name)._hadoop_path, mtime, -1)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion on application exit."""
        self.make_folder()
        self._file_system.deleteOnExit(self._hadoop_path)


def build_file_stream_reader(
    spark: SparkSession, *, bounded: bool = True
) -> DataStreamReader:
    """Build a recursive file stream reader. If ``bounded``, read a backlog in size-limited batches, oldest first.

    By default, Spark silently skips a new file whose modification time is a week older than the newest. This
    reader effectively disables that limit, so it keeps the name of every file it has seen in memory.
    """
    reader = configure_session(spark).readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxBytesPerTrigger", get_max_batch_bytes(spark))
        if bounded
        else reader
    )
