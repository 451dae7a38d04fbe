"""Base classes for streaming jobs: job folder, checkpointing, and processing-time or available-now triggers."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugeloom.scratch import short_lived
from gaugeloom.session import configure_session
from gaugeloom.sources.filesystem import Location
from gaugeloom.sources.stored_table import WriterOffset, StoredTable


class StreamJob(ABC):
    """A streaming job that stores its checkpoints and results in ``folder`` and resumes from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = Location(spark, folder)

    @abstractmethod
    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        """Build the writers for ``stream`` without starting them. Later queries may read the output of earlier ones."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, stream: DataFrame, every: str = "10 seconds"
    ) -> list[StreamingQuery]:
        """Process ``stream`` in the background until the returned queries are stopped."""
        return [
            writer.trigger(processingTime=every).start()
            for writer in self.writers(stream)
        ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        for writer in self.writers(stream):
            query = writer.trigger(availableNow=True).start()
            try:
                query.awaitTermination()
            finally:
                query.stop()


class TableJob(StreamJob):
    """A streaming job that keeps its state in stored tables.

    These jobs accept arbitrarily late data, so a watermark could never evict entries from a state store.
    State in tables uses no executor memory, and a batch rewrites only the affected partitions.
    Spark retries the last batch after a failure; writes that pass the batch's offset are idempotent. A job
    with several tables must update each one only after all tables derived from its previous snapshot.
    """

    @abstractmethod
    def apply(self, batch: DataFrame, offset: WriterOffset) -> None:
        """Apply one micro-batch to the job's tables."""

    def table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str] = (),
        partition: Column | None = None,
    ) -> StoredTable:
        """Return the stored table ``name`` in the job's folder."""
        return StoredTable(
            self.spark, (self.folder / name).path, schema, keys, partition
        )

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        checkpoint_dir = self.folder / "checkpoint"

        def apply_batch(batch: DataFrame, batch_id: int) -> None:
            # Batch IDs reset with a new checkpoint, so offsets are keyed by the checkpoint's query ID.
            query_id = json.loads((checkpoint_dir / "metadata").read_text())["id"]
            with short_lived():
                self.apply(batch, WriterOffset(query_id, batch_id))

        return [
            stream.writeStream.foreachBatch(apply_batch).option(
                "checkpointLocation", checkpoint_dir.path
            )
        ]
