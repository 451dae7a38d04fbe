"""Keyed message topics, backed by Kafka or by a folder of Parquet files.

Both backends provide ``arrival_seq``, ``topic_partition``, ``msg_key``, ``msg_value`` and
``arrived_at``. ``arrival_seq``, a global order across partitions, is populated only for folder topics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeloom.session import get_max_batch_rows, configure_session
from gaugeloom.sources.filesystem import Location
from gaugeloom.sources.tables import SCHEMAS, stream_with_schema

_KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic. Each batch is published atomically."""

    folder: str

    def publish(self, messages: DataFrame) -> None:
        """Publish ``messages`` as one batch. Subscribers receive them in DataFrame partition order."""
        topic_dir = Location(messages.sparkSession, self.folder)
        staging_dir = topic_dir.fresh_folder("_draft")
        messages.write.parquet(staging_dir.path)
        staging_dir.date_in_name_order()
        staging_dir.move_to(topic_dir.fresh_folder("batch"))

    def last_arrival(self, spark: SparkSession) -> tuple[int, int]:
        """Return the maximum ``arrival_seq`` and arrival time in epoch microseconds, each defaulting to 0."""
        if not Location(spark, self.folder).entries():
            return 0, 0
        return tuple(
            self.read(spark)
            .agg(F.max("arrival_seq"), F.max(F.unix_micros("arrived_at")))
            .fillna(0)
            .first()
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return a stream of messages, starting from the earliest."""
        Location(spark, self.folder).make_folder()
        return stream_with_schema(spark, self.folder, "traffic_messages")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages with their source file name and line number."""
        reader = configure_session(spark).read.schema(
            f"{SCHEMAS['traffic_messages']}, file_name string, line_no bigint"
        )
        return reader.option("recursiveFileLookup", True).parquet(self.folder)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` connector on the classpath."""

    servers: str
    name: str

    def publish(self, messages: DataFrame) -> None:
        """Publish ``messages`` with at-least-once semantics: a retried task may produce duplicates."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        self.to_records(messages).write.format("kafka").options(**options).save()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return a stream of messages, starting from the earliest."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        reader = (
            configure_session(spark)
            .readStream.format("kafka")
            .options(**options, maxOffsetsPerTrigger=get_max_batch_rows(spark))
        )
        return self.from_records(reader.load())

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        """Convert messages to the Kafka sink schema."""
        return messages.select(
            F.col("topic_partition").alias("partition"),
            F.col("msg_key").alias("key"),
            F.col("msg_value").alias("value"),
        )

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        """Convert Kafka source records to the message schema."""
        return records.select(
            F.lit(None).cast("long").alias("arrival_seq"),
            F.col("partition").alias("topic_partition"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("msg_value"),
            F.col("timestamp").alias("arrived_at"),
        )


Topic = FolderTopic | KafkaTopic


def open_topic(address: str) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://<servers>/<name>``, or a ``FolderTopic`` for any other address."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}<servers>/<name>, got {address}")
    return KafkaTopic(servers, name)
