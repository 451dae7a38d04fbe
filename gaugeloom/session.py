"""SparkSession builders and configuration accessors."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

HOT_KEY_ROWS_SETTING = "spark.gaugeloom.hotKeyRows"
MAX_BATCH_ROWS_SETTING = "spark.gaugeloom.deliveryRows"
MAX_BATCH_BYTES_SETTING = "spark.gaugeloom.intakeBytes"

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
_FS_CHECKPOINT_MANAGER_CLASS = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Use RocksDB so the window state of a large backlog does not have to fit in executor memory.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Loops and micro-batches repeat the same plans; these settings let them hit the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark regenerates the plan description after each stage; a full one takes longer than a small stage.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column takes longer than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "gaugeloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, with ``settings`` overriding the library defaults.

    If ``master`` is omitted, ``spark-submit`` determines it.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def build_local_session(
    app_name: str = "gaugeloom",
    cores: int | str = "*",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a local-mode session with few shuffle partitions, small memory pages and the parallel GC."""
    local_defaults = {
        "spark.sql.shuffle.partitions": "8" if cores == "*" else str(cores),
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "4m",
        "spark.sql.files.openCostInBytes": "256k",
        "spark.ui.showConsoleProgress": "false",
        # Without Hadoop's native library, the default manager spawns several processes per checkpoint file.
        "spark.sql.streaming.checkpointFileManagerClass": _FS_CHECKPOINT_MANAGER_CLASS,
    }
    return build_session(
        app_name, f"local[{cores}]", {**local_defaults, **(settings or {})}
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the two settings that the library depends on; every reader calls this.

    Calendar logic is defined in UTC. Timestamps are stored as microseconds because Spark's default
    Parquet encoding (INT96) has no statistics, which prevents data skipping on time filters.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    return spark


def limit_arrow_batches(spark: SparkSession, max_bytes: int) -> None:
    """Cap the Arrow batches sent to Python workers at approximately ``max_bytes``."""
    if _to_bytes(spark.conf.get(_ARROW_BATCH_SETTING)) > max_bytes:
        spark.conf.set(_ARROW_BATCH_SETTING, str(max_bytes))


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes; a negative value disables broadcasting."""
    return _to_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a join key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, "500000"))


def get_max_batch_rows(spark: SparkSession) -> int:
    """Return the approximate row limit per micro-batch for replay and Kafka sources."""
    return int(spark.conf.get(MAX_BATCH_ROWS_SETTING, "1000000000"))


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the approximate byte limit per micro-batch for file sources."""
    return _to_bytes(spark.conf.get(MAX_BATCH_BYTES_SETTING, "64g"))


def _to_bytes(size: str) -> int:
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
