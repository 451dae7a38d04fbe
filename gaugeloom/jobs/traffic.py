"""Jobs that publish vehicle counts to the telemetry topic and consume them from it."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gaugeloom.operators.traffic.messages import (
    CALENDAR_TIME_RANGE_MS,
    EVENT,
    EVENT_COLUMNS,
    TOPIC_PARTITIONS,
    encode,
    decode_valid_events,
    classify_messages,
    with_arrival_metadata,
)
from gaugeloom.operators.traffic.readings import TrafficExports
from gaugeloom.operators.traffic.reports import compute_average_daily_traffic
from gaugeloom.operators.traffic.windows import WATERMARK_DELAY, WINDOW_DURATION
from gaugeloom.scratch import save, short_lived
from gaugeloom.sources.lines import read_lines
from gaugeloom.sources.stored_table import overwrite_table
from gaugeloom.sources.topics import FolderTopic, open_topic
from gaugeloom.streaming.replay import replay
from gaugeloom.streaming.traffic import DeduplicatedTotalsJob, WindowTotals

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport:
    """The number of published events and the files that were rejected as unreadable."""

    events_published: int
    refused_files: DataFrame


def publish_exports(
    spark: SparkSession,
    csv_folder: str,
    topic: str,
    n_partitions: int = TOPIC_PARTITIONS,
) -> PublishReport:
    """Publish every reading in a folder of CSV exports as a JSON message keyed by sensor.

    ``topic`` is a folder or ``kafka://<servers>/<name>``. A folder topic also records an arrival sequence,
    in file order, and arrival timestamps two seconds apart. Rows with an invalid time or volume are
    skipped; use ``quarantine_rows`` to list them.
    """
    exports = _read_exports(spark, csv_folder)
    sink = open_topic(topic)
    observation = Observation()
    with short_lived():
        messages = encode(exports.readings(), n_partitions)
        if isinstance(sink, FolderTopic):
            messages = with_arrival_metadata(save(messages), *sink.last_arrival(spark))
        sink.publish(messages.observe(observation, F.count("*").alias("published")))
    n_published = observation.get["published"]
    log.info("published %d events to %s", n_published, topic)
    return PublishReport(n_published, exports.refused_files())


def quarantine_rows(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the export rows that publishing skips to the quarantine table and return them."""
    return overwrite_table(TrafficExports.parse(lines).rejects(), quarantine_path)


def decode_archive(
    messages: DataFrame, events_path: str, quarantine_path: str
) -> DataFrame:
    """Split archived messages into a typed event table and a quarantine table; return each message's outcome."""
    decoded = save(classify_messages(messages)).rows
    is_event = F.col("outcome") == EVENT
    overwrite_table(
        decoded.filter(is_event).select("arrival_seq", *EVENT_COLUMNS), events_path
    )
    overwrite_table(
        decoded.filter(~is_event).select(*messages.columns, "reject_reason"),
        quarantine_path,
    )
    return decoded.select("arrival_seq", *EVENT_COLUMNS, "reject_reason")


def run_streaming_totals(
    spark: SparkSession,
    topic: str,
    output_folder: str,
    window_duration: timedelta = WINDOW_DURATION,
    watermark_delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Update the streaming totals with messages received since the last run; return all closed windows."""
    job = WindowTotals(spark, output_folder, window_duration, watermark_delay)
    job.catch_up(open_topic(topic).subscribe(spark))
    return job.result()


def replay_exports(
    spark: SparkSession,
    csv_folder: str,
    output_folder: str,
    window_duration: timedelta = WINDOW_DURATION,
    watermark_delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Replay exports through the streaming job in event-time order and return the window totals.

    If interrupted, call again with the same ``output_folder`` to resume.
    """
    messages = encode(save(_read_exports(spark, csv_folder).readings()).rows)
    job = WindowTotals(
        spark,
        output_folder,
        window_duration,
        watermark_delay,
        valid_times=CALENDAR_TIME_RANGE_MS,
    )
    return replay(messages, F.col("msg_time_ms"), job)


def reconcile_exports(
    spark: SparkSession, csv_folder: str, output_folder: str
) -> DataFrame:
    """Publish exports, stream them through deduplication and partition-aware totals, and write each reading's outcome.

    If interrupted, call again with the same ``output_folder`` to resume without publishing duplicates.
    """
    topic = FolderTopic(f"{output_folder}/topic")
    if not topic.last_arrival(spark)[0]:
        publish_exports(spark, csv_folder, topic.folder)
    job = DeduplicatedTotalsJob(
        spark, output_folder, valid_times=CALENDAR_TIME_RANGE_MS
    )
    job.catch_up(topic.subscribe(spark))
    lineage_cols = ("file_name", "line_no", "arrival_seq", "topic_partition")
    outcome_cols = ("is_copy", "outcome", "vehicle_total")
    ledger = job.ledger(topic.read(spark)).select(
        *lineage_cols, "sensor_id", "window_start_ms", *outcome_cols
    )
    return overwrite_table(ledger, f"{output_folder}/ledger")


def report_daily_traffic(
    spark: SparkSession, csv_folder: str, archive_folder: str, output_path: str
) -> DataFrame:
    """Write and return each sensor's average weekday and weekend traffic across the exports and the topic archive."""
    history = _read_exports(spark, csv_folder).readings().select(*EVENT_COLUMNS)
    recent = decode_valid_events(FolderTopic(archive_folder).read(spark)).select(
        *EVENT_COLUMNS
    )
    return overwrite_table(
        compute_average_daily_traffic(history.union(recent)), output_path
    )


def _read_exports(spark: SparkSession, csv_folder: str) -> TrafficExports:
    exports = TrafficExports.parse(read_lines(spark, csv_folder))
    if exports.n_refused:
        log.warning(
            "refused %d files in %s that have no time or volume column",
            exports.n_refused,
            csv_folder,
        )
    return exports
