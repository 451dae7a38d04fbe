"""Traffic queries over the tables ``traffic_lines`` (CSV history) and ``traffic_messages`` (topic archive)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeloom.jobs import traffic as jobs
from gaugeloom.operators.traffic import models, partitions, reports, sensors, windows
from gaugeloom.operators.traffic.messages import (
    CALENDAR_TIME_RANGE_MS,
    decode_valid_events,
)
from gaugeloom.operators.traffic.readings import EXTRA_COLUMNS, TrafficExports
from gaugeloom.scratch import create_scratch_folder
from gaugeloom.sources.lines import write_lines
from gaugeloom.sources.tables import read_table
from gaugeloom.sources.topics import FolderTopic
from gaugeloom.streaming import traffic as streams
from gaugeloom.streaming.base import StreamJob
from gaugeloom.streaming.replay import replay

ALLOWANCES_S = (0, 10, 30, 60, 300, 3600, 86400)
FORECAST_SPLIT = datetime(2025, 2, 13, tzinfo=UTC)


def csv_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived CSV exports to a topic and return the decoded messages."""
    topic = create_scratch_folder(spark, "topic").path
    jobs.publish_exports(spark, _restore_exports(spark, data_dir), topic)
    published = decode_valid_events(
        FolderTopic(topic).read(spark),
        "event_time",
        *EXTRA_COLUMNS,
        valid_times=CALENDAR_TIME_RANGE_MS,
    )
    return published.select(
        "file_name",
        "line_no",
        "msg_key",
        "sensor_id",
        "event_time",
        "event_ts_ms",
        "volume",
        *EXTRA_COLUMNS,
    )


def csv_to_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived exports through the streaming job and return totals for closed ten-minute windows."""
    return jobs.replay_exports(
        spark,
        _restore_exports(spark, data_dir),
        create_scratch_folder(spark, "replay").path,
    )


def replay_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all archived readings across publishing, deduplication and aggregation."""
    return jobs.reconcile_exports(
        spark,
        _restore_exports(spark, data_dir),
        create_scratch_folder(spark, "ledger").path,
    )


def average_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report average weekday and weekend traffic per sensor, without treating outages as zero traffic."""
    archive_path = f"{data_dir}/traffic_messages.parquet"
    output_path = create_scratch_folder(spark, "report").path
    return jobs.report_daily_traffic(
        spark, _restore_exports(spark, data_dir), archive_path, output_path
    )


def header_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns map to sensor, time and volume in each export."""
    return _read_exports(spark, data_dir).header_report()


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows excluded from publishing, with their rejection reasons."""
    lines = read_table(spark, data_dir, "traffic_lines")
    return jobs.quarantine_rows(lines, create_scratch_folder(spark, "quarantine").path)


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed event, or report why it was rejected."""
    folder = create_scratch_folder(spark, "decoded")
    return jobs.decode_archive(
        _read_messages(spark, data_dir),
        (folder / "events").path,
        (folder / "quarantine").path,
    )


def window_totals_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute complete ten-minute totals from the archive, along with the contribution from late events."""
    return windows.compute_complete_totals(_read_events(spark, data_dir))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that arrived after their window had closed."""
    return windows.find_late_events(_read_events(spark, data_dir))


def lateness_tradeoff(
    spark: SparkSession, data_dir: str, allowances_s: Sequence[int] = ALLOWANCES_S
) -> DataFrame:
    """Measure how much late data the streaming totals would drop for each watermark delay."""
    return windows.compute_lateness_tradeoff(
        _read_events(spark, data_dir), allowances_s
    )


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily load, most frequent key and idle periods of each topic partition."""
    return partitions.compute_partition_health(_read_messages(spark, data_dir))


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps longer than thirty minutes to distinguish missing data from zero traffic."""
    return sensors.detect_outages(_read_events(spark, data_dir))


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count early, prompt, delayed and stale events per sensor and day to detect clock skew and network latency."""
    return sensors.summarize_reporting_delays(_read_events(spark, data_dir))


def daily_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest sixty-minute window per sensor and day."""
    return reports.find_daily_peak_hours(_read_events(spark, data_dir))


def turning_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by intersection, direction and movement across CSV history and topic events."""
    return reports.aggregate_turning_movements(
        _read_all_counts(spark, data_dir, *reports.LANE_COLUMNS)
    )


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly totals with the previous week across CSV history and topic events."""
    return reports.compare_week_over_week(_read_all_counts(spark, data_dir))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten-minute totals more than two standard deviations from the baseline for that hour."""
    return reports.detect_volume_anomalies(_read_events(spark, data_dir))


def speed_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 85th-percentile speed per sensor and hour of the day."""
    return reports.estimate_speed_percentiles(
        _read_events(spark, data_dir, "speed_average")
    )


def volume_forecast(
    spark: SparkSession, data_dir: str, split: datetime = FORECAST_SPLIT
) -> DataFrame:
    """Return predicted and actual ten-minute totals for the days from ``split`` onward."""
    return models.forecast_volume(_read_events(spark, data_dir), split)


def profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sensors into four groups by their daily traffic profile."""
    return models.cluster_sensor_profiles(_read_events(spark, data_dir))


def window_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic through the streaming job and return totals for closed ten-minute windows."""
    return _replay_messages(spark, data_dir, streams.WindowTotals)


def partition_aware_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return closed windows, using a watermark based on the slowest active partition."""
    return _replay_messages(spark, data_dir, streams.PartitionAwareTotals)


def corrected_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return the final ten-minute totals, including updates from late events."""
    return _replay_messages(spark, data_dir, streams.CorrectedTotals)


def sliding_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return totals for sixty-minute windows sliding every ten minutes."""
    return _replay_messages(spark, data_dir, streams.SlidingTotals)


def dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return the deduplicated events."""
    return _replay_messages(spark, data_dir, streams.FirstCopies)


def sensor_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return each sensor's sessions of continuous reporting."""
    return _replay_messages(spark, data_dir, streams.SensorSessions)


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_messages")


def _read_events(spark: SparkSession, data_dir: str, *extras: str) -> DataFrame:
    return decode_valid_events(_read_messages(spark, data_dir), *extras)


def _read_exports(spark: SparkSession, data_dir: str) -> TrafficExports:
    return TrafficExports.parse(read_table(spark, data_dir, "traffic_lines"))


def _read_all_counts(spark: SparkSession, data_dir: str, *extras: str) -> DataFrame:
    columns = ("sensor_id", "event_ts_ms", "volume", *extras)
    history = _read_exports(spark, data_dir).readings().select(*columns)
    return history.union(_read_events(spark, data_dir, *extras).select(*columns))


def _restore_exports(spark: SparkSession, data_dir: str) -> str:
    csv_folder = create_scratch_folder(spark, "exports").path
    write_lines(read_table(spark, data_dir, "traffic_lines"), csv_folder)
    return csv_folder


def _replay_messages(
    spark: SparkSession, data_dir: str, job_class: type[StreamJob]
) -> DataFrame:
    job = job_class(spark, create_scratch_folder(spark, "stream").path)
    return replay(_read_messages(spark, data_dir), F.col("arrival_seq"), job)
