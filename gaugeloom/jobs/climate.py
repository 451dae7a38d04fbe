"""Jobs that ingest climate points, downsample them and maintain the stored tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeloom.functions.times import (
    EPOCH,
    HOUR,
    as_utc,
    floor_to_multiple,
    timestamp_literal,
)
from gaugeloom.operators.climate import rollups
from gaugeloom.operators.climate.anomalies import find_field_anomalies
from gaugeloom.operators.climate.exports import ClimateExports
from gaugeloom.operators.climate.series import (
    PROJECTIONS_END,
    RECORD_START,
    SERIES_KEY,
    has_valid_value,
    filter_time_range,
)
from gaugeloom.operators.rows import get_latest_per_key
from gaugeloom.scratch import save
from gaugeloom.sources.csv_files import write_csv
from gaugeloom.sources.lines import read_lines
from gaugeloom.sources.stored_table import WriterOffset, StoredTable, overwrite_table
from gaugeloom.sources.tables import read_with_schema

log = logging.getLogger(__name__)

RETENTION = timedelta(days=30)
SERIES_SCHEMA = ", ".join(f"{name} string" for name in SERIES_KEY)
POINT_SCHEMA = f"{SERIES_SCHEMA}, point_time timestamp, point_value double"
_POINT_KEY = ("point_time", "measurement", *SERIES_KEY)
_HOURLY_TASK = "hourly_task"


def raw_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of points ingested from exports. No retention policy applies to it."""
    return StoredTable(
        spark,
        path,
        f"measurement string, {POINT_SCHEMA}",
        _POINT_KEY,
        _partition_period("point_time", months=12),
    )


def sequenced_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table that holds the latest value and ``write_seq`` of each point in a write log."""
    schema = f"measurement string, {POINT_SCHEMA}, write_seq bigint"
    return StoredTable(spark, path, schema, _POINT_KEY, _partition_period("point_time"))


def downsampled_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the rollup table of hourly means (tagged ``hourly_mean``) and monthly means (untagged)."""
    schema = f"{POINT_SCHEMA}, n_points bigint, rollup_tag string"
    return StoredTable(
        spark,
        path,
        schema,
        ("point_time", *SERIES_KEY, "rollup_tag"),
        _partition_period("point_time"),
    )


def read_writes(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet write log, or read a raw table as a log with one on-time write per point."""
    table = raw_table(spark, path)
    if not table.exists():
        return read_with_schema(spark, path, "climate_points")
    return table.read().withColumns(
        {"write_seq": F.lit(0).cast("long"), "written_at": F.col("point_time")}
    )


@dataclass(frozen=True)
class IngestReport:
    """Result of an ingestion run: the number of points written and the rejected files."""

    points_written: int
    refused_files: DataFrame


def ingest_exports(
    spark: SparkSession,
    csv_folder: str,
    table_path: str,
    sites: DataFrame | None = None,
) -> IngestReport:
    """Load a directory of wide- and long-format CSV exports into the raw table, keeping source timestamps.

    Points are upserted, so reloading the same files is idempotent.
    ``sites`` (file_name, site) supplies the community for long-format files, which do not include it.
    """
    exports = ClimateExports.parse(read_lines(spark, csv_folder), sites)
    n_points = raw_table(spark, table_path).upsert(exports.points())
    if exports.n_refused:
        log.warning(
            "refused %d files in %s that have no month or date column",
            exports.n_refused,
            csv_folder,
        )
    log.info("wrote %d points to %s", n_points, table_path)
    return IngestReport(n_points, exports.refused_files())


def audit_exports(lines: DataFrame, dropped_path: str) -> DataFrame:
    """Audit every line of each export, and write data rows that produce no points to ``dropped_path``."""
    exports = ClimateExports.parse(lines)
    outcomes = save(exports.row_outcomes()).rows
    overwrite_table(
        outcomes.filter(F.col("reason").isNotNull()).drop("n_values"), dropped_path
    )
    return exports.audit(outcomes)


def merge_writes(writes: DataFrame, table: StoredTable, quarantine_path: str) -> None:
    """Merge one batch of a write log into a ``sequenced_table``, quarantining invalid writes.

    The highest ``write_seq`` per key is kept, so batches can arrive out of order or be replayed.
    """
    quarantine_table = StoredTable(
        writes.sparkSession, quarantine_path, writes.schema, ["write_seq"]
    )
    quarantine_table.insert_missing(writes.filter(~has_valid_value()))
    upsert_latest_writes(writes.filter(has_valid_value()), table)


def upsert_latest_writes(
    writes: DataFrame, table: StoredTable, offset: WriterOffset | None = None
) -> None:
    """Upsert valid writes into a ``sequenced_table``, keeping the highest ``write_seq`` per key."""
    table.merge(
        writes,
        lambda combined_df: get_latest_per_key(combined_df, table.keys, "write_seq"),
        offset,
    )


def run_hourly_task(
    writes: DataFrame, downsampled: StoredTable, run_time: datetime
) -> None:
    """Upsert means for the hours completed since the previous run, up to ``run_time``.

    Each mean uses only writes made before its hour ended, so a catch-up run produces the same rows as
    on-time runs. The table tracks the last processed hour as a writer offset; the first run processes all hours.
    """
    offset = WriterOffset(_HOURLY_TASK, (as_utc(run_time) - EPOCH) // HOUR)
    committed_hour = downsampled.position(_HOURLY_TASK)
    start = None if committed_hour is None else EPOCH + committed_hour * HOUR
    means = rollups.compute_on_time_hourly_means(
        writes, start, EPOCH + offset.position * HOUR
    )
    downsampled.upsert(rollups.to_rollup_rows(means, rollups.HOURLY_TAG), offset)


def backfill_hours(points: DataFrame, downsampled: StoredTable) -> None:
    """Upsert the hourly means of ``points``."""
    downsampled.upsert(
        rollups.to_rollup_rows(rollups.compute_window_means(points), rollups.HOURLY_TAG)
    )


def backfill_months(points: DataFrame, downsampled: StoredTable) -> None:
    """Upsert the calendar-month means of ``points``. Hourly rows have a different key and are unaffected."""
    downsampled.upsert(
        rollups.to_rollup_rows(rollups.compute_monthly_means(points), None)
    )


def repair_hours(
    writes: DataFrame, downsampled: StoredTable, start: datetime, stop: datetime
) -> DataFrame:
    """Upsert recomputed means for the hours with late-arriving writes, and return those hours.

    Both bounds are rounded down to the hour, so no mean is computed from a partial window.
    """
    start, stop = (
        EPOCH + (as_utc(bound) - EPOCH) // HOUR * HOUR for bound in (start, stop)
    )
    affected_hours = save(rollups.find_hours_with_late_writes(writes, start, stop)).rows
    means = affected_hours.withColumnRenamed("repaired_mean", "mean_value")
    downsampled.upsert(rollups.to_rollup_rows(means, rollups.HOURLY_TAG))
    return affected_hours.drop("n_points")


def expire_rollups(
    downsampled: StoredTable, as_of: datetime, retention: timedelta = RETENTION
) -> list[str]:
    """Delete rows whose ``point_time`` is earlier than ``as_of - retention`` from the stored table.

    Superseded partitions written by this run are deleted from storage. The library does not delete those from
    earlier runs: the table stops referencing them, and their paths are returned for the storage owner to clean up.
    """
    downsampled.delete(F.col("point_time") < timestamp_literal(as_of - retention))
    return downsampled.free_unused()


def preview_rollups(downsampled: StoredTable, n: int = 10) -> DataFrame:
    """Return the earliest ``n`` rows per series and tag, to spot-check the downsampling output."""
    return rollups.get_earliest_rows(
        filter_time_range(downsampled.read(), RECORD_START, PROJECTIONS_END), n
    )


def upsert_rollup_tiers(points: DataFrame, path: str) -> DataFrame:
    """Upsert the daily, monthly and yearly rollups of ``points`` and return the stored table."""
    tiers = rollups.compute_rollup_tiers(points)
    table = StoredTable(
        points.sparkSession,
        path,
        tiers.schema,
        ("window_end", "tier", *SERIES_KEY),
        _partition_period("window_end"),
    )
    table.upsert(tiers)
    return table.read()


def export_decades(points: DataFrame, output_folder: str) -> DataFrame:
    """Export ``points`` as wide-format CSV rows per series and decade, and return those rows."""
    wide_df = save(rollups.pivot_by_decade(points)).rows
    log.info("exported decades to %s", write_csv(wide_df, output_folder))
    return wide_df


def run_climate_pipeline(
    spark: SparkSession,
    csv_folder: str,
    output_folder: str,
    as_of: datetime,
    sites: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Load exports, then derive hourly means, anomalies and monthly rollups from the stored points.

    Returns the result DataFrames keyed by name. Every step overwrites or upserts, so the pipeline is safe
    to rerun after an interruption.
    """
    ingest_exports(spark, csv_folder, f"{output_folder}/raw", sites)
    raw_points = raw_table(spark, f"{output_folder}/raw").read()
    points = filter_time_range(raw_points, RECORD_START, as_of)
    backfill_months(
        filter_time_range(raw_points, RECORD_START, PROJECTIONS_END),
        downsampled_table(spark, f"{output_folder}/downsampled"),
    )
    results = {
        "hourly_mean": rollups.compute_window_means(points),
        "anomalies_beyond_2_sigma": find_field_anomalies(points),
    }
    return {
        name: overwrite_table(df, f"{output_folder}/{name}")
        for name, df in results.items()
    }


def _partition_period(time: str, months: int = 1) -> Column:
    """Return the partition key for column ``time``: the first month of its period, such as 202503.

    Monthly values and their hourly means are sparse but span centuries. Their timestamps fall in the first two
    hours of a month, so those hours are partitioned by decade, with a key such as 199000. A clock hour is never
    split across partitions.
    """
    year, month = F.year(time), F.month(time)
    is_month_start = (F.day(time) == 1) & (F.hour(time) <= 1)
    return F.when(is_month_start, floor_to_multiple(year, 10) * 100).otherwise(
        year * 100 + floor_to_multiple(month - 1, months) + 1
    )
