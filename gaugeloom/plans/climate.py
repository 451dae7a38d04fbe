"""Climate queries over the tables ``climate_lines``, ``climate_wide`` and ``climate_points``."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeloom.jobs import climate as jobs
from gaugeloom.operators.climate import anomalies, models, rollups, series, wide
from gaugeloom.operators.climate.rollups import ROLLUP_COLUMNS
from gaugeloom.operators.climate.series import PROJECTIONS_END, RECORD_START, SERIES_KEY
from gaugeloom.operators.scans import compute_quantile_boundaries
from gaugeloom.scratch import save, create_scratch_folder
from gaugeloom.sources.lines import write_lines
from gaugeloom.sources.stored_table import StoredTable
from gaugeloom.sources.tables import read_table
from gaugeloom.streaming.climate import AnomalyAlerts, HourlyRollups, LatestValues
from gaugeloom.streaming.replay import replay

# Default as-of timestamp for reports. The system clock is never read.
AS_OF = datetime(2025, 3, 1, tzinfo=UTC)


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV exports into a raw point table and return that table."""
    csv_folder, sites = _restore_exports(spark, data_dir)
    table_path = create_scratch_folder(spark, "raw").path
    jobs.ingest_exports(spark, csv_folder, table_path, sites)
    return jobs.raw_table(spark, table_path).read()


def csv_to_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = PROJECTIONS_END
) -> DataFrame:
    """Run the full pipeline on the archived exports and return the two-sigma anomalies."""
    csv_folder, sites = _restore_exports(spark, data_dir)
    results = jobs.run_climate_pipeline(
        spark, csv_folder, create_scratch_folder(spark, "study").path, as_of, sites
    )
    return results["anomalies_beyond_2_sigma"]


def file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's layout and its counts of skipped lines, dropped rows and parsed values."""
    lines = read_table(spark, data_dir, "climate_lines")
    return jobs.audit_exports(lines, create_scratch_folder(spark, "dropped").path)


def wide_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide rows into timestamped values, keeping the source row ID for lineage."""
    return wide.unpivot(_read_wide_rows(spark, data_dir))


def wide_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation rule violations for each wide row."""
    return wide.find_rule_violations(_read_wide_rows(spark, data_dir))


def scenario_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare projected monthly means with each community's historical baseline."""
    return wide.compare_to_baseline(_read_wide_rows(spark, data_dir))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate projections by region, by country and overall."""
    return wide.summarise_regions(_read_wide_rows(spark, data_dir))


def zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster communities into five climate zones by their monthly normals."""
    return models.cluster_climate_zones(_read_wide_rows(spark, data_dir))


def analogues_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each community, scenario and decade, find the place whose historical climate best matches the projection."""
    return models.find_climate_analogues(_read_wide_rows(spark, data_dir))


def points_upsert(spark: SparkSession, data_dir: str, n_batches: int = 3) -> DataFrame:
    """Upsert the write log into a table in batches, keeping the latest write for each point."""
    folder = create_scratch_folder(spark, "upsert")
    table = jobs.sequenced_table(spark, (folder / "points").path)
    writes = _read_write_log(spark, data_dir)
    seq = F.col("write_seq")
    boundary_conditions = [
        seq >= F.lit(bound).try_cast("long")
        for bound in compute_quantile_boundaries(writes, writes.count(), seq, n_batches)
    ]
    for at_or_after_start, at_or_after_end in pairwise(
        [F.lit(True), *boundary_conditions, F.lit(False)]
    ):
        jobs.merge_writes(
            writes.filter(at_or_after_start & ~at_or_after_end),
            table,
            (folder / "refused").path,
        )
    table.verify_unique()
    return table.read()


def write_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected writes, revisions and duplicate writes for each series."""
    return series.audit_writes(_read_write_log(spark, data_dir))


def hourly_mean(
    spark: SparkSession,
    data_dir: str,
    start: datetime = RECORD_START,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compute the mean per series and clock hour, omitting hours with no points."""
    return rollups.compute_window_means(
        _read_current_points(spark, data_dir, as_of, start)
    ).drop("n_points")


def trailing_12_month_mean(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute twelve-month moving averages, sliding monthly, to smooth out seasonality."""
    return rollups.compute_trailing_means(_read_current_points(spark, data_dir, as_of))


def hourly_gap_fill(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute hourly means and linearly interpolate gaps of up to a day."""
    return rollups.interpolate_gaps(
        rollups.compute_window_means(_read_current_points(spark, data_dir, as_of))
    )


def series_statistics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the count, time range, mean, standard deviation, minimum and maximum of each series."""
    return series.compute_series_statistics(
        _read_current_points(spark, data_dir, as_of)
    )


def two_sigma_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find points more than two standard deviations from the mean of their field."""
    return anomalies.find_field_anomalies(_read_current_points(spark, data_dir, as_of))


def seasonal_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find points that are outliers for their series and calendar month."""
    return anomalies.find_seasonal_anomalies(
        _read_current_points(spark, data_dir, as_of)
    )


def anomaly_episodes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Group consecutive anomalous points into episodes, such as cold snaps and storms."""
    return anomalies.find_anomaly_episodes(_read_current_points(spark, data_dir, as_of))


def quantiles_approx(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute approximate percentile bands per field and calendar month."""
    return anomalies.compute_quantile_bands(
        _read_current_points(spark, data_dir, as_of)
    )


def observed_departures(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare observed monthly temperature and precipitation with the published normals."""
    return wide.compute_departures_from_normal(
        _read_current_points(spark, data_dir, as_of), _read_wide_rows(spark, data_dir)
    )


def trend_fit(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Fit a long-term linear trend to each observed series."""
    return models.fit_trends(_read_current_points(spark, data_dir, as_of))


def monthly_forecast(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Forecast monthly values for ``year`` from earlier years and return them with the observed values."""
    return models.forecast_monthly_values(
        _read_current_points(spark, data_dir, datetime(year + 1, 1, 1, tzinfo=UTC)),
        year,
    )


def hourly_downsample_task(
    spark: SparkSession, data_dir: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Run the hourly downsampling task up to ``run_time`` and return the stored rollups."""
    downsampled = _create_downsampled_table(spark)
    jobs.run_hourly_task(_read_write_log(spark, data_dir), downsampled, run_time)
    return downsampled.read().select(*ROLLUP_COLUMNS)


def monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return monthly rollups for all historical and projected points."""
    downsampled = _create_downsampled_table(spark)
    jobs.backfill_months(
        _read_current_points(spark, data_dir, PROJECTIONS_END), downsampled
    )
    return downsampled.read().select(*ROLLUP_COLUMNS)


def downsampled_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    retention: timedelta = jobs.RETENTION,
) -> DataFrame:
    """Apply the retention policy and return the remaining hourly and monthly rollups."""
    downsampled = _build_populated_downsampled_table(spark, data_dir, as_of)
    jobs.expire_rollups(downsampled, as_of, retention)
    return downsampled.read().select(
        *SERIES_KEY, "rollup_tag", "point_time", "point_value"
    )


def downsampled_check(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ten earliest stored rollups for each series and tag."""
    earliest_rows = jobs.preview_rollups(
        _build_populated_downsampled_table(spark, data_dir, as_of)
    )
    return earliest_rows.select(
        *SERIES_KEY, "rollup_tag", "point_time", "point_value", "row_no"
    )


def rollup_repair(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the hourly task, then recompute and return the rollups made stale by late writes."""
    writes = _read_write_log(spark, data_dir)
    downsampled = _create_downsampled_table(spark)
    jobs.run_hourly_task(writes, downsampled, as_of)
    return jobs.repair_hours(writes, downsampled, RECORD_START, as_of)


def rollup_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return daily, monthly and yearly rollups for each series."""
    return jobs.upsert_rollup_tiers(
        _read_current_points(spark, data_dir, PROJECTIONS_END),
        create_scratch_folder(spark, "tiers").path,
    )


def decade_export(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export observed series by decade in wide format and return the exported rows."""
    return jobs.export_decades(
        _read_current_points(spark, data_dir, as_of),
        create_scratch_folder(spark, "decades").path,
    )


def rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the write log through the streaming rollup job and return the hourly means."""
    job = HourlyRollups(spark, create_scratch_folder(spark, "rollups").path)
    return replay(_read_write_log(spark, data_dir), F.col("write_seq"), job)


def anomaly_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the write log as a stream and return the anomaly alerts."""
    job = AnomalyAlerts(spark, create_scratch_folder(spark, "alerts").path)
    return replay(_read_write_log(spark, data_dir), F.col("write_seq"), job)


def latest_value_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the write log as a stream and return the latest value of each series."""
    job = LatestValues(spark, create_scratch_folder(spark, "latest").path)
    return replay(_read_write_log(spark, data_dir), F.col("write_seq"), job)


def _read_write_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "climate_points")


def _read_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "climate_wide")


def _read_current_points(
    spark: SparkSession, data_dir: str, stop: datetime, start: datetime = RECORD_START
) -> DataFrame:
    return series.get_latest_points(_read_write_log(spark, data_dir), start, stop)


def _restore_exports(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """Write the archived exports as CSV files and return the folder path and the file-to-site mapping."""
    lines = read_table(spark, data_dir, "climate_lines")
    csv_folder = create_scratch_folder(spark, "exports").path
    write_lines(lines, csv_folder)
    return csv_folder, lines.select("file_name", "site").distinct()


def _create_downsampled_table(spark: SparkSession) -> StoredTable:
    return jobs.downsampled_table(
        spark, create_scratch_folder(spark, "downsampled").path
    )


def _build_populated_downsampled_table(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> StoredTable:
    points = save(_read_current_points(spark, data_dir, PROJECTIONS_END)).rows
    downsampled = _create_downsampled_table(spark)
    jobs.backfill_months(points, downsampled)
    jobs.backfill_hours(series.filter_time_range(points, None, as_of), downsampled)
    return downsampled
