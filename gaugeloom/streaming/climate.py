"""Streaming jobs over the log of climate point writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeloom.functions.times import HOUR, period_end
from gaugeloom.jobs.climate import (
    POINT_SCHEMA,
    SERIES_SCHEMA,
    downsampled_table,
    upsert_latest_writes,
    sequenced_table,
)
from gaugeloom.operators.climate import anomalies, rollups
from gaugeloom.operators.climate.series import (
    SERIES_KEY,
    latest_writes,
    filter_valid_writes,
)
from gaugeloom.operators.joins import attach
from gaugeloom.scratch import save
from gaugeloom.sources.stored_table import WriterOffset
from gaugeloom.streaming.base import TableJob


class HourlyRollups(TableJob):
    """Maintains hourly means, including for hours that receive late or overwritten points.

    An overwrite replaces a value instead of adding one, so means cannot be updated from running sums.
    The job stores the current points and recomputes the hours affected by each batch. There is no watermark:
    projections are dated decades ahead and would make every observation look late.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.points = sequenced_table(spark, (self.folder / "points").path)
        self.downsampled = downsampled_table(spark, (self.folder / "downsampled").path)

    def apply(self, batch: DataFrame, offset: WriterOffset) -> None:
        writes = filter_valid_writes(batch)
        hour_end = period_end(F.col("point_time"), HOUR).alias("hour_end")
        affected_hours = save(writes.select(*SERIES_KEY, hour_end).distinct())
        if not affected_hours.count:
            return
        upsert_latest_writes(writes, self.points, offset)
        candidate_points = self.points.read_beside(
            affected_hours.rows.select((F.col("hour_end") - HOUR).alias("point_time"))
        )
        affected_points = attach(
            candidate_points.select("*", hour_end),
            affected_hours,
            [*SERIES_KEY, "hour_end"],
            "left_semi",
            nulls_match=True,
        )
        self.downsampled.upsert(
            rollups.to_rollup_rows(
                rollups.compute_window_means(affected_points), rollups.HOURLY_TAG
            ),
            offset,
        )

    def result(self) -> DataFrame:
        return self.downsampled.read()


class AnomalyAlerts(TableJob):
    """Emits an alert when a write is a z-score outlier relative to the history of its series."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sigmas: float = 2.0,
        min_history: int = 30,
    ):
        super().__init__(spark, folder)
        self.sigmas = sigmas
        self.least_history = min_history
        self.alerts = self.table(
            "alerts",
            f"write_seq bigint, {POINT_SCHEMA}, n_history bigint, history_mean double, history_sd double",
        )
        self.histories = self.table(
            "histories",
            f"{SERIES_SCHEMA}, anchor double, n_seen bigint, total double, squares double",
            SERIES_KEY,
        )

    def apply(self, batch: DataFrame, offset: WriterOffset) -> None:
        writes = filter_valid_writes(batch)
        prior_stats = save(anomalies.get_prior_stats(writes, self.histories.read()))
        self.alerts.append(
            anomalies.alerts(writes, prior_stats, self.sigmas, self.least_history),
            offset,
        )
        self.histories.upsert(
            anomalies.update_running_stats(writes, prior_stats), offset
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class LatestValues(TableJob):
    """Maintains the latest value of each series. Late writes for older timestamps have no effect."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.latest = self.table(
            "latest",
            f"{POINT_SCHEMA}, write_seq bigint, written_at timestamp",
            SERIES_KEY,
        )

    def apply(self, batch: DataFrame, offset: WriterOffset) -> None:
        self.latest.merge(
            latest_writes(filter_valid_writes(batch)), latest_writes, offset
        )

    def result(self) -> DataFrame:
        return self.latest.read()
