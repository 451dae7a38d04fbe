"""Hourly, monthly and longer-period rollups of time series. Each window is labelled with its end time.

Every operator starts with an aggregate that supports partial aggregation before the shuffle. Later
stages process at most one row per series and period, regardless of how dense the series is.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeloom.functions.times import (
    DAY,
    HOUR,
    to_micros,
    month_end,
    month_start,
    period_end,
)
from gaugeloom.operators.climate.series import (
    MONTHS,
    POINT_KEY,
    SERIES_KEY,
    get_latest_points,
    filter_time_range,
    filter_valid_writes,
)

HOURLY_TAG = "hourly_mean"
ROLLUP_COLUMNS = (*POINT_KEY, "point_value", "rollup_tag")


def compute_window_means(points: DataFrame, interval: timedelta = HOUR) -> DataFrame:
    """Compute ``n_points`` and ``mean_value`` per series and epoch-aligned window, omitting empty windows."""
    return _means(points, period_end(F.col("point_time"), interval))


def compute_monthly_means(points: DataFrame) -> DataFrame:
    """Compute ``n_points`` and ``mean_value`` per series and calendar month."""
    return _means(points, month_end(F.col("point_time")))


def compute_monthly_values(points: DataFrame) -> DataFrame:
    """Return monthly means as ``year``, ``month`` and ``value`` for year-over-year comparisons."""
    period = F.year("point_time").alias("year"), F.month("point_time").alias("month")
    return points.groupBy(*SERIES_KEY, *period).agg(F.avg("point_value").alias("value"))


def compute_trailing_means(points: DataFrame, months: int = 12) -> DataFrame:
    """Compute the mean of the points in each non-empty trailing window of ``months`` calendar months."""
    monthly_totals = points.groupBy(
        *SERIES_KEY, F.trunc("point_time", "month").alias("month")
    ).agg(F.count("*").alias("n_points"), F.sum("point_value").alias("total"))
    return (
        monthly_totals.withColumn(
            "ahead", F.explode(F.sequence(F.lit(1), F.lit(months)))
        )
        .groupBy(
            *SERIES_KEY, month_end(F.col("month"), F.col("ahead")).alias("window_end")
        )
        .agg(
            F.sum("n_points").alias("n_points"),
            (F.sum("total") / F.sum("n_points")).alias("mean_value"),
        )
    )


def to_rollup_rows(means: DataFrame, tag: str | None) -> DataFrame:
    """Convert window means to rows of the downsampled table."""
    renamed = means.withColumnsRenamed(
        {"window_end": "point_time", "mean_value": "point_value"}
    )
    return renamed.withColumn("rollup_tag", F.lit(tag).cast("string"))


def compute_on_time_hourly_means(
    writes: DataFrame, start: datetime | None, stop: datetime
) -> DataFrame:
    """Compute hourly means as of the end of each hour, excluding late-arriving writes."""
    on_time_writes = writes.filter(
        F.col("written_at") < period_end(F.col("point_time"), HOUR)
    )
    return compute_window_means(get_latest_points(on_time_writes, start, stop))


def find_hours_with_late_writes(
    writes: DataFrame, start: datetime | None, stop: datetime | None
) -> DataFrame:
    """Return stale and corrected means for hours where a point's latest write arrived after the hour ended."""
    hour_end = period_end(F.col("point_time"), HOUR)
    is_late = F.col("written_at") >= hour_end
    return (
        filter_time_range(filter_valid_writes(writes), start, stop)
        .groupBy(*POINT_KEY)
        .agg(
            F.max_by("point_value", "write_seq").alias("current_value"),
            F.max_by("point_value", F.when(~is_late, F.col("write_seq"))).alias(
                "stale_value"
            ),
            F.max_by(is_late, "write_seq").alias("is_late"),
        )
        .groupBy(*SERIES_KEY, hour_end.alias("window_end"))
        .agg(
            F.count("*").alias("n_points"),
            F.count_if("is_late").alias("n_late"),
            F.avg("stale_value").alias("stale_mean"),
            F.avg("current_value").alias("repaired_mean"),
        )
        .filter(F.col("n_late") > 0)
    )


def get_earliest_rows(rollups: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` earliest rows per series and tag. Spark applies the limit in each task before the shuffle."""
    window_spec = Window.partitionBy(*SERIES_KEY, "rollup_tag").orderBy("point_time")
    return rollups.withColumn("row_no", F.row_number().over(window_spec)).filter(
        F.col("row_no") <= n
    )


def interpolate_gaps(
    means: DataFrame, interval: timedelta = HOUR, max_gap: int = 24
) -> DataFrame:
    """Fill gaps of up to ``max_gap`` consecutive empty windows by linear interpolation.

    Each series is split into chunks that are filled independently. The first rows of each chunk are
    copied into the previous one, which gives enough overlap to fill gaps that cross a chunk boundary.
    """
    max_distance = max_gap + 1
    chunk_size = 64 * (max_gap + 1)
    slot = F.col("slot")
    chunk_id = F.floor(slot / chunk_size)
    chunk_window = Window.partitionBy(*SERIES_KEY, "stretch").orderBy("slot")
    distance = F.lead("slot").over(chunk_window) - slot
    steps = (
        means.withColumn(
            "slot", F.floor(F.unix_micros("window_end") / to_micros(interval))
        )
        .withColumn(
            "stretch",
            F.explode(
                F.sequence(F.floor((slot - max_distance) / chunk_size), chunk_id)
            ),
        )
        .withColumns(
            {
                "distance": F.when(distance <= max_distance, distance).otherwise(1),
                "next_value": F.lead("mean_value").over(chunk_window),
            }
        )
        .filter(F.col("stretch") == chunk_id)
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("distance") - 1)))
    )
    value = F.col("mean_value")
    is_filled = F.col("step") > 0
    interpolated = value + (F.col("next_value") - value) * F.col("step") / F.col(
        "distance"
    )
    return steps.select(
        *SERIES_KEY,
        F.timestamp_micros((slot + F.col("step")) * to_micros(interval)).alias(
            "window_end"
        ),
        F.when(is_filled, interpolated).otherwise(value).alias("mean_value"),
        is_filled.alias("is_filled"),
    )


def compute_rollup_tiers(points: DataFrame) -> DataFrame:
    """Compute count, mean, min, max, first and last value per day, month and year in a single scan."""
    daily = points.groupBy(
        *SERIES_KEY, F.date_trunc("day", "point_time").alias("day")
    ).agg(
        F.count("*").alias("n_points"),
        F.sum("point_value").alias("total"),
        F.min("point_value").alias("min_value"),
        F.max("point_value").alias("max_value"),
        F.min_by("point_value", "point_time").alias("opening_value"),
        F.max_by("point_value", "point_time").alias("closing_value"),
    )
    day = F.col("day")
    ends = {
        "day": period_end(day, DAY),
        "month": month_end(day),
        "year": month_start(F.year(day) + 1, F.lit(1)),
    }
    periods = F.array(
        *(
            F.struct(F.lit(tier).alias("tier"), end.alias("window_end"))
            for tier, end in ends.items()
        )
    )
    return (
        daily.select("*", F.inline(periods))
        .groupBy(*SERIES_KEY, "tier", "window_end")
        .agg(
            F.sum("n_points").alias("n_points"),
            (F.sum("total") / F.sum("n_points")).alias("mean_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.min_by("opening_value", "day").alias("opening_value"),
            F.max_by("closing_value", "day").alias("closing_value"),
        )
    )


def pivot_by_decade(points: DataFrame) -> DataFrame:
    """Pivot series to wide format, with the min, mean and max monthly value for each month per decade."""
    first_year = F.col("year") - F.col("year") % 10
    decade = F.concat_ws(
        "-", first_year.cast("string"), (first_year + 9).cast("string")
    )
    agg_exprs = [
        agg_func(F.when(F.col("month") == month_no, F.col("value"))).alias(
            month + statistic
        )
        for month_no, month in enumerate(MONTHS, start=1)
        for statistic, agg_func in (("min", F.min), ("mean", F.avg), ("max", F.max))
    ]
    return (
        compute_monthly_values(points)
        .groupBy(*SERIES_KEY, decade.alias("decade"))
        .agg(*agg_exprs)
    )


def _means(points: DataFrame, window_end: Column) -> DataFrame:
    return points.groupBy(*SERIES_KEY, window_end.alias("window_end")).agg(
        F.count("*").alias("n_points"), F.avg("point_value").alias("mean_value")
    )
