"""Traffic engineering reports over vehicle counts: rows with ``sensor_id``, ``event_ts_ms`` and ``volume``."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeloom.functions.numbers import is_outlier, percent
from gaugeloom.functions.text import default_if_empty, to_number, trim_whitespace
from gaugeloom.functions.times import DAY, HOUR, floor_to_multiple, to_millis
from gaugeloom.operators.joins import attach
from gaugeloom.operators.rows import with_columns_evaluated_once
from gaugeloom.operators.traffic.windows import WINDOW_DURATION, compute_window_totals
from gaugeloom.scratch import save

LANE_COLUMNS = ("intersection_name", "direction", "movement")
WEEK = timedelta(weeks=1)
QUARTER_HOUR = timedelta(minutes=15)

# Approximate percentiles have a rank error of at most 1 / accuracy of a group's rows.
_SKETCH_ACCURACY = 1_000


def hour_of_day(time_ms: str) -> Column:
    """Return the UTC hour (0 to 23) of an epoch-millisecond column."""
    return F.hour(F.timestamp_millis(time_ms))


def compute_average_daily_traffic(counts: DataFrame) -> DataFrame:
    """Compute each sensor's average ``daily_volume`` for weekdays and weekend days.

    A 15-minute slot without data is treated as missing, not zero: each of the day's 96 slots is averaged over
    the dates on which it has a count, and slots that never have one are imputed with the mean of the others.
    """
    day = F.to_date(F.timestamp_millis("window_start_ms"))
    slot = F.pmod("window_start_ms", F.lit(to_millis(DAY)))
    return (
        compute_window_totals(counts, QUARTER_HOUR)
        .withColumn(
            "day_type", F.when(F.weekday(day) < 5, "weekday").otherwise("weekend")
        )
        .repartition("sensor_id", "day_type")
        .groupBy("sensor_id", "day_type", slot)
        .agg(
            F.avg("vehicle_total").alias("slot_mean"), F.collect_list(day).alias("days")
        )
        .groupBy("sensor_id", "day_type")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("days"))))
            .cast("long")
            .alias("n_days"),
            F.count("*").cast("int").alias("n_slots"),
            (F.avg("slot_mean") * (DAY // QUARTER_HOUR)).alias("daily_volume"),
        )
    )


def find_daily_peak_hours(counts: DataFrame) -> DataFrame:
    """Find each sensor's daily peak hour, using one-hour windows that slide every ten minutes."""
    slide_ms = to_millis(WINDOW_DURATION)
    hour_ms = to_millis(HOUR)
    day_ms = to_millis(DAY)
    slot_start = F.col("window_start_ms")
    hour_start = F.col("start_ms")
    total = F.col("total")
    day_start = floor_to_multiple(slot_start, day_ms)
    hour_starts = F.sequence(
        F.greatest(slot_start - hour_ms + slide_ms, day_start),
        F.least(slot_start, day_start + day_ms - hour_ms),
        F.lit(slide_ms),
    )
    peak = F.min(F.struct((-total).alias("less"), hour_start))
    # Windows that start on the hour cover the day exactly once, which avoids double counting.
    day_total = F.sum(F.when(hour_start % hour_ms == 0, total))
    return (
        compute_window_totals(counts)
        .withColumn("traffic_day", F.to_date(F.timestamp_millis(slot_start)))
        .repartition("sensor_id", "traffic_day")
        .withColumn("start_ms", F.explode(hour_starts))
        .groupBy("sensor_id", "traffic_day", "start_ms")
        .agg(F.sum("vehicle_total").alias("total"))
        .groupBy("sensor_id", "traffic_day")
        .agg(
            day_total.alias("day_total"),
            F.timestamp_millis(peak["start_ms"]).alias("peak_start"),
            F.max(total).alias("peak_total"),
            percent(F.max(total), day_total).alias("peak_pct"),
        )
    )


def aggregate_turning_movements(counts: DataFrame) -> DataFrame:
    """Sum volume by intersection, direction and movement, with each group's share of the intersection total."""
    lane_keys = (
        default_if_empty(F.upper(trim_whitespace(F.col(name))), "UNKNOWN").alias(name)
        for name in LANE_COLUMNS
    )
    lane_totals = save(
        counts.groupBy(*lane_keys).agg(
            F.count("*").alias("n_counts"), F.sum("volume").alias("vehicle_total")
        )
    )
    intersection_totals_df = lane_totals.rows.groupBy("intersection_name").agg(
        F.sum("vehicle_total").alias("whole")
    )
    share_pct = percent(F.col("vehicle_total"), F.col("whole"))
    return (
        attach(lane_totals.rows, intersection_totals_df, ["intersection_name"])
        .withColumn("share_pct", share_pct)
        .drop("whole")
    )


def compare_week_over_week(counts: DataFrame) -> DataFrame:
    """Compare each sensor's hourly totals with the same hour one week earlier."""
    hour_start = F.col("window_start_ms")
    total = F.col("vehicle_total")
    previous_total = F.col("previous_total")
    hour_of_week_window = Window.partitionBy(
        "sensor_id", F.pmod(hour_start, F.lit(to_millis(WEEK)))
    ).orderBy(hour_start)
    has_previous_week = F.lag(hour_start).over(
        hour_of_week_window
    ) == hour_start - to_millis(WEEK)
    return (
        compute_window_totals(counts, HOUR)
        .withColumn(
            "previous_total",
            F.when(has_previous_week, F.lag(total).over(hour_of_week_window)),
        )
        .select(
            "sensor_id",
            F.timestamp_millis(hour_start).alias("hour_start"),
            total,
            previous_total,
            F.when(
                previous_total > 0, percent(total - previous_total, previous_total)
            ).alias("change_pct"),
        )
    )


def detect_volume_anomalies(counts: DataFrame, z_threshold: int = 2) -> DataFrame:
    """Return ten-minute totals whose absolute z-score, per sensor and hour of day, exceeds ``z_threshold``.

    Small integers often fall exactly on the threshold, so the test uses exact integer arithmetic:
    ``(n x - sum)^2 (n - 1) > z_threshold^2 n (n squares - sum^2)``. It falls back to floating point only
    if that overflows 38 digits. Each window partition holds six totals per day.
    """
    sensor_hour_window = Window.partitionBy("sensor_id", hour_of_day("window_start_ms"))
    total = F.col("vehicle_total")
    decimal_total = F.col("vehicle_total").cast("decimal(19, 0)")
    stats_df = compute_window_totals(counts).withColumns(
        {
            "usual_mean": F.avg(total).over(sensor_hour_window),
            "usual_sd": F.stddev_samp(total).over(sensor_hour_window),
            "n": F.count("*").over(sensor_hour_window).cast("decimal(19, 0)"),
            "sum": F.try_sum(decimal_total).over(sensor_hour_window),
            "squares": F.try_sum(decimal_total * decimal_total).over(
                sensor_hour_window
            ),
        }
    )
    n, group_sum = F.col("n"), F.col("sum")
    scaled_deviation = n * decimal_total - group_sum
    scaled_variance = F.try_multiply(n, "squares") - F.try_multiply(
        group_sum, group_sum
    )
    is_outlier_exact = F.try_multiply(
        F.try_multiply(scaled_deviation, scaled_deviation), n - 1
    ) > F.try_multiply(z_threshold**2 * n, scaled_variance)
    is_outlier_approx = is_outlier(
        total, F.col("usual_mean"), F.col("usual_sd"), z_threshold
    )
    return stats_df.filter(F.coalesce(is_outlier_exact, is_outlier_approx)).select(
        "sensor_id", "window_start_ms", "vehicle_total", "usual_mean", "usual_sd"
    )


def estimate_speed_percentiles(counts: DataFrame) -> DataFrame:
    """Compute the approximate median and 85th percentile of ``speed_average`` per sensor and hour of day."""
    quantiles = F.percentile_approx("speed", [0.5, 0.85], _SKETCH_ACCURACY)
    return (
        with_columns_evaluated_once(counts, speed=to_number(F.col("speed_average")))
        .filter(F.col("speed") >= 0)
        .groupBy("sensor_id", hour_of_day("event_ts_ms").alias("hour_of_day"))
        .agg(
            F.count("*").alias("n_speeds"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p85"),
        )
    )
