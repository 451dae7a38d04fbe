"""Per-sensor traffic models: volume forecasting and clustering of daily profiles."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeloom.functions.times import DAY, EPOCH, HOUR, as_utc, to_millis
from gaugeloom.operators.clustering import k_means
from gaugeloom.operators.traffic.reports import hour_of_day
from gaugeloom.operators.traffic.windows import compute_window_totals

PROFILE_BLOCKS = 8
PROFILE_CLUSTERS = 4

# Smoothing pseudo-count: the prior carries the weight of this many observations.
_PRIOR_WEIGHT = 2.0


def forecast_volume(counts: DataFrame, split_time: datetime) -> DataFrame:
    """Forecast the ten-minute totals from ``split_time`` onward, training on the earlier totals.

    The prediction is the sensor's mean within half an hour of the same time of day, on days of the
    same type (weekday or weekend). Sparse estimates are smoothed toward the mean across all days, which
    is in turn smoothed toward the sensor's overall mean. Outliers from counter faults are clipped first.
    Window functions run on pre-aggregated data, with one row per sensor and ten-minute interval.
    """
    window_start = F.col("window_start_ms")
    total = F.col("vehicle_total")
    is_training = window_start < to_millis(as_utc(split_time) - EPOCH)
    sensor_window = Window.partitionBy("sensor_id")
    sensor_hour_window = Window.partitionBy("sensor_id", hour_of_day("window_start_ms"))
    radius_ms = to_millis(HOUR) // 2

    def compute_smoothed_mean(prior: Column, *partition_columns: str) -> Column:
        window = (
            Window.partitionBy("sensor_id", *partition_columns)
            .orderBy("time_of_day")
            .rangeBetween(-radius_ms, radius_ms)
        )
        observed_sum = F.zeroifnull(F.sum("seen").over(window))
        n_observed = F.sum("n_seen").over(window)
        return (observed_sum + _PRIOR_WEIGHT * prior) / (n_observed + _PRIOR_WEIGHT)

    upper_bound = 3 * F.median(F.when(is_training, total)).over(sensor_hour_window) + 10
    holdout_record = F.struct(window_start, total.alias("actual_total"))
    slot_stats_df = (
        compute_window_totals(counts)
        .repartition("sensor_id")
        .withColumn(
            "clipped",
            F.when(is_training, F.greatest(F.least(total, upper_bound), F.lit(0))),
        )
        .groupBy(
            "sensor_id",
            (F.weekday(F.timestamp_millis(window_start)) >= 5).alias("is_weekend"),
            F.pmod(window_start, F.lit(to_millis(DAY))).alias("time_of_day"),
        )
        .agg(
            F.sum("clipped").alias("seen"),
            F.count("clipped").alias("n_seen"),
            F.collect_list(F.when(~is_training, holdout_record)).alias("later"),
        )
    )
    sensor_mean = F.try_divide(
        F.sum("seen").over(sensor_window), F.sum("n_seen").over(sensor_window)
    )
    return (
        slot_stats_df.withColumn(
            "predicted_total",
            compute_smoothed_mean(compute_smoothed_mean(sensor_mean), "is_weekend"),
        )
        .filter(F.col("predicted_total").isNotNull())
        .select("sensor_id", F.inline("later"), "predicted_total")
    )


def cluster_sensor_profiles(counts: DataFrame) -> DataFrame:
    """Cluster sensors by their normalized daily profile, independent of total volume.

    A ``profile`` is the mean volume in each three-hour block divided by the overall mean. K-means
    is initialized with the quarter of the day in which each profile peaks.
    """
    block = F.floor(hour_of_day("event_ts_ms") * PROFILE_BLOCKS / 24)
    block_means = (
        F.avg(F.when(F.col("block") == index, F.col("volume")))
        for index in range(PROFILE_BLOCKS)
    )
    profile = F.array(
        *(
            F.coalesce(F.try_divide(mean, F.avg("volume")), F.lit(1.0))
            for mean in block_means
        )
    )
    profiles_df = (
        counts.withColumn("block", block)
        .groupBy("sensor_id")
        .agg(F.sum("volume").alias("total"), profile.alias("profile"))
        .filter(F.col("total") > 0)
        .drop("total")
    )
    peak_block = F.array_position("profile", F.array_max("profile")) - 1
    initial_cluster = F.floor(peak_block * PROFILE_CLUSTERS / PROFILE_BLOCKS)
    return k_means(
        profiles_df,
        "profile",
        PROFILE_BLOCKS,
        PROFILE_CLUSTERS,
        first_guess=initial_cluster,
    )
