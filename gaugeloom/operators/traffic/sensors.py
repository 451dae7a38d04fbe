"""Sensor health metrics: outages and reporting delays."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeloom.functions.times import DAY, to_millis
from gaugeloom.operators.traffic.windows import (
    WATERMARK_DELAY,
    SESSION_GAP,
    build_partial_sessions,
)


def detect_outages(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Find event-time gaps longer than ``gap`` between a sensor's consecutive events.

    The window function runs on one pre-aggregated row per sensor and ``gap``-sized interval, not on raw events.
    """
    sensor_window = Window.partitionBy("sensor_id").orderBy("first_ms")
    return (
        build_partial_sessions(events, gap)
        .select(
            "sensor_id",
            F.lag("last_ms").over(sensor_window).alias("from_ms"),
            F.col("first_ms").alias("to_ms"),
        )
        .withColumn("silence_ms", F.col("to_ms") - F.col("from_ms"))
        .filter(F.col("silence_ms") > to_millis(gap))
    )


def summarize_reporting_delays(
    events: DataFrame,
    watermark_delay: timedelta = WATERMARK_DELAY,
    stale_after: timedelta = DAY,
) -> DataFrame:
    """Count events per sensor and arrival day, bucketed by the delay from event time to arrival time.

    Delays within ``watermark_delay`` in either direction are on time. Earlier arrivals indicate a fast sensor
    clock, which closes windows prematurely for all sensors; delays over ``stale_after`` suggest a clock reset.
    """
    delay_ms = F.unix_millis("arrived_at") - F.col("event_ts_ms")
    tolerance_ms = to_millis(watermark_delay)
    is_stale = delay_ms > to_millis(stale_after)
    return events.groupBy(
        "sensor_id", F.to_date("arrived_at").alias("arrival_day")
    ).agg(
        F.count_if(delay_ms < -tolerance_ms).alias("n_ahead"),
        F.count_if(F.abs(delay_ms) <= tolerance_ms).alias("n_prompt"),
        F.count_if((delay_ms > tolerance_ms) & ~is_stale).alias("n_delayed"),
        F.count_if(is_stale).alias("n_stale"),
        F.min(delay_ms).alias("least_delay_ms"),
        F.max(delay_ms).alias("longest_delay_ms"),
    )
