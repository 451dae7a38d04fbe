"""Vehicle totals over event-time windows and sessions, and late-event analysis.

Times are epoch milliseconds. Windows are epoch-aligned and end-exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeloom.functions.numbers import percent
from gaugeloom.functions.times import floor_to_multiple, to_millis
from gaugeloom.operators.scans import max_before, with_running_aggregates

WINDOW_DURATION = timedelta(minutes=10)
WATERMARK_DELAY = timedelta(seconds=10)
SESSION_GAP = timedelta(minutes=30)
WINDOW_KEY = ("sensor_id", "window_start_ms", "window_end_ms")
# Console output format for a closed window: sensor, start, end and total.
REPORT_FORMAT = "sensor=%s  window=[%d .. %d]  vehicle_total=%d"


def with_window(events: DataFrame, duration: timedelta = WINDOW_DURATION) -> DataFrame:
    """Add the start and end of the tumbling window that contains each event."""
    window_start = floor_to_multiple(F.col("event_ts_ms"), to_millis(duration))
    return events.withColumns(
        {
            "window_start_ms": window_start,
            "window_end_ms": window_start + to_millis(duration),
        }
    )


def compute_window_totals(
    events: DataFrame, duration: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Compute ``n_events`` and ``vehicle_total`` per sensor and tumbling window."""
    return with_window(events, duration).groupBy(*WINDOW_KEY).agg(*_event_total_aggs())


def compute_sliding_totals(
    events: DataFrame, duration: timedelta, slide: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Compute sliding-window totals by pre-aggregating per ``slide`` and exploding into the overlapping windows."""
    if duration % slide:
        raise ValueError("the window length must be a multiple of its step")
    offsets = F.sequence(
        F.lit(0), F.lit(to_millis(duration - slide)), F.lit(to_millis(slide))
    )
    window_start = F.col("window_start_ms") - F.col("offset")
    return (
        compute_window_totals(events, slide)
        .withColumn("offset", F.explode(offsets))
        .withColumns(
            {
                "window_start_ms": window_start,
                "window_end_ms": window_start + to_millis(duration),
            }
        )
        .transform(added_up)
    )


def added_up(partial_totals: DataFrame) -> DataFrame:
    """Merge partial totals into one row per sensor and window."""
    return partial_totals.groupBy(*WINDOW_KEY).agg(*_merge_total_aggs())


def report_line() -> Column:
    """Format a window's total as a line of console output."""
    return F.format_string(REPORT_FORMAT, *WINDOW_KEY, "vehicle_total").alias(
        "report_line"
    )


def with_max_event_time(
    events: DataFrame, duration: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Add each event's window and ``front_ms``, the maximum event time among earlier arrivals."""
    projected_df = events.select("arrival_seq", "sensor_id", "event_ts_ms", "volume")
    return with_window(
        with_running_aggregates(
            projected_df,
            F.col("arrival_seq"),
            front_ms=max_before(F.col("event_ts_ms")),
        ),
        duration,
    )


def find_late_events(
    events: DataFrame, watermark_delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Return events that arrived after their window closed, with their lag behind the maximum event time so far."""
    lag_ms = F.col("front_ms") - F.col("event_ts_ms")
    late_df = with_max_event_time(events).filter(_is_late(watermark_delay))
    return late_df.select(
        "arrival_seq",
        "sensor_id",
        "event_ts_ms",
        "volume",
        "window_end_ms",
        lag_ms.alias("behind_ms"),
    )


def compute_complete_totals(
    events: DataFrame, watermark_delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Compute window totals over all events; ``late_total`` is the volume a streaming job may have dropped."""
    late_volume = F.when(_is_late(watermark_delay), F.col("volume")).otherwise(0)
    return (
        with_max_event_time(events)
        .groupBy(*WINDOW_KEY)
        .agg(*_event_total_aggs(), F.sum(late_volume).alias("late_total"))
    )


def compute_lateness_tradeoff(
    events: DataFrame, watermark_delays_s: Sequence[int]
) -> DataFrame:
    """Compute how much late data a streaming job would drop at each watermark delay, in one pass over the events."""
    late_conditions = [
        _is_late(timedelta(seconds=delay_s)) for delay_s in watermark_delays_s
    ]
    # Events that are on time for every delay only need counting, so they share one group.
    is_late_at_min_delay = _is_late(timedelta(seconds=min(watermark_delays_s)))
    window_stats_df = (
        with_max_event_time(events)
        .groupBy(
            *(
                F.when(is_late_at_min_delay, F.col(name)).alias(name)
                for name in ("sensor_id", "window_end_ms")
            )
        )
        .agg(
            F.count("*").alias("n_events"),
            F.array(*(F.count_if(is_late) for is_late in late_conditions)).alias(
                "n_late"
            ),
            F.array(
                *(
                    F.sum(F.when(is_late, F.col("volume")))
                    for is_late in late_conditions
                )
            ).alias("late_volume"),
        )
    )

    def build_lateness_metrics(index: int, delay_s: int) -> Column:
        n_late = F.col("n_late")[index]
        return F.struct(
            F.lit(delay_s).alias("allowance_s"),
            F.zeroifnull(F.sum(n_late)).alias("n_late"),
            F.zeroifnull(F.sum(F.col("late_volume")[index])).alias("late_volume"),
            F.count_if(n_late > 0).alias("n_windows"),
            percent(F.sum(n_late), F.sum("n_events")).alias("late_pct"),
        )

    metrics = F.array(
        *(
            build_lateness_metrics(index, delay_s)
            for index, delay_s in enumerate(watermark_delays_s)
        )
    )
    return window_stats_df.agg(metrics.alias("outcomes")).select(F.inline("outcomes"))


def build_partial_sessions(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate events per sensor and ``gap``-sized window. Events in such a window always share a session."""
    return (
        with_window(events, gap)
        .groupBy("sensor_id", "window_start_ms")
        .agg(
            F.min("event_ts_ms").alias("first_ms"),
            F.max("event_ts_ms").alias("last_ms"),
            *_event_total_aggs(),
        )
        .drop("window_start_ms")
    )


def merge_sessions(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge partial and existing sessions that are at most ``gap`` apart.

    The window function runs on partial sessions, not raw events, so partition size is bounded by the time range.
    """
    sensor_window = Window.partitionBy("sensor_id").orderBy("first_ms", "last_ms")
    previous_end_ms = F.max("last_ms").over(
        sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "follows_gap", F.col("first_ms") - previous_end_ms > to_millis(gap)
        )
        .withColumn("session_no", F.count_if("follows_gap").over(sensor_window))
        .groupBy("sensor_id", "session_no")
        .agg(
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            *_merge_total_aggs(),
        )
        .drop("session_no")
    )


def _is_late(watermark_delay: timedelta) -> Column:
    return F.col("front_ms") >= F.col("window_end_ms") + to_millis(watermark_delay)


def _event_total_aggs() -> list[Column]:
    return [F.count("*").alias("n_events"), F.sum("volume").alias("vehicle_total")]


def _merge_total_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_events", "vehicle_total")]
