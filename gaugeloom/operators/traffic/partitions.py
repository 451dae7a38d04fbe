"""Load metrics, event-time progress and watermarks for topic partitions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.functions.numbers import percent
from gaugeloom.functions.times import to_micros, to_millis
from gaugeloom.operators.scans import max_before, with_running_aggregates
from gaugeloom.scratch import Checkpoint, save

IDLE_TIMEOUT = timedelta(seconds=30)


class PartitionProgress(NamedTuple):
    """A partition's maximum event time and last arrival time; both are None before the first event."""

    front_ms: int | None = None
    arrived_us: int | None = None

    def followed_by(self, next_progress: PartitionProgress | None) -> PartitionProgress:
        """Merge this progress with that of a later batch."""
        if next_progress is None or self.front_ms is None:
            return next_progress or self
        return PartitionProgress(
            max(self.front_ms, next_progress.front_ms), next_progress.arrived_us
        )


def compute_partition_health(
    messages: DataFrame, idle_timeout: timedelta = IDLE_TIMEOUT
) -> DataFrame:
    """Compute message counts, key skew and gaps between consecutive messages per partition and day."""
    arrival_day = F.to_date("arrived_at").alias("arrival_day")
    top_key = F.min(
        F.when(
            F.col("msg_key").isNotNull(),
            F.struct((-F.col("n")).alias("less"), "msg_key"),
        )
    )
    load_stats_df = (
        messages.groupBy("topic_partition", arrival_day, "msg_key")
        .agg(F.count("*").alias("n"))
        .groupBy("topic_partition", "arrival_day")
        .agg(
            F.sum("n").alias("n_messages"),
            F.count("msg_key").alias("n_keys"),
            top_key["msg_key"].alias("top_key"),
            percent(-top_key["less"], F.sum("n")).alias("top_key_pct"),
        )
    )

    # Pre-aggregate messages with the same arrival time: all but one of them have a gap of zero.
    arrival_counts_df = messages.groupBy("topic_partition", "arrived_at").agg(
        F.count("*").alias("n")
    )
    arrived_us = F.unix_micros("arrived_at")
    gap_us = F.coalesce(arrived_us - F.col("previous_us"), F.when(F.col("n") > 1, 0))
    gap_stats_df = (
        with_running_aggregates(
            arrival_counts_df,
            arrived_us,
            keys=["topic_partition"],
            previous_us=max_before(arrived_us),
        )
        .groupBy("topic_partition", arrival_day)
        .agg(
            F.count_if(gap_us > to_micros(idle_timeout)).alias("n_idle"),
            F.call_function("div", F.max(gap_us), F.lit(1000)).alias(
                "longest_silence_ms"
            ),
        )
    )
    return load_stats_df.join(gap_stats_df, ["topic_partition", "arrival_day"])


def collect_partition_progress(events: DataFrame) -> dict[int, PartitionProgress]:
    """Collect the progress of each topic partition in ``events``."""
    progress_df = events.groupBy("topic_partition").agg(
        F.max("event_ts_ms"), F.max_by(F.unix_micros("arrived_at"), "arrival_seq")
    )
    return {
        partition: PartitionProgress(max_event_ms, arrived_us)
        for partition, max_event_ms, arrived_us in progress_df.collect()
    }


def with_partition_aware_watermark(
    events: Checkpoint,
    progress: Mapping[int, PartitionProgress],
    watermark_ms: int | None,
    watermark_delay: timedelta,
    idle_timeout: timedelta,
) -> tuple[DataFrame, int]:
    """Add ``mark_ms``, the watermark just before each event arrived, and also return the final watermark.

    Each arrival yields a candidate watermark: the maximum event time of the slowest active partition,
    minus ``watermark_delay``. The watermark is the running maximum of these candidates. ``progress``
    and ``watermark_ms`` hold the state before this batch, and ``progress`` must cover every partition.
    Both steps are parallel scans, so the result matches sequential processing regardless of batch boundaries.
    """
    arrived_us = F.unix_micros("arrived_at")
    event_time = F.col("event_ts_ms")
    running_aggs, max_event_times = {}, []
    for index, (partition, previous) in enumerate(progress.items()):
        in_partition = F.col("topic_partition") == partition
        arrival = F.struct("arrival_seq", arrived_us.alias("us"))
        running_aggs[f"front_{index}"] = max_before(F.when(in_partition, event_time))
        running_aggs[f"arrival_{index}"] = max_before(F.when(in_partition, arrival))
        last_arrival_us = F.coalesce(
            F.col(f"arrival_{index}.us"), _long_lit(previous.arrived_us)
        )
        is_active = in_partition | (
            arrived_us - last_arrival_us <= to_micros(idle_timeout)
        )
        max_event_times.append(
            F.when(
                is_active,
                F.greatest(
                    f"front_{index}",
                    _long_lit(previous.front_ms),
                    F.when(in_partition, event_time),
                ),
            )
        )

    candidate_ms = F.greatest(
        F.array_min(F.array(*max_event_times)) - to_millis(watermark_delay),
        _long_lit(watermark_ms),
    )
    candidates = save(
        with_running_aggregates(events, F.col("arrival_seq"), **running_aggs).select(
            *events.rows.columns, candidate_ms.alias("proposal")
        ),
        highest=F.max("proposal"),
    )
    watermarked_df = with_running_aggregates(
        candidates, F.col("arrival_seq"), mark_ms=max_before(F.col("proposal"))
    ).drop("proposal")
    return (
        watermarked_df.withColumn(
            "mark_ms", F.coalesce("mark_ms", _long_lit(watermark_ms))
        ),
        candidates.facts["highest"],
    )


def _long_lit(value: int | None) -> Column:
    return F.lit(value).cast("long")
