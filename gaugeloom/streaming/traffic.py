"""Streaming jobs over the telemetry topic. Each takes a stream of messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugeloom.functions.times import DAY, HOUR, to_millis
from gaugeloom.operators.joins import attach
from gaugeloom.operators.traffic import windows
from gaugeloom.operators.traffic.messages import (
    EVENT_COLUMNS,
    LIVE_TIME_RANGE_MS,
    QUARANTINE,
    decode,
    decode_valid_events,
)
from gaugeloom.operators.traffic.partitions import (
    IDLE_TIMEOUT,
    PartitionProgress,
    collect_partition_progress,
    with_partition_aware_watermark,
)
from gaugeloom.operators.traffic.windows import (
    WATERMARK_DELAY,
    SESSION_GAP,
    WINDOW_DURATION,
)
from gaugeloom.scratch import save
from gaugeloom.sources.stored_table import WriterOffset
from gaugeloom.sources.tables import SCHEMAS
from gaugeloom.streaming.base import StreamJob, TableJob

_WINDOW_SCHEMA = "sensor_id string, window_start_ms bigint, window_end_ms bigint"
_TOTALS_SCHEMA = f"{_WINDOW_SCHEMA}, n_events bigint, vehicle_total bigint"
_TOTALS_KEY = ("window_start_ms", "window_end_ms", "sensor_id")
_REPORT_SCHEMA = f"{_WINDOW_SCHEMA}, vehicle_total bigint, report_line string"
_CLOSED_WINDOWS = "closed"
_ARRIVAL_COLUMNS = ("arrival_seq", "topic_partition", "arrived_at")
_PROGRESS_SCHEMA = (
    "topic_partition int, front_ms bigint, arrived_us bigint, mark_ms bigint"
)


class WindowTotals(StreamJob):
    """Computes live per-sensor tumbling-window totals, emitting each once, when its window closes.

    A window closes when any sensor's event time is ``watermark_delay`` past its end; late events for an
    emitted window are dropped. A single query decodes and aggregates the messages, and writes only the
    closed windows and the messages that fail to decode. Console output is read from the stored windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: timedelta = WINDOW_DURATION,
        watermark_delay: timedelta = WATERMARK_DELAY,
        *,
        valid_times: range = LIVE_TIME_RANGE_MS,
        console: bool = False,
    ):
        super().__init__(spark, folder)
        self.length = length
        self.disorder = watermark_delay
        self.valid_times = valid_times
        self.console = console
        self._output = self.folder / "output"

    def closed_windows(self, event_stream: DataFrame) -> DataFrame:
        """Return the stream of closed windows. Its state is one partial sum per sensor and open window."""
        # Spark's watermark starts at the epoch, so measure time from an origin at or before the earliest valid event.
        origin_ms = (
            self.valid_times.start // to_millis(self.length) * to_millis(self.length)
        )
        return (
            event_stream.withColumn(
                "event_time", F.timestamp_millis(F.col("event_ts_ms") - origin_ms)
            )
            .withWatermark("event_time", f"{to_millis(self.disorder)} milliseconds")
            .groupBy(
                "sensor_id",
                F.window("event_time", f"{to_millis(self.length)} milliseconds"),
            )
            .agg(F.sum("volume").alias("vehicle_total"))
            .select(
                "sensor_id",
                (F.unix_millis("window.start") + origin_ms).alias("window_start_ms"),
                (F.unix_millis("window.end") + origin_ms).alias("window_end_ms"),
                "vehicle_total",
            )
            .select("*", windows.report_line())
        )

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        closed = self.closed_windows(
            decode_valid_events(stream, valid_times=self.valid_times)
        ).withColumn("kind", F.lit(_CLOSED_WINDOWS))
        rejected = decode(stream, valid_times=self.valid_times).filter(
            F.col("reject_reason").isNotNull()
        )
        quarantined = rejected.drop(*EVENT_COLUMNS).withColumn(
            "kind", F.lit(QUARANTINE)
        )
        combined = closed.unionByName(quarantined, allowMissingColumns=True)
        writers = {
            "totals": combined.writeStream.partitionBy("kind")
            .format("parquet")
            .option("path", self._output.path)
        }
        if self.console:
            self._output.make_folder()
            output_stream = self.spark.readStream.schema(
                "report_line string, kind string"
            ).parquet(self._output.path)
            writers["console"] = output_stream.filter(
                F.col("kind") == _CLOSED_WINDOWS
            ).writeStream.foreachBatch(_print_lines)
        return [
            writer.outputMode("append").option(
                "checkpointLocation", (self.folder / "checkpoint" / name).path
            )
            for name, writer in writers.items()
        ]

    def result(self) -> DataFrame:
        return self._stored(_CLOSED_WINDOWS, _REPORT_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the raw messages that failed to decode, with their ``reject_reason``."""
        return self._stored(
            QUARANTINE, f"{SCHEMAS['traffic_messages']}, reject_reason string"
        )

    def _stored(self, kind: str, schema: str) -> DataFrame:
        rows = self.spark.read.schema(f"{schema}, kind string").parquet(
            self._output.path
        )
        return rows.filter(F.col("kind") == kind).drop("kind")


class PartitionAwareTotals(TableJob):
    """Computes window totals with a watermark that tracks the slowest non-idle topic partition.

    Spark's built-in watermark tracks the fastest partition and advances once per batch. This one advances
    per event, in ``arrival_seq`` order, so it requires a recorded topic or a folder topic.
    Dropped events are written to the ``late`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: timedelta = WINDOW_DURATION,
        watermark_delay: timedelta = WATERMARK_DELAY,
        idle_timeout: timedelta = IDLE_TIMEOUT,
        *,
        valid_times: range = LIVE_TIME_RANGE_MS,
    ):
        super().__init__(spark, folder)
        self.length = length
        self.disorder = watermark_delay
        self.idle_after = idle_timeout
        self.valid_times = valid_times
        self.late = self.table(
            "late",
            "arrival_seq bigint, sensor_id string, event_ts_ms bigint, volume int",
        )
        self.closed = self.table("closed", _TOTALS_SCHEMA)
        self.open = self.table("open", _TOTALS_SCHEMA)
        self.progress = self.table("progress", _PROGRESS_SCHEMA)

    def apply(self, batch: DataFrame, offset: WriterOffset) -> None:
        events = save(
            decode_valid_events(batch, valid_times=self.valid_times).select(
                *_ARRIVAL_COLUMNS, *EVENT_COLUMNS
            ),
            n_in_order=F.count("arrival_seq"),
        )
        if events.facts["n_in_order"] < events.count:
            raise ValueError(
                "partition-aware totals need a recorded topic, in which every message has an arrival_seq"
            )
        if not events.count:
            return
        prior_progress, watermark = self._load_progress()
        batch_progress = collect_partition_progress(events.rows)
        prior_progress = (
            dict.fromkeys(batch_progress, PartitionProgress()) | prior_progress
        )
        watermarked, watermark = with_partition_aware_watermark(
            events, prior_progress, watermark, self.disorder, self.idle_after
        )

        is_open = F.col("mark_ms").isNull() | (
            F.col("window_end_ms") > F.col("mark_ms")
        )
        windowed = windows.with_window(watermarked, self.length)
        self.late.append(windowed.filter(~is_open), offset)
        batch_totals = windows.compute_window_totals(
            windowed.filter(is_open), self.length
        )
        totals = save(windows.added_up(batch_totals.union(self.open.read()))).rows
        self.closed.append(totals.filter(F.col("window_end_ms") <= watermark), offset)
        self.open.replace(totals.filter(F.col("window_end_ms") > watermark), offset)
        updated_progress = {
            partition: progress.followed_by(batch_progress.get(partition))
            for partition, progress in prior_progress.items()
        }
        self._store_progress(updated_progress, watermark, offset)

    def result(self) -> DataFrame:
        return self.closed.read()

    def _load_progress(self) -> tuple[dict[int, PartitionProgress], int | None]:
        rows = self.progress.read().collect()
        progress = {
            row.topic_partition: PartitionProgress(row.front_ms, row.arrived_us)
            for row in rows
        }
        return progress, rows[0].mark_ms if rows else None

    def _store_progress(
        self,
        progress: dict[int, PartitionProgress],
        watermark: int,
        offset: WriterOffset,
    ) -> None:
        rows = (
            F.struct(*map(F.lit, (partition, *partition_progress, watermark)))
            for partition, partition_progress in progress.items()
        )
        literal_rows = F.array(*(row.cast(self.progress.schema) for row in rows))
        self.progress.replace(
            self.spark.range(1, numPartitions=1).select(F.inline(literal_rows)), offset
        )


class CorrectedTotals(TableJob):
    """Maintains running window totals that are visible immediately and updated by late events."""

    def __init__(
        self, spark: SparkSession, folder: str, length: timedelta = WINDOW_DURATION
    ):
        super().__init__(spark, folder)
        self.length = length
        self.totals = self.table(
            "totals", _TOTALS_SCHEMA, _TOTALS_KEY, _epoch_day("window_start_ms")
        )

    def apply(self, batch: DataFrame, offset: WriterOffset) -> None:
        self.totals.accumulate(
            windows.compute_window_totals(decode_valid_events(batch), self.length),
            offset,
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class SlidingTotals(TableJob):
    """Maintains running totals over sliding windows: by default, one hour sliding every ten minutes."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: timedelta = HOUR,
        step: timedelta = WINDOW_DURATION,
    ):
        super().__init__(spark, folder)
        self.length, self.step = length, step
        self.totals = self.table(
            "totals", _TOTALS_SCHEMA, _TOTALS_KEY, _epoch_day("window_start_ms")
        )

    def apply(self, batch: DataFrame, offset: WriterOffset) -> None:
        self.totals.accumulate(
            windows.compute_sliding_totals(
                decode_valid_events(batch), self.length, self.step
            ),
            offset,
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class FirstCopies(TableJob):
    """Deduplicates messages by payload, keeping the first occurrence however late the duplicates arrive.

    Payloads are compared by SHA-256. Duplicates share an event time, so the table is partitioned by
    event day and each batch reads only the partitions for the days it contains.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        valid_times: range = LIVE_TIME_RANGE_MS,
    ):
        super().__init__(spark, folder)
        self.valid_times = valid_times
        schema = "arrival_seq bigint, sensor_id string, event_ts_ms bigint, volume int, digest binary"
        self.clean = self.table(
            "clean", schema, ("event_ts_ms", "digest"), _epoch_day("event_ts_ms")
        )

    def apply(self, batch: DataFrame, offset: WriterOffset) -> None:
        digest = F.unhex(F.sha2("msg_value", 256)).alias("digest")
        events_by_payload = decode_valid_events(
            batch, valid_times=self.valid_times
        ).groupBy("event_ts_ms", digest, "sensor_id", "volume")
        self.clean.insert_missing(
            events_by_payload.agg(F.min("arrival_seq").alias("arrival_seq")), offset
        )

    def result(self) -> DataFrame:
        return self.clean.read().drop("digest")


class DeduplicatedTotalsJob(TableJob):
    """Runs ``FirstCopies``, then ``PartitionAwareTotals``, so duplicates affect neither totals nor the watermark."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        valid_times: range = LIVE_TIME_RANGE_MS,
    ):
        super().__init__(spark, folder)
        self.copies = FirstCopies(
            spark, (self.folder / "copies").path, valid_times=valid_times
        )
        self.totals = PartitionAwareTotals(
            spark, (self.folder / "totals").path, valid_times=valid_times
        )

    def apply(self, batch: DataFrame, offset: WriterOffset) -> None:
        self.copies.apply(batch, offset)
        is_recent = F.col("arrival_seq") >= F.lit(
            batch.agg(F.min("arrival_seq")).first()[0]
        )
        self.totals.apply(
            batch.join(
                self.copies.result().filter(is_recent), "arrival_seq", "left_semi"
            ),
            offset,
        )

    def result(self) -> DataFrame:
        return self.totals.result()

    def ledger(self, messages: DataFrame) -> DataFrame:
        """Return the events in already processed ``messages``, with ``is_copy`` and an ``outcome`` for non-duplicates.

        The outcome is ``late``, ``open`` or ``counted``; counted events also have their window's ``vehicle_total``.
        """
        events = windows.with_window(
            decode_valid_events(messages, valid_times=self.totals.valid_times),
            self.totals.length,
        )
        for flag, flagged_events in (
            ("is_first", self.copies.result()),
            ("is_late", self.totals.late.read()),
        ):
            events = events.join(
                flagged_events.select("arrival_seq", F.lit(True).alias(flag)),
                "arrival_seq",
                "left",
            )
        is_duplicate = F.col("is_first").isNull()
        total = F.col("vehicle_total")
        outcome = F.when(
            ~is_duplicate,
            F.when(F.col("is_late"), "late")
            .when(total.isNull(), "open")
            .otherwise("counted"),
        )
        return (
            attach(events, self.result().drop("n_events"), windows.WINDOW_KEY, "left")
            .withColumns(
                {
                    "is_copy": is_duplicate,
                    "outcome": outcome,
                    "vehicle_total": F.when(outcome == "counted", total),
                }
            )
            .drop("is_first", "is_late")
        )


class SensorSessions(TableJob):
    """Sessionizes each sensor's events by inactivity gap. A late event can extend a session or merge two.

    The table is partitioned by session end day, so old sessions are not needlessly rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = SESSION_GAP):
        super().__init__(spark, folder)
        self.gap = gap
        schema = "sensor_id string, first_ms bigint, last_ms bigint, n_events bigint, vehicle_total bigint"
        self.sessions = self.table(
            "sessions", schema, ("last_ms", "sensor_id"), _epoch_day("last_ms")
        )

    def apply(self, batch: DataFrame, offset: WriterOffset) -> None:
        partial_sessions = windows.build_partial_sessions(
            decode_valid_events(batch), self.gap
        )
        self.sessions.merge(
            partial_sessions,
            lambda combined: windows.merge_sessions(combined, self.gap),
            offset,
            self._in_reach,
        )

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _in_reach(self, sessions: DataFrame, partial_sessions: DataFrame) -> DataFrame:
        gap_ms = to_millis(self.gap)
        time_bounds = partial_sessions.groupBy("sensor_id").agg(
            (F.min("first_ms") - gap_ms).alias("from_ms"),
            (F.max("last_ms") + gap_ms).alias("to_ms"),
        )
        overlaps = (F.col("last_ms") >= F.col("from_ms")) & (
            F.col("first_ms") <= F.col("to_ms")
        )
        return attach(sessions, time_bounds, ["sensor_id"]).filter(overlaps)


def _epoch_day(time_ms_col: str) -> Column:
    return F.floor(F.col(time_ms_col) / to_millis(DAY))


def _print_lines(batch: DataFrame, batch_id: int) -> None:
    for row in batch.toLocalIterator():
        print(row.report_line)
