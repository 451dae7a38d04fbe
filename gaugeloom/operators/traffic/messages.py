"""Encode readings as JSON messages for the telemetry topic, and decode those messages into events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.functions.text import to_count, to_number
from gaugeloom.functions.times import format_iso_timestamp, to_micros
from gaugeloom.operators.rows import with_columns_evaluated_once
from gaugeloom.operators.traffic.readings import EXTRA_COLUMNS, UNKNOWN_SENSOR
from gaugeloom.scratch import Checkpoint
from gaugeloom.sources.lines import number_in_file_order

TOPIC_PARTITIONS = 3
ARRIVAL_INTERVAL = timedelta(seconds=2)
EVENT_COLUMNS = ("sensor_id", "volume", "event_ts_ms")
EVENT, QUARANTINE = "event", "quarantine"

# Valid epoch milliseconds for a live sensor (1970 to 2099). Other values indicate a wrong time unit.
LIVE_TIME_RANGE_MS = range(0, 4_102_444_800_000)
# Epoch milliseconds that an export can represent (years 1 to 9999).
CALENDAR_TIME_RANGE_MS = range(-62_135_596_800_000, 253_402_300_800_000)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def encode(readings: DataFrame, n_partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Serialize each reading as a JSON message, keyed and partitioned by sensor. Null optional fields are omitted."""
    event_time = format_iso_timestamp(F.col("moment")).alias("event_time")
    payload = F.struct("sensor_id", event_time, "event_ts_ms", "volume", *EXTRA_COLUMNS)
    return readings.select(
        F.pmod(F.hash("sensor_id"), F.lit(n_partitions)).alias("topic_partition"),
        F.col("sensor_id").alias("msg_key"),
        F.to_json(payload, {"ignoreNullFields": "true"}).alias("msg_value"),
        F.col("event_ts_ms").alias("msg_time_ms"),
        "file_name",
        "line_no",
    )


def with_arrival_metadata(
    messages: Checkpoint,
    last_seq: int = 0,
    last_arrival_us: int = 0,
    interval: timedelta = ARRIVAL_INTERVAL,
) -> DataFrame:
    """Add simulated ``arrival_seq`` and ``arrived_at`` in file order, ``interval`` apart, continuing from the last arrival."""
    seq = F.col("arrival_seq")
    arrival_columns = {
        "arrival_seq": seq + last_seq,
        "arrived_at": F.timestamp_micros(seq * to_micros(interval) + last_arrival_us),
    }
    return number_in_file_order(messages, "arrival_seq").withColumns(arrival_columns)


def decode(
    messages: DataFrame, *extra_fields: str, valid_times: range = LIVE_TIME_RANGE_MS
) -> DataFrame:
    """Parse messages, adding ``sensor_id``, ``volume``, ``event_ts_ms``, ``reject_reason`` and string ``extra_fields``.

    The sensor defaults to ``unknown`` and the volume to 0; the timestamp is required. Numbers may be
    quoted or fractional and are truncated toward zero. Event columns are null for rejected messages.
    """
    body = F.col("_body")
    parsed_df = messages.withColumn(
        "_documents", _parse_json_with_sentinel(F.col("msg_value"), extra_fields)
    )
    parsed_df = with_columns_evaluated_once(
        parsed_df, _body=_extract_single_object(F.col("_documents"), F.col("msg_value"))
    )
    typed_df = with_columns_evaluated_once(
        parsed_df,
        _time=to_number(body["event_ts_ms"]),
        _volume=F.when(body["volume"].isNull(), 0).otherwise(to_count(body["volume"])),
    )
    event_time = F.col("_time")
    volume = F.col("_volume")
    has_valid_time = (
        event_time.isNotNull()
        & (event_time >= valid_times.start)
        & (event_time < valid_times.stop)
    )
    is_valid = has_valid_time & volume.isNotNull()
    reject_reason = (
        F.when(body.isNull(), "bad_json")
        .when(~has_valid_time, "bad_time")
        .when(~is_valid, "bad_volume")
    )
    return typed_df.select(
        *messages.columns,
        F.when(is_valid, F.coalesce(body["sensor_id"], F.lit(UNKNOWN_SENSOR))).alias(
            "sensor_id"
        ),
        F.when(is_valid, volume).alias("volume"),
        F.when(is_valid, event_time.try_cast("long")).alias("event_ts_ms"),
        reject_reason.alias("reject_reason"),
        *(body[field].alias(field) for field in extra_fields),
    )


def decode_valid_events(
    messages: DataFrame, *extra_fields: str, valid_times: range = LIVE_TIME_RANGE_MS
) -> DataFrame:
    """Decode messages and filter out the rejected ones."""
    decoded_df = decode(messages, *extra_fields, valid_times=valid_times)
    return decoded_df.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def classify_messages(
    messages: DataFrame, valid_times: range = LIVE_TIME_RANGE_MS
) -> DataFrame:
    """Decode messages and set ``outcome`` to ``event`` or ``quarantine``. Only rejected messages keep their raw payload."""
    is_rejected = F.col("reject_reason").isNotNull()
    return decode(messages, valid_times=valid_times).withColumns(
        {
            "msg_value": F.when(is_rejected, F.col("msg_value")),
            "outcome": F.when(is_rejected, QUARANTINE).otherwise(EVENT),
        }
    )


def _parse_json_with_sentinel(value: Column, extra_fields: tuple[str, ...]) -> Column:
    """Parse ``value`` as the first element of a JSON array whose second element is a sentinel.

    ``from_json`` stops after the first JSON value and would accept ``{...} garbage``. Inside the
    array, trailing content either causes a syntax error or displaces the sentinel.
    """
    fields_ddl = ", ".join(
        f"{name}: string"
        for name in ("sensor_id", "event_ts_ms", "volume", *extra_fields)
    )
    wrapped_json = F.concat(
        F.lit("["), value, F.lit(',{"sensor_id":"'), _sentinel(value), F.lit('"}]')
    )
    return F.from_json(
        wrapped_json, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS
    )


def _extract_single_object(documents: Column, value: Column) -> Column:
    is_single_object = (F.array_size(documents) == 2) & (
        F.get(documents, 1)["sensor_id"] == _sentinel(value)
    )
    return F.when(is_single_object, F.get(documents, 0))


def _sentinel(value: Column) -> Column:
    return F.xxhash64(value).cast("string")
