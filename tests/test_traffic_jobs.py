"""Tests for publishing, quarantine tables and streaming totals. Sensors, counts and malformed messages are synthetic."""

import json
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from gaugeloom.jobs import traffic as jobs
from gaugeloom.session import HOT_KEY_ROWS_SETTING, MAX_BATCH_BYTES_SETTING
from gaugeloom.sources.lines import read_lines
from gaugeloom.sources.stored_table import read_stored_table
from gaugeloom.sources.tables import SCHEMAS
from gaugeloom.sources.topics import FolderTopic
from gaugeloom.streaming.traffic import (
    FirstCopies,
    PartitionAwareTotals,
    SensorSessions,
    WindowTotals,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.inputs import BOM, create_dataframe, utc, write_files

MINUTE_MS = 60_000
CSV_EXPORTS = {
    "a.csv": f"{BOM}Sensor ID,Read Date,Volume,Direction\n"
    + "".join(
        f" {sensor} ,1/27/2025 7:{minute},12.7\n"
        for sensor in range(12)
        for minute in (5, 25)
    ),
    "b.csv": "count,timestamp\n3,2025-01-27T07:05:00.25\nmany,2025-01-27 07:05:00\n3,soon\n",
    "c.csv": "camera id,volume\n1,2\n",
}


def make_event_json(sensor_id, event_ts_ms, volume=1):
    return json.dumps(
        {"sensor_id": sensor_id, "event_ts_ms": event_ts_ms, "volume": volume}
    )


def messages(spark, *payloads):
    rows = [
        (seq, 0, None, payload, utc(2025, 2, 3)) for seq, payload in enumerate(payloads)
    ]
    return create_dataframe(spark, rows, SCHEMAS["traffic_messages"])


def test_published_messages_are_keyed_by_sensor_and_omit_missing_optional_fields(
    spark, tmp_path
):
    topic_path = str(tmp_path / "topic")
    report = jobs.publish_exports(
        spark, write_files(tmp_path / "csv", CSV_EXPORTS), topic_path
    )
    assert report.events_published == 25
    assert_same_rows(report.refused_files, [("c.csv", None, "volume")])

    partitions_by_key, payloads = defaultdict(set), {}
    for key, partition, value in collect_sorted_rows(
        FolderTopic(topic_path).read(spark)["msg_key", "topic_partition", "msg_value"]
    ):
        partitions_by_key[key].add(partition)
        payloads[key] = json.loads(value)
    assert {tuple(partitions) for partitions in partitions_by_key.values()} == {
        (0,),
        (1,),
        (2,),
    }
    assert (
        payloads["7"]["sensor_id"],
        payloads["7"]["volume"],
        payloads["7"]["direction"],
    ) == ("7", 12, "")
    assert payloads["unknown"] == {
        "sensor_id": "unknown",
        "event_time": "2025-01-27T07:05:00.250000+00:00",
        "event_ts_ms": 1_737_961_500_250,
        "volume": 3,
    }


def test_skipped_rows_are_quarantined(spark, tmp_path):
    jobs.quarantine_rows(
        read_lines(spark, write_files(tmp_path / "csv", CSV_EXPORTS)),
        str(tmp_path / "quarantine"),
    )
    quarantine_df = read_stored_table(spark, str(tmp_path / "quarantine")).drop(
        "line_text"
    )
    assert_same_rows(
        quarantine_df,
        [
            ("b.csv", 3, "bad_volume"),
            ("b.csv", 4, "bad_time"),
            ("c.csv", 2, "unusable_file"),
        ],
    )


def test_decode_archive_writes_valid_events_and_quarantines_invalid_messages(
    spark, tmp_path
):
    archive_df = messages(
        spark,
        '{"event_ts_ms": "5.9"}',
        '{"event_ts_ms": 5} x',
        "{}",
        make_event_json("a", 5, "many"),
    )
    jobs.decode_archive(
        archive_df, str(tmp_path / "events"), str(tmp_path / "quarantine")
    )
    assert_same_rows(
        read_stored_table(spark, str(tmp_path / "events")), [(0, "unknown", 0, 5)]
    )
    assert_same_rows(
        read_stored_table(spark, str(tmp_path / "quarantine")).select(
            "msg_value", "reject_reason"
        ),
        [
            ('{"event_ts_ms": 5} x', "bad_json"),
            ("{}", "bad_time"),
            (make_event_json("a", 5, "many"), "bad_volume"),
        ],
    )


def test_window_closes_after_ten_second_watermark_delay_and_ignores_late_events(
    spark, tmp_path
):
    topic_path = str(tmp_path / "topic")
    output_path = str(tmp_path / "totals")

    def publish_and_get_totals(*payloads):
        FolderTopic(topic_path).publish(messages(spark, *payloads))
        return jobs.run_streaming_totals(spark, topic_path, output_path).select(
            "sensor_id", "window_start_ms", "vehicle_total"
        )

    assert_same_rows(
        publish_and_get_totals(
            make_event_json("a", 0, 1),
            make_event_json("b", 10 * MINUTE_MS + 9_999, 2),
            "{cut",
        ),
        [],
    )
    assert_same_rows(
        publish_and_get_totals(
            make_event_json("a", MINUTE_MS, 4),
            make_event_json("b", 10 * MINUTE_MS + 10_000, 8),
        ),
        [("a", 0, 5)],
    )
    late_events = make_event_json("a", MINUTE_MS, 16), make_event_json(
        "c", MINUTE_MS, 32
    )
    assert_same_rows(
        publish_and_get_totals(*late_events, make_event_json("a", 30 * MINUTE_MS)),
        [("a", 0, 5), ("b", 10 * MINUTE_MS, 10)],
    )
    quarantine_df = WindowTotals(spark, output_path).quarantine()
    assert_same_rows(
        quarantine_df.select("msg_value", "reject_reason"), [("{cut", "bad_json")]
    )


def test_running_job_consumes_new_messages(spark, tmp_path, capsys):
    topic = FolderTopic(str(tmp_path / "topic"))
    job = WindowTotals(spark, str(tmp_path / "totals"), console=True)
    queries = job.start(topic.subscribe(spark), every="100 milliseconds")
    try:
        for payload in (
            make_event_json("a", 0, 7),
            make_event_json("a", 11 * MINUTE_MS),
        ):
            topic.publish(messages(spark, payload))
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_same_rows(
        job.result().select("report_line"),
        [("sensor=a  window=[0 .. 600000]  vehicle_total=7",)],
    )
    assert (
        capsys.readouterr().out == "sensor=a  window=[0 .. 600000]  vehicle_total=7\n"
    )


def test_windows_are_written_and_printed_exactly_once_after_mid_batch_failure(
    spark, tmp_path, capsys
):
    topic = FolderTopic(str(tmp_path / "topic"))
    job = WindowTotals(spark, str(tmp_path / "totals"), console=True)
    sensors = [str(number) for number in range(50)]
    topic.publish(messages(spark, *(make_event_json(sensor, 0) for sensor in sensors)))
    job.catch_up(topic.subscribe(spark))
    processed_files = set(tmp_path.glob("topic/*/*.parquet"))
    topic.publish(
        messages(
            spark,
            "{cut",
            *(make_event_json(sensor, 5, 2) for sensor in sensors),
            make_event_json("0", 11 * MINUTE_MS),
        )
    )

    # Temporarily corrupt one file in the batch so that some tasks fail while others succeed.
    last_file = max(set(tmp_path.glob("topic/*/*.parquet")) - processed_files)
    original_bytes = last_file.read_bytes()
    last_file.write_bytes(bytes(len(original_bytes)))
    with pytest.raises(StreamingQueryException):
        job.catch_up(topic.subscribe(spark))
    last_file.write_bytes(original_bytes)
    job.catch_up(topic.subscribe(spark))

    expected_lines = [
        f"sensor={sensor}  window=[0 .. 600000]  vehicle_total=3" for sensor in sensors
    ]
    assert_same_rows(job.result().select("report_line"), zip(expected_lines))
    assert (
        sorted(capsys.readouterr().out.splitlines()) == sorted(expected_lines)
        and job.quarantine().count() == 1
    )


def test_published_exports_arrive_in_order_and_in_bounded_batches(spark, tmp_path):
    session = spark.newSession()
    settings = {
        MAX_BATCH_BYTES_SETTING: "1",
        HOT_KEY_ROWS_SETTING: "4",
        "spark.sql.adaptive.enabled": "false",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    topic = FolderTopic(str(tmp_path / "topic"))
    for name, minutes in {"first": (1, 1, 11, 21), "second": (31, 1)}.items():
        csv_text = "timestamp,count\n" + "".join(
            f"1/1/1970 0:{minute},3\n" for minute in minutes
        )
        jobs.publish_exports(
            session, write_files(tmp_path / name, {"a.csv": csv_text}), topic.folder
        )

    totals_job = PartitionAwareTotals(session, f"{tmp_path}/totals")
    dedup_job = FirstCopies(session, f"{tmp_path}/copies")
    for job in (totals_job, dedup_job):
        job.catch_up(topic.subscribe(session))
    assert len(list(tmp_path.glob("copies/checkpoint/commits/[0-9]"))) == 3
    assert_same_rows(
        totals_job.result()["window_start_ms", "n_events"],
        [(0, 2), (10 * MINUTE_MS, 1), (20 * MINUTE_MS, 1)],
    )
    assert_same_rows(dedup_job.result().select("arrival_seq"), [(1,), (3,), (4,), (5,)])


def test_replay_exports_is_idempotent(spark, tmp_path):
    input_dir = write_files(tmp_path / "csv", CSV_EXPORTS)
    first_result, second_result = (
        collect_sorted_rows(
            jobs.replay_exports(spark, input_dir, str(tmp_path / "replay"))
        )
        for _ in range(2)
    )
    assert len(first_result) == 13 and first_result == second_result


def test_partition_aware_totals_reject_topic_without_arrival_seq(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.publish(messages(spark, make_event_json("a", 0)).drop("arrival_seq"))
    with pytest.raises(StreamingQueryException, match="need a recorded topic"):
        PartitionAwareTotals(spark, str(tmp_path / "totals")).catch_up(
            topic.subscribe(spark)
        )


def test_late_event_merges_two_stored_sessions(spark_as_if_large, tmp_path):
    spark = spark_as_if_large
    topic = FolderTopic(str(tmp_path / "topic"))
    job = SensorSessions(spark, str(tmp_path / "sessions"))
    for event_ts_ms in (0, 60 * MINUTE_MS, 90 * MINUTE_MS + 1, 30 * MINUTE_MS):
        topic.publish(messages(spark, make_event_json("a", event_ts_ms)))
        job.catch_up(topic.subscribe(spark))
    assert_same_rows(
        job.result(),
        [
            ("a", 0, 60 * MINUTE_MS, 3, 3),
            ("a", 90 * MINUTE_MS + 1, 90 * MINUTE_MS + 1, 1, 1),
        ],
    )
