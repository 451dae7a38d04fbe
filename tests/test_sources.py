"""Tests for text file, CSV and topic I/O."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gaugeloom.sources.csv_files import read_csv, write_csv
from gaugeloom.sources.lines import take_in_file_order, read_lines, write_lines
from gaugeloom.sources.tables import SCHEMAS
from gaugeloom.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.comparison import assert_same_rows
from tests.inputs import BOM, create_dataframe, utc, write_files

LONG_FILE_LINES = [f"line {number}" for number in range(1, 3001)]


@pytest.fixture
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session


def test_read_lines_numbers_lines_across_splits_and_in_compressed_files(
    small_splits, tmp_path
):
    input_dir = write_files(
        tmp_path,
        {
            "a b+%.txt": "\n".join(LONG_FILE_LINES),
            "b.txt.gz": f"{BOM}first\r\n\r\nthird\r\n",
        },
    )
    assert small_splits.read.text(input_dir).rdd.getNumPartitions() > 10
    expected = [
        ("a b+%.txt", number, line)
        for number, line in enumerate(LONG_FILE_LINES, start=1)
    ]
    expected += [
        ("b.txt.gz", 1, "first"),
        ("b.txt.gz", 2, ""),
        ("b.txt.gz", 3, "third"),
    ]
    assert_same_rows(read_lines(small_splits, input_dir), expected)


def test_take_in_file_order_preserves_order_across_splits(small_splits, tmp_path):
    input_dir = write_files(
        tmp_path,
        {"b.txt": "\n".join(LONG_FILE_LINES), "a long name.gz": "opening 7\nskipped\n"},
    )
    result = take_in_file_order(
        small_splits,
        input_dir,
        200,
        lambda lines_df: lines_df.filter("line_text LIKE '%7'"),
    )
    expected = ["opening 7", *(line for line in LONG_FILE_LINES if line.endswith("7"))][
        :200
    ]
    assert_same_rows(
        result.rows.select("rank", "line_text"), enumerate(expected, start=1)
    )


def test_take_in_file_order_skips_remaining_file_groups_after_limit(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.txt.gz": "\n".join(LONG_FILE_LINES)})
    # Deliberately corrupt gzip file: any attempt to read it fails.
    (tmp_path / "b.txt.gz").write_text("not compressed")
    result = take_in_file_order(spark, input_dir, 2, lambda lines_df: lines_df)
    assert_same_rows(
        result.rows.select("rank", "line_text"), enumerate(LONG_FILE_LINES[:2], start=1)
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        take_in_file_order(
            spark, input_dir, len(LONG_FILE_LINES) + 1, lambda lines_df: lines_df
        )


@pytest.mark.parametrize("compression", [None, "gzip"])
def test_lines_round_trip_through_multiple_part_files(spark, tmp_path, compression):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        ("_odd = name %41+.csv", number, line)
        for number, line in enumerate(LONG_FILE_LINES, start=1)
    ]
    rows += [("007", 1, ""), ("007", 2, ' "é" '), ("007", 3, "")]
    write_lines(
        create_dataframe(session, rows, SCHEMAS["web_lines"]),
        str(tmp_path),
        compression=compression,
    )
    assert len(list(tmp_path.glob("*/part-*"))) > 2
    assert_same_rows(read_lines(session, str(tmp_path)), rows)


def test_write_csv_preserves_values_and_previous_versions(spark, tmp_path):
    rows = [('say "a, b"', " padded "), ("back\\slash", None)]
    first_path, second_path = (
        write_csv(create_dataframe(spark, batch, "a string, b string"), str(tmp_path))
        for batch in (rows, rows[:1])
    )
    assert (Path(first_path).name, Path(second_path).name) == (
        "edition-00001",
        "edition-00002",
    )
    assert_same_rows(read_csv(spark, first_path, ["a", "b"]), rows)


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    input_dir = write_files(tmp_path, {"swapped.csv": "cited,citing\n1,2\n"})
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, input_dir, ["citing", "cited"]).collect()


def test_open_topic_parses_and_validates_uris():
    # The broker names are made up for the test.
    assert open_topic("kafka://one:9092,two:9092/counts") == KafkaTopic(
        "one:9092,two:9092", "counts"
    )
    assert open_topic("hdfs:///topics/counts") == FolderTopic("hdfs:///topics/counts")
    with pytest.raises(ValueError):
        open_topic("kafka://one:9092")


def test_messages_round_trip_through_kafka_records(spark):
    messages_df = create_dataframe(
        spark,
        [(2, "Ü7", '{"volume": 1}')],
        "topic_partition int, msg_key string, msg_value string",
    )
    binary_columns = {name: F.col(name).cast("binary") for name in ("key", "value")}
    records_df = KafkaTopic.to_records(messages_df).withColumns(
        {**binary_columns, "timestamp": F.lit(utc(2025, 2, 3))}
    )
    assert_same_rows(
        KafkaTopic.from_records(records_df),
        [(None, 2, "Ü7", '{"volume": 1}', utc(2025, 2, 3))],
    )
