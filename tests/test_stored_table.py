"""Tests for StoredTable merges and failure recovery."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gaugeloom.sources import stored_table
from gaugeloom.sources.stored_table import (
    IntegrityError,
    WriterOffset,
    StoredTable,
    read_stored_table,
)
from tests.comparison import assert_same_rows
from tests.inputs import create_dataframe

TABLE_SCHEMA = "day bigint, tag string, amount bigint"


def create_stored_table(spark, path):
    return StoredTable(
        spark, str(path), TABLE_SCHEMA, ["day", "tag"], F.floor(F.col("day") / 10)
    )


def rows(table, *values):
    return create_dataframe(table.spark, values, TABLE_SCHEMA)


def read_data_files(spark, path):
    return spark.read.option("recursiveFileLookup", True).parquet(str(path / "data"))


@pytest.mark.parametrize(
    ("change", "amount"), [("upsert", 5), ("insert_missing", 1), ("accumulate", 6)]
)
def test_merge_operations_use_null_safe_key_matching(
    any_spark, tmp_path, change, amount
):
    table = create_stored_table(any_spark, tmp_path)
    getattr(table, change)(rows(table, (1, None, 1), (1, "", 2)))
    getattr(table, change)(rows(table, (1, None, 5), (2, None, 7)))
    assert_same_rows(
        read_stored_table(any_spark, str(tmp_path)),
        [(1, None, amount), (1, "", 2), (2, None, 7)],
    )


def test_merge_rewrites_only_affected_partitions_once(spark, tmp_path):
    table = create_stored_table(spark, tmp_path)
    initial_rows = [(-1, "a", 1), (11, "a", 1), (12, "a", 1), (25, "a", 1)]
    assert table.upsert(rows(table, *initial_rows)) == 4
    old_files = set(table.read().inputFiles())
    assert table.upsert(rows(table, (12, "a", 9))) == 1
    assert old_files & set(table.read().inputFiles()) == {
        file for file in old_files if "/part=1/" not in file
    }
    assert_same_rows(
        read_data_files(spark, tmp_path), [*initial_rows, (11, "a", 1), (12, "a", 9)]
    )


def test_outlier_key_does_not_cause_full_table_scan(spark, tmp_path):
    table = create_stored_table(spark, tmp_path)
    table.append(rows(table, *((day, "a", 1) for day in range(0, 100, 5))))
    pruned_df = table.read_beside(create_dataframe(spark, [(0,), (99,)], "day bigint"))
    assert_same_rows(pruned_df.select("day"), [(0,), (5,), (90,), (95,)])
    assert len(pruned_df.inputFiles()) == 2


def test_failed_merge_preserves_previous_snapshot(spark, tmp_path):
    table = create_stored_table(spark, tmp_path)
    table.upsert(rows(table, (1, "a", 1)))
    failing_expr = F.raise_error("stopped on purpose").cast("long")
    with pytest.raises(Exception, match="stopped on purpose"):
        table.merge(
            rows(table, (1, "a", 2)),
            lambda combined_df: combined_df.withColumn("amount", failing_expr),
        )
    assert_same_rows(create_stored_table(spark, tmp_path).read(), [(1, "a", 1)])


def test_skips_writes_at_or_below_committed_offset(spark, tmp_path):
    for offset in [
        WriterOffset("one", 0),
        WriterOffset("one", 1),
        WriterOffset("one", 1),
        WriterOffset("one", 0),
        WriterOffset("two", 0),
    ]:
        table = create_stored_table(spark, tmp_path)
        table.accumulate(rows(table, (1, "a", 1)), offset)
    assert_same_rows(table.read(), [(1, "a", 3)])
    assert [table.position(writer) for writer in ("one", "two", "three")] == [
        1,
        0,
        None,
    ]


def test_reads_are_snapshot_isolated_and_existing_instances_see_new_commits(
    spark, tmp_path
):
    writer = create_stored_table(spark, tmp_path)
    reader = create_stored_table(spark, tmp_path)
    writer.replace(rows(writer, (1, "a", 0)))
    for amount in range(1, 6):
        snapshot_df = reader.read()
        writer.replace(rows(writer, (1, "a", amount)))
        assert_same_rows(snapshot_df, [(1, "a", amount - 1)])
    assert_same_rows(create_stored_table(spark, tmp_path).read(), [(1, "a", 5)])


def test_delete_keeps_rows_where_condition_is_null(spark, tmp_path):
    table = create_stored_table(spark, tmp_path)
    table.append(rows(table, (1, "a", 1), (1, None, 2), (1, "b", 3)).coalesce(1))
    table.delete(F.col("tag") == "a")
    table.free_unused()
    assert_same_rows(read_data_files(spark, tmp_path), [(1, None, 2), (1, "b", 3)])


def test_stale_partitions_from_previous_runs_are_reported_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    previous_writer = create_stored_table(spark, tmp_path)
    previous_writer.replace(rows(previous_writer, (1, "a", 1)))
    monkeypatch.setattr(stored_table, "_own_folders", {})
    current_writer = create_stored_table(spark, tmp_path)
    current_writer.replace(rows(current_writer, (1, "a", 2)))
    assert_same_rows(spark.read.parquet(*current_writer.free_unused()), [(1, "a", 1)])


def test_active_writer_deletes_its_stale_partitions(spark, tmp_path):
    table = create_stored_table(spark, tmp_path)
    for amount in range(4):
        table.replace(rows(table, (1, "a", amount)))
    assert_same_rows(read_data_files(spark, tmp_path), [(1, "a", 2), (1, "a", 3)])


def test_append_rejects_rows_with_missing_column(spark, tmp_path):
    table = create_stored_table(spark, tmp_path)
    with pytest.raises(AnalysisException, match="amount"):
        table.append(rows(table, (1, "a", 1)).drop("amount"))


def test_verify_unique_raises_on_duplicate_keys(spark, tmp_path):
    table = create_stored_table(spark, tmp_path)
    table.append(rows(table, (1, None, 1), (1, None, 2)))
    with pytest.raises(IntegrityError):
        table.verify_unique()


def test_read_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_stored_table(spark, str(tmp_path))
