"""Tests for correctness and partition balance of joins and running aggregates when one key holds a third of the rows."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from gaugeloom.operators.joins import Salting, attach, tiled_join
from gaugeloom.operators.rows import get_latest_per_key
from gaugeloom.operators.scans import (
    count_before,
    max_before,
    with_running_aggregates,
    sum_before,
    with_quantile_block,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.inputs import create_dataframe

HOT_KEY = 0
SKEWED_ROWS = [([HOT_KEY, None, index % 50][index % 3], index) for index in range(600)]
LOOKUP_ROWS = [
    (HOT_KEY, "hot"),
    (None, "null"),
    (2, "two"),
    (2, "again"),
    (99, "unused"),
]


def largest_partition_fraction(df, *keys):
    sizes = [row[-1] for row in collect_sorted_rows(df.groupBy(*keys).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("nulls_match", [False, True])
def test_attach_matches_left_join(any_spark, nulls_match):
    skewed_df = create_dataframe(any_spark, SKEWED_ROWS, "key int, n int")
    lookup_df = create_dataframe(any_spark, LOOKUP_ROWS, "key int, label string")
    labels = defaultdict(list)
    for key, label in LOOKUP_ROWS:
        if nulls_match or key is not None:
            labels[key].append(label)
    expected = [
        (key, n, label) for key, n in SKEWED_ROWS for label in labels[key] or [None]
    ]
    assert_same_rows(
        attach(skewed_df, lookup_df, ["key"], "left", nulls_match=nulls_match), expected
    )


def test_salting_splits_hot_keys(spark_as_if_large):
    skewed_df = create_dataframe(spark_as_if_large, SKEWED_ROWS, "key int, n int")
    salting = Salting.of(skewed_df, ["key"])
    assert largest_partition_fraction(skewed_df, "key") > 0.3
    assert (
        largest_partition_fraction(salting.scatter(skewed_df), *salting.join_keys) < 0.1
    )


def test_every_hot_key_option_salts_keys_beyond_broadcast_limit(
    spark_as_if_large, monkeypatch
):
    monkeypatch.setattr("gaugeloom.operators.joins._MOST_BROADCAST_KEYS", 1)
    skewed_df = create_dataframe(spark_as_if_large, SKEWED_ROWS, "key int, n int")
    salted_df = Salting.of(skewed_df, ["key"], every_hot_key=True).scatter(skewed_df)
    assert_same_rows(salted_df.drop("_salt"), SKEWED_ROWS)
    assert largest_partition_fraction(salted_df, "key", "_salt") < 0.1


def test_tiled_join_distributes_single_key_across_partitions(spark_as_if_large):
    left_df = create_dataframe(
        spark_as_if_large, [(HOT_KEY, n) for n in range(60)], "key int, a int"
    )
    joined_df = tiled_join(left_df, left_df.withColumnRenamed("a", "b"), "key")
    assert_same_rows(joined_df, [(HOT_KEY, a, b) for a in range(60) for b in range(60)])
    assert (
        largest_partition_fraction(
            joined_df.withColumn("task", F.spark_partition_id()), "task"
        )
        < 0.7
    )


def test_running_aggregates_match_per_key_loop(spark):
    rng = Random(1)
    rows = [
        (key, 2**60 + rng.randrange(5000), n, rng.choice([None, *range(-5, 9)]))
        for key, n in SKEWED_ROWS
    ]
    preceding, expected = defaultdict(list), []
    for key, order, n, value in sorted(rows, key=lambda row: row[1:3]):
        non_null = [x for x in preceding[key] if x is not None]
        expected.append(
            (
                key,
                order,
                n,
                value,
                len(preceding[key]),
                sum(non_null),
                max(non_null, default=None),
            )
        )
        preceding[key].append(value)
    input_df = create_dataframe(spark, rows, "key int, place bigint, n int, value int")
    value = F.col("value")
    aggregates = {
        "seen": count_before(),
        "total": sum_before(value),
        "highest": max_before(value),
    }
    assert_same_rows(
        with_running_aggregates(
            input_df, F.col("place"), keys=["key"], ties=["n"], **aggregates
        ),
        expected,
    )


def test_quantile_blocks_are_balanced_for_skewed_sort_key(spark):
    bucketed_df = with_quantile_block(
        spark.range(100_000), 100_000, F.pow(1.0005, "id"), 10, "block"
    )
    assert largest_partition_fraction(bucketed_df, "block") < 0.13


def test_get_latest_per_key_returns_entire_row_including_nulls(spark):
    input_df = create_dataframe(
        spark,
        [(None, 1, "old"), (None, 2, None), ("a", 1, "only")],
        "key string, seq int, text string",
    )
    assert_same_rows(
        get_latest_per_key(input_df, ["key"], "seq"),
        [(None, 2, None), ("a", 1, "only")],
    )
