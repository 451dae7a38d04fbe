"""Tests for pushdown, pruning, shuffles and broadcasts in physical plans."""

import re

import pytest
from pyspark.sql import functions as F

from gaugeloom.operators.climate.exports import ClimateExports
from gaugeloom.operators.graph.arc_buckets import ArcBuckets
from gaugeloom.operators.graph.network import PartitionedGraph, repeat
from gaugeloom.plans import citations, climate, traffic, web
from gaugeloom.session import HOT_KEY_ROWS_SETTING
from gaugeloom.sources.tables import read_table


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query):
        session = spark.newSession()
        session.conf.set("spark.sql.maxMetadataStringLength", "2000")
        query(session, sample_dir).explain()
        plan = capsys.readouterr().out
        assert not re.search(
            "EvalPython|InPandas|CartesianProduct|NestedLoopJoin", plan
        )
        return plan

    return explain


def test_measurement_and_time_range_filters_are_pushed_down(plan_of):
    plan = plan_of(climate.hourly_mean)
    pushed_filters, read_schema = re.search(
        r"PushedFilters: \[(.*)\], ReadSchema: (.*)", plan
    ).groups()
    assert "EqualTo(measurement,climate)" in pushed_filters
    assert (
        "GreaterThanOrEqual(point_time" in pushed_filters
        and "LessThan(point_time" in pushed_filters
    )
    assert (
        "written_at" not in read_schema
        and "Window" not in plan
        and "SortAggregate" not in plan
    )


def test_exploded_points_use_hash_aggregation(plan_of):
    plan = plan_of(
        lambda spark, data_dir: ClimateExports.parse(
            read_table(spark, data_dir, "climate_lines")
        ).points()
    )
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_write_log_batch_range_filter_is_pushed_down(plan_of, monkeypatch):
    def get_middle_batch(spark, data_dir):
        batches = []
        monkeypatch.setattr(
            climate.jobs, "merge_writes", lambda batch_df, *_: batches.append(batch_df)
        )
        climate.points_upsert(spark, data_dir)
        return batches[1]

    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(write_seq,.*LessThan\(write_seq,",
        plan_of(get_middle_batch),
    )


def test_top_k_avoids_global_sort(plan_of):
    plan = plan_of(citations.top_cited)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_hub_links_uses_broadcast_join_without_shuffle(plan_of):
    plan = plan_of(web.hub_links)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_lookup_above_broadcast_threshold_uses_salted_join(
    spark_as_if_large, sample_dir, capsys
):
    web.hub_links(spark_as_if_large, sample_dir).explain()
    assert re.search(r"SortMergeJoin \[dst#\d+L, _salt", capsys.readouterr().out)


def test_per_series_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(climate.downsampled_check))


def test_messages_are_parsed_once(plan_of):
    plan = plan_of(traffic.volume_anomalies)
    assert (
        plan.count("from_json") == 1 and "ReadSchema: struct<msg_value:string>" in plan
    )


@pytest.mark.parametrize("query", [traffic.late_events, web.in_degree_ranking])
def test_global_ordering_shuffles_only_block_aggregates_to_single_partition(
    plan_of, query
):
    exchange_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plan_of(query))
    assert all(
        re.search(r"HashAggregate\(keys=\[_block#\d+\]", plan_node)
        for plan_node in exchange_inputs
    )


def test_graph_step_shuffles_messages_but_not_edges(spark, capsys):
    state_df = spark.range(100).selectExpr("id AS node", "1.0D AS score")
    with PartitionedGraph(
        spark.range(100).selectExpr("id AS src", "id DIV 2 AS dst")
    ) as partitioned_graph:
        repeat(
            lambda df: partitioned_graph.step(df, score=F.sum("score")),
            state_df,
            times=3,
        ).explain()
    assert capsys.readouterr().out.count("ENSURE_REQUIREMENTS") == 1 + 3


def test_small_frontier_prunes_edge_partitions(spark):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "100")
    buckets = ArcBuckets(
        session.range(2000).selectExpr("id DIV 2 AS src", "id AS dst"), 2000
    )
    out_edges_df = buckets.arcs_from(
        session.range(1000).selectExpr("id AS node").where("node % 1000 = 7")
    )
    assert sorted(out_edges_df.collect()) == [(14, 7), (15, 7)]
    scan = (
        out_edges_df._jdf.queryExecution()
        .executedPlan()
        .finalPhysicalPlan()
        .collectLeaves()
        .head()
    )
    assert scan.metrics().apply("numPartitions").value() == 1
