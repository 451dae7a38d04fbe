"""Tests for the persisted output of the web and citation jobs. IDs and malformed lines are synthetic."""

import os

import pytest
from pyspark.sql import functions as F

from gaugeloom.jobs import citations, web
from gaugeloom.sources.lines import read_lines, stream_text
from gaugeloom.sources.stored_table import IntegrityError, read_stored_table
from gaugeloom.sources.tables import SCHEMAS, stream_with_schema
from gaugeloom.streaming.graphs import CitationDeliveries, InDegrees
from tests.comparison import assert_same_rows
from tests.expectations import expected_connectivity_rows
from tests.inputs import create_dataframe, write_files

EDGE_LIST_TEXT = "# from to\n1\t9\n2 9 extra\n2 9\n 3 9\n4 7\n5 6\nx 6\n8\n"


def test_in_degree_report_rerun_overwrites_both_files(spark, tmp_path):
    output_dir = tmp_path / "report"
    web.report_in_degrees(
        spark,
        write_files(tmp_path / "old", {"a.txt": "1 2\n1 3\n1 4\n"}),
        str(output_dir),
        k=2,
    )
    hubs_df = web.report_in_degrees(
        spark,
        write_files(tmp_path / "new", {"a.txt.gz": EDGE_LIST_TEXT}),
        str(output_dir),
        k=2,
    )
    assert_same_rows(hubs_df, [(9, 3, 1, 5, 80.0), (6, 1, 2, 5, 80.0)])
    assert (
        output_dir / "top2_destinations.csv"
    ).read_text() == "dst,in_degree,rank\n9,3,1\n6,1,2\n"
    assert (
        output_dir / "in_degree_distribution.csv"
    ).read_text() == "in_degree,num_nodes\n1,2\n3,1\n"


def test_malformed_lines_are_quarantined(spark, tmp_path):
    lines_df = read_lines(
        spark, write_files(tmp_path / "links", {"a.txt": EDGE_LIST_TEXT})
    ).withColumn("source", F.lit("web"))
    web.audit_edge_lists(lines_df, str(tmp_path / "quarantine"))
    quarantined_df = read_stored_table(spark, str(tmp_path / "quarantine")).select(
        "line_no", "line_text", "reason"
    )
    assert_same_rows(quarantined_df, [(8, "x 6", "not_integer"), (9, "8", "one_token")])


def test_top_k_updates_with_new_crawl_files(spark, tmp_path):
    for name, text, expected_top in [
        ("a.txt", EDGE_LIST_TEXT, (9, 3, 1)),
        ("b.txt.gz", "1 7\n2 7\n", (7, 3, 1)),
    ]:
        job = InDegrees(spark, str(tmp_path / "degrees"), k=1)
        job.catch_up(stream_text(spark, write_files(tmp_path / "inbox", {name: text})))
        assert_same_rows(job.top.read(), [expected_top])
    assert_same_rows(job.result(), [(9, 3, 1), (7, 3, 2), (6, 1, 1)])


def test_in_degree_counts_are_append_only_until_compaction(spark, tmp_path):
    job = InDegrees(spark, str(tmp_path / "degrees"), batches_per_fold=3)
    files = []
    for name, text in {
        "a.txt": EDGE_LIST_TEXT,
        "b.txt": "1 9\n",
        "c.txt": "1 7\n",
    }.items():
        job.catch_up(stream_text(spark, write_files(tmp_path / "inbox", {name: text})))
        files.append(set(job.counts.read().inputFiles()))
    assert files[0] < files[1] and not files[1] & files[2]
    assert_same_rows(job.counts.read(), [(9, 4, 2), (7, 2, 2), (6, 1, 1)])


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    job = InDegrees(spark, str(tmp_path / "degrees"))
    job.catch_up(
        stream_text(spark, write_files(tmp_path / "inbox", {"new.txt": "1 2\n"}))
    )
    input_dir = write_files(tmp_path / "inbox", {"old.txt": "3 2\n"})
    os.utime(tmp_path / "inbox" / "old.txt", (1e9, 1e9))
    job.catch_up(stream_text(spark, input_dir))
    assert_same_rows(job.result(), [(2, 2, 2)])


def test_extract_subset_preserves_file_order_and_reports_too_few_edges(
    spark, tmp_path, caplog
):
    input_dir = write_files(
        tmp_path / "dump",
        {"b.txt": "5 x\n", "a.txt.gz": "# 1 2\n 9\t007 \n1 2 3\n9 7\n"},
    )
    subset_df = citations.extract_subset(
        spark, input_dir, str(tmp_path / "subset.csv"), n_edges=4
    )
    assert (tmp_path / "subset.csv").read_text() == "citing,cited\n9,007\n9,7\n5,x\n"
    assert_same_rows(subset_df.select("n_patents", "is_short").distinct(), [(5, True)])
    assert "only 3 of the 4 edges" in caplog.text


def test_connectivity_is_reported_for_edge_list_prefixes_of_doubling_size(
    spark, tmp_path
):
    pairs = [(None, 1), (5, 5), (1, 2), (3, 4), (1, 2), (2, 3), (2**63 - 1, -7)]
    lines = [f"{citing} {cited}\n" for citing, cited in pairs]
    input_dir = write_files(
        tmp_path / "dump",
        {"a.txt.gz": "".join(lines[:3]), "b.txt": "# note\n" + "".join(lines[3:])},
    )
    report_df = citations.measure_connectivity(
        spark, input_dir, str(tmp_path / "pairs"), first_cut=1
    )
    assert_same_rows(report_df, expected_connectivity_rows(pairs, 1))
    stored_df = read_stored_table(spark, str(tmp_path / "pairs"))
    assert_same_rows(
        stored_df,
        [(row_number, *line.split()) for row_number, line in enumerate(lines, start=1)],
    )


def test_import_csv_is_idempotent_and_quarantines_invalid_rows(any_spark, tmp_path):
    input_dir = write_files(
        tmp_path / "csv", {"a.csv": "citing,cited\n1,2\n01,2\n2,1\n3,3\n4,\n4,\nx,5\n"}
    )
    graph = citations.CitationGraph(any_spark, str(tmp_path / "graph"))
    files = []
    for _ in range(2):
        assert citations.import_csv(any_spark, input_dir, str(tmp_path / "graph")) == (
            3,
            3,
        )
        files.append(sorted(tmp_path.glob("graph/**/*.parquet")))
    assert files[0] and files[0] == files[1]
    assert_same_rows(graph.edges(), [(1, 2), (2, 1), (3, 3)])
    assert_same_rows(
        graph.rejected.read().drop("load_no"), [("4", "", 2), ("x", "5", 1)]
    )


@pytest.mark.parametrize("patents", [[1], [1, 2, 2]], ids=["missing", "repeated"])
def test_verify_detects_missing_or_duplicate_patents(spark, tmp_path, patents):
    graph = citations.CitationGraph(spark, str(tmp_path))
    graph.citations.append(create_dataframe(spark, [(1, 2, 1)], SCHEMAS["citations"]))
    graph.patents.append(
        create_dataframe(
            spark, [(patent, 1) for patent in patents], "patent bigint, load_no int"
        )
    )
    with pytest.raises(IntegrityError):
        graph.verify()


def test_citation_merge_is_idempotent_for_redelivered_loads(spark, tmp_path):
    first_load = [(1, 2, 1), (1, 2, 1), (None, 9, 1)]
    second_load = [(1, 2, 2), (2, 3, 2)]
    input_dir = str(tmp_path / "inbox")
    job = CitationDeliveries(spark, str(tmp_path / "merged"))
    for load in (first_load, second_load, first_load, second_load):
        create_dataframe(spark, load, SCHEMAS["citations"]).write.mode(
            "append"
        ).parquet(input_dir)
        job.catch_up(stream_with_schema(spark, input_dir, "citations"))
    assert_same_rows(job.result(), [(1, 3, 1, 1, 2, 1, 2), (2, 2, 0, 1, 1, 2, 3)])
    assert_same_rows(job.graph.edges(), [(1, 2), (2, 3)])
    assert_same_rows(job.graph.rejected.read(), [("", "9", 1, 1)])
    assert job.graph.verify() == (3, 2)


def test_load_split_across_batches_is_aggregated_without_double_counting(
    spark, tmp_path
):
    first_batch = [(1, 2, 1), (2, 3, 1), (None, 9, 1)]
    second_batch = [(1, 2, 1), (3, 4, 1)]
    input_dir = str(tmp_path / "inbox")
    job = CitationDeliveries(spark, str(tmp_path / "merged"))
    for batch in (first_batch, second_batch, first_batch, second_batch + first_batch):
        create_dataframe(spark, batch, SCHEMAS["citations"]).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
        job.catch_up(stream_with_schema(spark, input_dir, "citations"))
    assert_same_rows(job.result(), [(1, 5, 1, 3, 4, 3, 4)])
