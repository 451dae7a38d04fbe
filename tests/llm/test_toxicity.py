import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeloom.llm import crf, queries
from gaugeloom.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    create_documents,
    create_dataframe,
    make_edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic insults: one standalone word and one stem with multiple suffixes.
INSULTS = ["zug", *(f"grobl{suffix}" for suffix in "abcdefghij")]


def generate_document_text(doc_id):
    insults = (INSULTS[0], INSULTS[1 + doc_id % 10]) if doc_id % 3 == 0 else ("", "")
    return f"{generate_text(doc_id, 20)} {insults[0]} {generate_text(-doc_id, 20)} {insults[1]}"


@pytest.fixture(scope="module")
def model(spark):
    docs = create_documents(
        spark,
        [
            *((doc_id, generate_document_text(doc_id)) for doc_id in range(120)),
            *make_edge_case_rows(),
        ],
    )
    edge_case_labels = [
        (0, 1),
        (None, 1),
        (9000, 1),
        (9001, None),
        (9002, 7),
        (9100, 0),
        (9100, 1),
        (777, 1),
    ]
    labels = [
        *((doc_id, int(doc_id % 3 == 0)) for doc_id in range(120)),
        *edge_case_labels,
    ]
    return train_toxicity_model(docs, create_dataframe(spark, labels, LABELS_SCHEMA))


@pytest.mark.parametrize("firsts", ["1", "10", "1000000", "100110010"])
def test_forward_backward_matches_enumeration(firsts):
    rng = np.random.default_rng(2)
    is_first = np.array([flag == "1" for flag in firsts])
    emissions = rng.normal(0, 3, len(firsts))
    transitions = rng.normal(0, 2, (2, 2))
    paths = np.array(list(itertools.product([False, True], repeat=len(firsts))))
    transition_counts = np.array(
        [
            np.bincount(2 * (np.roll(path, 1) & ~is_first) + path, minlength=4)
            for path in paths
        ]
    )
    path_probs = np.exp(paths @ emissions + transition_counts @ transitions.ravel())
    path_probs /= path_probs.sum()
    assert crf.marginals(emissions, transitions, is_first) == pytest.approx(
        path_probs @ paths
    )
    emission_grad, transition_grad = crf.compute_gradients(
        emissions, transitions, is_first, paths[-2]
    )
    assert emission_grad == pytest.approx(path_probs @ paths - paths[-2])
    assert transition_grad.ravel() == pytest.approx(
        path_probs @ transition_counts - transition_counts[-2]
    )


def test_spans_use_character_offsets_across_full_text(spark, model):
    long_text = generate_text("clean", 50_000)
    rows = [
        (1, f"é😀 ZUG, groblz ka {long_text} zug"),
        (2, "zug ka groblx"),
        (3, long_text),
    ]
    scored = sorted(score_toxicity(create_documents(spark, rows), model).collect())
    spans = [[row.text[span.start : span.stop] for span in row.spans] for row in scored]
    assert spans == [["ZUG, groblz", "zug"], ["zug", "groblx"], []]
    assert [row.score >= 0.5 for row in scored] == [True, True, False]


def test_handles_edge_case_rows(spark, model):
    scored = score_toxicity(
        create_documents(spark, make_edge_case_rows()), model
    ).collect()
    assert len(scored) == len(make_edge_case_rows())
    assert all(
        0 <= row.score < 0.5 and row.spans == [] and row.key == {"kept": 1}
        for row in scored
    )


def test_handles_empty_input(spark):
    empty_model = train_toxicity_model(
        create_documents(spark, []), create_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(create_documents(spark, []), empty_model).isEmpty()
    assert all(
        row.score < 0.5
        for row in score_toxicity(
            create_documents(spark, [(1, "zug"), (2, None)]), empty_model
        ).collect()
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    scored_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    grouped_by_label = scored_df.join(
        queries.read(spark, sample_dir, "labels"), "doc_id"
    ).groupBy("toxic")
    recalls = dict(
        grouped_by_label.agg(
            F.avg((F.col("predicted") == F.col("toxic")).cast("int"))
        ).collect()
    )
    assert recalls[0] >= 0.97 and recalls[1] >= 0.7
