import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeloom.llm import queries
from gaugeloom.llm.quality import score_quality, train_quality_model
from tests.llm.corpus import (
    create_documents,
    create_dataframe,
    make_edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_document_text(doc_id):
    words = generate_text(doc_id).split()
    return [
        " ".join(words),
        " ".join(words[:3] * 20),
        " ".join(words),
        "!! ".join(words).upper(),
    ][doc_id % 4]


@pytest.fixture(scope="module")
def model(spark):
    docs = create_documents(
        spark,
        [
            *((doc_id, generate_document_text(doc_id)) for doc_id in range(80)),
            *make_edge_case_rows(),
        ],
    )
    edge_case_labels = [
        (0, 1),
        (None, 1),
        (9000, 0),
        (9001, None),
        (9002, 7),
        (9100, 0),
        (9100, 1),
        (777, 1),
    ]
    return train_quality_model(
        docs,
        create_dataframe(
            spark,
            [*((doc_id, 1 - doc_id % 2) for doc_id in range(80)), *edge_case_labels],
            LABELS_SCHEMA,
        ),
    )


def test_scores_separate_unseen_low_and_high_quality_documents(spark, model):
    scored = score_quality(
        create_documents(
            spark,
            [(doc_id, generate_document_text(doc_id)) for doc_id in range(100, 140)],
        ),
        model,
    ).collect()
    assert all(row.score < 0.3 if row.doc_id % 2 else row.score > 0.7 for row in scored)


def test_knn_vote_matches_brute_force(model):
    texts = [
        f"{generate_document_text(doc_id)} {generate_document_text(doc_id + 1)}".encode()
        for doc_id in range(200, 210)
    ]
    for text, score in zip(texts, model.vote(texts, 30)):
        vector = model.embed([text])[0]
        ranked = sorted(
            (round(vector @ other, 10), label)
            for other, label in zip(model.vectors, model.labels)
        )
        similarities, labels = zip(
            *(neighbour for neighbour in ranked if neighbour[0] >= ranked[-30][0])
        )
        assert score == pytest.approx(np.average(labels, weights=similarities))


def test_knn_vote_includes_all_tied_neighbours(model):
    assert model.vote([generate_text("repeated").encode()], 1) == pytest.approx([0.5])


def test_handles_edge_case_rows(spark, model):
    scored = score_quality(
        create_documents(spark, make_edge_case_rows()), model
    ).collect()
    assert len(scored) == len(make_edge_case_rows())
    assert all(0 <= row.score <= 1 and row.key == {"kept": 1} for row in scored)
    assert [row.score for row in scored if not (row.text or "").strip()] == [0, 0, 0]


def test_handles_empty_input(spark):
    empty_model = train_quality_model(
        create_documents(spark, []), create_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert score_quality(create_documents(spark, []), empty_model).isEmpty()
    assert (
        score_quality(create_documents(spark, [(1, "a b")]), empty_model).first().score
        == 0
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir).filter("held_out")
    grouped_by_label = scored_df.join(
        queries.read(spark, sample_dir, "labels"), "doc_id"
    ).groupBy("quality")
    recalls = dict(
        grouped_by_label.agg(
            F.avg((F.col("predicted") == F.col("quality")).cast("int"))
        ).collect()
    )
    assert recalls[1] >= 0.97 and recalls[0] >= 0.85
