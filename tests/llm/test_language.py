import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeloom.llm import queries
from gaugeloom.llm.gru import BiGru
from gaugeloom.llm.language import identify_language, train_language_model
from tests.llm.corpus import (
    SYLLABLES,
    create_documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, lang=lang), lang)
        for doc_id in range(10)
        for lang in SYLLABLES
    ]
    return train_language_model(
        create_documents(
            spark, [*rows, *make_edge_case_rows(), (1, None, "zz"), (2, "12", "zz")]
        ),
        n_steps=40,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = BiGru(3, 4, rng, np.float64)
    batch = rng.integers(0, 5, (7, 6)), rng.integers(0, 3, 6), rng.random((7, 6))
    _, gradients = network.loss_and_gradients(*batch)
    for param, gradient in zip(network.parameters, gradients):
        delta = 1e-6 * rng.normal(size=param.shape)
        param += delta
        loss_plus, _ = network.loss_and_gradients(*batch)
        param -= 2 * delta
        loss_minus, _ = network.loss_and_gradients(*batch)
        param += delta
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def test_prediction_uses_full_text(spark, model):
    rows = [(1, generate_text("unseen", 12, lang), lang) for lang in SYLLABLES]
    rows.append(
        (2, generate_text(1, 20_000, "aa") + generate_text(1, 40_000, "bb"), "bb")
    )
    predictions = identify_language(create_documents(spark, rows), model).collect()
    assert all(
        row.lang_pred == row.lang and (row.score > 0.9) == (row.doc_id == 1)
        for row in predictions
    )


def test_handles_edge_case_rows(spark, model):
    predictions = identify_language(
        create_documents(spark, make_edge_case_rows()), model
    ).collect()
    assert model.languages == list(SYLLABLES) and len(predictions) == len(
        make_edge_case_rows()
    )
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
        assert row.key == {"kept": 1}


def test_filtering_predictions_evaluates_udf_once(spark, model):
    filtered_df = (
        identify_language(create_documents(spark, []), model)
        .filter("score > 0.5")
        .select("doc_id", "lang_pred")
    )
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1


def test_handles_empty_input(spark):
    empty_model = train_language_model(create_documents(spark, []))
    assert identify_language(create_documents(spark, []), empty_model).isEmpty()
    assert (
        identify_language(create_documents(spark, [(1, "a b")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labelled_df = queries.language_id(spark, sample_dir).join(
        queries.read(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        labelled_df.filter("held_out")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
        .first()[0]
        >= 0.98
    )
