import pytest

import corpus_pipeline
from gaugeloom.llm.queries import load_tokenizer
from tests.llm.corpus import (
    SYLLABLES,
    create_documents,
    create_dataframe,
    make_edge_case_rows,
    generate_text,
    sort_rows,
)

BENCHMARK_TEXT = "\n".join(
    generate_text(f"benchmark line {number}", 12) for number in range(3)
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    create_dataframe(
        spark, [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return path


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    clean_rows = [
        (doc_id, generate_text(doc_id, lang=lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 6)
    ]
    first_text = clean_rows[0][1]
    unique_line = generate_text("own line")
    rows = [
        *clean_rows,
        (100, "1234 !!", "aa"),
        (101, first_text, "aa"),
        (102, f"{first_text}?\n{unique_line}", "aa"),
        (103, first_text.replace(" ", "  "), "aa"),
        (104, f"{generate_text('host')} {BENCHMARK_TEXT}", "aa"),
        # Line dedup leaves only the first line of this copy.
        (105, f"{generate_text('later host')} {BENCHMARK_TEXT}", "aa"),
    ]
    create_documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    encoded = corpus_pipeline.run(spark, folder).collect()
    tokenizer = load_tokenizer()
    expected = {
        doc_id: tokenizer.encode(text).tolist()
        for doc_id, text, _ in [*clean_rows, (102, unique_line, "aa")]
    }
    assert {row.doc_id: row.token_ids for row in encoded} == expected
    assert all(
        row.is_lossless and row.n_tokens == len(row.token_ids) for row in encoded
    )


def test_line_dedup_recomputes_character_count(spark, folder):
    deduped_df = corpus_pipeline.dedup_lines(
        spark, create_documents(spark, [(1, "é\nb\né"), (2, "b\n ")]), folder
    )
    assert [(row.text, row.n_chars) for row in deduped_df.collect()] == [("é\nb", 3)]


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", {0, 1, 2, 3}),
        ("line_dedup", set()),
        ("simhash_near_dedup", {1, 2, 8}),
        ("benchmark_decontamination", set()),
    ],
)
def test_stage_handles_edge_case_rows(spark, folder, name, dropped):
    rows = [
        (*row, "aa" if i > 4 else None) for i, row in enumerate(make_edge_case_rows())
    ]
    actual_df = dict(corpus_pipeline.STAGES)[name](
        spark, create_documents(spark, rows), folder
    )
    expected_df = create_documents(
        spark, [row for i, row in enumerate(rows) if i not in dropped]
    )
    assert actual_df.dtypes == expected_df.dtypes[:5]
    assert sort_rows(actual_df.collect()) == sort_rows(
        row[:5] for row in expected_df.collect()
    )


def test_tokenization_is_lossless_for_edge_case_rows(spark, folder):
    encoded_df = corpus_pipeline.tokenize(
        spark, create_documents(spark, make_edge_case_rows()), folder
    )
    assert [row.is_lossless for row in encoded_df.collect()] == [True] * len(
        make_edge_case_rows()
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, folder, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, create_documents(spark, []), folder
        ).collect()
        == []
    )
