import hashlib
import os

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeloom.llm import queries
from gaugeloom.llm.bpe import Tokenizer, decode, encode
from tests.llm.corpus import create_documents, create_dataframe, make_edge_case_rows


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_tokenizer()


@pytest.fixture(scope="module")
def in_tiny_pieces():
    return Tokenizer.from_rank_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE), piece_chars=3
    )


@pytest.fixture(scope="module")
def independent_ids():
    """Return a reference encoder that loads the same vocabulary with Hugging Face ``tokenizers``."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            [*" \n\t\r\x1c\x85\xa0'sé1.中😀", "  ", "'ll", "the", "<|endoftext|>"]
        )
    ).map("".join)
)
def test_chunking_preserves_token_ids(tokenizer, in_tiny_pieces, text):
    assert in_tiny_pieces.encode(text).tolist() == tokenizer.encode(text).tolist()


def test_long_whitespace_run_round_trips(tokenizer):
    text = "a" + " " * 1_200_000 + "b"
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


def test_edge_case_rows_round_trip(spark, tokenizer, independent_ids):
    rows = [*make_edge_case_rows(), (1, "<|endoftext|>")]
    decoded_rows = decode(
        encode(create_documents(spark, rows), tokenizer), tokenizer
    ).collect()
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        assert row.token_ids == independent_ids(row.text)
        assert (row.decoded, row.key) == ((row.text or "").encode(), {"kept": 1})


def test_decode_returns_raw_bytes_or_null(spark, tokenizer):
    partial_char_ids = tokenizer.encode("😀").tolist()[:1]
    token_ids_df = create_dataframe(
        spark,
        list(zip([partial_char_ids, [], None, [None], [-1], [50_256]])),
        "token_ids array<int>",
    )
    assert [row.decoded for row in decode(token_ids_df, tokenizer).collect()] == [
        "😀".encode()[:3],
        b"",
        *[None] * 4,
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        decode(encode(create_documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )


def test_query_matches_reference_tokenizer(spark, sample_dir, independent_ids):
    texts = dict(
        queries.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    for row in queries.bpe_round_trip(spark, sample_dir).collect():
        ids = independent_ids(text := texts.pop(row.doc_id) or "")
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )
        assert row[1:] == (len(ids), *digests)
    assert not texts
