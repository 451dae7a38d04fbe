import random
import re

import numpy as np
import pytest

from gaugeloom.llm import queries
from gaugeloom.llm.decontamination import drop_contaminated, find_leaks, with_leaks
from gaugeloom.llm.hamming_blocks import HammingBlockIndex
from gaugeloom.llm.leak_search import LeakSearch, compute_window_fingerprints
from tests.llm.corpus import (
    create_documents,
    create_dataframe,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def extract_shingles(text):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
    return list(zip(*(words[offset:] for offset in range(5))))


def reference_similarity(item, text):
    item_shingles = extract_shingles(item)
    text_shingles = extract_shingles(text)
    weights = {shingle: sum(map(len, shingle)) for shingle in item_shingles}
    windows = (
        text_shingles[start : start + len(item_shingles)]
        for start, shingle in enumerate(text_shingles)
        if shingle in weights
    )
    overlaps = (
        sum(weights.get(shingle, 0) for shingle in set(window)) for window in windows
    )
    return max(overlaps, default=0) / sum(weights.values())


@pytest.mark.parametrize("radius", [0, 2, 3, 7, 9])
def test_hamming_block_index_finds_all_pairs_within_radius(radius):
    rng = random.Random(radius)
    codes = np.array([rng.getrandbits(64) for _ in range(30)] * 2, np.uint64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 2)))
        for _ in range(3000)
    ]
    query_codes = np.resize(codes, 3000) ^ np.array(flip_masks, np.uint64)
    actual = {
        pair
        for batch in HammingBlockIndex(codes, radius).search(query_codes)
        for pair in zip(*batch)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(query_codes[:, None] ^ codes) <= radius))
    )


@pytest.mark.parametrize("sizes", [[4, 6, 192], [12, 384]])
def test_window_fingerprints_match_bitwise_majority(sizes):
    hashes = np.random.default_rng(0).integers(0, 2**64, 9000, np.uint64)
    hashes[100:900] = 2**64 - 1
    prefix_sums = np.vstack(
        [
            np.zeros(64, int),
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).cumsum(0, dtype=int),
        ]
    )
    for size, actual in zip(
        sizes, compute_window_fingerprints(hashes, np.array(sizes))
    ):
        assert (
            actual
            == np.packbits(2 * (prefix_sums[size:] - prefix_sums[:-size]) > size).view(
                np.uint64
            )
        ).all()


def test_leak_search_recall_on_truncated_and_edited_copies():
    rng = random.Random(4)
    items = [generate_text(key, 5 + key) for key in range(100)]
    search = LeakSearch([item.encode() for item in items], 5, 0.8, 9)

    def truncate_ends(words):
        return words[
            rng.randint(0, len(words) // 6) : len(words)
            - rng.randint(0, len(words) // 6)
        ]

    def replace_random_word(words):
        words[rng.randrange(len(words))] = "other"
        return words

    for perturb, min_recall in ((truncate_ends, 1), (replace_random_word, 0.95)):
        texts = [
            " ".join([generate_text(f"x{key}", key % 3 * 9), *perturb(item.split())])
            for key, item in enumerate(items)
        ]
        expected = {
            (key, key): reference_similarity(item, text)
            for key, (item, text) in enumerate(zip(items, texts))
        }
        actual = {
            (text, item): similarity
            for text, item, _, similarity in search.find(
                [text.encode() for text in texts]
            )
        }
        assert all(
            similarity >= 0.8 and similarity == pytest.approx(expected[pair])
            for pair, similarity in actual.items()
        )
        assert (
            len(actual)
            >= min_recall * sum(similarity >= 0.8 for similarity in expected.values())
            > 50
        )


@pytest.mark.parametrize("max_index_bytes", [1, 512 << 20])
def test_handles_edge_case_rows(spark, max_index_bytes):
    a = generate_text("a", 20)
    b = generate_text("b", 700)
    items = [
        (1, a),
        (1, a),
        (2, a),
        (None, b),
        (3, None),
        (4, ""),
        (5, "x"),
        (6, "12 34"),
    ]
    contaminated_rows = [
        (1, f"{generate_text(1, 50_000)}\n{a.upper()}!"),
        (None, b),
        (None, b),
        (9100, a.replace(" ", ",\n")),
    ]
    docs = create_documents(spark, [*make_edge_case_rows(), *contaminated_rows])
    leaks = find_leaks(
        docs,
        with_conflicting_columns(create_dataframe(spark, items, ITEMS_SCHEMA)),
        max_index_bytes=max_index_bytes,
    )
    actual = [
        (row.doc_id, *leak)
        for row in with_leaks(docs, leaks).collect()
        for leak in row.leaks
    ]
    expected = [
        (doc_id, item_id, 1.0, first_word)
        for doc_id, first_word in ((1, 50_000), (9100, 0))
        for item_id in (1, 2)
    ]
    assert sort_rows(actual) == sort_rows(expected + [(None, None, 1.0, 0)] * 2)
    assert sort_rows(drop_contaminated(docs, leaks).collect()) == sort_rows(
        create_documents(spark, make_edge_case_rows()).collect()
    )


def test_handles_empty_input(spark):
    assert (
        find_leaks(
            create_documents(spark, []),
            create_dataframe(spark, [(1, generate_text(1))], ITEMS_SCHEMA),
        ).count
        == 0
    )
    assert (
        find_leaks(
            create_documents(spark, [(1, generate_text(1)), (2, None)]),
            create_dataframe(spark, [], ITEMS_SCHEMA),
        ).count
        == 0
    )


def test_query_matches_brute_force(spark, sample_dir):
    benchmark = queries.read(spark, sample_dir, "benchmark").collect()
    items = [
        (item_id, text, set(extract_shingles(text))) for item_id, text in benchmark
    ]
    texts = dict(
        queries.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    for row in queries.benchmark_leaks(spark, sample_dir).collect():
        text_shingles = set(extract_shingles(text := texts.pop(row.doc_id)))
        expected = sorted(
            item_id
            for item_id, item, item_shingles in items
            if item_shingles & text_shingles and reference_similarity(item, text) >= 0.8
        )
        assert ([leak.item_id for leak in row.leaks], row.contaminated) == (
            expected,
            bool(expected),
        )
    assert not texts
