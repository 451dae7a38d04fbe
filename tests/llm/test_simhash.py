import random

import numpy as np
import pytest
import xxhash

from gaugeloom.llm import queries
from gaugeloom.llm.gray_index import GrayIndex, gray_rank
from gaugeloom.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    cluster_near_duplicates,
)
from gaugeloom.scratch import save
from tests.llm.corpus import (
    create_documents,
    create_dataframe,
    make_edge_case_rows,
    generate_text,
    sort_rows,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_near_duplicate_pairs(codes, radius):
    codes = np.array(sorted(set(codes)), np.uint64)
    larger_idx, smaller_idx = np.nonzero(
        np.tril(np.bitwise_count(codes[:, None] ^ codes) <= radius, -1)
    )
    return list(zip(codes[larger_idx].tolist(), codes[smaller_idx].tolist()))


def groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def expected_clusters(rows, radius=3):
    codes = [reference_fingerprint(text) for _, text in rows]
    components = groups(codes, find_near_duplicate_pairs(codes, radius))
    min_doc_ids = {}
    for doc_id, code in sorted(
        (doc_id, code) for (doc_id, _), code in zip(rows, codes) if doc_id is not None
    ):
        min_doc_ids.setdefault(components[code], doc_id)
    return [
        (doc_id, code, min_doc_ids.get(components[code]))
        for (doc_id, _), code in zip(rows, codes)
    ]


def generate_clustered_fingerprints(n_codes, n_bits):
    rng = random.Random(n_codes)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64 - n_bits, 64), rng.randint(1, 6)))
        for _ in range(n_codes)
    )
    return sorted({rng.choice(centres) ^ mask for mask in flip_masks})


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 77, 2**63, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ ranks >> 1) == ranks).all()


@pytest.mark.parametrize(
    ("n_codes", "n_bits", "radius"),
    [(1, 64, 3), (900, 64, 3), (900, 64, 6), (2500, 12, 3)],
)
def test_gray_index_pairs_match_brute_force(n_codes, n_bits, radius):
    codes = generate_clustered_fingerprints(n_codes, n_bits)
    index = GrayIndex(np.zeros(len(codes)), np.array(codes, np.uint64))
    actual = [
        pair
        for endpoints in index.links(radius)
        for pair in zip(*(index.leaves[leaf_ids].tolist() for leaf_ids in endpoints))
    ]
    assert sorted(
        (max(pair), min(pair)) for pair in actual
    ) == find_near_duplicate_pairs(codes, radius)


def test_edges_preserve_connected_components_with_skewed_cells(any_spark):
    codes = generate_clustered_fingerprints(400, 40)
    signed_codes = np.array(codes, np.uint64).view(np.int64).tolist()
    edges = build_fingerprint_edges(
        save(
            create_dataframe(any_spark, list(zip(signed_codes)), "fingerprint bigint")
        ),
        3,
    ).collect()
    assert groups(codes, [(a % 2**64, b % 2**64) for a, b in edges]) == groups(
        codes, find_near_duplicate_pairs(codes, 3)
    )


def test_edge_case_clusters_match_brute_force(spark):
    base = generate_text("base", 900)
    rows = [
        *make_edge_case_rows(),
        (None, base),
        (5, base.upper()),
        (4, base + " one more"),
        (3, "É a"),
        (2, "é\x0bA"),
    ]
    actual = cluster_near_duplicates(create_documents(spark, rows)).collect()
    assert sort_rows(
        (doc_id, code % 2**64, component_id) for doc_id, code, component_id in actual
    ) == sort_rows(expected_clusters(rows))
    assert {row.component_id for row in actual if row.doc_id in (4, 5)} == {4}


def test_dedup_keeps_one_row_per_cluster(spark):
    a, b = generate_text("a"), generate_text("b")
    docs = create_documents(
        spark,
        [(2, a), (1, a), (1, a), (1, b), (7, None), (6, " "), (None, "c"), (3, "C")],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        [(1, a), (1, b), (6, " "), (None, "c")]
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(create_documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    rows = (
        queries.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, f"{code:016x}", component_id)
        for doc_id, code, component_id in expected_clusters(rows)
    ]
    assert sort_rows(
        queries.simhash_near_duplicates(spark, sample_dir).collect()
    ) == sort_rows(expected)
