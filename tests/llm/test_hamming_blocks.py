import numpy as np
import pytest

from gaugeloom.llm.hamming_blocks import HammingBlockIndex


@pytest.mark.parametrize("radius", [0, 3, 9])
@pytest.mark.parametrize("n_queries", [0, 400])
def test_search_matches_brute_force_with_skewed_buckets(radius, n_queries):
    rng = np.random.default_rng(radius)
    centres = rng.integers(0, 1 << 64, 8, np.uint64)
    codes = np.repeat(centres, [0, 1, 2, 31, 32, 33, 256, 700])
    flip_masks = np.packbits(rng.random((n_queries, 64)) < (radius + 1) / 64).view(
        np.uint64
    )
    queries = rng.choice(centres, n_queries) ^ flip_masks
    actual = {
        pair
        for batch in HammingBlockIndex(codes, radius).search(queries)
        for pair in zip(*batch)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ codes) <= radius))
    )
