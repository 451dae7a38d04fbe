"""Multi-index hashing for Hamming search, based on Norouzi et al., CVPR 2012.

Each 64-bit code is split into four blocks. The sum of (block radius + 1) exceeds the search radius,
so two codes within the search radius are within the block radius on at least one block. Each block's
table lists a code under every value within the block radius, so a query needs one lookup per table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from gaugeloom.llm.arrays import iter_batch_slices, expand_ranges

_N_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_CANDIDATE_BATCH_SIZE = 1 << 18
# Entries per posting list to compare in vectorized scans of the queries, without materializing candidate pairs.
_SCAN_ENTRIES = 32


class HammingBlockIndex:
    """An index that finds all unsigned ``codes`` within Hamming distance ``radius`` of a query."""

    def __init__(self, codes: np.ndarray, radius: int):
        self._codes = codes
        self._radius = radius
        self._tables = []
        for block, flip_masks in enumerate(_build_flip_masks(radius)):
            neighbors = (_block_values(codes, block)[:, None] ^ flip_masks).ravel()
            counts = np.bincount(neighbors, minlength=_BLOCK_VALUES).astype(np.int32)
            postings = (np.argsort(neighbors, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (np.cumsum(counts, dtype=np.int32) - counts, counts, postings)
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching query and code indices. A match appears once per block that finds it."""
        for block, (starts, counts, postings) in enumerate(self._tables):
            values = _block_values(queries, block).astype(np.intp)
            n_postings = counts.take(values)
            depths = np.minimum(n_postings, _SCAN_ENTRIES).astype(np.uint8)
            # Sort by scan depth so that the queries with entries left to compare always form a suffix.
            query_ids = np.argsort(depths, kind="stable")[
                len(depths) - np.count_nonzero(depths) :
            ]
            query_codes = queries.take(query_ids)
            offsets = starts.take(values.take(query_ids)).astype(np.intp)
            scan_steps = np.arange(depths.max(initial=0), dtype=np.uint8)
            for entry, n_done in enumerate(
                np.searchsorted(depths.take(query_ids), scan_steps, "right")
            ):
                candidate_ids = postings[entry:].take(offsets[n_done:])
                if len(matches := self._near(query_codes[n_done:], candidate_ids)):
                    yield query_ids[n_done + matches], candidate_ids[matches]

            query_ids = np.flatnonzero(n_postings > _SCAN_ENTRIES)
            offsets = starts[values[query_ids]] + _SCAN_ENTRIES
            n_remaining = n_postings[query_ids] - _SCAN_ENTRIES
            for batch in iter_batch_slices(n_remaining, _CANDIDATE_BATCH_SIZE):
                range_ids, entries = expand_ranges(offsets[batch], n_remaining[batch])
                batch_query_ids = query_ids[batch][range_ids]
                candidate_ids = postings[entries]
                matches = self._near(queries[batch_query_ids], candidate_ids)
                yield batch_query_ids[matches], candidate_ids[matches]

    def _near(self, queries: np.ndarray, code_ids: np.ndarray) -> np.ndarray:
        """Return the positions where a query is within the radius of the corresponding code in ``code_ids``."""
        return np.flatnonzero(
            np.bitwise_count(queries ^ self._codes.take(code_ids)) <= self._radius
        )


def entries_per_code(radius: int) -> int:
    """Return the number of table entries stored per indexed code."""
    return sum(map(len, _build_flip_masks(radius)))


def _build_flip_masks(radius: int) -> list[np.ndarray]:
    """Return, for each block in use, all XOR masks whose popcount is at most the block radius."""
    masks = np.arange(_BLOCK_VALUES, dtype=np.uint16)
    radii = [
        (radius - block) // _N_BLOCKS for block in range(min(_N_BLOCKS, radius + 1))
    ]
    return [masks[np.bitwise_count(masks) <= block_radius] for block_radius in radii]


def _block_values(codes: np.ndarray, block: int) -> np.ndarray:
    return codes.view(np.uint16)[block::_N_BLOCKS]
