"""Benchmark contamination search over a batch of texts, using sliding-window SimHash."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from gaugeloom.llm.arrays import (
    Vocabulary,
    iter_batch_slices,
    expand_ranges,
    mix64,
    find_run_starts,
)
from gaugeloom.llm.hamming_blocks import HammingBlockIndex
from gaugeloom.llm.words import Words, shingle_hashes

_WINDOW_BATCH_SIZE = 1 << 13
_SHINGLE_BATCH_SIZE = 1 << 18


class LeakSearch:
    """Finds benchmark ``items`` in texts. Items with fewer words than a shingle never match.

    Each item is indexed by all its sliding windows of a single size: the length of its shortest span that
    reaches ``threshold``, rounded down to two significant bits to limit the number of distinct sizes.
    """

    def __init__(
        self, items: list[bytes], shingle_words: int, threshold: float, radius: int
    ):
        self._shingle_words = shingle_words
        self._threshold = threshold - 1e-9
        words = Words(items)
        hashes = words.hashes()
        self._n_shingles = (words.counts - shingle_words + 1).clip(min=0)

        item_ids, starts = expand_ranges(words.bounds[:-1], self._n_shingles)
        cumulative_lengths = np.cumsum(np.append(0, words.lengths))
        weights = (
            cumulative_lengths[starts + shingle_words] - cumulative_lengths[starts]
        )
        keys, first_indices = np.unique(
            _item_shingle_keys(shingle_hashes(hashes, shingle_words)[starts], item_ids),
            return_index=True,
        )
        self._shingles = Vocabulary(keys)
        self._weights = weights[first_indices]
        self._totals = np.bincount(item_ids[first_indices], self._weights, len(items))

        by_item = zip(np.split(weights, np.cumsum(self._n_shingles)[:-1]), self._totals)
        sizes = np.array(
            [self._window_size(item_weights, total) for item_weights, total in by_item],
            int,
        )
        self._sizes = np.unique(sizes[sizes > 0])
        self._indexes = []
        for size, fingerprints in zip(
            self._sizes, compute_window_fingerprints(hashes, self._sizes)
        ):
            window_item_ids, starts = expand_ranges(
                words.bounds[:-1], np.where(sizes == size, words.counts - size + 1, 0)
            )
            self._indexes.append(
                (
                    HammingBlockIndex(fingerprints[starts], radius),
                    window_item_ids,
                    starts - words.bounds[window_item_ids],
                )
            )

    def find(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, float]]:
        """Return (text index, item index, word offset, similarity) for each pair's best match, earliest on ties."""
        words = Words(texts)
        hashes = words.hashes()
        text_ids, item_ids, starts = self._alignments(words, hashes)
        stops = np.minimum(
            starts + self._n_shingles[item_ids],
            words.bounds[text_ids + 1] - self._shingle_words + 1,
        )
        starts = np.maximum(starts, words.bounds[text_ids])
        similarities = np.zeros(len(item_ids))
        for batch in iter_batch_slices(stops - starts, _SHINGLE_BATCH_SIZE):
            similarities[batch] = self._similarities(
                hashes, item_ids[batch], starts[batch], stops[batch]
            )
        best = np.lexsort((starts, -similarities, item_ids, text_ids))[
            find_run_starts(text_ids, item_ids)
        ]
        best = best[similarities[best] >= self._threshold]
        return zip(
            text_ids[best],
            item_ids[best],
            starts[best] - words.bounds[text_ids[best]],
            similarities[best],
        )

    def _window_size(self, weights: np.ndarray, total: float) -> int:
        if not len(weights):
            return 0
        prefix_sums = np.cumsum(np.append(0, weights))
        stops = np.searchsorted(prefix_sums, prefix_sums + self._threshold * total)
        n_words = (
            int((stops - np.arange(len(prefix_sums)))[stops < len(prefix_sums)].min())
            + self._shingle_words
            - 1
        )
        dropped_bits = max(0, n_words.bit_length() - 2)
        return n_words >> dropped_bits << dropped_bits

    def _alignments(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct (text index, item index, start word) alignments implied by window matches."""
        alignments = [np.empty((0, 3), np.int64)]
        n_distinct = 0
        fingerprints = compute_window_fingerprints(hashes, self._sizes)
        for size, queries, (index, window_item_ids, offsets) in zip(
            self._sizes, fingerprints, self._indexes
        ):
            for window_starts, code_ids in index.search(queries):
                text_ids = words.owners[window_starts]
                rows = np.column_stack(
                    [
                        text_ids,
                        window_item_ids[code_ids],
                        window_starts - offsets[code_ids],
                    ]
                )
                alignments.append(
                    rows[window_starts + size <= words.bounds[text_ids + 1]]
                )
                # Deduplicate periodically, since repetitive texts produce the same alignment many times.
                if sum(map(len, alignments)) > 2 * n_distinct + _SHINGLE_BATCH_SIZE:
                    alignments = [_distinct_rows(alignments)]
                    n_distinct = len(alignments[0])
        return _distinct_rows(alignments).T

    def _similarities(
        self,
        hashes: np.ndarray,
        item_ids: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Return the weighted fraction of each item's distinct shingles that start in ``[starts, stops)``."""
        passage_ids, positions = expand_ranges(
            starts, stops - starts + self._shingle_words - 1
        )
        valid_indices = np.flatnonzero(positions < stops[passage_ids])
        shingles = shingle_hashes(hashes[positions], self._shingle_words)[valid_indices]
        passage_ids = passage_ids[valid_indices]
        in_vocab, shingle_ids = self._shingles.find(
            _item_shingle_keys(shingles, item_ids[passage_ids])
        )
        passage_ids, shingle_ids = np.divmod(
            np.unique(passage_ids[in_vocab] * len(self._shingles) + shingle_ids),
            len(self._shingles),
        )
        return (
            np.bincount(passage_ids, self._weights[shingle_ids], len(item_ids))
            / self._totals[item_ids]
        )


def compute_window_fingerprints(
    hashes: np.ndarray, sizes: np.ndarray
) -> list[np.ndarray]:
    """Compute the SimHash of every sliding window of word ``hashes``, for each window size in ``sizes``.

    Per-bit prefix sums are packed into lanes, several per 64-bit word. Lanes can overflow into each other,
    but the difference of two packed words is exact, because a single window's counts fit in their lanes.
    """
    max_size = int(sizes.max(initial=1))
    lane_dtype = np.min_scalar_type(max_size)
    results = [np.empty(max(0, len(hashes) - size + 1), np.uint64) for size in sizes]
    step = max(_WINDOW_BATCH_SIZE, max_size)
    for start in range(0, len(hashes), step):
        bits = np.unpackbits(
            hashes[start : start + step + max_size - 1].view(np.uint8)
        ).astype(lane_dtype, copy=False)
        packed = bits.reshape(-1, 64).view(np.uint64)
        prefix_sums = np.zeros((len(packed) + 1, packed.shape[1]), np.uint64)
        np.cumsum(packed, axis=0, out=prefix_sums[1:])
        for size, fingerprints in zip(sizes.tolist(), results):
            out = fingerprints[start : start + step]
            counts = (
                (prefix_sums[size : size + len(out)] - prefix_sums[: len(out)])
                .ravel()
                .view(lane_dtype)
            )
            out[:] = np.packbits(counts > size // 2).view(np.uint64)
    return results


def _item_shingle_keys(shingles: np.ndarray, item_ids: np.ndarray) -> np.ndarray:
    """Hash each (shingle, item) pair into a composite key."""
    return mix64(shingles + item_ids.astype(np.uint64))


def _distinct_rows(batches: list[np.ndarray]) -> np.ndarray:
    rows = np.concatenate(batches)
    rows = rows[np.lexsort(rows.T[::-1])]
    return rows[find_run_starts(*rows.T)]
