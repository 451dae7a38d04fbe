"""NumPy helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def iter_batch_slices(
    sizes: Sequence[int] | np.ndarray, max_size: int
) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``max_size``. An oversized element gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
        )
        yield slice(start, stop)
        start = stop


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the ranges ``[start, start + count)``; return each element's range index and value."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - (np.cumsum(counts) - counts))[range_ids],
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def get_run_positions(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's zero-based position within its run of equal rows, and the length of that run."""
    lengths = np.diff(find_run_starts(*columns), append=len(columns[0]))
    run_ids, positions = expand_ranges(np.zeros_like(lengths), lengths)
    return positions, lengths[run_ids]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class Vocabulary:
    """Maps distinct 64-bit hashes to ids in input order. Optimised for lookups that mostly miss."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]
        self._shift = 64 - min(24, len(hashes).bit_length() + 6)
        self._occupied = np.zeros(1 << (64 - self._shift), bool)
        self._occupied[hashes >> self._shift] = True

    def __len__(self) -> int:
        return len(self._sorted)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and ids of the ``hashes`` that are in the vocabulary."""
        positions = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        slots = np.searchsorted(self._sorted, hashes[positions]).clip(max=len(self) - 1)
        is_known = self._sorted[slots] == hashes[positions]
        return positions[is_known], self._order[slots[is_known]]
