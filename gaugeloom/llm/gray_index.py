"""A hierarchical index for Hamming search, based on Tang et al., EDBT 2015.

Fingerprints that are close in Gray order share many bits. Each node stores the bits common to its
children, and the children store only the remaining bits. A search accumulates the Hamming distance
as it descends, so it compares a shared bit once per subtree and prunes the subtree as soon as the
distance exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gaugeloom.llm.arrays import expand_ranges, get_run_positions

_FANOUT = 4
# Maximum number of node visits per batch. Bounds search memory regardless of data density.
_VISIT_BATCH_SIZE = 1 << 16


class _Level(NamedTuple):
    """One tree level: each node's bit ``pattern``, ``mask`` of bits to compare, child range and first leaf."""

    pattern: np.ndarray
    mask: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray
    first_leaf: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """An index of unsigned ``fingerprints`` with one tree per cell. ``leaves`` is sorted by cell and Gray rank."""

    def __init__(self, cells: np.ndarray, fingerprints: np.ndarray):
        order = np.lexsort((gray_rank(fingerprints), cells))
        self.leaves = fingerprints[order]
        cells = cells[order]
        distinct_cells, self._trees = np.unique(cells, return_inverse=True)
        leaf_ids = np.arange(len(order))
        self._levels = [
            _Level(
                self.leaves,
                ~np.zeros_like(self.leaves),
                leaf_ids,
                np.zeros_like(leaf_ids),
                leaf_ids,
            )
        ]
        while len(cells) > len(distinct_cells):
            first_child = np.flatnonzero(get_run_positions(cells)[0] % _FANOUT == 0)
            self._levels.append(_build_parent_level(self._levels[-1], first_child))
            cells = cells[first_child]

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of all (later, earlier) leaf pairs in the same cell within Hamming distance ``radius``."""
        leaf_ids = np.arange(len(self.leaves))
        pending = _batch_visits(
            len(self._levels) - 1,
            leaf_ids,
            self._trees,
            np.zeros(len(leaf_ids), np.uint8),
        )
        while pending:
            depth, query_ids, nodes, distances = pending.pop()
            level = self._levels[depth]
            distances = distances + np.bitwise_count(
                (self.leaves[query_ids] ^ level.pattern[nodes]) & level.mask[nodes]
            )
            is_candidate = (distances <= radius) & (level.first_leaf[nodes] < query_ids)
            query_ids = query_ids[is_candidate]
            nodes = nodes[is_candidate]
            distances = distances[is_candidate]
            if depth == 0:
                yield query_ids, nodes
            else:
                visits, children = expand_ranges(
                    level.first_child[nodes], level.n_children[nodes]
                )
                pending += _batch_visits(
                    depth - 1, query_ids[visits], children, distances[visits]
                )

    def roots(self, radius: int) -> np.ndarray:
        """Return the smallest leaf index in each leaf's connected component."""
        roots = np.arange(len(self.leaves))
        for left, right in self.links(radius):
            while (needs_merge := roots[left] != roots[right]).any():
                left = roots[left[needs_merge]]
                right = roots[right[needs_merge]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(grandparents := roots[roots], roots):
                    roots = grandparents
        return roots


def _build_parent_level(children: _Level, first_child: np.ndarray) -> _Level:
    """Build a parent for each run of ``children``, clearing the shared bits from the child masks in place."""
    ones = np.bitwise_and.reduceat(children.pattern & children.mask, first_child)
    zeros = np.bitwise_and.reduceat(~children.pattern & children.mask, first_child)
    n_children = np.diff(first_child, append=len(children.mask))
    children.mask[:] &= ~np.repeat(ones | zeros, n_children)
    return _Level(
        ones, ones | zeros, first_child, n_children, children.first_leaf[first_child]
    )


def _batch_visits(depth: int, *columns: np.ndarray) -> list[tuple]:
    starts = range(0, len(columns[0]), _VISIT_BATCH_SIZE)
    return [
        (depth, *(column[start : start + _VISIT_BATCH_SIZE] for column in columns))
        for start in starts
    ]
