"""Multiprobe cross-polytope LSH, following Andoni et al., NeurIPS 2015.

Each hash rotates a unit vector and returns the nearest signed axis. The rotation is three rounds of random
sign flips and a fast Hadamard transform. A table's bucket id concatenates a few such hashes, the last of
which may use fewer axes. Additional buckets are probed in order of their score gap to the best bucket.
"""

from __future__ import annotations

import numpy as np

_N_ROTATIONS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The length must be a power of two."""
    length, stride = len(columns), 1
    while stride < length:
        halves = columns.reshape(length // (2 * stride), 2, -1)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        ).reshape(columns.shape)
        stride *= 2
    return columns * length**-0.5


class CrossPolytopeHash:
    """Hashes vectors of ``n_dimensions`` into ``n_tables`` tables of ``2 ** n_bits`` buckets each.

    Bucket ids are unique across tables.
    """

    def __init__(self, n_dimensions: int, n_tables: int, n_bits: int):
        self.n_tables = n_tables
        self.n_buckets = 1 << n_bits
        # Pad short vectors: with few coordinates, sign flips and transforms give too few distinct rotations.
        self._padded = max(32, 1 << (n_dimensions - 1).bit_length())
        bits_per_hash = self._padded.bit_length()
        self._n_axes = [
            1 << (min(bits_per_hash, bits_left) - 1)
            for bits_left in range(n_bits, 0, -bits_per_hash)
        ]
        shape = n_tables, len(self._n_axes), _N_ROTATIONS, self._padded, 1
        self._signs = np.random.default_rng(0).choice(
            np.array([-1, 1], np.float32), shape
        )

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the buckets to probe per unit vector and table, best first, starting with the vector's own."""
        columns = np.zeros((self._padded, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = vectors.T
        buckets_by_table = [
            self._best_buckets(columns, signs, n_probes) for signs in self._signs
        ]
        return (
            np.stack(buckets_by_table, axis=1)
            + self.n_buckets * np.arange(self.n_tables)[:, None]
        )

    def _best_buckets(
        self, columns: np.ndarray, table_signs: np.ndarray, n_probes: int
    ) -> np.ndarray:
        """Find the lowest-cost buckets. Costs are additive across hashes, so only the best prefixes need extending."""
        costs = np.zeros((columns.shape[1], 1), np.float32)
        buckets = np.zeros((columns.shape[1], 1), np.int64)
        for signs, n_axes in zip(table_signs, self._n_axes):
            rotated = columns
            for round_signs in signs:
                rotated = hadamard_transform(rotated * round_signs)
            scores = np.vstack([rotated[:n_axes], -rotated[:n_axes]]).T
            gaps, vertices = _smallest_k(
                (scores.max(axis=1, keepdims=True) - scores) ** 2, n_probes
            )
            # The i-th prefix paired with the j-th vertex is dominated by i * j - 1 other pairs.
            ranks = np.outer(
                np.arange(costs.shape[1]) + 1, np.arange(gaps.shape[1]) + 1
            )
            prefix_idx, vertex_idx = np.nonzero(ranks <= n_probes)
            costs, best_idx = _smallest_k(
                costs[:, prefix_idx] + gaps[:, vertex_idx], n_probes
            )
            buckets = np.take_along_axis(
                buckets[:, prefix_idx] * 2 * n_axes + vertices[:, vertex_idx],
                best_idx,
                axis=1,
            )
        return buckets


def _smallest_k(rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's ``k`` smallest values in ascending order, and their indices. Ties go to the lowest index."""
    indices = (
        rows.argmin(axis=1, keepdims=True)
        if k == 1
        else rows.argsort(axis=1, kind="stable")[:, :k]
    )
    return np.take_along_axis(rows, indices, axis=1), indices
