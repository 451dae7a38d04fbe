"""Vectorised word tokenisation for a batch of texts, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from gaugeloom.llm.arrays import expand_ranges, mix64

# Lookup tables marking which bytes are word characters. All non-ASCII bytes are.
ALPHANUMERIC = bytes(byte >= 128 or bytes([byte]).isalnum() for byte in range(256))
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# An odd hash multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_STRIDE = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of ``texts``, with A-Z lower-cased, indexed consecutively across the batch.

    Text ``i`` contains the words ``bounds[i]:bounds[i + 1]``, and ``owners`` maps each word to its text index.
    """

    def __init__(self, texts: Sequence[bytes], alphabet: bytes = ALPHANUMERIC):
        self._data = b"\n".join([b"", *texts, b"\n" * 8]).lower()
        is_word_byte = np.frombuffer(self._data.translate(alphabet), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[0::2].copy()
        self._origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.lengths = boundaries[1::2] - self._starts
        self.bounds = np.searchsorted(self._starts, self._origins)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self._starts)

    def __getitem__(self, index: int) -> bytes:
        return self._data[
            self._starts[index] : self._starts[index] + self.lengths[index]
        ]

    def offsets(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each given word within its text."""
        return self._starts[word_indices] - self._origins[self.owners[word_indices]]

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return self._load(self._starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        sums = self.heads() + self.lengths.view(np.uint64) * _STRIDE
        long_words = np.flatnonzero(self.lengths > 8)
        range_ids, chunk_ids = expand_ranges(
            np.ones_like(long_words), (self.lengths[long_words] - 1) // 8
        )
        word_indices = long_words[range_ids]
        chunks = self._load(
            self._starts[word_indices] + 8 * chunk_ids,
            self.lengths[word_indices] - 8 * chunk_ids,
        )
        np.add.at(
            sums, word_indices, mix64(chunks + chunk_ids.view(np.uint64) * _STRIDE)
        )
        return mix64(sums)

    def starts_run(self, length: int) -> np.ndarray:
        """Return whether each ``length``-word shingle lies in one text. The last ``length - 1`` words have no entry."""
        return (
            self.owners[: max(0, len(self) - length + 1)] == self.owners[length - 1 :]
        )

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        return strided_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]


def shingle_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a hash of each shingle of ``length`` words, aligned with ``Words.starts_run``."""
    combined = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for offset in range(length):
        combined *= _STRIDE
        combined += hashes[offset : offset + len(combined)]
    return mix64(combined)
