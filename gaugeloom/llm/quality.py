"""Document quality scoring by k-nearest-neighbour voting in a latent semantic space.

A document's terms are its words and its style features: byte-class trigrams, repeated n-grams and
length. Weighted term counts are projected onto the leading singular vectors of the labelled sample.
The sample's vectors are broadcast, and documents are compared against all of them by brute force,
one batch at a time.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from gaugeloom.llm.arrays import iter_batch_slices
from gaugeloom.llm.documents import BLOCK_BYTES, annotate
from gaugeloom.llm.training import draw_sample, build_labelled_examples
from gaugeloom.llm.words import NOT_SPACE, Words, shingle_hashes

_N_WORD_TERMS = 512
# Byte classes for the trigram features. Other ASCII bytes are symbols; non-ASCII bytes count as lower case.
_BYTE_CLASSES = (ascii_lowercase, ascii_uppercase, digits, " \t", "\r\n", ".,;:'\"")
_N_CLASSES = len(_BYTE_CLASSES) + 1
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES)
            if chr(byte) in chars or byte >= 128
        ),
        _N_CLASSES - 1,
    )
    for byte in range(256)
)
_REPETITION_NGRAM_SIZES = (1, 2, 5)
_N_LENGTH_TERMS = 12
# Weights of the word, byte-class trigram, repetition and length feature groups in a document's vector.
_GROUP_WEIGHTS = (0.5, 1.0, 1.0, 0.3)
_DOCUMENT_BATCH_SIZE = 64


class QualityModel(NamedTuple):
    """Word IDF weights (``rarity``), the latent ``basis``, and the unit training ``vectors`` with their ``labels``."""

    rarity: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, texts: list[bytes]) -> np.ndarray:
        """Return the latent unit vector of each full text, or a zero vector if it has no words."""
        return _l2_normalise(
            _weight_terms(_count_terms(texts), self.rarity) @ self.basis
        )

    def vote(self, texts: list[bytes], n_neighbours: int) -> np.ndarray:
        """Return the mean label of each text's nearest neighbours, weighted by cosine similarity where positive."""
        if not len(self.labels):
            return np.zeros(len(texts))
        similarities = self.embed(texts) @ self.vectors.T
        kth = -min(n_neighbours, len(self.labels))
        # The tolerance includes neighbours tied with the k-th, regardless of floating-point rounding.
        thresholds = (np.partition(similarities, kth)[:, [kth]] - 1e-9).clip(min=1e-9)
        text_indices, neighbour_indices = np.nonzero(similarities >= thresholds)
        weights = similarities[text_indices, neighbour_indices]
        positive_votes = np.bincount(
            text_indices, weights * self.labels[neighbour_indices], len(texts)
        )
        return (
            positive_votes
            / np.bincount(text_indices, weights, len(texts)).clip(min=1e-9)
        ).round(9)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    n_dimensions: int = 48,
    max_rows: int = 4_096,
    max_bytes: int = 24 << 20,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit the latent space on at most ``max_rows`` labelled texts, totalling at most ``max_bytes``.

    Labels other than 0 and 1, and labels with null or unknown ids, are ignored. A text with conflicting labels
    votes for both classes. The model takes about ``8 * n_dimensions * (max_rows + 900)`` bytes.
    """
    examples = build_labelled_examples(docs, labels, label_col, id_col, text_col)
    sample = draw_sample(
        docs, text_col, examples, max_rows=max_rows, max_bytes=max_bytes, balanced=False
    )
    batch_counts = [
        _count_terms(sample.texts[batch])
        for batch in iter_batch_slices(
            [len(text) for text in sample.texts], BLOCK_BYTES
        )
    ]
    counts = [np.vstack(group) for group in zip(_count_terms([]), *batch_counts)]
    idf = 1 + np.log(
        (1 + len(sample.texts)) / (1 + np.count_nonzero(counts[0], axis=0))
    )
    term_matrix = _weight_terms(counts, idf)
    eigenvalues, eigenvectors = np.linalg.eigh(term_matrix.T @ term_matrix)
    basis = np.ascontiguousarray(eigenvectors[:, eigenvalues > 1e-9][:, -n_dimensions:])
    return QualityModel(
        idf, basis, _l2_normalise(term_matrix @ basis), np.array(sample.labels, float)
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    n_neighbours: int = 9,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text: the weighted fraction of its neighbours with label 1.

    All neighbours tied for the last rank are included. Null and blank texts score 0, as does every text if the
    model has no labels. All rows and columns are preserved, except that an existing ``score`` is overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: list[bytes]) -> dict[str, np.ndarray]:
        local_model = QualityModel(*broadcast_model.value)
        starts = range(0, len(texts), _DOCUMENT_BATCH_SIZE)
        scores = [
            local_model.vote(texts[start : start + _DOCUMENT_BATCH_SIZE], n_neighbours)
            for start in starts
        ]
        return {"score": np.concatenate(scores)}

    return annotate(docs, text_col, score_batch, "score double")


def _count_terms(texts: list[bytes]) -> list[np.ndarray]:
    """Return one count matrix per feature group, with one row per text."""
    words = Words(texts, NOT_SPACE)
    hashes = words.hashes()
    term_indices = words.owners * _N_WORD_TERMS + (hashes % _N_WORD_TERMS).view(
        np.int64
    )
    word_counts = np.bincount(
        term_indices, minlength=len(texts) * _N_WORD_TERMS
    ).reshape(-1, _N_WORD_TERMS)
    trigram_counts = np.array(
        [_count_byte_class_trigrams(text.strip()) for text in texts]
    ).reshape(-1, _N_CLASSES**3)
    repetition_counts = np.hstack(
        [
            _count_ngram_repeats(words, hashes, ngram_size)
            for ngram_size in _REPETITION_NGRAM_SIZES
        ]
    )
    length_buckets = np.frexp(words.counts)[1].clip(max=_N_LENGTH_TERMS)
    return [
        word_counts,
        trigram_counts,
        repetition_counts,
        length_buckets[:, None] == np.arange(1, _N_LENGTH_TERMS + 1),
    ]


def _count_byte_class_trigrams(text: bytes) -> np.ndarray:
    """Count the occurrences of each byte-class trigram."""
    classes = np.frombuffer(
        (b"\n%b\n" % text).translate(_CLASS_OF_BYTE), np.uint8
    ).astype(np.int16)
    return np.bincount(
        (classes[:-2] * _N_CLASSES + classes[1:-1]) * _N_CLASSES + classes[2:],
        minlength=_N_CLASSES**3,
    )


def _count_ngram_repeats(
    words: Words, hashes: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the first and repeat occurrences of word n-grams in each text."""
    starts = np.flatnonzero(words.starts_run(ngram_size))
    text_indices = words.owners[starts]
    # Put the text index in the high bits so that n-grams stay grouped by text after sorting.
    keys = np.sort(
        (text_indices.view(np.uint64) << 40)
        | (shingle_hashes(hashes, ngram_size)[starts] >> 24)
    )
    is_repeat = np.diff(keys, prepend=~keys[:1]) == 0
    return np.bincount(
        2 * text_indices + is_repeat, minlength=2 * len(words.counts)
    ).reshape(-1, 2)


def _weight_terms(counts: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    scaled_counts = [np.sqrt(group, dtype=float) for group in counts]
    scaled_counts[0] *= idf
    return np.hstack(
        [
            weight * _l2_normalise(group)
            for weight, group in zip(_GROUP_WEIGHTS, scaled_counts)
        ]
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-12)
