"""Derive token labels from document labels by mining the words and stems that predict toxicity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from gaugeloom.llm.arrays import Vocabulary, iter_batch_slices, mix64
from gaugeloom.llm.documents import BLOCK_BYTES
from gaugeloom.llm.words import Words

_STEM_BYTES = (4, 5, 6, 7, 8)
# Minimum number of toxic documents containing a cue, and minimum fraction of its occurrences found in them.
_MIN_DOCUMENT_FREQUENCY = 2
_MIN_PRECISION = 0.7
# Within a document, a feature is counted once per distinct word that has it, up to this cap.
_MAX_MENTIONS = 4
# Decay factor applied to a toxic document's residual weight for each occurrence of a selected cue.
_UNEXPLAINED = 0.6


def extract_token_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield token indices and feature hashes for each stem length, shortest first, then for whole tokens."""
    prefixes = words.heads()
    token_indices = np.arange(len(words))
    for n_bytes in _STEM_BYTES:
        token_indices = token_indices[words.lengths[token_indices] >= n_bytes]
        yield token_indices, mix64(prefixes[token_indices] << (64 - 8 * n_bytes))
    yield np.arange(len(words)), words.hashes()


def lookup_features(
    words: Words, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token index and feature id of every feature found in ``vocabulary``."""
    matches = [
        (token_indices, *vocabulary.find(hashes))
        for token_indices, hashes in extract_token_features(words)
    ]
    return np.concatenate(
        [token_indices[hits] for token_indices, hits, _ in matches]
    ), np.concatenate([row[2] for row in matches])


def mine_cues(
    toxic_texts: list[bytes], clean_texts: list[bytes], clean_weight: float = 1.0
) -> np.ndarray:
    """Return the hashes of features that distinguish toxic texts, weighting each clean text by ``clean_weight``.

    A feature must be significantly associated with toxic texts after correcting for multiple comparisons.
    Those that qualify are selected greedily by coverage gain, which excludes harmless words that merely
    co-occur with an insult, as happens in near-duplicate documents.
    """
    candidates = _find_frequent_features(toxic_texts)
    if not len(candidates):
        return candidates
    vocabulary, (toxic_counts, clean_counts) = Vocabulary(candidates), np.zeros(
        (2, len(candidates))
    )
    for texts, totals in ((toxic_texts, toxic_counts), (clean_texts, clean_counts)):
        for _, feature_ids, counts in _iter_feature_counts(texts, vocabulary):
            totals += np.bincount(feature_ids, counts, len(candidates))

    toxic_bytes = sum(map(len, toxic_texts))
    clean_bytes = sum(map(len, clean_texts))
    base_rate = toxic_bytes / (toxic_bytes + clean_bytes + 1)
    toxic_rate = toxic_counts / (toxic_counts + clean_counts)
    log_likelihood_ratio = toxic_counts * np.log(
        toxic_rate / base_rate
    ) + clean_counts * np.log((1 - toxic_rate + 1e-12) / (1 - base_rate))
    meets_min_precision = toxic_counts >= _MIN_PRECISION * (
        toxic_counts + clean_weight * clean_counts
    )
    is_predictive = (
        meets_min_precision
        & (toxic_rate > base_rate)
        & (log_likelihood_ratio > np.log(len(candidates)))
    )
    return _select_covering_features(
        toxic_texts,
        candidates[is_predictive],
        clean_weight * clean_counts[is_predictive],
    )


def _find_frequent_features(texts: list[bytes]) -> np.ndarray:
    feature_hashes = np.concatenate(
        [
            np.empty(0, np.uint64),
            *(hashes for _, hashes, _ in _iter_feature_counts(texts)),
        ]
    )
    features, doc_frequencies = np.unique(feature_hashes, return_counts=True)
    return features[doc_frequencies >= _MIN_DOCUMENT_FREQUENCY]


def _select_covering_features(
    toxic_texts: list[bytes], candidates: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    text_indices, feature_ids, counts = map(
        np.concatenate, zip(*_iter_feature_counts(toxic_texts, Vocabulary(candidates)))
    )
    decay_factors = _UNEXPLAINED**counts
    residuals = np.ones(len(toxic_texts))
    selected_ids = []
    while len(selected_ids) < len(candidates):
        gains = (
            np.bincount(
                feature_ids,
                residuals[text_indices] * (1 - decay_factors),
                len(candidates),
            )
            / (1 - _UNEXPLAINED)
            - costs
        )
        gains[selected_ids] = 0
        if gains.max() < 1:
            break
        selected_ids.append(int(gains.argmax()))
        is_selected_feature = feature_ids == selected_ids[-1]
        residuals[text_indices[is_selected_feature]] *= decay_factors[
            is_selected_feature
        ]
    return candidates[selected_ids]


def _iter_feature_counts(
    texts: list[bytes], vocabulary: Vocabulary | None = None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield text indices, features (hashes, or ids if ``vocabulary`` is given) and capped counts for each batch."""
    for batch in iter_batch_slices([len(text) for text in texts], BLOCK_BYTES):
        words = Words(texts[batch])
        if vocabulary is None:
            token_indices, features = map(
                np.concatenate, zip(*extract_token_features(words))
            )
        else:
            token_indices, features = lookup_features(words, vocabulary)
        text_hashes = mix64(words.owners.view(np.uint64))
        is_first_occurrence = np.zeros(len(words), bool)
        is_first_occurrence[
            np.unique(words.hashes() ^ text_hashes, return_index=True)[1]
        ] = True
        token_indices, features = (
            token_indices[is_first_occurrence[token_indices]],
            features[is_first_occurrence[token_indices]],
        )
        text_feature_keys = features.view(np.uint64) ^ text_hashes[token_indices]
        _, first_indices, counts = np.unique(
            text_feature_keys, return_index=True, return_counts=True
        )
        yield batch.start + words.owners[token_indices[first_indices]], features[
            first_indices
        ], counts.clip(max=_MAX_MENTIONS)
