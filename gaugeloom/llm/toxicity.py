"""Toxic span detection and toxicity scoring with a word-level linear-chain conditional random field (CRF).

The CRF is trained on token labels. Corpora usually have only document labels, so the tokens of toxic
documents are weakly labelled using cues that distinguish those documents from clean ones. The document
score is a logistic regression on the top marginals, fitted to the document labels; this calibrates
how much a single possibly toxic word counts in a long text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from gaugeloom.llm import crf
from gaugeloom.llm.arrays import (
    Vocabulary,
    iter_batch_slices,
    expand_ranges,
    get_run_positions,
)
from gaugeloom.llm.documents import BLOCK_BYTES, annotate
from gaugeloom.llm.toxic_cues import lookup_features, mine_cues, extract_token_features
from gaugeloom.llm.training import Adam, Sample, draw_sample, build_labelled_examples
from gaugeloom.llm.words import Words

_N_STEPS = 300
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-3
_COUPLING_DECAY = 0.3
# Each step samples this many sequences around toxic tokens, and as many around clean tokens with a toxic feature.
_SEQUENCES_PER_STEP = 64
_SEQUENCE_LENGTH = 32
_N_TOP_MARGINALS = 3
_NEGLIGIBLE_MARGINAL = 0.01
_OUTPUT_SCHEMA = "score double, spans array<struct<start: bigint, stop: bigint, probability: double>>"


class Tagger(NamedTuple):
    """A CRF tagger whose ``weights`` hold the toxic-tag emission weight of each of its ``features``.

    ``chain`` holds the toxic-tag bias and the extra score of a toxic-to-toxic transition.
    """

    features: Vocabulary
    weights: np.ndarray
    chain: np.ndarray

    @property
    def transitions(self) -> np.ndarray:
        """Transition scores by previous and current tag. Clean tags score zero, so the last word is not special."""
        return np.column_stack([np.zeros(2), np.cumsum(self.chain)])

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal probability of being toxic, given its full text."""
        token_indices, feature_ids = lookup_features(words, self.features)
        emissions = np.bincount(token_indices, self.weights[feature_ids], len(words))
        return crf.marginals(
            emissions, self.transitions, np.diff(words.owners, prepend=-1) != 0
        )


class ToxicityModel(NamedTuple):
    """A CRF ``tagger`` and the logistic regression ``coefficients`` that map its marginals to a document score."""

    tagger: Tagger
    coefficients: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 6_000,
    max_bytes: int = 16 << 20,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit the model on a class-balanced sample limited to ``max_rows`` labelled texts and ``max_bytes`` in total.

    Labels other than 0 and 1, and labels with null or unknown ids, are ignored. If no cue is found, the model
    tags nothing and scores every text near the toxic base rate, or below 0.5 if there are no labels.
    """
    labelled_examples = build_labelled_examples(
        docs, labels, label_col, id_col, text_col
    )
    return _fit(
        draw_sample(
            docs,
            text_col,
            labelled_examples,
            max_rows=max_rows,
            max_bytes=max_bytes,
            balanced=True,
        )
    )


def fit_tagger(texts: list[bytes], tags: list[np.ndarray]) -> Tagger:
    """Fit the CRF by maximum likelihood. ``tags`` holds an array of per-word toxic flags for each text.

    The vocabulary is limited to features that occur on a toxic word.
    """
    batches = list(iter_batch_slices([len(text) for text in texts], BLOCK_BYTES))
    toxic_hashes = [np.empty(0, np.uint64)]
    for batch in batches:
        is_toxic = np.concatenate(tags[batch])
        toxic_hashes += [
            hashes[is_toxic[indices]]
            for indices, hashes in extract_token_features(Words(texts[batch]))
        ]
    features = Vocabulary(np.unique(np.concatenate(toxic_hashes)))
    # The negative initial bias encodes the prior that toxic words are rare.
    tagger = Tagger(features, np.zeros(len(features)), np.array([-6.0, 0.0]))
    if len(features):
        bounds = np.cumsum([0, *map(len, tags)])
        matches = [lookup_features(Words(texts[batch]), features) for batch in batches]
        token_indices = np.concatenate(
            [bounds[batch.start] + pair[0] for batch, pair in zip(batches, matches)]
        )
        order = np.argsort(token_indices, kind="stable")
        _run_sgd(
            tagger,
            token_indices[order],
            np.concatenate([pair[1] for pair in matches])[order],
            np.concatenate(tags),
            bounds,
        )
    return tagger


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a document-level toxicity ``score`` from 0 to 1 and the toxic ``spans`` of each text.

    A span is a run of words whose marginals are all at least 0.5. It holds zero-based character offsets
    (``stop`` exclusive) and its highest marginal. Null or empty texts score like texts with only negligible
    marginals. All rows and other columns are preserved; existing columns with an output name are overwritten.
    """

    def score_batch(texts: list[bytes]) -> dict:
        words = Words(texts)
        marginals = model.tagger.marginals(words)
        scores = _sigmoid(
            _build_document_features(words, marginals) @ model.coefficients
        )
        return {
            "score": scores.round(9),
            "spans": _extract_spans(texts, words, marginals),
        }

    return annotate(docs, text_col, score_batch, _OUTPUT_SCHEMA)


def _fit(sample: Sample) -> ToxicityModel:
    is_toxic = np.array(sample.labels, bool)
    cues = Vocabulary(_mine_sample_cues(sample))
    batches = list(iter_batch_slices([len(text) for text in sample.texts], BLOCK_BYTES))
    tags = []
    for batch in batches:
        words = Words(sample.texts[batch])
        has_cue = np.bincount(lookup_features(words, cues)[0], minlength=len(words)) > 0
        tags += np.split(has_cue & is_toxic[batch][words.owners], words.bounds[1:-1])
    tagger = fit_tagger(sample.texts, tags)
    word_batches = (
        Words(texts) for texts in ([], *(sample.texts[batch] for batch in batches))
    )
    doc_features = np.vstack(
        [
            _build_document_features(words, tagger.marginals(words))
            for words in word_batches
        ]
    )
    return ToxicityModel(tagger, _fit_logistic(doc_features, is_toxic, sample.weights))


def _mine_sample_cues(sample: Sample) -> np.ndarray:
    clean, toxic = (
        [text for text, label in zip(sample.texts, sample.labels) if label == target]
        for target in (0, 1)
    )
    class_weights = {0: 1.0, 1: 1.0, **dict(zip(sample.labels, sample.weights))}
    return mine_cues(toxic, clean, class_weights[0] / class_weights[1])


def _run_sgd(
    tagger: Tagger,
    token_indices: np.ndarray,
    feature_ids: np.ndarray,
    tags: np.ndarray,
    bounds: np.ndarray,
) -> None:
    """Train ``tagger`` in place by SGD, given sorted ``token_indices`` and the aligned ``feature_ids``."""
    rng = np.random.default_rng(0)
    dropout_rates = 1 / (1 + np.bincount(feature_ids))
    pools = [
        pool
        for pool in (
            np.flatnonzero(tags),
            np.unique(token_indices[~tags[token_indices]]),
        )
        if len(pool)
    ]
    optimiser = Adam([tagger.weights, tagger.chain], _LEARNING_RATE, _N_STEPS)
    for _ in range(_N_STEPS):
        centres = np.concatenate(
            [rng.choice(pool, _SEQUENCES_PER_STEP) for pool in pools]
        )
        text_indices = np.searchsorted(bounds, centres, "right") - 1
        starts = np.maximum(centres - _SEQUENCE_LENGTH // 2, bounds[text_indices])
        seq_ids, batch_tokens = expand_ranges(
            starts, np.minimum(_SEQUENCE_LENGTH, bounds[text_indices + 1] - starts)
        )
        first_entries = np.searchsorted(token_indices, batch_tokens)
        positions, entries = expand_ranges(
            first_entries,
            np.searchsorted(token_indices, batch_tokens, "right") - first_entries,
        )
        # Dropout on rare features trains the stem features to recognise unseen words on their own.
        keep_mask = (
            rng.random(len(batch_tokens))[positions]
            > dropout_rates[feature_ids[entries]]
        )
        positions = positions[keep_mask]
        entries = entries[keep_mask]
        emissions = np.bincount(
            positions, tagger.weights[feature_ids[entries]], len(batch_tokens)
        )
        is_first = np.diff(seq_ids, prepend=-1) != 0
        emission_grad, transition_grad = crf.compute_gradients(
            emissions, tagger.transitions, is_first, tags[batch_tokens]
        )
        weight_grad = np.bincount(
            feature_ids[entries], emission_grad[positions], len(tagger.weights)
        )
        chain_grad = np.array(
            [
                transition_grad[:, 1].sum(),
                transition_grad[1, 1] + _COUPLING_DECAY * tagger.chain[1],
            ]
        )
        optimiser.step([weight_grad + _WEIGHT_DECAY * tagger.weights, chain_grad])


def _build_document_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Return one feature row per text: an intercept, the top marginals and the length-normalised maximum."""
    candidates = np.flatnonzero(marginals > _NEGLIGIBLE_MARGINAL)
    candidates = candidates[
        np.lexsort((-marginals[candidates], words.owners[candidates]))
    ]
    ranks = get_run_positions(words.owners[candidates])[0]
    candidates = candidates[ranks < _N_TOP_MARGINALS]
    ranks = ranks[ranks < _N_TOP_MARGINALS]
    top_probs = np.zeros((len(words.counts), _N_TOP_MARGINALS))
    top_probs[words.owners[candidates], ranks] = marginals[candidates]
    return np.column_stack(
        [
            np.ones(len(top_probs)),
            top_probs,
            top_probs[:, 0] / np.log2(2 + words.counts / 100),
        ]
    )


def _fit_logistic(
    features: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by damped Newton steps. A weak L2 prior favours low scores without toxic words."""
    prior = np.array([-3.0, *[2.0] * (features.shape[1] - 1)])
    coefficients = prior.copy()
    weights = weights / weights.min(initial=np.inf)
    for _ in range(60):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (scores - is_toxic)) + 0.5 * (
            coefficients - prior
        )
        hessian = (
            features.T * (weights * scores * (1 - scores))
        ) @ features + 0.5 * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return coefficients


def _extract_spans(
    texts: list[bytes], words: Words, marginals: np.ndarray
) -> list[list[tuple[int, int, float]]]:
    toxic_words = np.flatnonzero(marginals >= 0.5)
    # Adding the text index leaves a gap between consecutive texts, so that no span crosses a text boundary.
    run_starts = np.flatnonzero(
        np.diff(toxic_words + words.owners[toxic_words], prepend=-2) > 1
    )
    last_words = toxic_words[
        run_starts + np.diff(run_starts, append=len(toxic_words)) - 1
    ]
    byte_offsets = np.column_stack(
        [
            words.offsets(toxic_words[run_starts]),
            words.offsets(last_words) + words.lengths[last_words],
        ]
    )
    max_probs = np.maximum.reduceat(marginals[toxic_words], run_starts).round(9)
    text_indices = words.owners[last_words]
    spans = [[] for _ in texts]
    for text_index in np.unique(text_indices):
        span_slice = slice(*np.searchsorted(text_indices, [text_index, text_index + 1]))
        continuation_bytes = np.flatnonzero(
            np.frombuffer(texts[text_index], np.uint8) >> 6 == 0b10
        )
        char_offsets = byte_offsets[span_slice] - np.searchsorted(
            continuation_bytes, byte_offsets[span_slice]
        )
        spans[text_index] = list(zip(*char_offsets.T, max_probs[span_slice]))
    return spans


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))
