"""Exact forward-backward for a linear-chain conditional random field with the tags clean (0) and toxic (1).

Each token contributes a 2 x 2 matrix of potentials, indexed by previous and current tag. Adjacent matrices
are multiplied in a tree reduction and the messages are propagated back down, so the number of array
operations is logarithmic in the sequence length. Chains are batched by concatenation: the matrix of a
chain's first token has identical rows, so no information crosses a chain boundary.
"""

from __future__ import annotations

import numpy as np

# Clipping scores to this magnitude prevents overflow and has a negligible effect on the probabilities.
_MAX_SCORE = 30.0


def marginals(
    emissions: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Return each token's marginal probability of the toxic tag.

    ``emissions`` is each token's toxic score relative to clean, and ``transitions[a, b]`` is the score for
    ``b`` following ``a``. ``is_first`` marks the start of each chain, whose previous tag is taken to be clean.
    """
    potentials = _compute_potentials(emissions, transitions, is_first)
    forward, backward = _compute_messages(potentials)
    odds = _propagate_odds(forward, potentials) * backward
    return odds / (1 + odds)


def compute_gradients(
    emissions: np.ndarray,
    transitions: np.ndarray,
    is_first: np.ndarray,
    tags: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood of ``tags`` w.r.t. ``emissions`` and ``transitions``."""
    pairwise = _compute_potentials(emissions, transitions, is_first)
    forward, backward = _compute_messages(pairwise)
    pairwise[1] *= forward * ~is_first
    pairwise[:, 1] *= backward
    pairwise /= pairwise.sum(axis=(0, 1))
    previous_tags = np.roll(tags, 1) & ~is_first
    observed_counts = np.bincount(2 * previous_tags + tags, minlength=4).reshape(2, 2)
    return pairwise[:, 1].sum(axis=0) - tags, pairwise.sum(axis=2) - observed_counts


def _compute_potentials(
    emissions: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    potentials = np.repeat(np.exp(transitions)[:, :, None], len(emissions), axis=2)
    potentials[:, 1] *= np.exp(emissions.clip(-_MAX_SCORE, _MAX_SCORE))
    chain_starts = np.flatnonzero(is_first)
    potentials[1][:, chain_starts] = potentials[0][:, chain_starts]
    return potentials


def _compute_messages(potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward messages into each matrix, as toxic-to-clean odds."""
    length = potentials.shape[2]
    if length <= 1:
        return np.ones(length), np.ones(length)
    if length % 2:
        potentials = np.concatenate([potentials, np.eye(2)[:, :, None]], axis=2)
    left = potentials[:, :, 0::2]
    right = potentials[:, :, 1::2]
    products = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
    products /= products.sum(axis=(0, 1))
    forward, backward = (np.repeat(odds, 2) for odds in _compute_messages(products))
    forward[1::2] = _propagate_odds(forward[1::2], left)
    backward[0::2] = _propagate_odds(backward[0::2], right.swapaxes(0, 1))
    return forward[:length], backward[:length]


def _propagate_odds(odds: np.ndarray, potentials: np.ndarray) -> np.ndarray:
    return (potentials[0, 1] + odds * potentials[1, 1]) / (
        potentials[0, 0] + odds * potentials[1, 0]
    )
