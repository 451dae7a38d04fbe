"""Exact containment join between token sets and templates, using the filters of Xiao et al., WWW 2008.

Token ids are assigned by ascending frequency, and every set is sorted in that order. If a block contains
``needed`` tokens of a template, their first common token is followed by ``needed - 1`` more in both sets.
So only each template's prefix of rarest tokens is indexed, and only each block's prefix probes the index.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from gaugeloom.llm.arrays import expand_ranges, get_run_positions


class ContainmentIndex:
    """An inverted index of templates, each a non-empty set of token ids below ``n_tokens``.

    A block matches a template if it contains at least a ``threshold`` fraction of the template's tokens.
    """

    def __init__(
        self, templates: Sequence[np.ndarray], n_tokens: int, threshold: float
    ):
        sorted_templates = [np.unique(tokens) for tokens in templates]
        self._n_tokens = n_tokens
        self._tokens = np.concatenate(sorted_templates)
        self._sizes = np.array([len(tokens) for tokens in sorted_templates])
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._needed = np.array(
            [max(1, math.ceil(threshold * size - 1e-9)) for size in self._sizes]
        )

        template_ids, offsets = expand_ranges(
            self._starts, self._sizes - self._needed + 1
        )
        order = np.argsort(self._tokens[offsets], kind="stable")
        self._posted_templates = template_ids[order]
        self._posted_rest = (self._starts + self._sizes)[template_ids[order]] - offsets[
            order
        ]
        self._posting_bounds = np.searchsorted(
            self._tokens[offsets[order]], np.arange(n_tokens + 1)
        )

    def join(
        self, blocks: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's block, template and containment, given parallel ``blocks`` and ``tokens`` arrays."""
        block_token_keys = np.sort(blocks * self._n_tokens + tokens)
        block_token_keys = block_token_keys[np.diff(block_token_keys, prepend=-1) != 0]
        candidate_blocks, templates = self._candidates(
            *np.divmod(block_token_keys, self._n_tokens)
        )

        pair_ids, offsets = expand_ranges(
            self._starts[templates], self._sizes[templates]
        )
        lookup_keys = (
            candidate_blocks[pair_ids] * self._n_tokens + self._tokens[offsets]
        )
        is_present = (
            block_token_keys.take(
                np.searchsorted(block_token_keys, lookup_keys), mode="clip"
            )
            == lookup_keys
        )
        overlaps = np.bincount(pair_ids[is_present], minlength=len(templates))
        is_match = overlaps >= self._needed[templates]
        return (
            candidate_blocks[is_match],
            templates[is_match],
            (overlaps / self._sizes[templates])[is_match],
        )

    def _candidates(
        self, blocks: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positions, sizes = get_run_positions(blocks)
        n_remaining = sizes - positions
        # Prefix filter: a token past the prefix cannot be the first common token for any template.
        probes = np.flatnonzero(n_remaining >= self._needed.min())
        probe_indices, postings = expand_ranges(
            self._posting_bounds[tokens[probes]],
            np.diff(self._posting_bounds)[tokens[probes]],
        )
        probes = probes[probe_indices]
        # Length filter: the block must have at least as many tokens as the required overlap.
        is_long_enough = sizes[probes] >= self._needed[self._posted_templates[postings]]
        probes = probes[is_long_enough]
        postings = postings[is_long_enough]
        # Positional filter: the overlap so far plus the shorter remaining suffix must reach the required overlap.
        pairs = blocks[probes] * len(self._sizes) + self._posted_templates[postings]
        order = np.argsort(pairs, kind="stable")
        pairs = pairs[order]
        probes = probes[order]
        postings = postings[order]
        max_overlaps = get_run_positions(pairs)[0] + np.minimum(
            n_remaining[probes], self._posted_rest[postings]
        )
        pruned_pairs = pairs[
            max_overlaps < self._needed[self._posted_templates[postings]]
        ]
        return np.divmod(np.setdiff1d(pairs, pruned_pairs), len(self._sizes))
