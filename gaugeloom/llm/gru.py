"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a sequence.

Input batches are byte matrices of shape (time steps, sequences). Per-gate arrays have the gate axis
first, in the order reset, update, candidate.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from gaugeloom.llm.arrays import find_run_starts


class _ForwardCache(NamedTuple):
    """Forward-pass activations for one direction. ``states`` begins with the initial zero state."""

    states: np.ndarray
    gates: list[np.ndarray]
    recalled: list[np.ndarray]


class BiGru:
    """A GRU with ``hidden_size`` units per direction and a softmax over ``n_classes`` at every time step."""

    def __init__(
        self,
        n_classes: int,
        hidden_size: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ):
        # The byte embedding, input weights and gate bias are folded into a lookup table with one row per byte.
        self.inputs = rng.normal(0, 0.3, (2, 3, 256, hidden_size)).astype(dtype)
        self.recurrent = rng.normal(
            0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size)
        ).astype(dtype)
        self.outputs = rng.normal(
            0, hidden_size**-0.5, (2, n_classes, hidden_size)
        ).astype(dtype)
        self.bias = np.zeros((n_classes, 1), dtype)

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameter arrays."""
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def probabilities(self, batch: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (time steps, classes, sequences)."""
        return self._softmax(self._run(0, batch), self._run(1, batch[::-1]))

    def loss_and_gradients(
        self, batch: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the cross-entropy loss and gradients, given one label per sequence and one weight per byte."""
        caches = self._run(0, batch, keep=True), self._run(1, batch[::-1], keep=True)
        grad_logits = self._softmax(*caches)
        sequence_ids = np.arange(len(labels))
        loss = -float(
            (weights * np.log(grad_logits[:, labels, sequence_ids] + 1e-30)).sum()
        )
        grad_logits[:, labels, sequence_ids] -= 1
        grad_logits *= weights[:, None]
        forward = self._backpropagate(0, batch, caches[0], grad_logits)
        backward = self._backpropagate(1, batch[::-1], caches[1], grad_logits[::-1])
        return loss, [
            *map(np.stack, zip(forward, backward)),
            grad_logits.sum(axis=(0, 2))[:, None],
        ]

    def _run(
        self, direction: int, batch: np.ndarray, keep: bool = False
    ) -> _ForwardCache:
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        cache = _ForwardCache(
            np.empty((len(batch) + 1, batch.shape[1], inputs.shape[2]), inputs.dtype),
            [],
            [],
        )
        cache.states[0] = 0
        for step_bytes, state, next_state in zip(batch, cache.states, cache.states[1:]):
            gates = inputs.take(step_bytes, axis=1)
            hidden_proj = state @ recurrent
            sigmoid_gates, candidate = gates[:2], gates[2]
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which is faster.
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += sigmoid_gates[0] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(state, candidate, out=next_state)
            next_state *= sigmoid_gates[1]
            next_state += candidate
            if keep:
                cache.gates.append(gates)
                cache.recalled.append(hidden_proj[2])
        return cache

    def _softmax(self, forward: _ForwardCache, backward: _ForwardCache) -> np.ndarray:
        scores = self.outputs[0] @ forward.states[1:].mT
        scores += self.outputs[1] @ backward.states[:0:-1].mT
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def _backpropagate(
        self,
        direction: int,
        batch: np.ndarray,
        cache: _ForwardCache,
        grad_logits: np.ndarray,
    ) -> list[np.ndarray]:
        """Backpropagate through time and return one direction's input, recurrent and output weight gradients."""
        grad_outputs = grad_logits.mT @ self.outputs[direction]
        recurrent = self.recurrent[direction]
        grad_inputs = np.empty((3, *grad_outputs.shape), grad_outputs.dtype)
        grad_hidden_proj = np.empty_like(grad_inputs)
        grad_state = 0
        for step in reversed(range(len(batch))):
            reset, update, candidate = cache.gates[step]
            grad_state = grad_state + grad_outputs[step]
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_inputs[0, step] = (
                grad_candidate * cache.recalled[step] * 2 * reset * (1 - reset)
            )
            grad_inputs[1, step] = (
                grad_state
                * (cache.states[step] - candidate)
                * 2
                * update
                * (1 - update)
            )
            grad_inputs[2, step] = grad_candidate
            grad_hidden_proj[:2, step], grad_hidden_proj[2, step] = (
                grad_inputs[:2, step],
                grad_candidate * reset,
            )
            grad_state = grad_state * update + (
                grad_hidden_proj[:, step] @ recurrent.mT
            ).sum(axis=0)
        order = np.argsort(batch, axis=None, kind="stable")
        run_starts = find_run_starts(batch.take(order))
        grad_table = np.zeros_like(self.inputs[direction])
        sorted_grads = grad_inputs.reshape(3, batch.size, -1).take(order, axis=1)
        grad_table[:, batch.take(order[run_starts])] = np.add.reduceat(
            sorted_grads, run_starts, axis=1
        )
        return [
            grad_table,
            (cache.states[:-1].mT @ grad_hidden_proj).sum(axis=1),
            (grad_logits @ cache.states[1:]).sum(axis=0),
        ]
