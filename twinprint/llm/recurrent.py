"""A gated recurrent unit (GRU) network for next-symbol prediction, with a class-factored softmax.

Symbols are numbered so that each class is a range, and P(symbol) = P(class) * P(symbol | class).
A prediction then costs about twice the square root of the vocabulary size (Goodman, 2001).

Arrays store features in rows and parallel sequences in columns, so that every gate is a contiguous
block.
"""

import math
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from twinprint.llm.gradients import Adam, sigmoid, tanh
from twinprint.llm.words import Runs

# Maximum number of sequences per batch, and approximate maximum number of symbols per window.
# Neither is a power of two, which would cause cache conflict misses between array rows.
MAX_STREAMS = 400
WINDOW_SYMBOLS = 6000

# Target minimum number of updates per pass. The number of streams is limited accordingly.
MIN_UPDATES = 100


class Layers(NamedTuple):
    """Views of a flat parameter vector. The last column of an output layer is its bias."""

    inputs: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    symbols: np.ndarray


@dataclass(frozen=True)
class Network:
    """A GRU language model.

    ``class_bounds`` partitions the symbols into classes, and ``end`` is the end-of-document symbol.
    """

    hidden: int
    class_bounds: np.ndarray
    end: int
    parameters: np.ndarray

    @classmethod
    def start(cls, counts: np.ndarray, end: int, hidden: int, seed: int) -> "Network":
        """Initialize a network to the unigram distribution of ``counts``, given in descending order."""
        mass = np.cumsum(np.sqrt(counts))
        thresholds = np.linspace(0, mass[-1], math.isqrt(len(counts)), endpoint=False)
        bounds = np.union1d(np.searchsorted(mass, thresholds), len(counts))
        size = sum(map(math.prod, _layer_shapes(hidden, bounds)))
        parameters = (
            np.random.default_rng(seed).normal(0, 0.05, size).astype(np.float32)
        )
        network = cls(hidden, bounds, end, parameters)
        layers = network.layers()
        layers.inputs[
            :hidden
        ] += 1.5  # Bias the update gates to retain most of the state initially.
        layers.classes[:, -1] = np.log(
            np.add.reduceat(counts, bounds[:-1]) / counts.sum()
        )
        layers.symbols[:, -1] = np.log(counts / counts.sum())
        return network

    def layers(self, flat: np.ndarray | None = None) -> Layers:
        shapes = _layer_shapes(self.hidden, self.class_bounds)
        ends = np.cumsum([math.prod(shape) for shape in shapes])
        parts = np.split(self.parameters if flat is None else flat, ends[:-1])
        return Layers(
            *(part.reshape(shape) for part, shape in zip(parts, shapes, strict=True))
        )

    def with_parameters(self, parameters: np.ndarray) -> "Network":
        return replace(self, parameters=np.array(parameters, np.float32))

    def log_likelihoods(self, documents: Runs) -> np.ndarray:
        """Return the natural log probability of each document, whose last symbol must be ``end``.

        Documents of similar length are batched and processed one window at a time. The hidden state
        carries over between windows, so every symbol is conditioned on all preceding symbols.
        """
        layers = self.layers()
        totals = np.zeros(len(documents.counts))
        longest_first = np.argsort(-documents.counts, kind="stable")
        for batch_start in range(0, len(totals), MAX_STREAMS):
            active = longest_first[batch_start : batch_start + MAX_STREAMS]
            state = np.zeros((self.hidden, len(active)), self.parameters.dtype)
            offset = 0
            while len(active):
                remaining = documents.counts[active] - offset
                steps = np.arange(
                    min(
                        WINDOW_SYMBOLS // len(remaining), remaining[len(remaining) // 2]
                    )
                )[:, None]
                indices = (
                    documents.starts[active] + offset + np.minimum(steps, remaining - 1)
                )
                states = self._unroll(layers, documents.values[indices - 1], state)
                log_probs = self._predict(
                    layers, states, documents.values[indices].ravel()
                )
                totals[active] += log_probs.reshape(indices.shape).sum(
                    0, float, where=steps < remaining
                )
                active = active[remaining > len(steps)]
                offset = offset + len(steps)
                state = states[:-1, -1, : len(active)]
        return totals

    def train(
        self, symbols: np.ndarray, optimizer: Adam, learning_rate: float, window: int
    ) -> None:
        """Run one pass of truncated backpropagation through time over concatenated documents.

        The text is split into parallel streams. The hidden state carries over along each stream,
        but gradients propagate only to the start of the current ``window``.
        """
        n_streams = int(np.clip(len(symbols) // (window * MIN_UPDATES), 4, MAX_STREAMS))
        shape = n_streams, math.ceil(len(symbols) / n_streams)
        inputs = np.resize(np.roll(symbols, 1), shape).T
        targets = np.resize(symbols, shape).T
        state = np.zeros((self.hidden, n_streams), self.parameters.dtype)
        for start in range(0, len(inputs), window):
            steps = slice(start, start + window)
            gradient, state = self.gradient(inputs[steps], targets[steps], state)
            optimizer.descend(gradient / (n_streams * window), learning_rate)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of one window's negative log-likelihood and the final hidden state."""
        flat_grad = np.zeros_like(self.parameters)
        size = self.hidden
        cache = []
        layers = self.layers()
        grads = self.layers(flat_grad)
        states = self._unroll(layers, inputs, state, cache)
        d_states = self._predict(layers, states, targets.ravel(), grads).reshape(
            states.shape
        )
        d_inputs = np.empty((3 * size, *inputs.shape), flat_grad.dtype)
        d_next = 0
        for step, (
            prev_state,
            gates,
            recurrent_term,
            candidate,
            state_mask,
        ) in reversed(list(enumerate(cache))):
            update = gates[:size]
            reset = gates[size:]
            d_state = d_states[:-1, step] + d_next
            d_direct = d_state * update
            d_candidate = (d_state - d_direct) * (1 - candidate * candidate)
            d_preact = np.concatenate(
                [
                    d_state * (prev_state - candidate),
                    d_candidate * recurrent_term,
                    d_candidate,
                ]
            )
            d_preact[: 2 * size] *= gates * (1 - gates)
            d_inputs[:, step] = d_preact
            d_preact[2 * size :] *= reset
            grads.recurrent[:] += d_preact @ prev_state.T
            d_next = (d_direct + layers.recurrent.T @ d_preact) * state_mask
        symbols = inputs.ravel().astype(np.intp)
        for grad, values in zip(grads.inputs, d_inputs, strict=True):
            grad[:] = np.bincount(symbols, values.ravel(), len(grad))
        return flat_grad, states[:-1, -1]

    def _unroll(
        self,
        layers: Layers,
        inputs: np.ndarray,
        state: np.ndarray,
        cache: list | None = None,
    ) -> np.ndarray:
        """Return the hidden state after each input, with a bias row of ones appended.

        The state is reset at document boundaries.
        """
        size = self.hidden
        states = np.ones((size + 1, *inputs.shape), state.dtype)
        for step, symbols in enumerate(inputs):
            state_mask = (symbols != self.end).astype(state.dtype)
            prev_state = state * state_mask
            input_proj = layers.inputs.take(symbols, axis=1)
            hidden_proj = layers.recurrent @ prev_state
            gates = sigmoid(input_proj[: 2 * size] + hidden_proj[: 2 * size])
            recurrent_term = hidden_proj[2 * size :]
            candidate = tanh(input_proj[2 * size :] + gates[size:] * recurrent_term)
            states[:-1, step] = state = candidate + gates[:size] * (
                prev_state - candidate
            )
            if cache is not None:
                cache.append((prev_state, gates, recurrent_term, candidate, state_mask))
        return states

    def _predict(
        self,
        layers: Layers,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Layers | None = None,
    ) -> np.ndarray:
        """Return each target's log probability.

        If ``grads`` is given, accumulate the output layers' gradients into it and return the loss
        gradient with respect to ``states`` instead.
        """
        order = np.argsort(targets, kind="stable")
        targets = targets[order]
        states = states.reshape(len(states), -1).take(order, axis=1)
        offsets = np.searchsorted(targets, self.class_bounds)
        classes = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        result = _softmax(layers.classes, states, classes, grads and grads.classes)
        for (low, high), (start, stop) in zip(
            pairwise(self.class_bounds), pairwise(offsets)
        ):
            if start < stop and low + 1 < high:
                result[..., start:stop] += _softmax(
                    layers.symbols[low:high],
                    states[:, start:stop],
                    targets[start:stop] - low,
                    grads and grads.symbols[low:high],
                )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return result.take(inverse_order, axis=-1)


def _layer_shapes(hidden: int, class_bounds: np.ndarray) -> list[tuple[int, int]]:
    n_symbols = int(class_bounds[-1])
    n_classes = len(class_bounds) - 1
    gate_dim = 3 * hidden
    return [
        (gate_dim, n_symbols),
        (gate_dim, hidden),
        (n_classes, hidden + 1),
        (n_symbols, hidden + 1),
    ]


def _softmax(
    weights: np.ndarray,
    states: np.ndarray,
    targets: np.ndarray,
    grad: np.ndarray | None,
) -> np.ndarray:
    logits = weights @ states
    columns = np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits[targets, columns]
    probs = np.exp(logits, out=logits)
    if grad is None:
        return target_logits - np.log(probs.sum(axis=0))
    probs *= 1 / probs.sum(axis=0)
    probs[targets, columns] -= 1
    grad += probs @ states.T
    return weights.T @ probs
