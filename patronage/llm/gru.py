"""A NumPy gated recurrent unit (GRU) network over symbols, with a class-factored softmax.

Symbol ``s`` is member ``s % width`` of class ``s // width``. Its probability is P(class) * P(member | class), which
takes two small softmaxes instead of one large one. Sequences are processed in parallel as the lanes of a batch,
which form the last axis of every hidden state.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from patronage.llm.texts import run_starts

_MOST_TRAINING_LANES, _LEAST_UPDATES = 256, 64
_SCORING_LANES, _SCORED_AT_ONCE = 512, 8192


class NetworkShape(NamedTuple):
    """The hidden state size, number of classes, and number of symbols per class."""

    hidden: int = 16
    classes: int = 32
    width: int = 32

    @property
    def symbols(self) -> int:
        """The vocabulary size, which is also the id of the start-of-sequence symbol."""
        return self.classes * self.width


class GRUNetwork:
    """A GRU whose parameters are named views of one flat ``weights`` vector, which defaults to zeros."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray | None = None):
        hidden_size, num_classes, class_size = self.shape = shape
        gate_size = 3 * hidden_size
        num_features = hidden_size + 1
        layout = [
            (shape.symbols + 1, gate_size),
            (gate_size, hidden_size),
            (num_classes, num_features),
            (num_classes, class_size, num_features),
        ]
        ends = np.cumsum([math.prod(dims) for dims in layout])
        self.weights = (
            np.zeros(ends[-1], np.float32)
            if weights is None
            else weights.astype(np.float32)
        )
        views = map(np.reshape, np.split(self.weights, ends), layout)
        # The last column of each output matrix is its bias.
        self.inputs, self.recurrent, self.to_class, self.to_member = views

    @classmethod
    def untrained(
        cls, shape: NetworkShape, frequencies: np.ndarray, seed: int = 0
    ) -> Self:
        """Initialise a network that predicts the unigram distribution of ``frequencies``, regardless of context."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        network.inputs[:] = rng.normal(0, 0.3, network.inputs.shape)
        network.recurrent[:] = rng.normal(
            0, 0.5 / math.sqrt(shape.hidden), network.recurrent.shape
        )
        # Spread the update gate biases so that units start with a range of short and long memories.
        network.inputs[:, : shape.hidden] += np.linspace(-1, 3, shape.hidden)
        freq_table = np.maximum(frequencies, 1e-6).reshape(shape.classes, shape.width)
        network.to_class[:, -1] = np.log(freq_table.sum(axis=1) / freq_table.sum())
        network.to_member[:, :, -1] = np.log(
            freq_table / freq_table.sum(axis=1, keepdims=True)
        )
        return network

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each full sequence, carrying its hidden state across windows."""
        input_ids = self._previous(symbols, lengths)
        starts = np.cumsum(lengths) - lengths
        totals = np.zeros(len(lengths))
        by_length = np.argsort(-lengths)
        for batch_start in range(0, len(lengths), _SCORING_LANES):
            lanes = by_length[batch_start : batch_start + _SCORING_LANES]
            offset = 0
            state = np.zeros((self.shape.hidden, len(lanes)), np.float32)
            while len(lanes := lanes[lengths[lanes] > offset]):
                steps = np.arange(
                    offset,
                    min(offset + _SCORED_AT_ONCE // len(lanes), lengths[lanes[0]]),
                )[:, None]
                positions = starts[lanes] + np.minimum(steps, lengths[lanes] - 1)
                states, _ = self._unroll(input_ids[positions], state[:, : len(lanes)])
                log_probs, _ = self._predict(states, symbols[positions].ravel())
                totals[lanes] += log_probs.reshape(positions.shape).sum(
                    axis=0, where=steps < lengths[lanes], dtype=float
                )
                state, offset = states[:, -1], offset + len(steps)
        return totals

    def gradients(
        self, symbols: np.ndarray, lengths: np.ndarray, window: int
    ) -> Iterator[np.ndarray]:
        """Yield the gradient of each window's mean loss, using the weights current at that iteration.

        Sequences are concatenated and split into lanes. Backpropagation through time is truncated: the hidden state
        carries over from the previous window, but gradients stop at the window's first step.
        """
        num_lanes = min(
            len(symbols) // (window * _LEAST_UPDATES) + 1, _MOST_TRAINING_LANES
        )
        arrays = (
            self._previous(symbols, lengths),
            symbols,
            np.ones(len(symbols), bool),
        )
        input_ids, targets, mask = (
            np.pad(x, (0, -len(x) % num_lanes)).reshape(num_lanes, -1).T for x in arrays
        )
        state = np.zeros((self.shape.hidden, num_lanes), np.float32)
        for start in range(0, len(targets), window):
            steps = slice(start, start + window)
            gradient = GRUNetwork(self.shape)
            states, cache = self._unroll(input_ids[steps], state)
            loss_weights = mask[steps].ravel() / np.float32(window * num_lanes)
            _, d_states = self._predict(
                states, targets[steps].ravel(), gradient, loss_weights
            )
            self._propagate(input_ids[steps], cache, d_states, gradient)
            state = states[:, -1]
            yield gradient.weights

    def _previous(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        input_ids = np.roll(symbols, 1)
        input_ids[np.cumsum(lengths) - lengths] = self.shape.symbols
        return input_ids

    def _unroll(
        self, input_ids: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, list[tuple]]:
        """Run the forward pass on inputs (step, lane). Return states (unit, step, lane) and a backpropagation cache."""
        hidden_size, cache = self.shape.hidden, []
        states = np.empty((hidden_size, *input_ids.shape), np.float32)
        for step, carry_mask in enumerate(
            (input_ids != self.shape.symbols).astype(np.float32)
        ):
            state = state * carry_mask
            input_proj = self.inputs.take(input_ids[step], axis=0).T
            hidden_proj = self.recurrent @ state
            gates = 0.5 + 0.5 * np.tanh(
                0.5 * (hidden_proj[:-hidden_size] + input_proj[:-hidden_size])
            )
            update = gates[:hidden_size]
            reset = gates[hidden_size:]
            candidate = np.tanh(
                reset * hidden_proj[-hidden_size:] + input_proj[-hidden_size:]
            )
            cache.append(
                (
                    carry_mask,
                    state,
                    update,
                    reset,
                    hidden_proj[-hidden_size:],
                    candidate,
                )
            )
            states[:, step] = state = candidate + update * (state - candidate)
        return states, cache

    def _propagate(
        self,
        input_ids: np.ndarray,
        cache: list[tuple],
        d_states: np.ndarray,
        gradient: Self,
    ) -> None:
        d_inputs = np.empty((*input_ids.shape, 3 * self.shape.hidden), np.float32)
        d_next = 0
        for step, (
            carry_mask,
            state,
            update,
            reset,
            hidden_proj,
            candidate,
        ) in reversed(list(enumerate(cache))):
            d_state = d_states[:, step] + d_next
            d_candidate = d_state * (1 - update)
            d_preactivation = d_candidate * (1 - candidate * candidate)
            d_update = d_candidate * update * (state - candidate)
            d_hidden_proj = d_preactivation * reset
            d_gates = np.concatenate(
                [d_update, d_hidden_proj * hidden_proj * (1 - reset), d_preactivation]
            )
            d_inputs[step] = d_gates.T
            d_gates[-len(state) :] = d_hidden_proj
            gradient.recurrent += d_gates @ state.T
            d_next = (d_state * update + self.recurrent.T @ d_gates) * carry_mask
        flat_indices = input_ids.astype(np.int64)[:, :, None] * d_inputs.shape[
            2
        ] + np.arange(d_inputs.shape[2])
        np.add.at(gradient.inputs.ravel(), flat_indices.ravel(), d_inputs.ravel())

    def _predict(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        gradient: Self | None = None,
        loss_weights: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log-probabilities. Given ``gradient``, accumulate into it and also return state gradients."""
        order = np.argsort(targets, kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = indices = np.arange(len(order))
        classes, members = np.divmod(targets[order], self.shape.width)
        features = np.ones((len(states) + 1, len(order)), np.float32)
        states.reshape(len(states), -1).take(
            order, axis=1, out=features[:-1], mode="clip"
        )
        spans = [
            (classes[start], slice(start, end))
            for start, end in pairwise([*run_starts(classes), len(order)])
        ]
        class_probs = _softmax(self.to_class @ features)
        member_probs = _softmax(
            np.hstack(
                [
                    self.to_member[class_id] @ features[:, span]
                    for class_id, span in spans
                ]
            )
        )
        log_probs = (
            np.log(class_probs[classes, indices])
            + np.log(member_probs[members, indices])
        )[inverse_order]
        if gradient is None:
            return log_probs, None

        for d_logits, labels in ((class_probs, classes), (member_probs, members)):
            d_logits[labels, indices] -= 1
            d_logits *= loss_weights[order]
        gradient.to_class += class_probs @ features.T
        d_features = self.to_class.T @ class_probs
        for class_id, span in spans:
            gradient.to_member[class_id] += member_probs[:, span] @ features[:, span].T
            d_features[:, span] += self.to_member[class_id].T @ member_probs[:, span]
        return log_probs, d_features[:-1].take(inverse_order, axis=1).reshape(
            states.shape
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=0)
    np.exp(np.maximum(logits, -40, out=logits), out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits
