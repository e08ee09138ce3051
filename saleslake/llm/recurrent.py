"""A NumPy gated recurrent unit (GRU) network over symbols, for use inside Spark tasks.

The GRU follows Cho et al. (2014). The output is a class-factored softmax as in Goodman (2001): it
predicts the next symbol's class, then its index within that class. Symbol s belongs to class
``s // class_size``, so a step costs two small softmaxes instead of one over the full vocabulary.

Arrays have one column per stream or token, which keeps each gate contiguous in memory.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from saleslake.llm.batches import sizes_to_offsets, parent_indices_and_positions

# Terminates every text. As an input, it starts the next text from a zero hidden state.
EOS_ID = 0

# Number of tokens per output batch, chosen so that the outputs fit in the CPU cache.
_OUTPUT_BATCH = 8192


@dataclass(frozen=True)
class NetworkShape:
    embedding: int = 12
    hidden: int = 16
    n_classes: int = 32
    class_size: int = 40

    @property
    def n_symbols(self) -> int:
        return self.n_classes * self.class_size

    @property
    def n_parameters(self) -> int:
        return sum(map(math.prod, self.layout()))

    def layout(self) -> list[tuple[int, ...]]:
        """Return the parameter array shapes. The extra last column, where present, holds biases."""
        return [
            (self.n_symbols, self.embedding),
            (3 * self.hidden, self.embedding + 1),
            (3 * self.hidden, self.hidden),
            (self.n_classes, self.hidden + 1),
            (self.n_classes, self.class_size, self.hidden + 1),
        ]


class Network:
    """GRU parameters or their gradients, exposed as named views into one flat vector."""

    def __init__(self, shape: NetworkShape, vector: np.ndarray):
        self.shape, self.vector = shape, vector
        parts = np.split(
            vector, np.cumsum([math.prod(dims) for dims in shape.layout()])[:-1]
        )
        (
            self.embeddings,
            self.from_input,
            self.from_state,
            self.to_class,
            self.to_member,
        ) = map(np.reshape, parts, shape.layout())

    @classmethod
    def untrained(cls, shape: NetworkShape, symbol_weights: np.ndarray) -> "Network":
        """Initialize a network that predicts symbols in proportion to their weights for any input."""
        network = cls(shape, np.zeros(shape.n_parameters, np.float32))
        rng = np.random.default_rng(0)
        for weights in (network.embeddings, network.from_input, network.from_state):
            weights[:] = rng.normal(0, 0.2, weights.shape)
        # Initialize the update gate biases for memory timescales from two to over fifty steps.
        network.from_input[: shape.hidden, -1] = np.linspace(0, -4, shape.hidden)
        weights_by_class = np.maximum(symbol_weights, 1e-9).reshape(
            shape.n_classes, shape.class_size
        )
        network.to_class[:, -1] = np.log(
            weights_by_class.sum(axis=1) / weights_by_class.sum()
        )
        network.to_member[:, :, -1] = np.log(
            weights_by_class / weights_by_class.sum(axis=1, keepdims=True)
        )
        return network

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each of the texts concatenated in ``symbols``.

        Texts are batched longest first, so the active ones occupy the leading columns of the hidden
        state. The state carries over between windows of time steps.
        """
        text_idx, step = parent_indices_and_positions(lengths)
        column = np.argsort(np.argsort(-lengths, kind="stable"))
        step_starts = sizes_to_offsets(np.bincount(step))
        time_major_order = np.empty(len(symbols), np.int64)
        time_major_order[step_starts[step] + column[text_idx]] = np.arange(len(symbols))
        inputs = np.roll(symbols, 1)[time_major_order]
        targets = symbols[time_major_order]

        state = np.zeros((self.shape.hidden, len(lengths)), self.vector.dtype)
        log_probs = np.empty(len(symbols))
        window_starts = np.flatnonzero(
            np.diff(step_starts[:-1] // _OUTPUT_BATCH, prepend=-1)
        )
        for first_step, end_step in pairwise([*window_starts, len(step_starts) - 1]):
            window = slice(step_starts[first_step], step_starts[end_step])
            input_proj = self.from_input @ self._embedded(inputs[window]).T
            states = []
            for start, stop in pairwise(
                (step_starts[first_step : end_step + 1] - window.start).tolist()
            ):
                state = self._step(input_proj[:, start:stop], state[:, : stop - start])[
                    0
                ]
                states.append(state)
            log_probs[window] = self._outputs(np.hstack(states).T, targets[window])[0]
        return np.bincount(text_idx[time_major_order], log_probs, len(lengths))

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run truncated backpropagation over one window of shape (steps, streams).

        Returns the gradient of the window's negative log likelihood and the final hidden state.
        """
        hidden_size = self.shape.hidden
        gradient = Network(self.shape, np.zeros_like(self.vector))
        embedded = self._embedded(inputs.ravel()).reshape(*inputs.shape, -1)
        non_eos_mask = (inputs != EOS_ID).astype(self.vector.dtype)
        step_cache, states = [], []
        for step_input, step_mask in zip(embedded, non_eos_mask, strict=True):
            prev_state = state * step_mask
            state, *activations = self._step(self.from_input @ step_input.T, prev_state)
            step_cache.append((prev_state, *activations))
            states.append(state)
        d_states = self._outputs(np.hstack(states).T, targets.ravel(), gradient)[1]
        d_states = d_states.reshape(*inputs.shape, hidden_size)

        d_state, d_embedded = 0, []
        for step in reversed(range(len(step_cache))):
            prev_state, gates, hidden_proj, candidate = step_cache[step]
            d_state = d_state + np.ascontiguousarray(d_states[step].T)
            d_candidate = d_state * gates[:hidden_size]
            d_candidate_preact = d_candidate * (1 - candidate * candidate)
            d_update = d_state * (candidate - prev_state)
            d_preacts = np.vstack(
                [d_update, d_candidate_preact * hidden_proj, d_candidate_preact]
            )
            d_preacts[: 2 * hidden_size] *= gates * (1 - gates)
            gradient.from_input += d_preacts @ embedded[step]
            d_embedded.append(self.from_input[:, :-1].T @ d_preacts)
            d_preacts[2 * hidden_size :] *= gates[hidden_size:]
            gradient.from_state += d_preacts @ prev_state.T
            d_state = (
                d_state - d_candidate + self.from_state.T @ d_preacts
            ) * non_eos_mask[step]
        reversed_inputs = inputs[::-1].ravel().astype(np.intp)
        for dim, d_component in enumerate(np.hstack(d_embedded)):
            gradient.embeddings[:, dim] = np.bincount(
                reversed_inputs, d_component, self.shape.n_symbols
            )
        return gradient.vector, state

    def _embedded(self, symbols: np.ndarray) -> np.ndarray:
        return _append_bias_column(self.embeddings).take(symbols, axis=0)

    def _step(
        self, input_proj: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the next state, the update and reset gates, and other values for backpropagation."""
        hidden_size = self.shape.hidden
        hidden_proj = self.from_state @ state
        gates = 0.5 + 0.5 * np.tanh(
            0.5 * (input_proj[: 2 * hidden_size] + hidden_proj[: 2 * hidden_size])
        )
        candidate = np.tanh(
            input_proj[2 * hidden_size :]
            + gates[hidden_size:] * hidden_proj[2 * hidden_size :]
        )
        next_state = state + gates[:hidden_size] * (candidate - state)
        return next_state, gates, hidden_proj[2 * hidden_size :], candidate

    def _outputs(
        self, states: np.ndarray, targets: np.ndarray, gradient: "Network | None" = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the target log probabilities and, if ``gradient`` is given, the state gradients.

        Output layer gradients are accumulated into ``gradient`` in place.
        """
        classes, members = np.divmod(targets, self.shape.class_size)
        order = np.argsort(classes, kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        states = _append_bias_column(states).take(order, axis=0)
        class_slices = list(_class_slices(classes, self.shape.n_classes))

        class_logits = self.to_class @ states.T
        member_logits = np.hstack(
            [
                self.to_member[class_id] @ states[rows].T
                for class_id, rows in class_slices
            ]
        )
        log_probs = _softmax_loss(class_logits, classes[order]) + _softmax_loss(
            member_logits, members[order]
        )
        if gradient is None:
            return log_probs[inverse_order], None
        gradient.to_class += class_logits @ states
        d_states = class_logits.T @ self.to_class[:, :-1]
        for class_id, rows in class_slices:
            gradient.to_member[class_id] += member_logits[:, rows] @ states[rows]
            d_states[rows] += (
                member_logits[:, rows].T @ self.to_member[class_id, :, :-1]
            )
        return log_probs[inverse_order], d_states.take(inverse_order, axis=0)


class Trainer:
    """Trains a network in place using truncated backpropagation through time and Adam."""

    def __init__(self, network: Network, learning_rate: float, window: int):
        self.network = network
        self.learning_rate = learning_rate
        self.window = window
        self.mean, self.square = np.zeros((2, len(network.vector)), np.float32)
        self.updates = 0

    def learn(self, symbols: np.ndarray, n_streams: int) -> None:
        """Train for one epoch on concatenated texts, split into ``n_streams`` parallel streams."""
        n_steps = -(-len(symbols) // n_streams)
        inputs, targets = [
            np.resize(sequence, (n_streams, n_steps)).T.copy()
            for sequence in (np.roll(symbols, 1), symbols)
        ]
        state = np.zeros((self.network.shape.hidden, n_streams), np.float32)
        for start in range(0, n_steps, self.window):
            window = slice(start, start + self.window)
            gradient, state = self.network.gradient(
                inputs[window], targets[window], state
            )
            self._update(gradient / (self.window * n_streams))

    def _update(self, gradient: np.ndarray) -> None:
        gradient /= max(1.0, float(np.linalg.norm(gradient)))
        self.updates += 1
        self.mean += (gradient - self.mean) / min(self.updates, 10)
        self.square += (gradient * gradient - self.square) / min(self.updates, 100)
        self.network.vector -= (
            self.learning_rate * self.mean / (np.sqrt(self.square) + 1e-4)
        )


def _append_bias_column(matrix: np.ndarray) -> np.ndarray:
    augmented = np.ones((len(matrix), matrix.shape[1] + 1), matrix.dtype)
    augmented[:, :-1] = matrix
    return augmented


def _class_slices(classes: np.ndarray, n_classes: int) -> Iterator[tuple[int, slice]]:
    """Yield each non-empty class and its row slice after sorting by class."""
    bounds = sizes_to_offsets(np.bincount(classes, minlength=n_classes)).tolist()
    return (
        (class_id, slice(start, end))
        for class_id, (start, end) in enumerate(pairwise(bounds))
        if start < end
    )


def _softmax_loss(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each column's target log probability, overwriting ``logits`` with the loss gradient."""
    target_idx = targets, np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits[target_idx]
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    logits *= 1 / sum_exp
    logits[target_idx] -= 1
    return target_logits - np.log(sum_exp)
