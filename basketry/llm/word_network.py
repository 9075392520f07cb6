"""Language model network: a GRU with a class-factored softmax (Goodman).

Symbols are numbered by descending frequency and split into contiguous classes. A symbol's
probability is P(class) * P(symbol | class), so no step evaluates the full vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np

from basketry.llm.arrays import get_parent_indices, sum_sequences
from basketry.llm.recurrent import (
    Adam,
    Gru,
    Weights,
    sample_gaussian,
    exponentiate_logits,
    compute_embedding_gradient,
)

STATES_PER_WINDOW = 16_384
# Small enough for the logits to fit in the CPU cache.
STATES_PER_SOFTMAX = 1_024


@dataclass(frozen=True)
class WordNetwork:
    """Next-symbol prediction network. The last embedding is the start-of-document token.

    Both output layers produce base-2 logits and store their bias in the last column.
    """

    weights: Weights
    class_bounds: np.ndarray

    @classmethod
    def untrained(cls, counts: np.ndarray, size: int, classes: int) -> WordNetwork:
        """Initialize a network to the unigram distribution of ``counts``, which must be positive."""
        rng = np.random.default_rng(0)
        sqrt_counts = np.sqrt(counts)
        class_ids = (
            (np.cumsum(sqrt_counts) - sqrt_counts) / sqrt_counts.sum() * classes
        ).astype(int)
        bounds = np.flatnonzero(np.diff(class_ids, prepend=-1, append=classes))

        def init_output_layer(totals: np.ndarray) -> np.ndarray:
            matrix = sample_gaussian(rng, (len(totals), size + 1), 0.1)
            matrix[:, -1] = np.log2(totals)
            return matrix

        weights = {
            "embedding": sample_gaussian(rng, (len(counts) + 1, size), 0.1),
            "gru": Gru.initial_matrix(rng, size, size),
            "class": init_output_layer(sum_sequences(counts, bounds)),
            "symbol": init_output_layer(counts),
        }
        return cls(weights, bounds)

    def flattened(self) -> np.ndarray:
        return np.concatenate([weight.ravel() for weight in self.weights.values()])

    def with_weights(self, flat_weights: np.ndarray) -> WordNetwork:
        ends = np.cumsum([weight.size for weight in self.weights.values()])
        parts = zip(
            self.weights.items(), np.split(flat_weights.astype(np.float32), ends[:-1])
        )
        weights = {key: part.reshape(weight.shape) for (key, weight), part in parts}
        return WordNetwork(weights, self.class_bounds)

    def log_probabilities(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each symbol's natural log probability given the earlier ones in its document."""
        gru = Gru(self.weights["gru"])
        inputs = self._inputs(symbols, bounds)
        longest_first = np.argsort(-np.diff(bounds), kind="stable")
        starts = bounds[longest_first]
        lengths = np.diff(bounds)[longest_first]
        batch_sizes = (-lengths).searchsorted(-np.arange(lengths[0]))
        log_probs = np.empty(len(symbols))
        state = gru.zero_state(len(starts))
        positions, states, num_buffered = [], [], 0
        for step, batch_size in enumerate(batch_sizes.tolist()):
            positions.append(starts[:batch_size] + step)
            embedded = self.weights["embedding"].take(inputs[positions[-1]], axis=0)
            state = gru.step(embedded, state[:, :batch_size])
            states.append(state)
            num_buffered += batch_size
            # Batch the softmax over a window of steps; the hidden state carries into the next window.
            if num_buffered >= STATES_PER_WINDOW or step + 1 == lengths[0]:
                window = np.concatenate(positions)
                log_probs[window] = self._log_likelihoods(
                    _stack_states_with_bias(states), symbols[window]
                )
                positions, states, num_buffered = [], [], 0
        return log_probs

    def train(
        self,
        symbols: np.ndarray,
        bounds: np.ndarray,
        batch_size: int,
        window: int,
        learning_rate: float,
    ) -> None:
        """Run one epoch of truncated backpropagation over ``batch_size`` parallel symbol streams."""

        def batchify(stream: np.ndarray) -> np.ndarray:
            return np.resize(
                stream, (batch_size, -(-len(stream) // batch_size))
            ).T.copy()

        inputs = batchify(self._inputs(symbols, bounds))
        targets = batchify(symbols)
        optimizer = Adam(self.weights)
        state = Gru(self.weights["gru"]).zero_state(batch_size)
        for start in range(0, len(inputs), window):
            steps = slice(start, start + window)
            gradients, state = self.gradients(inputs[steps], targets[steps], state)
            optimizer.descend(gradients, learning_rate)

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of one window's mean loss and the hidden state for the next window."""
        gru = Gru(self.weights["gru"])
        embedding = self.weights["embedding"]
        carry_mask = inputs != len(embedding) - 1
        states = gru.run(embedding.take(inputs, axis=0), state, carry_mask, record=True)
        columns = _stack_states_with_bias(states)
        symbols = targets.ravel()
        gradients = {
            layer: np.zeros_like(self.weights[layer]) for layer in ("class", "symbol")
        }

        def backpropagate(
            layer: str, rows: slice, hidden: np.ndarray, labels: np.ndarray
        ):
            matrix = self.weights[layer][rows]
            d_logits = exponentiate_logits(matrix @ hidden)
            d_logits *= 1 / d_logits.sum(axis=0)
            d_logits.ravel()[_to_flat_indices(labels)] -= 1
            gradients[layer][rows] += d_logits @ hidden.T
            return matrix[:, :-1].T @ d_logits

        d_states = self._through_both_layers(backpropagate, columns, symbols)
        d_states = d_states.reshape(-1, *inputs.shape).swapaxes(0, 1)
        d_inputs, gradients["gru"] = gru.backpropagate(d_states)
        gradients["embedding"] = compute_embedding_gradient(embedding, inputs, d_inputs)
        for gradient in gradients.values():
            gradient *= math.log(2) / len(symbols)
        return gradients, states[-1]

    def _inputs(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        inputs = np.roll(symbols, 1)
        inputs[bounds[:-1]] = self.class_bounds[-1]
        return inputs

    def _log_likelihoods(self, columns: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        def compute_log2_probs(
            layer: str, rows: slice, hidden: np.ndarray, labels: np.ndarray
        ):
            logits = self.weights[layer][rows] @ hidden
            logits -= logits.max(axis=0)
            return logits.take(_to_flat_indices(labels)) - np.log2(
                np.exp2(logits, out=logits).sum(axis=0)
            )

        return math.log(2) * self._through_both_layers(
            compute_log2_probs, columns, symbols
        )

    def _through_both_layers(
        self,
        softmax_fn: Callable[..., np.ndarray],
        columns: np.ndarray,
        symbols: np.ndarray,
    ) -> np.ndarray:
        """Apply ``softmax_fn`` to the class and symbol layers and sum the results per column.

        It receives a layer name, a slice of candidate rows, a batch of columns and their labels.
        """
        class_sizes = np.diff(self.class_bounds)
        classes = get_parent_indices(class_sizes).astype(np.uint16)[symbols]
        batches = _iter_slices(
            [*range(0, len(symbols), STATES_PER_SOFTMAX), len(symbols)]
        )
        class_outputs = [
            softmax_fn("class", slice(None), columns[:, batch], classes[batch])
            for batch in batches
        ]
        total = np.hstack(class_outputs)

        # Skip singleton classes (the most frequent symbols), whose within-class term is zero.
        non_singleton = np.flatnonzero(class_sizes[classes] > 1)
        order = non_singleton[np.argsort(classes[non_singleton], kind="stable")]
        columns, labels = columns.take(order, axis=1), symbols[order]
        batch_bounds = (
            classes[order].searchsorted(np.arange(len(self.class_bounds))).tolist()
        )
        symbol_outputs = [
            softmax_fn("symbol", rows, columns[:, batch], labels[batch] - rows.start)
            for rows, batch in zip(
                _iter_slices(self.class_bounds.tolist()), _iter_slices(batch_bounds)
            )
            if batch.stop > batch.start
        ]
        positions = np.full(len(symbols), len(order))
        positions[order] = np.arange(len(order))
        total += np.hstack([*symbol_outputs, np.zeros_like(total[..., :1])]).take(
            positions, axis=-1
        )
        return total


def _iter_slices(bounds: list[int]) -> Iterator[slice]:
    return starmap(slice, pairwise(bounds))


def _to_flat_indices(rows: np.ndarray) -> np.ndarray:
    """Convert one row index per column to indices into the flattened matrix."""
    return rows.astype(np.intp) * len(rows) + np.arange(len(rows))


def _stack_states_with_bias(states: Sequence[np.ndarray]) -> np.ndarray:
    """Stack the hidden states of several steps as columns and append a row of ones for the bias."""
    columns = np.ones(
        (len(states[0]) + 1, sum(state.shape[1] for state in states)), states[0].dtype
    )
    np.concatenate(states, axis=1, out=columns[:-1])
    return columns
