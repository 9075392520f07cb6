"""The toxicity classifier network: a bidirectional GRU with attention pooling.

Each word embedding is concatenated with the pooled embeddings of the word's character n-grams, so
out-of-vocabulary words still carry signal. Attention pools a window's hidden states into one logit.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from basketry.llm.arrays import (
    lengths_to_bounds,
    get_parent_indices,
    ranges,
    sum_sequences,
)
from basketry.llm.recurrent import (
    Gru,
    Weights,
    sample_gaussian,
    exponentiate_logits,
    sigmoid,
    compute_embedding_gradient,
)

PADDING = -1
WINDOWS_PER_BATCH = 1024


class WordFeatures(NamedTuple):
    """Indices into the word and n-gram embedding tables for each distinct word."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_bounds: np.ndarray

    def of(self, windows: np.ndarray) -> tuple[WordFeatures, np.ndarray]:
        """Return the features of the words in ``windows``, and the windows reindexed to match."""
        used_ids = np.flatnonzero(np.bincount(windows[windows != PADDING]))
        ngram_counts = self.gram_bounds[used_ids + 1] - self.gram_bounds[used_ids]
        ngram_rows = self.gram_rows[ranges(self.gram_bounds[used_ids], ngram_counts)]
        reindexed = np.where(
            windows == PADDING, PADDING, used_ids.searchsorted(windows)
        )
        return (
            WordFeatures(
                self.word_rows[used_ids], ngram_rows, lengths_to_bounds(ngram_counts)
            ),
            reindexed,
        )


@dataclass(frozen=True)
class AttentionNetwork:
    """Scores windows, each a column of :class:`WordFeatures` indices padded with ``PADDING``."""

    weights: Weights

    @classmethod
    def untrained(
        cls, word_priors: np.ndarray, ngram_priors: np.ndarray, size: int
    ) -> AttentionNetwork:
        """Initialize a network with the prior scores as the first dimension of its embeddings."""
        rng = np.random.default_rng(0)
        weights = {
            "words": sample_gaussian(rng, (len(word_priors), size), 0.01),
            "grams": sample_gaussian(rng, (len(ngram_priors), size), 0.01),
            "forward": Gru.initial_matrix(rng, 2 * size, size),
            "backward": Gru.initial_matrix(rng, 2 * size, size),
            "attention": sample_gaussian(rng, (2 * size,), 0.1),
            "output": sample_gaussian(rng, (2 * size,), 0.1),
            "output.bias": np.zeros(1, np.float32),
        }
        weights["words"][:, 0], weights["grams"][:, 0] = word_priors, ngram_priors
        # Connect one hidden unit per direction to the prior scores, so that even the first updates
        # select the most informative window of a long document.
        for direction in ("forward", "backward"):
            weights[direction][2 * size, [0, size]] = 1
        weights["attention"][[0, size]] = weights["output"][[0, size]] = 2
        return cls(weights)

    def logits(self, features: WordFeatures, windows: np.ndarray) -> np.ndarray:
        embeddings = self._word_vectors(features)
        logits = np.empty(windows.shape[1])
        for start in range(0, len(logits), WINDOWS_PER_BATCH):
            batch = slice(start, start + WINDOWS_PER_BATCH)
            logits[batch] = self._run(embeddings, windows[:, batch], record=False)[0]
        return logits

    def gradients(
        self, features: WordFeatures, windows: np.ndarray, targets: np.ndarray
    ) -> Weights:
        """Compute gradients of the mean cross-entropy against the windows' target probabilities."""
        embeddings = self._word_vectors(features)
        logits, backpropagate = self._run(embeddings, windows, record=True)
        d_logits = (sigmoid(logits) - targets) / len(targets)
        d_inputs, gradients = backpropagate(d_logits.astype(embeddings.dtype))
        d_words, d_pooled_ngrams = np.hsplit(
            compute_embedding_gradient(embeddings, windows, d_inputs), 2
        )
        ngram_counts = np.diff(features.gram_bounds)
        d_ngrams = (d_pooled_ngrams * _compute_pooling_weights(ngram_counts))[
            get_parent_indices(ngram_counts)
        ]
        return gradients | {
            "words": compute_embedding_gradient(
                self.weights["words"], features.word_rows, d_words
            ),
            "grams": compute_embedding_gradient(
                self.weights["grams"], features.gram_rows, d_ngrams
            ),
        }

    def _word_vectors(self, features: WordFeatures) -> np.ndarray:
        ngram_sums = sum_sequences(
            self.weights["grams"].take(features.gram_rows, axis=0), features.gram_bounds
        )
        pooled_ngrams = ngram_sums * _compute_pooling_weights(
            np.diff(features.gram_bounds)
        )
        return np.hstack(
            [self.weights["words"].take(features.word_rows, axis=0), pooled_ngrams]
        )

    def _run(
        self, embeddings: np.ndarray, windows: np.ndarray, record: bool
    ) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[np.ndarray, Weights]]]:
        """Return the windows' logits and a backward-pass function that requires ``record=True``."""
        query = self.weights["attention"]
        output = self.weights["output"]
        forward = Gru(self.weights["forward"])
        backward = Gru(self.weights["backward"])
        inputs = embeddings.take(windows, axis=0)
        is_word = windows != PADDING
        initial_state = forward.zero_state(windows.shape[1])
        # A reversed short window starts with padding, which must not affect the hidden state.
        backward_mask = np.roll(is_word[::-1], 1, axis=0)
        forward_states = forward.run(inputs, initial_state, is_word, record)
        backward_states = backward.run(
            inputs[::-1], initial_state, backward_mask, record
        )[::-1]
        states = np.concatenate([forward_states, backward_states], axis=1)
        attention_weights = exponentiate_logits(
            np.where(is_word, query / math.log(2) @ states, -np.inf)
        )
        attention_weights /= attention_weights.sum(axis=0)
        word_logits = output @ states
        pooled_logits = (attention_weights * word_logits).sum(axis=0)

        def backpropagate(d_logits: np.ndarray) -> tuple[np.ndarray, Weights]:
            d_word_logits = attention_weights * d_logits
            d_scores = d_word_logits * (word_logits - pooled_logits)
            d_states = (
                output[:, None] * d_word_logits[:, None]
                + query[:, None] * d_scores[:, None]
            )
            d_forward_inputs, d_forward_weights = forward.backpropagate(
                d_states[:, : forward.size]
            )
            d_backward_inputs, d_backward_weights = backward.backpropagate(
                d_states[::-1, forward.size :]
            )
            gradients = {
                "forward": d_forward_weights,
                "backward": d_backward_weights,
                "attention": np.einsum("tsw,tw->s", states, d_scores),
                "output": np.einsum("tsw,tw->s", states, d_word_logits),
                "output.bias": d_logits.sum(keepdims=True),
            }
            return d_forward_inputs + d_backward_inputs[::-1], gradients

        return pooled_logits + self.weights["output.bias"], backpropagate


def _compute_pooling_weights(ngram_counts: np.ndarray) -> np.ndarray:
    return (np.maximum(ngram_counts, 1) ** -0.5).astype(np.float32)[:, None]
