"""A gated recurrent unit (Cho et al.) with backpropagation, and the Adam optimizer.

Hidden states have one column per sequence, so that each gate is contiguous in memory.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]

ADAM_DECAYS = (0.9, 0.99)
ADAM_EPSILON = 1e-7


class Gru:
    """A GRU layer with one fused weight matrix, so each step is a single matrix multiplication.

    The columns correspond to the input, the hidden state and the bias. The rows produce the update
    gate, the reset gate, and the candidate's input and hidden state projections.
    """

    def __init__(self, matrix: np.ndarray):
        self.size = size = len(matrix) // 4
        self._state_rows = slice(-size - 1, -1)
        self._in_use = np.ones_like(matrix)
        self._in_use[2 * size : 3 * size, self._state_rows] = 0
        self._in_use[3 * size :, : -size - 1] = 0
        self._matrix = matrix * self._in_use
        self._tape: list[tuple[np.ndarray, ...]] = []

    @staticmethod
    def initial_matrix(
        rng: np.random.Generator, input_size: int, hidden_size: int
    ) -> np.ndarray:
        matrix = sample_gaussian(
            rng, (4 * hidden_size, input_size + hidden_size + 1), input_size**-0.5
        )
        matrix[: 2 * hidden_size] /= 2
        matrix[:, input_size:] /= 2
        # Initialize the update gate biases for timescales from a couple of steps to a few dozen.
        matrix[:, -1] = np.append(
            np.linspace(-0.5, 1.5, hidden_size), np.zeros(3 * hidden_size)
        )
        return matrix

    def zero_state(self, batch_size: int) -> np.ndarray:
        return np.zeros((self.size, batch_size), self._matrix.dtype)

    def step(self, inputs: np.ndarray, state: np.ndarray) -> np.ndarray:
        """Return the next hidden state. ``inputs`` has one row per sequence."""
        return self._step(inputs, state)[0]

    def run(
        self,
        inputs: np.ndarray,
        state: np.ndarray,
        carry_masks: np.ndarray,
        record: bool = False,
    ) -> np.ndarray:
        """Return the hidden state after each step, first resetting it where ``carry_masks`` is 0."""
        states, self._tape = np.empty((len(inputs), *state.shape), state.dtype), []
        for t, (step_inputs, carry_mask) in enumerate(
            zip(inputs, carry_masks.astype(state.dtype))
        ):
            state, *cache = self._step(step_inputs, state * carry_mask)
            states[t] = state
            if record:
                self._tape.append((carry_mask, *cache))
        return states

    def backpropagate(self, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input and weight gradients, truncating backpropagation to the recorded run."""
        d_state = 0
        d_matrix = np.zeros_like(self._matrix)
        d_inputs = []
        for d_output, (carry_mask, stacked, activations) in zip(
            d_states[::-1], self._tape[::-1]
        ):
            update, reset, candidate, hidden_proj = activations
            d_state = d_state + d_output
            d_preacts = np.empty_like(activations)
            d_carry = d_state * update
            np.multiply(d_state - d_carry, 1 - candidate * candidate, out=d_preacts[2])
            np.multiply(d_preacts[2], reset, out=d_preacts[3])
            np.multiply(
                d_carry, stacked[self._state_rows] - candidate, out=d_preacts[0]
            )
            np.multiply(d_preacts[3], hidden_proj, out=d_preacts[1])
            d_preacts[:2] *= 2 - 2 * activations[:2]
            d_matrix += (d_preacts @ stacked.T).reshape(d_matrix.shape)
            d_flat = d_preacts.reshape(len(d_matrix), -1)
            d_inputs.append(
                d_flat[: -self.size].T @ self._matrix[: -self.size, : -self.size - 1]
            )
            d_state = (
                d_carry + self._matrix[:, self._state_rows].T @ d_flat
            ) * carry_mask
        return np.array(d_inputs[::-1]), d_matrix * self._in_use

    def _step(self, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        stacked = np.empty((self._matrix.shape[1], len(inputs)), state.dtype)
        stacked[: -self.size - 1], stacked[self._state_rows], stacked[-1] = (
            inputs.T,
            state,
            1,
        )
        activations = self._matrix.reshape(4, self.size, -1) @ stacked
        gates, (update, reset, candidate, hidden_proj) = activations[:2], activations
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += reset * hidden_proj
        np.tanh(candidate, out=candidate)
        return candidate + update * (state - candidate), stacked, activations


class Adam:
    """Adam optimizer (Kingma and Ba). Updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            key: np.zeros((2, *param.shape), param.dtype)
            for key, param in weights.items()
        }

    def descend(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        beta1, beta2 = ADAM_DECAYS
        learning_rate *= (1 - beta2**self._steps) ** 0.5 / (1 - beta1**self._steps)
        for key, gradient in gradients.items():
            exp_avg, exp_avg_sq = self._moments[key]
            exp_avg += (1 - beta1) * (gradient - exp_avg)
            exp_avg_sq += (1 - beta2) * (gradient * gradient - exp_avg_sq)
            # Keep the moments from decaying into subnormal floats, which slow down arithmetic.
            exp_avg += ADAM_EPSILON**3
            exp_avg_sq += ADAM_EPSILON**3
            self._weights[key] -= (
                learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + ADAM_EPSILON)
            )


def sample_gaussian(
    rng: np.random.Generator, shape: tuple[int, ...], std: float
) -> np.ndarray:
    return rng.normal(0, std, shape).astype(np.float32)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def exponentiate_logits(logits: np.ndarray) -> np.ndarray:
    """Convert each column of base-2 logits to unnormalized softmax probabilities, in place."""
    logits -= logits.max(axis=0)
    return np.exp2(logits, out=logits)


def compute_embedding_gradient(
    table: np.ndarray, indices: np.ndarray, d_output: np.ndarray
) -> np.ndarray:
    """Compute the gradient of an embedding table from the gradient of ``table[indices]``."""
    gradient = np.zeros_like(table)
    embedding_dim = table.shape[1]
    flat_idx = indices.reshape(-1, 1).astype(np.intp) * embedding_dim + np.arange(
        embedding_dim
    )
    np.add.at(gradient.ravel(), flat_idx.ravel(), d_output.ravel())
    return gradient
