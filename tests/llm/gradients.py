"""Helpers for checking backpropagation gradients against finite differences."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pytest

from basketry.llm.recurrent import Weights


def randomize_in_double_precision(weights: Weights) -> None:
    rng = np.random.default_rng(1)
    weights.update(
        {name: rng.normal(0, 0.5, param.shape) for name, param in weights.items()}
    )


def assert_gradients_match_numerical(
    gradients: Weights, weights: Weights, loss_fn: Callable[[], float]
) -> None:
    assert gradients.keys() == weights.keys()
    for name, param in weights.items():
        numerical_grad = np.zeros(param.shape)
        for index in np.ndindex(param.shape):
            param[index] += 1e-6
            loss_plus = loss_fn()
            param[index] -= 2e-6
            numerical_grad[index] = (loss_plus - loss_fn()) / 2e-6
            param[index] += 1e-6
        assert gradients[name] == pytest.approx(numerical_grad, abs=1e-6), name
