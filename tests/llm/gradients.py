"""Check analytic gradients against finite differences."""

from collections.abc import Callable

import numpy as np
import pytest


def assert_gradient(
    loss_fn: Callable[[], float], params: np.ndarray, gradient: np.ndarray
) -> None:
    """Assert that `gradient` matches a central-difference estimate.

    `loss_fn` must read `params`, which is perturbed in place.
    """
    numerical_gradient = np.empty(params.shape)
    epsilon = 1e-5
    for index in np.ndindex(params.shape):
        original = params[index]
        params[index] = original + epsilon
        loss_plus = loss_fn()
        params[index] = original - epsilon
        numerical_gradient[index] = (loss_plus - loss_fn()) / (2 * epsilon)
        params[index] = original
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)
