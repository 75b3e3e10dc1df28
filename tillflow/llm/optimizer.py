"""Gradient descent optimizers and helpers for the small numpy networks."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]

_MOMENTUM, _SMOOTHING = 0.9, 0.99


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def row_sums(values: np.ndarray) -> np.ndarray:
    """Sum each row with a matrix-vector product, which is faster than `sum` for short rows."""
    return values @ np.ones(values.shape[1], values.dtype)


def expand_row_factors(factors: np.ndarray, template: np.ndarray) -> np.ndarray:
    """Repeat each factor to the width of `template`. Faster than broadcasting for short rows."""
    width = template.shape[1]
    return factors.astype(template.dtype, copy=False).repeat(width).reshape(-1, width)


def scale_rows(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply each row by its factor."""
    scaled = expand_row_factors(factors, values)
    scaled *= values
    return scaled


def scatter_add_rows(
    values: np.ndarray, indices: np.ndarray, n_rows: int
) -> np.ndarray:
    """Scatter-add the rows of `values` into a zero matrix at the given row `indices`."""
    sums = np.zeros((n_rows, values.shape[1]), values.dtype)
    # Viewing column pairs as complex numbers adds two columns in a single pass.
    dtype = (
        values.dtype
        if values.shape[1] % 2
        else np.result_type(values.dtype, np.complex64)
    )
    for total, column in zip(
        sums.view(dtype).T, np.ascontiguousarray(values).view(dtype).T
    ):
        np.add.at(total, indices, column)
    return sums


def random_weights(shapes: dict[str, tuple[int, ...]], seed: int) -> Weights:
    """Sample normal weights with std 1/sqrt(last axis size). Single-column biases start at 0."""
    rng = np.random.default_rng(seed)
    return {
        name: rng.normal(0, (shape[-1] > 1) / np.sqrt(shape[-1]), shape).astype(
            np.float32
        )
        for name, shape in shapes.items()
    }


class Adam:
    """Adam (Kingma and Ba, 2015). Updates a copy of `weights`, stored as views of a flat vector."""

    def __init__(self, weights: Weights) -> None:
        self.vector = flatten(weights)
        self.weights = unflatten(self.vector, weights)
        self._mean, self._square = np.zeros_like(self.vector), np.zeros_like(
            self.vector
        )
        self._steps = 0

    def step(self, gradients: Weights, rate: float) -> None:
        gradient = flatten({name: gradients[name] for name in self.weights})
        self._steps += 1
        self._mean += (1 - _MOMENTUM) * (gradient - self._mean)
        self._square += (1 - _SMOOTHING) * (gradient * gradient - self._square)
        bias_correction = (1 - _SMOOTHING**self._steps) ** 0.5 / (
            1 - _MOMENTUM**self._steps
        )
        self.vector -= (
            rate * bias_correction * self._mean / (np.sqrt(self._square) + 1e-8)
        )


class RowAdagrad:
    """Sparse row-wise Adagrad (Duchi, Hazan and Singer, 2011). Updates a copy of `table`."""

    def __init__(self, table: np.ndarray) -> None:
        self.table = table.copy()
        self._squares = np.ones(len(table), table.dtype)

    def step(self, indices: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        squares = (
            self._squares.take(indices)
            + row_sums(gradient * gradient) / gradient.shape[1]
        )
        self._squares[indices] = squares
        updated_rows = self.table.take(indices, axis=0)
        updated_rows -= scale_rows(gradient, rate / np.sqrt(squares))
        # View each row as a single element so it is written in one copy.
        row_dtype = np.dtype((np.void, self.table.strides[0]))
        self.table.view(row_dtype).put(indices, updated_rows.view(row_dtype))


def unique_row_indices(
    indices: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique row indices and the inverse mapping, like `np.unique`."""
    mask_blocks = np.zeros(-(-n_rows // 8), np.uint64)
    inverse = np.empty(n_rows, np.intp)
    mask_blocks.view(bool)[:n_rows][indices.ravel()] = True
    # The mask is sparse, so scan it in blocks of eight flags first.
    nonzero_blocks = np.flatnonzero(mask_blocks > 0)
    offsets = np.flatnonzero(mask_blocks.take(nonzero_blocks).view(bool))
    unique_indices = nonzero_blocks.take(offsets >> 3) * 8 + (offsets & 7)
    inverse[unique_indices] = np.arange(len(unique_indices))
    return unique_indices, inverse.take(indices)


def flatten(weights: Weights) -> np.ndarray:
    return np.concatenate(
        [array.ravel() for array in weights.values()], dtype=np.float32
    )


def unflatten(vector: np.ndarray, template: Weights) -> Weights:
    parts = np.split(vector, np.cumsum([array.size for array in template.values()]))
    return {
        name: part.reshape(template[name].shape) for name, part in zip(template, parts)
    }
