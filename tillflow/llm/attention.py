"""One block of causal self-attention and a feed-forward layer, each with a residual connection.

`inputs` holds embedding indices with shape (window, position). With a single head, the key
projection can be fused into the query projection, and the value projection can be applied after
the weighted sum. Order is encoded as a learned relative position bias. Logits for the next token's
class are computed from the block's `states` and from the attention output gated by the position's
own embedding, then added to the log of a `prior`.

Activations, including `states`, have shape (feature, position) because NumPy is slow on many short
rows.
"""

from __future__ import annotations

import numpy as np

from tillflow.llm.optimizer import (
    Weights,
    random_weights,
    row_sums,
    scale_rows,
    scatter_add_rows,
)

OUTPUT_LAYER = ("output", "gated_output")
# Keeps exp() within float32 range, even for the sum of two clipped exponents.
_EXPONENT_LIMIT = 30
_EXPANSION = 2
# BLAS multiplies small matrices directly but copies larger ones first.
_POSITIONS_PER_CHUNK = 2_048


def initial_weights(
    n_inputs: int, n_classes: int, window: int, d_model: int, seed: int
) -> Weights:
    """Initialize weights that attend mostly to nearby positions and leave the prior unchanged."""
    d_ff = _EXPANSION * d_model
    shapes = {
        "embedding": (n_inputs, d_model),
        "query": (d_model, d_model),
        "expand": (d_model, d_ff),
    }
    random_init = random_weights(shapes, seed)
    return {
        "embedding": random_init["embedding"] * d_model**0.5 / 2,
        "query": random_init["query"] / d_model**0.5,
        "distance": -np.log1p(np.arange(window, dtype=np.float32)) / 2,
        "value": np.eye(d_model, dtype=np.float32),
        "expand": random_init["expand"],
        "contract": np.zeros((d_ff, d_model), np.float32),
        "output": np.zeros((d_model, n_classes), np.float32),
        "gated_output": np.zeros((d_model, n_classes), np.float32),
    }


def _clip_exponents(exponents: np.ndarray) -> np.ndarray:
    if -_EXPONENT_LIMIT <= exponents.min() and exponents.max() <= _EXPONENT_LIMIT:
        return exponents
    return np.clip(exponents, -_EXPONENT_LIMIT, _EXPONENT_LIMIT, out=exponents)


def _column_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", left, right)


def _chunk_slices(n_positions: int) -> list[slice]:
    starts = range(0, n_positions, _POSITIONS_PER_CHUNK)
    return [slice(start, start + _POSITIONS_PER_CHUNK) for start in starts]


def _by_window(values: np.ndarray, n_windows: int) -> np.ndarray:
    """View (feature, position) values as (window, feature, position in window)."""
    return values.reshape(len(values), n_windows, -1).swapaxes(0, 1)


def _by_position(values: np.ndarray, n_windows: int) -> np.ndarray:
    """Copy (feature, position) values into shape (window, position in window, feature)."""
    return np.ascontiguousarray(values.T).reshape(n_windows, -1, len(values))


def _matmul_per_window(matrices: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Multiply each window's matrix by that window's columns of (feature, position) values."""
    n_windows, n_rows, _ = matrices.shape
    products = np.empty((n_rows, values.shape[1]), values.dtype)
    np.matmul(
        matrices, _by_window(values, n_windows), out=_by_window(products, n_windows)
    )
    return products


class ForwardPass:
    """A forward pass predicting the next class at the last `n_queries` positions of each window.

    `prior` holds one row of class probabilities per embedding row, unless `prior_rows` gives the
    row index for each query position.
    """

    def __init__(
        self,
        weights: Weights,
        prior: np.ndarray,
        inputs: np.ndarray,
        n_queries: int,
        prior_rows: np.ndarray | None = None,
    ) -> None:
        self._weights, self._inputs = weights, inputs
        self._seen = weights["embedding"].take(inputs, axis=0)
        n_windows, window, d_model = self._seen.shape
        self._own = self._seen[:, -n_queries:].transpose(2, 0, 1).reshape(d_model, -1)
        self._queries = weights["query"].T @ self._own

        self._distances = (
            np.arange(window - n_queries, window) - np.arange(window)[:, None]
        )
        position_bias = _clip_exponents(weights["distance"][self._distances])
        scores = _clip_exponents(_matmul_per_window(self._seen, self._queries)).reshape(
            window, -1, n_queries
        )
        scores += np.where(self._distances >= 0, position_bias, -np.inf)[
            :, None
        ].repeat(n_windows, 1)
        self._heed = np.exp(scores, out=scores).reshape(window, -1)
        self._scale = 1 / self._heed.sum(axis=0)
        self._attended = _matmul_per_window(self._seen.mT, self._heed)
        self._attended *= self._scale

        residual = weights["value"].T @ self._attended
        residual += self._own
        self._norm = 1 / np.sqrt(
            _column_dot_products(residual, residual) / d_model + 1e-5
        )
        self._normed = residual * self._norm
        self._inner = weights["expand"].T @ self._normed
        np.maximum(self._inner, 0, out=self._inner)
        self._read = np.empty((2 * d_model, residual.shape[1]), residual.dtype)
        self.states = np.matmul(
            weights["contract"].T, self._inner, out=self._read[:d_model]
        )
        self.states += residual

        np.multiply(self._attended, self._own, out=self._read[d_model:])
        self._output = np.concatenate([weights[name] for name in OUTPUT_LAYER])
        logits = np.empty((residual.shape[1], self._output.shape[1]), residual.dtype)
        for chunk in _chunk_slices(len(logits)):
            np.matmul(self._read.T[chunk], self._output, out=logits[chunk])
        self._odds = np.exp(_clip_exponents(logits), out=logits)
        prior_rows = inputs[:, -n_queries:] if prior_rows is None else prior_rows
        self._odds *= prior.take(prior_rows.ravel(), axis=0)
        self._total = row_sums(self._odds)

    def _cells(self, targets: np.ndarray) -> np.ndarray:
        return np.arange(0, self._odds.size, self._odds.shape[1]) + targets.ravel()

    def probabilities(self, targets: np.ndarray) -> np.ndarray:
        """Return the probability of each target class; `targets` has shape (window, n_queries)."""
        return (self._odds.take(self._cells(targets)) / self._total).reshape(
            targets.shape
        )

    def gradients(
        self,
        targets: np.ndarray,
        loss_mask: np.ndarray,
        deep: bool = True,
        d_states: np.ndarray | float = 0.0,
        used: tuple[np.ndarray, np.ndarray] | None = None,
    ) -> Weights:
        """Compute gradients of the cross-entropy loss, summed over the positions in `loss_mask`.

        If `deep` is false, only the `OUTPUT_LAYER` gradients are returned. `d_states` is the
        gradient of any auxiliary loss with respect to `states`. Pass the `unique_row_indices` of
        the inputs as `used` to restrict the embedding gradient to those rows.
        """
        weights, (n_windows, _, d_model) = self._weights, self._seen.shape
        d_logits = scale_rows(self._odds, loss_mask.ravel() / self._total)
        d_logits.ravel()[self._cells(targets)] -= loss_mask.ravel()
        output_grads = dict(
            zip(OUTPUT_LAYER, (self._read @ d_logits).reshape(2, d_model, -1))
        )
        if not deep:
            return output_grads

        d_readout = np.empty_like(self._read)
        output_weights = np.asfortranarray(self._output)
        for chunk in _chunk_slices(len(d_logits)):
            np.matmul(output_weights, d_logits[chunk].T, out=d_readout[:, chunk])
        d_readout[:d_model] += d_states
        d_states = d_readout[:d_model]
        d_gated = d_readout[d_model:]
        # Free intermediates early so the next allocation reuses memory still in the CPU cache.
        del d_logits
        d_inner = weights["contract"] @ d_states
        d_inner *= self._inner > 0
        d_residual = weights["expand"] @ d_inner
        d_residual -= self._normed * (
            _column_dot_products(d_residual, self._normed) / d_model
        )
        d_residual *= self._norm
        d_residual += d_states
        feed_forward_grads = {
            "expand": self._normed @ d_inner.T,
            "contract": self._inner @ d_states.T,
        }
        del d_inner

        d_weighted_sums = weights["value"] @ d_residual
        d_weighted_sums += d_gated * self._own
        d_weighted_sums *= self._scale
        d_scores = _matmul_per_window(self._seen, d_weighted_sums)
        d_scores -= _column_dot_products(d_weighted_sums, self._attended)
        d_scores *= self._heed
        d_queries = _matmul_per_window(self._seen.mT, d_scores)
        d_query_embeds = weights["query"] @ d_queries
        d_query_embeds += d_residual
        d_query_embeds += d_gated * self._attended
        d_embeds = _by_window(self._heed, n_windows) @ _by_position(
            d_weighted_sums, n_windows
        )
        d_embeds += _by_window(d_scores, n_windows) @ _by_position(
            self._queries, n_windows
        )
        d_embeds[:, -targets.shape[1] :] += _by_position(d_query_embeds, n_windows)

        rows, indices = used or (weights["embedding"], self._inputs)
        d_position_bias = np.ones(n_windows, d_query_embeds.dtype) @ d_scores.reshape(
            -1, *targets.shape
        )
        return (
            output_grads
            | feed_forward_grads
            | {
                "embedding": scatter_add_rows(
                    d_embeds.reshape(indices.size, -1), indices.ravel(), len(rows)
                ),
                "query": self._own @ d_queries.T,
                "value": self._attended @ d_residual.T,
                "distance": np.bincount(
                    abs(self._distances).ravel(), d_position_bias.ravel()
                ),
            }
        )
