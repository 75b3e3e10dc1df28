"""A bidirectional GRU (Cho et al., 2014) with attention pooling that outputs one logit per window.

Inputs have shape (step, window, feature). `mask` has shape (step, window) and is false for padding.
Hidden states have shape (unit, window), so each gate is one contiguous block.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillflow.llm.optimizer import Weights, random_weights, sigmoid

_DIRECTIONS = {"ahead": slice(None), "back": slice(None, None, -1)}


class _StepCache(NamedTuple):
    before: np.ndarray
    reset: np.ndarray
    keep: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    after: np.ndarray


def init_weights(input_size: int, hidden_size: int, seed: int) -> Weights:
    shapes = {
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
        "output_bias": (1,),
    }
    for direction in _DIRECTIONS:
        shapes[f"{direction}_input"] = (3 * hidden_size, input_size)
        shapes[f"{direction}_state"] = (3 * hidden_size, hidden_size)
        shapes[f"{direction}_bias"] = (3 * hidden_size, 1)
    return random_weights(shapes, seed)


def _forward_direction(
    weights: Weights, direction: str, inputs: np.ndarray
) -> list[_StepCache]:
    hidden_size = weights[f"{direction}_state"].shape[1]
    state = np.zeros((hidden_size, inputs.shape[1]), inputs.dtype)
    steps = []
    for features in inputs:
        input_proj = (
            weights[f"{direction}_input"] @ features.T + weights[f"{direction}_bias"]
        )
        state_proj = weights[f"{direction}_state"] @ state
        gates = sigmoid(input_proj[:-hidden_size] + state_proj[:-hidden_size])
        reset = gates[:hidden_size]
        update = gates[hidden_size:]
        recurrent_term = state_proj[-hidden_size:]
        candidate = np.tanh(input_proj[-hidden_size:] + reset * recurrent_term)
        next_state = candidate + update * (state - candidate)
        steps.append(
            _StepCache(state, reset, update, recurrent_term, candidate, next_state)
        )
        state = next_state
    return steps


def _backprop_direction(
    weights: Weights,
    direction: str,
    inputs: np.ndarray,
    steps: list[_StepCache],
    d_states: np.ndarray,
) -> tuple[Weights, np.ndarray]:
    """Run backpropagation through time for one direction."""
    d_input_proj, d_state_proj, d_state = [], [], 0
    for step, d_output in zip(reversed(steps), d_states[::-1]):
        d_state = d_state + d_output
        d_candidate = d_state * (1 - step.keep) * (1 - step.proposal**2)
        d_update = d_state * (step.before - step.proposal) * step.keep * (1 - step.keep)
        d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
        d_input_proj.append(np.concatenate([d_reset, d_update, d_candidate]))
        d_state_proj.append(
            np.concatenate([d_reset, d_update, d_candidate * step.reset])
        )
        d_state = (
            d_state * step.keep + weights[f"{direction}_state"].T @ d_state_proj[-1]
        )
    d_input_proj = np.stack(d_input_proj[::-1])
    d_state_proj = np.stack(d_state_proj[::-1])
    gradients = {
        f"{direction}_input": (d_input_proj @ inputs).sum(axis=0),
        f"{direction}_state": (
            d_state_proj @ np.stack([step.before for step in steps]).mT
        ).sum(axis=0),
        f"{direction}_bias": d_input_proj.sum(axis=(0, 2))[:, None],
    }
    return gradients, d_input_proj.mT @ weights[f"{direction}_input"]


class ForwardPass:
    """A forward pass over a batch of windows that caches activations for backpropagation."""

    def __init__(self, weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> None:
        self._weights, self._inputs = weights, inputs
        self._steps = {
            d: _forward_direction(weights, d, inputs[order])
            for d, order in _DIRECTIONS.items()
        }
        direction_states = [
            np.stack([step.after for step in self._steps[direction][order]])
            for direction, order in _DIRECTIONS.items()
        ]
        self._states = np.concatenate(direction_states, axis=1)
        attention_scores = np.where(mask, weights["attention"] @ self._states, -np.inf)
        exp_scores = np.exp(attention_scores - attention_scores.max(axis=0))
        self._shares = exp_scores / exp_scores.sum(axis=0)
        self._votes = weights["output"] @ self._states
        self._pooled = (self._shares * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def gradients(self, labels: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Return gradients of the summed logistic loss with respect to the weights and inputs."""
        weights = self._weights
        d_logits = sigmoid(self.logits) - labels
        d_step_logits = d_logits * self._shares
        d_attention_scores = d_step_logits * (self._votes - self._pooled)
        gradients = {
            "attention": np.einsum("sw,suw->u", d_attention_scores, self._states),
            "output": np.einsum("sw,suw->u", d_step_logits, self._states),
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_states = d_step_logits[:, None] * weights["output"][:, None]
        d_states += d_attention_scores[:, None] * weights["attention"][:, None]
        d_inputs = np.zeros_like(self._inputs)
        for (direction, order), d_direction_states in zip(
            _DIRECTIONS.items(), np.split(d_states, 2, axis=1)
        ):
            direction_gradients, d_direction_inputs = _backprop_direction(
                weights,
                direction,
                self._inputs[order],
                self._steps[direction],
                d_direction_states[order],
            )
            gradients |= direction_gradients
            d_inputs += d_direction_inputs[order]
        return gradients, d_inputs
