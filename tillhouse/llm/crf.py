"""Inference and training for a linear-chain conditional random field (CRF) with two tags: inside or outside a span.

A tag sequence ``y`` has the score ``sum(y[t] * emission[t]) + coupling * sum(y[t - 1] * y[t])``. With two tags, one
coupling weight is as expressive as a full transition matrix. Sequences are batched into a single chain: a token
with an emission score of ``-inf`` is always tagged outside, which makes the sequences on either side independent.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class Marginals(NamedTuple):
    """Per-token values of ``P(y[t] = 1)``, ``P(y[t - 1] = 1, y[t] = 1)`` and the contribution to log Z."""

    inside: np.ndarray
    continued: np.ndarray
    log_partition: np.ndarray


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute ``v[t] = (a[t] * v[t - 1] + b[t]) / (c[t] * v[t - 1] + 1)`` for all ``t``, with an initial value of 0.

    Two steps compose into one step of the same form, so this halves the chain recursively instead of looping over it.
    """
    if len(a) <= 1:
        return b
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    values = b.copy()
    values[odd] = _solve_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    prev_values = values[1:-1:2]
    values[2::2] = (a[2::2] * prev_values + b[2::2]) / (c[2::2] * prev_values + 1)
    return values


def forward_backward(emission: np.ndarray, coupling: float) -> Marginals:
    """Compute exact marginals. Messages are inside-to-outside odds, so they need no rescaling."""
    odds = np.exp(emission)
    transition = np.exp(coupling)
    ones = np.ones(len(emission))
    forward = _solve_recurrence(odds * transition, odds, ones)
    backward = _solve_recurrence(odds[::-1] * transition, odds[::-1], ones)[::-1]
    prev_odds = np.append(0.0, forward[:-1])
    next_odds = np.append(backward[1:], 0.0)
    posterior_odds = forward * (1 + transition * next_odds) / (1 + next_odds)
    inside = posterior_odds / (1 + posterior_odds)
    return Marginals(
        inside,
        inside * transition * prev_odds / (1 + transition * prev_odds),
        np.log1p(forward),
    )


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int = 60,
) -> np.ndarray:
    """Minimize a smooth convex function by L-BFGS with backtracking. ``objective`` returns its value and gradient."""
    x, (loss, gradient) = x0, objective(x0)
    history: deque = deque(maxlen=10)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        else:
            direction /= max(1.0, np.abs(gradient).max())
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while not (trial := objective(x + direction))[0] <= loss + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        history.append((direction, trial[1] - gradient))
        x, improvement, (loss, gradient) = x + direction, loss - trial[0], trial
        if improvement <= 1e-5 * max(1.0, loss):
            break
    return x


def fit(
    features: np.ndarray,
    tags: np.ndarray,
    sample_weight: np.ndarray,
    l2_penalty: np.ndarray,
) -> np.ndarray:
    """Maximize the regularized likelihood of ``tags``. Return the feature weights, followed by the bias and coupling.

    ``features`` has one row per template, holding each token's feature ID or -1. ``l2_penalty`` is the regularization
    strength for each weight. ``sample_weight`` is constant within a sequence, and 0 for its end-of-sequence token.
    """
    template_idx, token_idx = np.nonzero(features >= 0)
    feature_ids = features[template_idx, token_idx]
    tag_pairs = tags * np.append(0.0, tags[:-1])

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        emission = np.bincount(token_idx, weights[feature_ids], len(tags)) + weights[-2]
        inside, continued, log_partition = forward_backward(
            np.where(sample_weight > 0, emission, -np.inf), weights[-1]
        )
        loss = sample_weight @ (
            log_partition - tags * emission - tag_pairs * weights[-1]
        )
        residuals = sample_weight * (inside - tags)
        gradient = np.bincount(feature_ids, residuals[token_idx], len(weights)).astype(
            float
        )
        gradient[-2:] = residuals.sum(), sample_weight @ (continued - tag_pairs)
        return loss + l2_penalty @ weights**2 / 2, gradient + l2_penalty * weights

    initial_weights = np.zeros(len(l2_penalty))
    initial_weights[-2] = np.log((sample_weight @ tags + 1) / (sample_weight.sum() + 2))
    with np.errstate(over="ignore", invalid="ignore"):
        return minimize(objective, initial_weights)
