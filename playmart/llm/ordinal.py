"""Cumulative-link (proportional odds) regression on sparse features (McCullagh, 1980).

A single weight vector scores each row, and P(grade >= k) = sigmoid(score - thresholds[k - 1]).
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with `count` rows, in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)

    def column_sums(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], num_columns
        )


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade >= k) for each score, for k from 0 to the highest grade plus one."""
    return 0.5 + 0.5 * np.tanh((scores[:, None] - [-np.inf, *thresholds, np.inf]) / 2)


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search; `objective` returns the loss and its gradient."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - grad_delta @ direction / (param_delta @ grad_delta)
            ) * param_delta
        while (
            not (trial := objective(params + direction))[0]
            <= loss + 1e-4 * gradient @ direction
        ):
            direction /= 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        params, improvement, (loss, gradient) = (
            params + direction,
            loss - trial[0],
            trial,
        )
        if improvement < 1e-7:
            break
    return params


def fit_cumulative_link(
    features: SparseRows, labels: np.ndarray, prior_stddevs: np.ndarray, max_iter: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return MAP estimates of the weights and thresholds. `labels` must cover every integer from 0 to their maximum.

    Each weight has a normal prior with its standard deviation in `prior_stddevs`. The thresholds are parameterised as
    the first threshold followed by the logarithms of the gaps, so they are always in order.
    """
    num_features = len(prior_stddevs)
    num_thresholds = labels.max()
    rows = np.arange(len(labels))

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:num_features] * prior_stddevs, np.append(
            params[num_features], np.exp(params[num_features + 1 :].clip(max=50))
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, gaps = unpack(params)
        tail_probs = tail_probabilities(features.times(weights), np.cumsum(gaps))
        p_at_least = tail_probs[rows, labels]
        p_above = tail_probs[rows, labels + 1]
        likelihood = np.maximum(p_at_least - p_above, 1e-15)
        grad_lower = p_at_least * (1 - p_at_least) / likelihood
        grad_upper = -p_above * (1 - p_above) / likelihood
        grad_thresholds = (
            np.bincount(labels, grad_lower)[1:] + np.bincount(labels, grad_upper)[:-1]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(1, gaps[1:])
        grad_weights = params[:num_features] - prior_stddevs * features.column_sums(
            grad_lower + grad_upper, num_features
        )
        loss = (
            params[:num_features] @ params[:num_features] / 2 - np.log(likelihood).sum()
        )
        return loss / len(labels), np.append(grad_weights, grad_gaps) / len(labels)

    weights, gaps = unpack(
        _minimise(objective, np.zeros(num_features + num_thresholds), max_iter)
    )
    return weights, np.cumsum(gaps)
