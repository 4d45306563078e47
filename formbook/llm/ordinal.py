"""Cumulative-link models (McCullagh, 1980): P(grade > k) = sigmoid(x . weights - threshold k)."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_STEPS = 300
_LBFGS_HISTORY_SIZE = 10


class SparseRows(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `weights`."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> "SparseRows":
        """Return the transpose of the matrix."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


def exceedance_probability(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability that a grade exceeds a threshold."""
    return np.exp(-np.logaddexp(0, thresholds - scores))


def fit_ordinal(
    features: SparseRows, levels: np.ndarray, prior_stds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return MAP estimates of the weights and ascending thresholds. Levels 0, 1, ... must all occur.

    Each weight has a zero-mean normal prior with its own standard deviation. The thresholds are
    parameterised as the first threshold and the logarithms of the gaps, which keeps them ordered.
    """
    n_weights = len(prior_stds)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_threshold = params[n_weights]
        log_gaps = params[n_weights + 1 :]
        return (
            params[:n_weights] * prior_stds,
            np.append(first_threshold, np.exp(log_gaps)).cumsum(),
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        scores = features.times(weights)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        p_at_least = exceedance_probability(scores, cutpoints[levels])
        p_above = exceedance_probability(scores, cutpoints[levels + 1])
        # P(level) = p_at_least * (1 - p_above) * (1 - exp(-gap)), numerically stable in the tails.
        gaps = np.diff(thresholds)
        counts = np.bincount(levels)[1:-1]
        logit_below = cutpoints[levels] - scores
        logit_above = scores - cutpoints[levels + 1]
        loss = (np.logaddexp(0, logit_below) + np.logaddexp(0, logit_above)).sum()
        loss += params[:n_weights] @ params[:n_weights] / 2 - counts @ np.log(
            -np.expm1(-gaps)
        )
        weight_grad = (
            features.transposed().times(p_at_least + p_above - 1) * prior_stds
            + params[:n_weights]
        )
        threshold_grad = (
            np.bincount(levels, 1 - p_at_least)[1:] - np.bincount(levels, p_above)[:-1]
        )
        grad_suffix_sums = threshold_grad[::-1].cumsum()[::-1]
        gap_grad = grad_suffix_sums[1:] + counts * np.exp(-gaps) / np.expm1(-gaps)
        return loss, np.concatenate(
            [weight_grad, grad_suffix_sums[:1], gap_grad * gaps]
        )

    empirical_cdf = np.bincount(levels).cumsum()[:-1] / len(levels)
    base_logits = np.log(empirical_cdf / (1 - empirical_cdf))
    initial_params = np.concatenate(
        [np.zeros(n_weights), base_logits[:1], np.log(np.diff(base_logits))]
    )
    return unpack_params(_minimise(loss_and_gradient, initial_params))


def _minimise(objective: Callable, params: np.ndarray) -> np.ndarray:
    """Minimise `objective` using L-BFGS with a backtracking line search."""
    (loss, gradient), history = objective(params), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        step = _quasi_newton_step(gradient, history)
        step /= max(1, np.abs(step).max())
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if loss - trial[0] <= 1e-8 * loss:
            break
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _quasi_newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    step, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ step / (param_delta @ grad_delta))
        step = step - alphas[-1] * grad_delta
    if history:
        param_delta, grad_delta = history[-1]
        step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
    for param_delta, grad_delta in history:
        step = (
            step
            + (alphas.pop() - grad_delta @ step / (param_delta @ grad_delta))
            * param_delta
        )
    return step
