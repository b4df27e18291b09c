"""Ordinal regression with a cumulative logit link (McCullagh, 1980), on sparse features.

A shared weight vector scores each row, and increasing thresholds divide the scores into grades:
the probability of a given grade or higher is `sigmoid(score - threshold)`.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from creditloom.llm.arrays import sizes_to_offsets

MAX_ITERATIONS = 80
LBFGS_HISTORY_SIZE = 8
TOLERANCE = 1e-5

# Pseudocount, in rows, added to every feature to smooth its log ratio.
PRIOR_ROWS = 20


@dataclass(frozen=True)
class SparseRows:
    """Sparse rows stored as flat `columns` and `values`, with `sizes` entries per row (1 or more)."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        return np.add.reduceat(
            weights.take(self.columns) * self.values, sizes_to_offsets(self.sizes)[:-1]
        )

    def add_to(self, totals: np.ndarray, factors: np.ndarray) -> None:
        """Add each row, scaled by its factor, to `totals` in place."""
        np.add.at(totals, self.columns, np.repeat(factors, self.sizes) * self.values)


@dataclass(frozen=True)
class OrdinalModel:
    """Shared `weights`, the `grades` in ascending order, and a threshold for all but the lowest."""

    weights: np.ndarray
    grades: tuple[int, ...]
    thresholds: tuple[float, ...]


def fit_ordinal(
    blocks: Sequence[SparseRows], grades: np.ndarray, width: int, penalty: float
) -> OrdinalModel:
    """Fit the `grades` of all rows in `blocks` by maximum likelihood with a ridge `penalty`.

    Features whose presence discriminates between grades are penalised less (following Wang and
    Manning, 2012), so that a few informative words are not outweighed by many neutral ones.
    """
    classes, levels = np.unique(grades, return_inverse=True)
    if len(classes) < 2:
        return OrdinalModel(np.zeros(width), tuple(classes.tolist()), ())
    block_offsets = sizes_to_offsets([len(block.sizes) for block in blocks])[1:-1]
    scales = _compute_feature_log_ratios(
        blocks, np.split(levels, block_offsets), np.bincount(levels), width
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        raw_weights = params[:width]
        raw_thresholds = params[width:]
        weights = raw_weights * scales
        scores = np.concatenate([block.dot(weights) for block in blocks])
        loss, score_grad, threshold_grad = _negative_log_likelihood(
            scores, levels, _to_ordered_thresholds(raw_thresholds)
        )
        weight_grad = np.zeros(width)
        for block, factors in zip(blocks, np.split(score_grad, block_offsets)):
            block.add_to(weight_grad, factors)
        raw_threshold_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, _sigmoid(raw_thresholds[1:])
        )
        gradient = np.concatenate(
            [weight_grad * scales + penalty * raw_weights, raw_threshold_grad]
        )
        return loss + penalty / 2 * (raw_weights @ raw_weights), gradient

    solution = _minimise_lbfgs(loss_and_gradient, np.zeros(width + len(classes) - 1))
    thresholds = tuple(_to_ordered_thresholds(solution[width:]).tolist())
    return OrdinalModel(solution[:width] * scales, tuple(classes.tolist()), thresholds)


def _to_ordered_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Map unconstrained values to increasing thresholds: the first as is, then softplus gaps."""
    return np.cumsum(np.append(raw_thresholds[0], np.logaddexp(0, raw_thresholds[1:])))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _negative_log_likelihood(
    scores: np.ndarray, levels: np.ndarray, thresholds: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss and its gradients with respect to the scores and the thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    logit_below = edges[levels] - scores
    logit_above = scores - edges[levels + 1]
    gap_factor = np.maximum(-np.expm1(logit_below + logit_above), np.finfo(float).eps)
    loss = (
        np.logaddexp(0, logit_below) + np.logaddexp(0, logit_above) - np.log(gap_factor)
    )
    gap_grad = 1 / gap_factor - 1
    edge_grad = np.bincount(levels, _sigmoid(logit_below) + gap_grad, len(edges))
    edge_grad -= np.bincount(levels + 1, _sigmoid(logit_above) + gap_grad, len(edges))
    return loss.sum(), _sigmoid(logit_above) - _sigmoid(logit_below), edge_grad[1:-1]


def _compute_feature_log_ratios(
    blocks: Sequence[SparseRows],
    levels: Sequence[np.ndarray],
    class_counts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return each feature's largest log ratio of smoothed occurrence rates between two grades."""
    feature_counts = np.zeros((len(class_counts), width))
    for block, block_levels in zip(blocks, levels):
        np.add.at(
            feature_counts, (np.repeat(block_levels, block.sizes), block.columns), 1
        )
    return np.ptp(
        np.log(
            feature_counts / class_counts[:, None] + PRIOR_ROWS / class_counts.sum()
        ),
        axis=0,
    )


def _minimise_lbfgs(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
) -> np.ndarray:
    """Minimise the loss using limited-memory BFGS with a backtracking line search."""
    loss, gradient = loss_and_gradient(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        new_loss, new_gradient = loss_and_gradient(params + step)
        while new_loss > loss + 1e-4 * (gradient @ step):
            step /= 2
            new_loss, new_gradient = loss_and_gradient(params + step)
        if (grad_delta := new_gradient - gradient) @ step > 0:
            history.append((step, grad_delta))
        params = params + step
        improvement = loss - new_loss
        loss = new_loss
        gradient = new_gradient
        if improvement <= TOLERANCE * loss:
            break
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
