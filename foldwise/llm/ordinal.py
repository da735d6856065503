"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

A single weight vector scores each row, and ascending thresholds map scores to grade probabilities:
``P(grade >= g) = sigmoid(score - thresholds[g - 1])``.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from foldwise.llm.arrays import lengths_to_offsets

MAX_ITERATIONS = 2000
LBFGS_HISTORY_SIZE = 50
# Typical second derivative of a row's loss near the optimum, where most predictions are confident.
TYPICAL_CURVATURE = 0.005
# Convergence threshold on the relative decrease in loss per step.
TOLERANCE = 1e-6


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix of ``values``, with row ``offsets`` and column indices in ``features``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def from_lists(cls, features: pa.Array, values: pa.Array) -> "SparseRows":
        """Build a matrix from two Arrow list arrays with matching list lengths."""
        offsets = lengths_to_offsets(features.value_lengths().to_numpy())
        return cls(offsets, features.flatten().to_numpy(), values.flatten().to_numpy())

    @classmethod
    def stack(cls, matrices: list["SparseRows"]) -> "SparseRows":
        """Stack matrices vertically, preserving row order."""
        empty = np.zeros(0, np.int32)
        return cls(
            lengths_to_offsets(
                np.concatenate(
                    [empty, *(np.diff(matrix.offsets) for matrix in matrices)]
                )
            ),
            np.concatenate([empty, *(matrix.features for matrix in matrices)]),
            np.concatenate([empty, *(matrix.values for matrix in matrices)]),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a weight vector."""
        is_nonempty = np.diff(self.offsets) > 0
        products = np.zeros(len(is_nonempty))
        terms = weights.take(self.features) * self.values
        products[is_nonempty] = np.add.reduceat(terms, self.offsets[:-1][is_nonempty])
        return products

    def column_sums(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        """Return the sum of each column, weighted by ``row_weights``."""
        terms = np.repeat(row_weights, np.diff(self.offsets)) * self.values
        return np.bincount(self.features, terms, n_features)

    def where(self, mask: np.ndarray) -> "SparseRows":
        """Filter the stored entries by a boolean mask, preserving the number of rows."""
        return SparseRows(
            lengths_to_offsets(mask)[self.offsets],
            self.features[mask],
            self.values[mask],
        )


def tail_probabilities(scores: np.ndarray, thresholds: Sequence[float]) -> np.ndarray:
    """Return ``P(grade >= g)`` for each score and each grade ``g >= 1``."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    rows: SparseRows, grades: np.ndarray, n_features: int, n_grades: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood with L2 term ``penalty / 2 * ||w||^2``.

    Grades range from 0 to ``n_grades - 1``. One pseudo-observation with no features is added per
    grade, which keeps the thresholds finite and distinct when a grade has no training rows.
    """
    grades = np.append(grades, np.arange(n_grades))
    # Precondition by centring the features and scaling the parameters to roughly equal curvature.
    means = rows.column_sums(np.ones(len(rows)), n_features) / len(grades)
    sum_squares = (
        np.bincount(rows.features, np.square(rows.values), n_features)
        - len(grades) * means**2
    )
    gram_diagonal = np.append(
        np.maximum(sum_squares, 0), [len(grades)] * (n_grades - 1)
    )
    scales = 1 / np.sqrt(penalty + TYPICAL_CURVATURE * gram_diagonal)

    def to_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
        return np.cumsum(
            np.append(raw_thresholds[0], np.logaddexp(0, raw_thresholds[1:]))
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, raw_thresholds = np.split(params * scales, [n_features])
        cutpoints = np.concatenate([[-np.inf], to_thresholds(raw_thresholds), [np.inf]])
        scores = np.append(rows.dot(weights), np.zeros(n_grades)) - means @ weights
        lower_margin = scores - cutpoints[grades]
        upper_margin = cutpoints[grades + 1] - scores
        gaps = np.maximum(np.diff(cutpoints), 1e-300)[grades]
        # A grade's probability is sigmoid(lower_margin) * sigmoid(upper_margin) * (1 - exp(-gap)).
        losses = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(-np.expm1(-gaps))
        )
        lower_tail = _sigmoid(-lower_margin)
        upper_tail = _sigmoid(-upper_margin)
        gap_term = np.exp(-gaps) / -np.expm1(-gaps)
        threshold_grad = (
            np.bincount(grades, lower_tail + gap_term)[1:]
            - np.bincount(grades, upper_tail + gap_term)[:-1]
        )
        raw_threshold_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, _sigmoid(raw_thresholds[1:])
        )
        weight_grad = (
            rows.column_sums((upper_tail - lower_tail)[:-n_grades], n_features)
            - (upper_tail - lower_tail).sum() * means
        )
        gradient = (
            np.append(weight_grad + penalty * weights, raw_threshold_grad) * scales
        )
        return losses.sum() + penalty / 2 * weights @ weights, gradient

    solution = _minimise_lbfgs(loss_and_gradient, np.zeros(n_features + n_grades - 1))
    weights, raw_thresholds = np.split(solution * scales, [n_features])
    return weights, to_thresholds(raw_thresholds) + means @ weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` using limited-memory BFGS with a backtracking line search."""
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(MAX_ITERATIONS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step = step * (param_delta @ grad_delta / (grad_delta @ grad_delta))
        else:
            step = step / max(1, np.linalg.norm(step))
        for param_delta, grad_delta in history:
            step = (
                step
                + (alphas.pop() - grad_delta @ step / (param_delta @ grad_delta))
                * param_delta
            )

        new_loss, new_gradient = objective(params + step)
        while new_loss > loss + 1e-4 * gradient @ step:
            step = step / 2
            new_loss, new_gradient = objective(params + step)
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        if loss - new_loss <= TOLERANCE * loss:
            return params + step
        params = params + step
        loss = new_loss
        gradient = new_gradient
    raise ArithmeticError(
        f"The ordinal fit did not converge in {MAX_ITERATIONS} iterations"
    )
