"""Elastic-net logistic regression over a whole path of penalties, for training sets that one task can hold.

The objective is that of MLlib's ``LogisticRegression`` without its own
standardisation: the weighted mean of the losses plus
penalty * (mixture * |w| + (1 - mixture) / 2 * w^2), with a free intercept.
The optimiser is the same kind too, limited-memory quasi-Newton steps that
keep every coefficient on its side of zero.  Each penalty starts from the
coefficients of the one before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

MEMORY = 10


class SparseRows:
    """Rows as one array of columns and one of values.  Every row starts with its intercept entry in column 0."""

    def __init__(self, columns: np.ndarray, values: np.ndarray, sizes: np.ndarray):
        self.columns, self.values, self.sizes = columns, values, sizes
        self.starts = np.cumsum(sizes) - sizes

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * coefficients[self.columns], self.starts) if len(self.sizes) else np.zeros(0)

    def transposed_times(self, per_row: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * np.repeat(per_row, self.sizes), width)


def _towards_minimum(slope: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray, float]]) -> np.ndarray:
    """The quasi-Newton direction that the last ``steps`` (moves, changes of the gradient, their product) suggest."""
    direction, shares = -slope, []
    for move, change, product in reversed(steps):
        shares.append(move @ direction / product)
        direction = direction - shares[-1] * change
    if steps:
        _, change, product = steps[-1]
        direction = direction * (product / (change @ change))
    for (move, change, product), share in zip(steps, reversed(shares)):
        direction = direction + (share - change @ direction / product) * move
    return direction


def minimise(smooth: Callable, at: np.ndarray, absolute: np.ndarray, max_iter: int, tolerance: float) -> np.ndarray:
    """Minimum of ``smooth``, which returns value and gradient, plus ``absolute`` times the absolute coefficients.

    Ends when ``MEMORY`` steps together improve the objective by less than
    the share ``tolerance``.
    """
    value, gradient = smooth(at)
    totals, steps, signed = [value + absolute @ np.abs(at)], [], absolute > 0
    for _ in range(max_iter):
        at_zero = np.sign(gradient) * np.maximum(np.abs(gradient) - absolute, 0)
        slope = np.where(at != 0, gradient + absolute * np.sign(at), at_zero)
        direction = _towards_minimum(slope, steps)
        direction[signed & (direction * slope >= 0)] = 0
        side = np.where(at != 0, np.sign(at), -np.sign(slope))
        length = 1.0 if steps else 1 / max(1.0, np.linalg.norm(slope))
        while True:
            to = at + length * direction
            to[signed & (to * side < 0)] = 0
            value, new_gradient = smooth(to)
            total = value + absolute @ np.abs(to)
            if total <= totals[-1] + 1e-4 * (slope @ (to - at)):
                break
            length /= 2
            if length < 1e-10:  # no smaller value within the precision of numbers
                return at
        move, change = to - at, new_gradient - gradient
        if move @ change > 0:
            steps = [*steps, (move, change, move @ change)][-MEMORY:]
        at, gradient = to, new_gradient
        totals.append(total)
        if len(totals) > MEMORY and totals[-1 - MEMORY] - total <= tolerance * abs(total):
            break
    return at


def fit_path(
    rows: SparseRows, labels: np.ndarray, weights: np.ndarray, width: int, penalties: list[float], mixture: float, max_iter: int, tolerance: float
) -> Iterator[np.ndarray]:
    """Coefficients, the intercept first, for each of ``penalties``, which are best given from the largest down."""
    penalised = np.arange(width) > 0
    weights = weights / weights.sum()
    coefficients = np.zeros(width)
    for penalty in penalties:
        squared = penalty * (1 - mixture) * penalised

        def smooth(at: np.ndarray) -> tuple[float, np.ndarray]:
            margins = rows.times(at)
            loss = weights @ (np.logaddexp(0, margins) - labels * margins)
            errors = weights * (0.5 * (1 + np.tanh(margins / 2)) - labels)
            return loss + squared @ at**2 / 2, rows.transposed_times(errors, width) + squared * at

        coefficients = minimise(smooth, coefficients, penalty * mixture * penalised, max_iter, tolerance)
        yield coefficients
