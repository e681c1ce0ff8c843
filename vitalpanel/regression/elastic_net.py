"""Elastic net solver that works on sufficient statistics, for one dataset or a batch of them."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np

from vitalpanel.regression.moments import Moments

GRADIENT_TOLERANCE = 1e-12
ITERATION_LIMIT = 1_000


@dataclass(frozen=True)
class ElasticNet:
    """Elastic net with the same objective as Spark ML's ``LinearRegression``::

        MSE / 2 + penalty * (l1_share * sum|w s| + (1 - l1_share) / 2 * sum((w s)^2) / t)

    Here ``w`` is a coefficient, ``s`` the standard deviation of its feature and ``t`` that of the
    label. The intercept is not penalised, and a constant feature or label gives a coefficient of 0.
    """

    penalty: float = 0.3
    l1_share: float = 0.8

    def __post_init__(self):
        if self.penalty < 0 or not 0 <= self.l1_share <= 1:
            raise ValueError(
                "The penalty must not be negative, and the L1 share must be 0 to 1."
            )

    def solve(self, moments: Moments) -> np.ndarray:
        """Return the optimal coefficients followed by the intercept, along the last axis."""
        return deque(self.iterate(moments), maxlen=1)[0]

    def iterate(self, moments: Moments) -> Iterator[np.ndarray]:
        """Yield the weights at each iteration, from the intercept-only model to convergence."""
        num_vars = moments.mean.shape[-1]
        mean = moments.mean.reshape(-1, num_vars)
        std = moments.spread.reshape(-1, num_vars)
        inv_std = np.divide(1.0, std, out=np.zeros_like(std), where=std > 0)
        correlation = moments.covariance * inv_std[:, :, None] * inv_std[:, None, :]

        scaled_penalty = self.penalty * inv_std[:, -1:]
        gram = correlation[:, :-1, :-1].copy()
        diagonal = np.arange(num_vars - 1)
        gram[:, diagonal, diagonal] = 1.0 + scaled_penalty * (1.0 - self.l1_share)
        for standardised in _coordinate_descent(
            gram, correlation[:, :-1, -1], scaled_penalty * self.l1_share
        ):
            coefficients = standardised * std[:, -1:] * inv_std[:, :-1]
            intercept = mean[:, -1] - (coefficients * mean[:, :-1]).sum(axis=1)
            yield np.column_stack([coefficients, intercept]).reshape(moments.mean.shape)

    def relative_objective(self, moments: Moments, weights: np.ndarray) -> float:
        """Return one model's objective divided by the label variance, or 0 for a constant label."""
        label_std = moments.spread[-1]
        if not label_std:
            return 0.0
        abs_coefs = np.abs(weights[:-1]) * moments.spread[:-1] / label_std
        reg_term = (
            self.l1_share * abs_coefs.sum()
            + (1 - self.l1_share) / 2 * abs_coefs @ abs_coefs
        )
        relative_mse = moments.mse(weights) / moments.covariance[-1, -1]
        return float(relative_mse / 2 + self.penalty / label_std * reg_term)


DEFAULT_NET = ElasticNet()


def _coordinate_descent(
    gram: np.ndarray, target: np.ndarray, l1: np.ndarray
) -> Iterator[np.ndarray]:
    """Monotonically minimise ``b'Gb / 2 - t'b + l1 |b|`` for a batch of problems.

    Coordinate descent (Friedman, Hastie and Tibshirani, 2010) identifies the active set, but
    converges slowly on nearly collinear features such as the normalised ones. Each sweep is
    therefore followed by an exact solve for the current signs (Lee, Battle, Raina and Ng, 2006).
    """
    b = np.zeros_like(target)
    for update_fn in islice(cycle([_sweep, _solve_active_set]), ITERATION_LIMIT):
        yield b
        kkt_violation = np.abs(_negative_gradient(gram, target, l1, b)) - np.where(
            b == 0, l1, 0.0
        )
        if (
            kkt_violation
            <= GRADIENT_TOLERANCE * (1.0 + np.abs(b).sum(axis=1, keepdims=True))
        ).all():
            return
        b = update_fn(gram, target, l1, b)
    raise ArithmeticError("The elastic net did not converge.")


def _negative_gradient(
    gram: np.ndarray, target: np.ndarray, l1: np.ndarray, b: np.ndarray
) -> np.ndarray:
    return target - np.einsum("kij,kj->ki", gram, b) - l1 * np.sign(b)


def _sweep(
    gram: np.ndarray, target: np.ndarray, l1: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Run one coordinate descent sweep, updating each coefficient by soft thresholding."""
    b = b.copy()
    for j in range(b.shape[1]):
        rho = target[:, j] - (gram[:, j] * b).sum(axis=1) + gram[:, j, j] * b[:, j]
        b[:, j] = (rho - np.clip(rho, -l1[:, 0], l1[:, 0])) / gram[:, j, j]
    return b


def _solve_active_set(
    gram: np.ndarray, target: np.ndarray, l1: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Jointly optimise the non-zero coefficients; any that reach zero leave the active set."""
    identity = np.eye(b.shape[1])
    while True:
        active = b != 0
        hessian = np.where(active[:, :, None] & active[:, None, :], gram, identity)
        neg_gradient = _negative_gradient(gram, target, l1, b) * active
        # A small ridge term keeps the system non-singular with duplicate features and no L2 penalty.
        step = np.linalg.solve(hessian + 1e-12 * identity, neg_gradient[:, :, None])[
            :, :, 0
        ]
        zero_crossing = np.divide(
            -b, step, out=np.full_like(b, np.inf), where=b * step < 0
        )
        step_size = np.minimum(zero_crossing.min(axis=1, keepdims=True), 1.0)
        b = np.where(zero_crossing <= step_size, 0.0, b + step_size * step)
        if (step_size == 1.0).all():
            return b
