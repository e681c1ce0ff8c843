"""Brute-force reference fits on raw rows, used to validate the moment-based fits."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd

from vitalpanel.regression.features import NORMALISED_FEATURES


def to_feature_label_arrays(
    df: pd.DataFrame, features: Sequence[str] = NORMALISED_FEATURES
):
    """Return the feature matrix and label vector as float64 arrays."""
    return df[list(features)].to_numpy(float), df["label"].to_numpy(float)


def predict(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


def rmse(x: np.ndarray, y: np.ndarray, weights: np.ndarray | None) -> float | None:
    if weights is None or not len(y):
        return None
    return float(np.sqrt(np.mean((y - predict(x, weights)) ** 2)))


def objective(x, y, weights, penalty: float = 0.3, l1_ratio: float = 0.8) -> float:
    """Compute the elastic net objective directly from its definition."""
    coefs = weights[:-1] * x.std(axis=0)
    reg_term = (
        l1_ratio * np.abs(coefs).sum() + (1 - l1_ratio) / 2 * (coefs**2).sum() / y.std()
    )
    return rmse(x, y, weights) ** 2 / 2 + penalty * reg_term


def solve_elastic_net(x, y, penalty: float = 0.3, l1_ratio: float = 0.8) -> np.ndarray:
    """Solve the elastic net by enumerating sign patterns until one meets the KKT conditions."""
    if np.ptp(y) == 0:
        return np.append(np.zeros(x.shape[1]), y[0])
    std = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
    z = (x - x.mean(axis=0)) / std
    hess = z.T @ z / len(y) + penalty * (1 - l1_ratio) / y.std() * np.eye(len(std))
    cov = z.T @ (y - y.mean()) / len(y)
    l1 = penalty * l1_ratio
    for signs in map(np.array, product((1, -1, 0), repeat=len(std))):
        active, coefs = signs != 0, np.zeros(len(signs))
        coefs[active] = np.linalg.solve(
            hess[active][:, active], (cov - l1 * signs)[active]
        )
        if (np.sign(coefs) == signs).all() and (
            np.abs(cov - hess @ coefs)[~active] <= l1
        ).all():
            return np.append(coefs / std, y.mean() - coefs / std @ x.mean(axis=0))
    raise AssertionError("No pattern of signs is optimal.")


def optimality_gap(x, y, weights, penalty: float = 0.3, l1_ratio: float = 0.8) -> float:
    """Return the largest subgradient (KKT) violation, which is zero only at the minimiser."""
    residuals = y - predict(x, weights)
    varies = np.ptp(x, axis=0) > 0
    std = x[:, varies].std(axis=0)
    coefs = weights[:-1][varies] * std
    neg_gradient = (
        (x[:, varies] - x[:, varies].mean(axis=0)).T @ residuals / len(y) / std
    )
    neg_gradient -= penalty * (
        (1 - l1_ratio) * coefs / y.std() + l1_ratio * np.sign(coefs)
    )
    gaps = np.abs(neg_gradient) - np.where(coefs == 0, penalty * l1_ratio, 0)
    return max([abs(residuals.mean()), *gaps, *np.abs(weights[:-1][~varies])])


def huber_objective(x, y, weights, scale: float, epsilon: float = 1.35) -> float:
    errors = np.abs(y - predict(x, weights)) / scale
    losses = np.where(errors <= epsilon, errors**2, 2 * epsilon * errors - epsilon**2)
    return float(np.mean(scale * (1 + losses)))


def compute_min_huber_objective(x, y, epsilon: float = 1.35) -> float:
    """Compute the minimum Huber objective using iteratively reweighted least squares (IRLS)."""
    design = np.column_stack([x, np.ones(len(y))])
    weights = np.linalg.lstsq(design, y)[0]
    scale = y.std()
    for _ in range(500):
        errors = np.abs(y - design @ weights)
        scale = np.sqrt(np.mean(np.minimum(errors, epsilon * scale) ** 2))
        sqrt_row_weights = np.sqrt(
            epsilon * scale / np.maximum(errors, epsilon * scale)
        )
        weights = np.linalg.lstsq(
            design * sqrt_row_weights[:, None], y * sqrt_row_weights
        )[0]
    return huber_objective(x, y, weights, scale, epsilon)
