"""Sufficient statistics for least squares models: counts, means and covariances.

Spark computes them in one pass with partial aggregation, so a group's rows are never shuffled to a
single partition. Any number of penalties can then be fitted and evaluated without another pass.

In a DataFrame, moments are packed into one ``array<double>``: the count, the means, and the upper
triangle of the population covariance matrix. The label is always the last variable.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from math import isqrt
from typing import Self

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from vitalpanel.functions.statistics import weighted_mean, weighted_product_sum
from vitalpanel.functions.syntax import aliased_exprs


@dataclass(frozen=True)
class Moments:
    """Moments of one dataset, or of a batch of datasets stacked along a leading axis.

    A model's ``weights`` are its coefficients followed by its intercept.
    """

    count: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def unpack(cls, packed: ArrayLike) -> Self:
        """Build moments from a packed array, or from a matrix with one packed array per row."""
        packed = np.asarray(packed, dtype=float)
        num_vars = (isqrt(8 * packed.shape[-1] + 1) - 3) // 2
        row_idx, col_idx = np.triu_indices(num_vars)
        covariance = np.empty((*packed.shape[:-1], num_vars, num_vars))
        covariance[..., row_idx, col_idx] = covariance[..., col_idx, row_idx] = packed[
            ..., 1 + num_vars :
        ]
        return cls(packed[..., 0], packed[..., 1 : 1 + num_vars], covariance)

    @classmethod
    def pool(cls, groups: Iterable[Self]) -> Self:
        """Merge per-group moments into the moments of the combined dataset."""
        groups = list(groups)
        count = sum(group.count for group in groups)
        mean = sum(group.count * group.mean for group in groups) / count
        scatter = sum(
            group.count
            * (group.covariance + np.outer(group.mean - mean, group.mean - mean))
            for group in groups
        )
        return cls(count, mean, scatter / count)

    def only(self, indices: Sequence[int]) -> Self:
        """Return the moments of the variables at the given indices."""
        covariance = self.covariance[..., indices, :][..., indices]
        return type(self)(self.count, self.mean[..., indices], covariance)

    @property
    def spread(self) -> np.ndarray:
        """Population standard deviations; exactly 0 where a variable is constant."""
        std = np.sqrt(np.maximum(np.diagonal(self.covariance, axis1=-2, axis2=-1), 0.0))
        # Merging the partial means of a constant column can leave a few ULPs of rounding error.
        return np.where(std > 1e-14 * np.abs(self.mean), std, 0.0)

    def mean_prediction(self, weights: np.ndarray) -> np.ndarray:
        """Return a linear model's mean prediction on this dataset."""
        return (self.mean[..., :-1] * weights[..., :-1]).sum(axis=-1) + weights[..., -1]

    def mse(self, weights: np.ndarray) -> np.ndarray:
        """Return a linear model's mean squared error: residual variance plus squared bias."""
        contrast = np.array(weights, dtype=float)
        contrast[..., -1] = -1.0
        variance = np.einsum(
            "...i,...ij,...j->...", contrast, self.covariance, contrast
        )
        bias = self.mean_prediction(weights) - self.mean[..., -1]
        return np.maximum(variance, 0.0) + bias**2

    def rmse(self, weights: np.ndarray) -> np.ndarray:
        """Return a linear model's root mean squared error on this dataset."""
        return np.sqrt(self.mse(weights))


def moments_expr(features: Sequence[str], label_col: str = "label") -> str:
    """Build a SQL aggregate that computes packed moments. Features and label must be finite."""
    variables = [*features, label_col]
    means = [f"avg({variable})" for variable in variables]
    covariances = [
        f"covar_pop({a}, {b})" for a, b in combinations_with_replacement(variables, 2)
    ]
    return f"array(double(count(*)), {', '.join(means + covariances)})"


def pooled_moments_expr(moments_col: str, feature_count: int) -> str:
    """Build a SQL aggregate that pools a column of packed per-group moments."""
    count = f"{moments_col}[0]"
    means = [f"{moments_col}[{1 + index}]" for index in range(feature_count + 1)]
    covariances = [
        f"{weighted_mean(f'{moments_col}[{index}]', count)}"
        f" + {weighted_product_sum(a, b, count)} / sum({count})"
        for index, (a, b) in enumerate(
            combinations_with_replacement(means, 2), 1 + len(means)
        )
    ]
    pooled_means = [weighted_mean(mean, count) for mean in means]
    return f"array(sum({count}), {', '.join(pooled_means + covariances)})"


def rmse_expr(moments: str, weights: str, feature_count: int) -> str:
    """Build the SQL equivalent of :meth:`Moments.rmse` for two arrays; null if either is null."""
    contrast = [*(f"{weights}[{index}]" for index in range(feature_count)), "-1"]
    bias = " + ".join(
        f"{factor} * {moments}[{index}]" for index, factor in enumerate(contrast, 1)
    )
    pairs = combinations_with_replacement(contrast, 2)
    variance = " + ".join(
        f"{1 if a == b else 2} * {a} * {b} * {moments}[{index}]"
        for index, (a, b) in enumerate(pairs, 1 + len(contrast))
    )
    return f"sqrt(abs({variance}) + pow({bias} + {weights}[{feature_count}], 2))"


def collect_moments(
    df: DataFrame, features: Sequence[str], group_expr: str
) -> dict[object, Moments]:
    """Collect per-group moments to the driver. ``group_expr`` must have low cardinality."""
    groups_df = df.groupBy(*aliased_exprs(part=group_expr)).agg(
        *aliased_exprs(moments=moments_expr(features))
    )
    return {key: Moments.unpack(packed) for key, packed in groups_df.collect()}
