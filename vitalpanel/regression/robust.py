"""Huber regression: a linear model robust to misplaced decimal points and sentinel values.

It minimises the mean of ``scale * (1 + H(residual / scale))`` over the weights and the scale
(Owen, 2007). ``H(z)`` is ``z^2`` up to ``epsilon`` and grows only linearly beyond.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from vitalpanel.functions.syntax import double, aliased_exprs
from vitalpanel.regression.features import NORMALISED_FEATURES, as_vector
from vitalpanel.regression.linear import WEIGHT_COLUMNS, LinearModel, training_moments
from vitalpanel.regression.moments import Moments
from vitalpanel.regression.split import Split
from vitalpanel.sources.scratch import cached

EPSILON = 1.35
MAX_ITERATIONS = 500
# Scale used for a perfect fit, since the scale must be strictly positive.
MIN_SCALE = 1e-12


@dataclass(frozen=True)
class HuberFit:
    """A model and its residual ``scale``. Residuals beyond ``epsilon * scale`` are downweighted."""

    model: LinearModel
    scale: float
    epsilon: float

    def report(self, split: Split) -> DataFrame:
        """Return a single-row summary of the model parameters, training objective and test MAE."""
        scale = double(self.scale)
        epsilon = double(self.epsilon)
        abs_z = f"abs(residual) / {scale}"
        loss = f"if({abs_z} <= {epsilon}, pow({abs_z}, 2), {epsilon} * (2 * {abs_z} - {epsilon}))"
        summary_exprs = aliased_exprs(
            train_count="count_if(split = 'train')",
            **dict(zip(WEIGHT_COLUMNS, map(double, self.model.weights), strict=True)),
            scale=scale,
            objective=f"avg({scale} * (1 + {loss})) FILTER (WHERE split = 'train')",
            test_mae="avg(abs(residual)) FILTER (WHERE split = 'test')",
        )
        return self.model.residuals(split.rows).agg(*summary_exprs)


def fit_huber(
    train: DataFrame,
    features: Sequence[str] = NORMALISED_FEATURES,
    epsilon: float = EPSILON,
) -> HuberFit:
    """Fit a Huber regression with Spark ML, which makes one pass over the data per iteration.

    Nearly collinear features would need hundreds of iterations, so the features are whitened and
    Spark ML fits only a correction to the ordinary least squares (OLS) solution.
    """
    with cached(train.select(*features, "label")) as cached_df:
        moments = training_moments(cached_df, features)
        axes = _whitening_axes(moments)
        ols_weights = _axes_to_weights(
            axes, axes[:, :-1] @ moments.covariance[:-1, -1], moments.mean[-1]
        )
        ols_rmse = float(moments.rmse(ols_weights))
        if ols_rmse < MIN_SCALE:
            return HuberFit(LinearModel(features, ols_weights), MIN_SCALE, epsilon)
        whitened_features = as_vector(
            LinearModel(features, axis).formula for axis in axes
        )
        scaled_residual = f"(label - {LinearModel(features, ols_weights).formula}) / {double(ols_rmse)}"
        estimator = LinearRegression(
            loss="huber", epsilon=epsilon, maxIter=MAX_ITERATIONS
        )
        spark_model = estimator.fit(
            cached_df.select(
                whitened_features.alias("features"),
                *aliased_exprs(label=scaled_residual),
            )
        )
    correction = _axes_to_weights(
        axes, spark_model.coefficients.toArray(), spark_model.intercept
    )
    return HuberFit(
        LinearModel(features, ols_weights + ols_rmse * correction),
        ols_rmse * spark_model.scale,
        epsilon,
    )


def _axes_to_weights(
    axes: np.ndarray, coefficients: np.ndarray, intercept: float
) -> np.ndarray:
    """Map coefficients and an intercept from the whitened space to the original feature space."""
    weights = coefficients @ axes
    weights[-1] += intercept
    return weights


def _whitening_axes(moments: Moments) -> np.ndarray:
    """Return PCA whitening weights, one row per uncorrelated zero-mean, unit-variance component."""
    std = moments.spread[:-1]
    inv_std = np.divide(1.0, std, out=np.zeros_like(std), where=std > 0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        moments.covariance[:-1, :-1] * np.outer(inv_std, inv_std)
    )
    whitening_scale = np.where(
        eigenvalues > 1e-12, 1 / np.sqrt(np.maximum(eigenvalues, 1e-12)), 0.0
    )
    coefficients = (eigenvectors * whitening_scale).T * inv_std
    return np.column_stack([coefficients, -coefficients @ moments.mean[:-1]])
