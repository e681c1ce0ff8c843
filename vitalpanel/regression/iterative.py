"""Fit an elastic net with an iteration limit and record its convergence history."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from vitalpanel.regression.elastic_net import DEFAULT_NET, ElasticNet
from vitalpanel.regression.features import NORMALISED_FEATURES, as_vector
from vitalpanel.regression.linear import LinearModel
from vitalpanel.regression.moments import Moments
from vitalpanel.sources.tables import create_small_table

MAX_ITERATIONS = 20


@dataclass(frozen=True)
class IterativeFit:
    """A fitted model with its initial and per-iteration objectives, divided by label variance."""

    model: LinearModel
    objectives: Sequence[float]

    @property
    def iterations(self) -> int:
        """Number of iterations run; below the limit if the fit converged early."""
        return len(self.objectives) - 1

    def history(self, spark: SparkSession) -> DataFrame:
        """Return the objective history as a DataFrame. Iteration 0 is the intercept-only model."""
        return create_small_table(
            spark, enumerate(self.objectives), "iteration int, objective double"
        )


def fit_iteratively(
    moments: Moments,
    features: Sequence[str] = NORMALISED_FEATURES,
    net: ElasticNet = DEFAULT_NET,
    max_iterations: int = MAX_ITERATIONS,
) -> IterativeFit:
    """Fit from the training moments. The objective never increases between iterations."""
    weight_history = list(islice(net.iterate(moments), max_iterations + 1))
    objectives = [
        net.relative_objective(moments, weights) for weights in weight_history
    ]
    return IterativeFit(LinearModel(features, weight_history[-1]), objectives)


def fit_with_spark_ml(
    train: DataFrame,
    features: Sequence[str] = NORMALISED_FEATURES,
    net: ElasticNet = DEFAULT_NET,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = 1e-6,
) -> IterativeFit:
    """Fit with Spark ML's ``LinearRegression`` to reproduce its per-iteration results.

    It minimises the same objective, but needs two extra passes over the data, may reach the
    iteration limit just before converging, and its objective can increase between iterations.
    """
    estimator = LinearRegression(
        maxIter=max_iterations,
        regParam=net.penalty,
        elasticNetParam=net.l1_share,
        tol=tolerance,
    )
    spark_model = estimator.fit(
        train.select(as_vector(features).alias("features"), "label")
    )
    model = LinearModel(
        features, np.append(spark_model.coefficients.toArray(), spark_model.intercept)
    )
    return IterativeFit(model, spark_model.summary.objectiveHistory)
