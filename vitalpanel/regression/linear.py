"""Linear model fitting, prediction and evaluation on a train/test split."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import sqrt
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from vitalpanel.functions.syntax import double, aliased_exprs
from vitalpanel.regression.elastic_net import DEFAULT_NET, ElasticNet
from vitalpanel.regression.features import NORMALISED_FEATURES, TERMS
from vitalpanel.regression.moments import Moments, collect_moments, moments_expr
from vitalpanel.regression.split import Split
from vitalpanel.sources.tables import create_small_table

WEIGHT_COLUMNS = (*(f"coef_{term}" for term in TERMS), "intercept")
WEIGHT_SCHEMA = ", ".join(f"{column} double" for column in WEIGHT_COLUMNS)


class NoTrainingRows(ValueError):
    """Raised when the training set has no usable rows."""

    def __init__(self):
        super().__init__("There are no usable training rows.")


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A fitted model. ``weights`` holds one coefficient per feature column, then the intercept."""

    features: Sequence[str]
    weights: np.ndarray

    @property
    def formula(self) -> str:
        """The prediction as a Spark SQL expression."""
        *coefficients, intercept = map(double, self.weights)
        terms = [
            f"{c} * {feature}"
            for c, feature in zip(coefficients, self.features, strict=True)
        ]
        return f"({' + '.join([*terms, intercept])})"

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column. Values are not clipped to a plausible range."""
        return df.selectExpr("*", f"{self.formula} AS {output_col}")

    def residuals(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``residual`` (label minus prediction) columns."""
        return self.predict(df).select(
            "*", *aliased_exprs(residual="label - prediction")
        )

    def terms(
        self, spark: SparkSession, term_names: Sequence[str] = TERMS
    ) -> DataFrame:
        """Return the weights as a DataFrame with ``term`` and ``coefficient`` columns."""
        rows = zip([*term_names, "intercept"], self.weights, strict=True)
        return create_small_table(spark, rows, "term string, coefficient double")


@dataclass(frozen=True)
class Holdout:
    """Moments of a train/test split. ``test`` is None if the test set is empty."""

    features: Sequence[str]
    train: Moments
    test: Moments | None

    def only(self, features: Sequence[str]) -> Self:
        """Return a holdout restricted to the given features and the label."""
        indices = [*map(list(self.features).index, features), -1]
        return type(self)(
            features, self.train.only(indices), self.test and self.test.only(indices)
        )

    def fit(self, net: ElasticNet = DEFAULT_NET) -> LinearModel:
        """Fit the elastic net to convergence on the training set."""
        return LinearModel(self.features, net.solve(self.train))

    def errors(self, model: LinearModel) -> tuple[float, float | None]:
        """Return the model's training and test RMSE."""
        test_rmse = float(self.test.rmse(model.weights)) if self.test else None
        return float(self.train.rmse(model.weights)), test_rmse

    def metrics(self, spark: SparkSession, model: LinearModel) -> DataFrame:
        """Return RMSE, MSE and R2 for each non-empty split. R2 is null if the label is constant."""
        rows = []
        for split, moments in (("train", self.train), ("test", self.test)):
            if moments:
                mse = float(moments.mse(model.weights))
                r2 = (
                    1 - mse / moments.covariance[-1, -1] if moments.spread[-1] else None
                )
                rows.append((split, int(moments.count), sqrt(mse), mse, r2))
        schema = "split string, row_count bigint, rmse double, mse double, r2 double"
        return create_small_table(spark, rows, schema)


def training_moments(
    train: DataFrame, features: Sequence[str] = NORMALISED_FEATURES
) -> Moments:
    """Compute the moments of the training set, raising :class:`NoTrainingRows` if it is empty."""
    [[packed]] = train.selectExpr(moments_expr(features)).collect()
    if not packed[0]:
        raise NoTrainingRows
    return Moments.unpack(packed)


def fit_linear(
    train: DataFrame,
    features: Sequence[str] = NORMALISED_FEATURES,
    net: ElasticNet = DEFAULT_NET,
) -> LinearModel:
    """Fit the elastic net to convergence with a single pass over the training data."""
    return LinearModel(features, net.solve(training_moments(train, features)))


def summarise_split(
    split: Split, features: Sequence[str] = NORMALISED_FEATURES
) -> Holdout:
    """Compute training and test moments in one pass, for reuse across fits and evaluations."""
    moments_by_split = collect_moments(split.rows, features, "split")
    if "train" not in moments_by_split:
        raise NoTrainingRows
    return Holdout(features, moments_by_split["train"], moments_by_split.get("test"))
