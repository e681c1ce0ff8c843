"""Random forest regression on the four raw features, for comparison with the linear model.

Life expectancy declines more slowly as the death rate rises, and a death rate with a misplaced
decimal point carries no signal. Trees can capture this nonlinearity and ignore such outliers.
"""

from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame

from vitalpanel.columns import SEED
from vitalpanel.functions.syntax import aliased_exprs
from vitalpanel.regression.features import as_vector
from vitalpanel.regression.linear import NoTrainingRows
from vitalpanel.sources.scratch import checkpoint_with_size

# Binned features: rounded years, log-scale death rate bins of about 2%, and category codes.
GRID = {
    "year_step": "rint(year_value)",
    "rate_step": "signum(death_rate) * rint(log1p(abs(death_rate)) / 0.02D)",
    "sex_step": "sex_code",
    "race_step": "race_code",
}
POINTS_PER_TASK = 10_000


@dataclass(frozen=True)
class Forest:
    """A fitted random forest. Accepts any finite input, including unseen category codes."""

    model: RandomForestRegressionModel

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to a DataFrame that has the raw feature columns."""
        binned_df = df.withColumn("_point", as_vector(GRID.values()))
        return self.model.transform(binned_df).drop("_point")


def fit_forest(
    train: DataFrame,
    num_trees: int = 12,
    bootstrap: bool = True,
    max_depth: int = 10,
    min_leaf_points: int = 5,
    seed: int = SEED,
) -> Forest:
    """Fit a random forest on all training rows, with hyperparameters independent of input size.

    Spark ML makes one pass per tree level. For squared error, each grid point's mean label and row
    count are sufficient statistics, so the input is scanned once and training runs on the aggregates.
    """
    grid_points = checkpoint_with_size(
        train.groupBy(*aliased_exprs(**GRID)).agg(
            *aliased_exprs(label="avg(label)", weight="count(*)")
        )
    )
    if not grid_points.row_count:
        raise NoTrainingRows
    # Seeded sampling is only reproducible with deterministic partitioning and row order.
    partitioned_df = grid_points.frame.repartition(
        1 + grid_points.row_count // POINTS_PER_TASK, *GRID
    )
    sorted_df = partitioned_df.sortWithinPartitions(*GRID).withColumn(
        "_point", as_vector(GRID)
    )
    estimator = RandomForestRegressor(
        featuresCol="_point",
        weightCol="weight",
        numTrees=num_trees,
        bootstrap=bootstrap,
        featureSubsetStrategy="all",
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_points,
        maxBins=128,
        seed=seed,
    )
    return Forest(estimator.fit(sorted_df))
