"""Elastic net with one-hot encoded sex and race, for columns of any cardinality.

The L1 penalty keeps most indicator coefficients at zero, so the model is solved for a working set
of categories. Spark then checks the KKT conditions of the remaining categories and adds violators
to the set. When there are none, the model is the exact minimiser over all indicators.

The working set size is capped. If outlier labels require more non-zero coefficients, they are
stored in a DataFrame. A column's indicators are mutually exclusive, so their coefficients can be
updated as one block; these updates alternate with working set solves until convergence.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalpanel.functions.syntax import double, aliased_exprs
from vitalpanel.operators.reshape import unpivot
from vitalpanel.regression.elastic_net import DEFAULT_NET, ElasticNet
from vitalpanel.regression.features import NUMERIC_FEATURES
from vitalpanel.regression.linear import LinearModel, NoTrainingRows
from vitalpanel.regression.moments import Moments, moments_expr, pooled_moments_expr
from vitalpanel.regression.vocabulary import CODED_COLUMNS, CategoryVocabulary
from vitalpanel.sources.scratch import checkpointed
from vitalpanel.sources.tables import create_small_table

CATEGORIES_PER_STEP = 128
WORKING_SET_SIZE = 256
SWEEP_LIMIT = 500
SWEEP_TOLERANCE = 1e-11
GRID_POINTS = 257
NUMERIC_TERMS = ("year", "death_rate", "intercept")
EFFECT_SCHEMA = "dimension string, code double, effect double"
TERM_SCHEMA = "term string, category string, coefficient double"

# A category, identified by (dimension, code).
Indicator = tuple[str, float]


def fit_one_hot(
    train: DataFrame, vocabulary: CategoryVocabulary, net: ElasticNet = DEFAULT_NET
) -> DataFrame:
    """Fit on raw features and return the coefficient per term and category, including zeros."""
    spark = train.sparkSession
    code_cols = [f"{column}_code" for column in CODED_COLUMNS]
    cells = checkpointed(
        train.groupBy(*code_cols).agg(
            *aliased_exprs(moments=moments_expr(NUMERIC_FEATURES))
        )
    )
    working_set = _take_top_indicators(vocabulary.table.orderBy("code", "dimension"))
    while True:
        moments = _design_moments(cells, working_set)
        effects_df, numeric_weights = _solve_working_set(
            spark, moments, working_set, net
        )
        if len(working_set) == vocabulary.entries.row_count:
            break
        violators = _find_kkt_violators(
            _residuals(cells, effects_df, numeric_weights),
            effects_df,
            moments.count,
            net,
        )
        if not violators:
            break
        if len(working_set) + len(violators) > WORKING_SET_SIZE:
            effects_df, numeric_weights = _block_coordinate_descent(
                cells, working_set, moments, net
            )
            break
        working_set += violators

    terms = [
        (term, None, weight)
        for term, weight in zip(NUMERIC_TERMS, numeric_weights, strict=True)
    ]
    categories_df = vocabulary.table.join(effects_df, ["dimension", "code"], "left")
    return create_small_table(spark, terms, TERM_SCHEMA).union(
        categories_df.selectExpr("dimension", "category", "nvl(effect, 0)")
    )


def _solve_working_set(
    spark: SparkSession, moments: Moments, working_set: list[Indicator], net: ElasticNet
) -> tuple[DataFrame, np.ndarray]:
    """Return the working set's fitted effects and the numeric weights, including the intercept."""
    indicator_weights, numeric_weights = np.split(
        net.solve(moments), [len(working_set)]
    )
    effects = zip(working_set, indicator_weights, strict=True)
    return (
        create_small_table(
            spark, [(*key, effect) for key, effect in effects], EFFECT_SCHEMA
        ),
        numeric_weights,
    )


def _block_coordinate_descent(
    cells: DataFrame, working_set: list[Indicator], moments: Moments, net: ElasticNet
) -> tuple[DataFrame, np.ndarray]:
    """Fit a separate coefficient for every category using block coordinate descent."""
    spark = cells.sparkSession
    join_keys = ["dimension", "code"]
    label_std = moments.spread[-1]
    l1 = net.penalty * net.l1_share
    l2 = net.penalty * (1 - net.l1_share) / label_std
    working_effects_df, numeric_weights = _solve_working_set(
        spark, moments, working_set, net
    )
    effects_df = working_effects_df
    indicators_df = unpivot(cells, "dimension", CODED_COLUMNS, [], code="{0}_code")
    overflow_dims = (
        indicators_df.join(working_effects_df, join_keys, "left_anti")
        .select("dimension")
        .distinct()
        .collect()
    )
    for _ in range(SWEEP_LIMIT):
        max_delta = 0.0
        for [column] in sorted(overflow_dims):
            residuals_df = _residuals(cells, effects_df, numeric_weights)
            updated_df = _fit_column_effects(
                residuals_df, column, moments.count, l1, l2
            )
            max_delta = max(max_delta, updated_df.agg(F.max("move")).first()[0])
            effects_df = effects_df.filter(f"dimension != '{column}'").union(
                updated_df.drop("move")
            )
        overflow_effects_df = checkpointed(
            effects_df.join(working_effects_df, join_keys, "left_anti").repartition(
                "code"
            )
        )
        adjusted_moments = _design_moments(
            _subtract_effects(cells, overflow_effects_df), working_set
        )
        # Rescale the L2 penalty: subtracting overflow effects changes the label's standard deviation.
        penalty = l1 + l2 * adjusted_moments.spread[-1]
        rescaled_net = ElasticNet(penalty, l1 / penalty if penalty else 0.0)
        working_effects_df, numeric_weights = _solve_working_set(
            spark, adjusted_moments, working_set, rescaled_net
        )
        effects_df = overflow_effects_df.union(working_effects_df)
        if max_delta <= SWEEP_TOLERANCE * label_std:
            return effects_df, numeric_weights
    raise ArithmeticError("The elastic net did not converge.")


def _fit_column_effects(
    residuals_df: DataFrame, column: str, row_count: float, l1: float, l2: float
) -> DataFrame:
    """Optimise only this column's effects and the intercept; ``move`` is each scaled change."""
    frequency = f"sum(size) / {double(row_count)}"
    variance = f"{frequency} * (1 - {frequency})"
    categories_df = checkpointed(
        residuals_df.groupBy(
            *aliased_exprs(code=f"{column}_code", old=f"nvl({column}_effect, 0)")
        ).agg(
            *aliased_exprs(
                share=frequency,
                spread=f"sqrt({variance})",
                mean=f"sum(size * (residual + nvl({column}_effect, 0))) / sum(size)",
                dead_zone=f"{double(l1)} * sqrt({variance}) / ({frequency})",
                shrinkage=f"if({variance} > 0, 1 / (1 + {double(l2)} * (1 - {frequency})), 0)",
            )
        )
    )
    effect = _effect(double(_solve_intercept_shift(categories_df)))
    update_exprs = aliased_exprs(effect=effect, move=f"spread * abs({effect} - old)")
    return categories_df.select(F.lit(column).alias("dimension"), "code", *update_exprs)


def _effect(shift: str) -> str:
    """Build SQL for a category's soft-thresholded effect, given an intercept ``shift``."""
    return f"shrinkage * signum(mean - {shift}) * greatest(abs(mean - {shift}) - dead_zone, 0)"


def _solve_intercept_shift(categories_df: DataFrame) -> float:
    """Find the intercept shift that makes the residuals sum to zero.

    The sum decreases piecewise linearly, so refine a grid until one linear segment brackets the root.
    """
    low, high = categories_df.agg(F.min("mean"), F.max("mean")).first()
    agg_exprs = aliased_exprs(
        surplus=f"sum(share * (mean - shift - {_effect('shift')}))",
        signs=f"sum(signum({_effect('shift')}))",
    )
    while len(grid := np.unique(np.linspace(low, high, GRID_POINTS))) > 2:
        shifts = ", ".join(map(double, grid))
        grid_df = categories_df.withColumn("shift", F.expr(f"explode(array({shifts}))"))
        _, mean_residuals, sign_sums = np.array(
            sorted(grid_df.groupBy("shift").agg(*agg_exprs).collect())
        ).T
        right = np.clip(np.count_nonzero(mean_residuals > 0), 1, len(grid) - 1)
        low, high = grid[right - 1], grid[right]
        if sign_sums[right - 1] == sign_sums[right]:
            return np.interp(
                0, [mean_residuals[right], mean_residuals[right - 1]], [high, low]
            )
    return low


def _take_top_indicators(sorted_df: DataFrame) -> list[Indicator]:
    return [(row.dimension, row.code) for row in sorted_df.take(CATEGORIES_PER_STEP)]


def _design_moments(cells: DataFrame, working_set: list[Indicator]) -> Moments:
    """Compute the moments of the working set's indicators, the numeric features and the label.

    Categories outside the working set are pooled under code -1 before collecting to the driver.
    """
    group_exprs = {}
    for column in CODED_COLUMNS:
        working_codes = [
            double(code) for dimension, code in working_set if dimension == column
        ]
        group_exprs[column] = (
            f"if({column}_code IN ({', '.join(['-1', *working_codes])}), {column}_code, -1)"
        )
    pooled_expr = pooled_moments_expr("moments", len(NUMERIC_FEATURES))
    groups = (
        cells.groupBy(*aliased_exprs(**group_exprs))
        .agg(*aliased_exprs(moments=pooled_expr))
        .collect()
    )
    if not groups:
        raise NoTrainingRows

    group_moments = Moments.unpack([group.moments for group in groups])
    codes = {
        column: np.array([group[column] for group in groups])
        for column in CODED_COLUMNS
    }
    indicators = [codes[dimension] == code for dimension, code in working_set]
    group_means = np.column_stack([*indicators, group_moments.mean])
    count = group_moments.count.sum()
    mean = group_moments.count @ group_means / count
    scatter = (group_means - mean).T @ (
        (group_means - mean) * group_moments.count[:, None]
    )
    # Indicators are constant within a group, so only numeric variables add within-group scatter.
    numeric_slice = slice(len(indicators), None)
    scatter[numeric_slice, numeric_slice] += np.tensordot(
        group_moments.count, group_moments.covariance, axes=1
    )
    return Moments(count, mean, scatter / count)


def _with_effects(cells: DataFrame, effects_df: DataFrame) -> DataFrame:
    for column in CODED_COLUMNS:
        column_effects_df = effects_df.filter(f"dimension = '{column}'").selectExpr(
            f"code AS {column}_code", f"effect AS {column}_effect"
        )
        cells = cells.join(column_effects_df, f"{column}_code", "left")
    return cells


def _subtract_effects(cells: DataFrame, effects_df: DataFrame) -> DataFrame:
    """Subtract the given category effects from each cell's mean label."""
    total_effect = " + ".join(f"nvl({column}_effect, 0)" for column in CODED_COLUMNS)
    adjusted_expr = f"transform(moments, (x, i) -> if(i = {len(NUMERIC_FEATURES) + 1}, x - ({total_effect}), x))"
    return _with_effects(cells, effects_df).withColumn("moments", F.expr(adjusted_expr))


def _residuals(
    cells: DataFrame, effects_df: DataFrame, numeric_weights: np.ndarray
) -> DataFrame:
    """Join effects to each cell and add its row count (``size``) and mean ``residual``."""
    cells = _with_effects(cells, effects_df)
    count, *feature_means, label_mean = (
        f"moments[{i}]" for i in range(len(NUMERIC_FEATURES) + 2)
    )
    prediction_terms = [
        LinearModel(feature_means, numeric_weights).formula,
        *(f"nvl({column}_effect, 0)" for column in CODED_COLUMNS),
    ]
    return cells.select(
        "*",
        *aliased_exprs(
            size=count, residual=" - ".join([label_mean, *prediction_terms])
        ),
    )


def _find_kkt_violators(
    residuals_df: DataFrame, effects_df: DataFrame, row_count: float, net: ElasticNet
) -> list[Indicator]:
    """Return the top KKT violators outside the working set, largest violation first."""
    indicator_scale = f"sqrt(sum(size) * ({double(row_count)} - sum(size)))"
    return _take_top_indicators(
        unpivot(
            residuals_df,
            "dimension",
            CODED_COLUMNS,
            ["size", "residual"],
            code="{0}_code",
        )
        .groupBy("dimension", "code")
        .agg(
            *aliased_exprs(
                pull=f"try_divide(abs(sum(size * residual)), {indicator_scale})"
            )
        )
        .join(effects_df, ["dimension", "code"], "left_anti")
        .filter(f"pull > {double(net.penalty * net.l1_share)}")
        .orderBy("pull", ascending=False)
    )
