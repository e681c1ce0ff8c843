"""Compare the regression studies with reference fits on the row-level data."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import (
    to_feature_label_arrays,
    solve_elastic_net,
    compute_min_huber_objective,
    huber_objective,
    objective,
    optimality_gap,
    predict,
    rmse,
)
from tests.support import assert_rows_equal, run_sql_to_pandas
from vitalpanel.functions.syntax import aliased_exprs
from vitalpanel.plans import models
from vitalpanel.plans.inputs import split_records
from vitalpanel.regression.bootstrap import bootstrap_intervals
from vitalpanel.regression.elastic_net import ElasticNet
from vitalpanel.regression.features import (
    NUMERIC_FEATURES,
    RAW_FEATURES,
    prepare_features,
)
from vitalpanel.regression.grouped import fit_per_group
from vitalpanel.regression.linear import WEIGHT_COLUMNS
from vitalpanel.regression.nonlinear import fit_forest
from vitalpanel.regression.one_hot import WORKING_SET_SIZE, fit_one_hot
from vitalpanel.regression.robust import fit_huber
from vitalpanel.regression.selection import cross_validate
from vitalpanel.regression.split import Split
from vitalpanel.sources.tables import TEXT_SCHEMA, create_small_table

TOLERANCE = 1e-7


@pytest.fixture(scope="module")
def usable(data):
    return run_sql_to_pandas("usable_records", data)


@pytest.fixture(scope="module")
def train(usable):
    return usable[usable.split == "train"]


@pytest.fixture(scope="module")
def held_out(usable):
    return usable[usable.split == "test"]


def test_objective_history_decreases_from_half_to_minimum(spark, data, train):
    x, y = to_feature_label_arrays(train)
    minimum = objective(x, y, solve_elastic_net(x, y)) / y.var()
    iterations, objectives = zip(
        *sorted(models.linreg_history(spark, data).collect()), strict=True
    )
    assert iterations == tuple(range(len(iterations)))
    assert iterations[-1] <= 20
    assert objectives[0] == pytest.approx(0.5, abs=1e-12)
    assert np.diff(objectives).max() <= 1e-9
    assert minimum - 1e-9 <= objectives[-1] <= minimum * 1.0001


def test_raw_features(spark, data, train, held_out):
    weights = solve_elastic_net(*to_feature_label_arrays(train, RAW_FEATURES))
    errors = [
        rmse(*to_feature_label_arrays(subset, RAW_FEATURES), weights)
        for subset in (train, held_out)
    ]
    assert_rows_equal(
        models.linreg_raw_features(spark, data), [(*weights, *errors)], TOLERANCE
    )


def test_penalty_path(spark, data, train, held_out):
    expected = []
    for penalty in (10.0, 3.0, 1.0, 0.3, 0.1, 0.03, 0.01):
        weights = solve_elastic_net(*to_feature_label_arrays(train), penalty)
        errors = [
            rmse(*to_feature_label_arrays(subset), weights)
            for subset in (train, held_out)
        ]
        expected.append((penalty, *weights, np.count_nonzero(weights[:-1]), *errors))
    assert_rows_equal(models.linreg_penalty_path(spark, data), expected, TOLERANCE)


def test_cross_validation(spark, data, train):
    errors = {}
    for params in product((0.01, 0.1, 0.3, 1.0), (0.2, 0.5, 0.8)):
        fold_masks = [train.bucket % 5 == fold for fold in range(5)]
        errors[params] = [
            rmse(
                *to_feature_label_arrays(train[mask]),
                solve_elastic_net(*to_feature_label_arrays(train[~mask]), *params),
            )
            for mask in fold_masks
        ]
    best_params = min(errors, key=lambda params: np.mean(errors[params]))
    expected = [
        (*key, np.mean(e), min(e), max(e), key == best_params)
        for key, e in errors.items()
    ]
    assert_rows_equal(models.linreg_cross_validation(spark, data), expected, TOLERANCE)
    refitted = cross_validate(split_records(spark, data)).model
    np.testing.assert_allclose(
        refitted.weights,
        solve_elastic_net(*to_feature_label_arrays(train), *best_params),
        rtol=TOLERANCE,
    )


def test_cross_validation_breaks_ties_with_sparsest_params(spark, odd_data):
    cv_result = cross_validate(
        split_records(spark, odd_data), penalties=[500.0, 900.0, 700.0]
    )
    assert (cv_result.best.penalty, cv_result.best.l1_share) == (900.0, 0.8)


def test_single_fold_returns_null_scores_and_selects_sparsest_params(spark, odd_data):
    single_fold = Split(split_records(spark, odd_data).rows.where("bucket % 5 = 2"))
    param_grid = product((0.01, 0.1, 0.3, 1.0), (0.2, 0.5, 0.8))
    expected = [
        (*params, None, None, None, params == (1.0, 0.8)) for params in param_grid
    ]
    assert_rows_equal(cross_validate(single_fold).scores, expected)


def test_backtest(spark, data, usable):
    expected = []
    for cutoff in range(1950, 2021, 10):
        train_xy = to_feature_label_arrays(usable[usable.year_value < cutoff])
        x, y = to_feature_label_arrays(
            usable[(usable.year_value >= cutoff) & (usable.year_value < cutoff + 10)]
        )
        weights = solve_elastic_net(*train_xy)
        metrics = (
            rmse(*train_xy, weights),
            rmse(x, y, weights),
            y.mean(),
            predict(x, weights).mean(),
        )
        expected.append((cutoff, len(train_xy[1]), len(y), *metrics))
    assert_rows_equal(models.linreg_backtest(spark, data), expected, TOLERANCE)


def test_per_area(spark, data, usable, train):
    global_weights = solve_elastic_net(*to_feature_label_arrays(train))
    errors, coefficients = [], []
    for area, rows in usable.groupby("area_id"):
        train_xy, test_xy = (
            to_feature_label_arrays(rows[rows.split == split])
            for split in ("train", "test")
        )
        weights = solve_elastic_net(*train_xy) if len(train_xy[1]) >= 30 else None
        metrics = (
            rmse(*train_xy, weights),
            rmse(*test_xy, weights),
            rmse(*test_xy, global_weights),
        )
        errors.append((area, len(train_xy[1]), len(test_xy[1]), *metrics))
        coefficients.append((area, *([None] * 5 if weights is None else weights)))
    assert_rows_equal(models.linreg_per_area(spark, data), errors, TOLERANCE)
    fits = fit_per_group(split_records(spark, data))
    assert_rows_equal(fits.coefficients, coefficients, TOLERANCE)


@pytest.mark.parametrize("in_steps", [False, True])
def test_one_hot_is_optimal_over_all_indicators(spark, data, train, in_steps, request):
    if in_steps:
        request.getfixturevalue("as_if_large")
    actual = {
        row[:2]: row.coefficient for row in models.linreg_one_hot(spark, data).collect()
    }
    indicators = list(
        map(tuple, run_sql_to_pandas("index_vocabulary", data).iloc[:, :2].to_numpy())
    )
    terms = [*indicators, ("year", None), ("death_rate", None), ("intercept", None)]
    assert set(actual) == set(terms)
    numeric_features, y = to_feature_label_arrays(train, NUMERIC_FEATURES)
    x = np.column_stack(
        [
            *(train[column] == category for column, category in indicators),
            numeric_features,
        ]
    )
    assert optimality_gap(x, y, np.array([actual[term] for term in terms])) < 1e-8


@pytest.mark.parametrize(("races", "wild_label"), [(6000, 1e12), (600, 1e6)])
def test_one_hot_with_high_cardinality_and_extreme_labels(
    spark, monkeypatch, races, wild_label
):
    rng = np.random.default_rng(3)
    row_count = 10 * races
    pdf = pd.DataFrame(
        {
            "data_year": rng.integers(1950, 2020, row_count),
            "race": np.arange(row_count) % races,
            "sex": rng.integers(3, size=row_count),
            "life_expectancy": rng.integers(50, 90, row_count).astype(np.float32),
            "death_rate": rng.integers(600, 1900, row_count),
        }
    ).astype({"race": str, "sex": str, "life_expectancy": float})
    pdf.loc[:2, "life_expectancy"] = float(np.float32(wild_label))
    problem_sizes = []
    original_solve = ElasticNet.solve
    monkeypatch.setattr(
        ElasticNet,
        "solve",
        lambda self, moments: problem_sizes.append(len(moments.mean))
        or original_solve(self, moments),
    )
    features = prepare_features(
        create_small_table(spark, pdf.astype(str).to_numpy(), TEXT_SCHEMA)
    )
    actual = fit_one_hot(features.usable, features.vocabulary).toPandas()
    assert (
        max(problem_sizes)
        <= WORKING_SET_SIZE + 3
        < np.count_nonzero(actual.coefficient)
    )

    weights = {
        term: group.set_index("category").coefficient
        for term, group in actual.groupby("term")
    }
    numeric_terms = {
        "year": pdf.data_year,
        "death_rate": pdf.death_rate,
        "intercept": 1,
    }
    residuals = pdf.life_expectancy - sum(
        weights[x].item() * numeric_terms[x] for x in numeric_terms
    )
    residuals -= pdf.sex.map(weights["sex"]) + pdf.race.map(weights["race"])
    label_std = pdf.life_expectancy.std(ddof=0)
    gaps = [abs(residuals.mean())]
    for term in ("year", "death_rate", "sex", "race"):
        if term in numeric_terms:
            std = numeric_terms[term].std(ddof=0)
            residual_cov = (
                (numeric_terms[term] - numeric_terms[term].mean()) * residuals
            ).mean() / std
        else:
            frequencies = pdf[term].value_counts(normalize=True)
            std = np.sqrt(frequencies * (1 - frequencies))
            residual_cov = residuals.groupby(pdf[term]).sum() / row_count / std
        scaled_weights = weights[term] * std
        neg_gradient = (
            residual_cov
            - 0.06 * scaled_weights / label_std
            - 0.24 * np.sign(scaled_weights)
        )
        gaps.append((neg_gradient.abs() - 0.24 * (scaled_weights == 0)).max())
    assert max(gaps) < 1e-11 * label_std


def test_bootstrap_matches_row_resampling(spark, data, train):
    x, y = to_feature_label_arrays(train)
    rng = np.random.default_rng(0)
    resamples = (rng.integers(len(y), size=len(y)) for _ in range(400))
    refits = np.array(
        [solve_elastic_net(x[indices], y[indices]) for indices in resamples]
    )
    actual = models.linreg_bootstrap(spark, data).toPandas()
    np.testing.assert_allclose(
        actual.coefficient, solve_elastic_net(x, y), rtol=TOLERANCE
    )
    minimum, p10, p90, maximum = np.quantile(refits, [0, 0.1, 0.9, 1], axis=0)
    assert ((minimum <= actual.lower_bound) & (actual.lower_bound <= p10)).all()
    assert ((p90 <= actual.upper_bound) & (actual.upper_bound <= maximum)).all()


def test_bootstrap_does_not_depend_on_partitioning(spark, odd_data):
    train_df = split_records(spark, odd_data).train
    expected = bootstrap_intervals(train_df).collect()
    assert_rows_equal(bootstrap_intervals(train_df.repartition(5)), expected, TOLERANCE)


def test_huber_converges_to_minimum(spark, data, train, held_out):
    [actual] = models.robust_regression(spark, data).collect()
    weights = np.array([actual[column] for column in WEIGHT_COLUMNS])
    x, y = to_feature_label_arrays(held_out)
    assert actual.train_count == len(train)
    assert actual.objective == pytest.approx(
        huber_objective(*to_feature_label_arrays(train), weights, actual.scale)
    )
    assert actual.objective == pytest.approx(
        compute_min_huber_objective(*to_feature_label_arrays(train)), rel=1e-5
    )
    assert actual.test_mae == pytest.approx(np.abs(y - predict(x, weights)).mean())


def test_huber_is_robust_to_decimal_shifts(spark, small_data):
    split = split_records(spark, small_data)
    [shifted_label] = aliased_exprs(label="if(bucket < 200, label * 100, label)")
    corrupted_df = split.train.withColumn("label", shifted_label)
    baseline_mae, corrupted_mae = (
        fit_huber(train_df).report(split).first().test_mae
        for train_df in (split.train, corrupted_df)
    )
    assert corrupted_mae < 1.05 * baseline_mae


def test_huber_fits_constant_label_exactly(spark, odd_data):
    unlabelled_df = split_records(spark, odd_data).rows.drop("label")
    split = Split(unlabelled_df.selectExpr("*", "float(70.1) AS label"))
    [actual] = fit_huber(split.train).report(split).collect()
    assert actual.scale > 0
    assert (actual.objective, actual.test_mae) == pytest.approx((0, 0), abs=1e-9)


def test_forest_outperforms_linear_model_on_test_set(spark, data):
    actual = (
        models.nonlinear_regression(spark, data)
        .toPandas()
        .set_index("record_id")
        .sort_index()
    )
    linear = (
        run_sql_to_pandas("linreg_predict", data).set_index("record_id").sort_index()
    )
    assert list(actual.index) == list(linear.index)
    np.testing.assert_allclose(
        actual.linear_prediction, linear.prediction, rtol=TOLERANCE
    )
    assert np.isfinite(actual.prediction).all()
    mae = (
        actual[["prediction", "linear_prediction"]]
        .sub(actual.label, axis=0)
        .abs()
        .mean()
    )
    assert mae.prediction < 0.9 * mae.linear_prediction


def test_forest_is_deterministic_across_partitionings(spark, medium_data):
    split = split_records(spark, medium_data)
    first, second = (
        fit_forest(train_df).predict(split.test).select("record_id", "prediction")
        for train_df in (split.train, split.train.repartition(5))
    )
    assert_rows_equal(first, second.collect())


def test_forest_params_do_not_depend_on_input_size(spark):
    def get_fitted_params(row_count: int) -> tuple:
        grid_df = spark.range(row_count).selectExpr(
            "id % 100 AS year_value",
            "900D AS death_rate",
            "0D AS sex_code",
            "id DIV 100 AS race_code",
            "id % 100 DIV 50 AS label",
        )
        model = fit_forest(grid_df).model
        return model.getNumTrees, model.getBootstrap(), model.getMaxDepth()

    assert get_fitted_params(500) == get_fitted_params(60_000) == (12, True, 10)
