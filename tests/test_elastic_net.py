"""Test the elastic net solver and the moments it takes as input."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from vitalpanel.functions.syntax import aliased_exprs
from vitalpanel.regression.elastic_net import ElasticNet
from vitalpanel.regression.iterative import fit_iteratively, fit_with_spark_ml
from vitalpanel.regression.linear import NoTrainingRows, fit_linear, summarise_split
from vitalpanel.regression.moments import Moments, moments_expr, pooled_moments_expr
from vitalpanel.regression.split import Split
from vitalpanel.sources.tables import create_small_table

FEATURES = ("a", "b", "c")


def moments(x: np.ndarray, y: np.ndarray) -> Moments:
    xy = np.column_stack([x, y])
    return Moments(np.float64(len(y)), xy.mean(axis=0), np.cov(xy.T, bias=True))


def make_regression_data(seed: int, row_count: int = 80, noise: float = 0.1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(row_count, 1)) + noise * rng.normal(size=(row_count, 3))
    y = 70 + x @ rng.normal(scale=3, size=3) + rng.normal(size=row_count)
    return x * [1e-3, 1, 1e3] + [0.9, 2000, 0], y


def table(spark, x, y):
    rows = np.column_stack([x, y]).tolist()
    return create_small_table(
        spark, rows, "a double, b double, c double, label double"
    ).repartition(7)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 10**6),
    rows=st.integers(2, 60),
    noise=st.sampled_from([0.0, 1e-4, 0.05, 1.0]),
    penalty=st.sampled_from([0.0, 1e-3, 0.3, 50.0]),
    l1_share=st.sampled_from([0.0, 0.2, 0.8, 1.0]),
)
def test_solution_is_optimal_regardless_of_collinearity(
    seed, rows, noise, penalty, l1_share
):
    x, y = make_regression_data(seed, rows, noise)
    solver = ElasticNet(penalty, l1_share)
    weights = solver.solve(moments(x, y))
    assert brute_force.optimality_gap(x, y, weights, penalty, l1_share) < 1e-5

    min_objective = brute_force.objective(x, y, weights, penalty, l1_share) / y.var()
    objectives = fit_iteratively(moments(x, y), FEATURES, solver).objectives
    assert objectives[0] == 0.5
    assert objectives[-1] == pytest.approx(min_objective, abs=1e-5)
    assert objectives == pytest.approx(sorted(objectives, reverse=True), abs=1e-9)


def test_batch_solve_matches_individual_solutions():
    problems = [make_regression_data(seed) for seed in range(20)]
    problem_moments = [moments(*problem) for problem in problems]
    batch = Moments(
        *(
            np.stack([vars(m)[name] for m in problem_moments])
            for name in vars(problem_moments[0])
        )
    )
    expected = [brute_force.solve_elastic_net(*problem) for problem in problems]
    np.testing.assert_allclose(ElasticNet().solve(batch), expected, rtol=1e-7)


@pytest.mark.parametrize(("penalty", "l1_share"), [(-0.1, 0.5), (0.3, 1.1)])
def test_rejects_invalid_hyperparameters(penalty, l1_share):
    with pytest.raises(ValueError):
        ElasticNet(penalty, l1_share)


def test_spark_ml_converges_to_the_same_model(spark):
    df = table(spark, *make_regression_data(1, noise=0.7))
    spark_ml_fit = fit_with_spark_ml(df, FEATURES, max_iterations=500, tolerance=1e-15)
    assert spark_ml_fit.model.weights == pytest.approx(
        fit_linear(df, FEATURES).weights, rel=1e-5
    )


def test_constant_feature_has_zero_weight(spark):
    x, y = make_regression_data(2)
    x[:, 1] = 0.1
    df = table(spark, x, y)
    assert fit_linear(df, FEATURES, ElasticNet(0.0, 0.0)).weights[1] == 0
    assert fit_linear(df, FEATURES).weights[1] == 0


def test_constant_label_yields_intercept_only_model(spark):
    x, y = make_regression_data(3)
    df = table(spark, x, np.full_like(y, 70.1))
    holdout = summarise_split(Split(df.selectExpr("*", "'train' AS split")), FEATURES)
    assert list(holdout.fit().weights) == [0, 0, 0, pytest.approx(70.1)]
    [metrics] = holdout.metrics(spark, holdout.fit()).collect()
    assert (metrics.split, metrics.rmse, metrics.r2) == ("train", 0, None)
    assert fit_iteratively(holdout.train, FEATURES).objectives == [0]


def test_empty_training_set_raises(spark):
    df = table(spark, *make_regression_data(4))
    with pytest.raises(NoTrainingRows):
        fit_linear(df.filter("a > 100"), FEATURES)
    with pytest.raises(NoTrainingRows):
        summarise_split(Split(df.selectExpr("*", "'test' AS split")), FEATURES)


def test_pooled_moments_match_global_moments(spark):
    x, y = make_regression_data(5)
    grouped = table(spark, x, y).groupBy(*aliased_exprs(part="int(label / 3)"))
    group_moments_df = grouped.agg(*aliased_exprs(moments=moments_expr(FEATURES)))
    [[spark_pooled]] = group_moments_df.selectExpr(
        pooled_moments_expr("moments", len(FEATURES))
    ).collect()
    numpy_pooled = Moments.pool(
        Moments.unpack(row.moments) for row in group_moments_df.collect()
    )
    for pooled in (Moments.unpack(spark_pooled), numpy_pooled):
        assert pooled.count == len(y)
        np.testing.assert_allclose(pooled.mean, moments(x, y).mean, rtol=1e-12)
        np.testing.assert_allclose(
            pooled.covariance, moments(x, y).covariance, rtol=1e-8
        )
