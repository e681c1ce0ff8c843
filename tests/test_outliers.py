"""Test outlier rule edge cases and compare sigma clipping with a pandas reference."""

from math import inf, nan

import pandas as pd
import pytest

from tests.made_up import create_typed_df
from tests.support import assert_rows_equal, run_sql_to_pandas
from vitalpanel.columns import MEASURE_COLUMNS
from vitalpanel.operators import outliers, quantiles
from vitalpanel.operators.clipping import sigma_clip
from vitalpanel.plans.inputs import cleaned_records
from vitalpanel.plans.outliers import iterative_sigma_clipping

INLIER_ROWS = [
    {"life_expectancy": 70.0 + n % 3, "death_rate": 900.0 + n % 5} for n in range(40)
]


def collect_outliers(spark, extra_rows, **options):
    outliers_df = outliers.sigma_outliers(
        create_typed_df(spark, extra_rows + INLIER_ROWS), **options
    )
    return sorted((row.record_id, *row[-2:]) for row in outliers_df.collect())


def test_flags_outliers_on_configured_tail_of_either_measure(spark):
    low_life_expectancy = {"life_expectancy": 7.0, "death_rate": None}
    extra_rows = [low_life_expectancy, {"death_rate": 9.0}, {"death_rate": 1800.0}]
    assert collect_outliers(spark, extra_rows) == [(0, True, False), (1, False, True)]
    adverse_outliers = collect_outliers(spark, extra_rows, tails=outliers.ADVERSE_TAILS)
    assert adverse_outliers == [(0, True, False), (2, False, True)]


@pytest.mark.parametrize("wild", [nan, inf, -inf])
def test_measure_with_non_finite_threshold_flags_nothing(spark, wild):
    extra_rows = [
        {"life_expectancy": wild},
        {"life_expectancy": 7.0},
        {"death_rate": 9.0},
    ]
    assert collect_outliers(spark, extra_rows) == [(2, False, True)]


def test_single_row_is_not_an_outlier(spark):
    assert outliers.sigma_outliers(create_typed_df(spark, [{}])).isEmpty()


def test_threshold_is_exclusive_and_ignores_nan(spark):
    rule = outliers.SigmaRule((outliers.Threshold("death_rate", "high", 900.0),))
    df = create_typed_df(
        spark, [{"death_rate": rate} for rate in (900.0, 900.5, nan, inf, None)]
    )
    assert_rows_equal(rule.outliers(df).select("death_rate"), [(900.5,), (inf,)])


def test_shares_are_null_when_nothing_is_flagged(spark):
    rates = outliers.high_mortality_rates(create_typed_df(spark, [{}, {}]))
    assert_rows_equal(rates, [("Ash", "Female", 2, 0, 0, 0, 0.0, None)])


def test_cohorts_with_zero_or_nan_stddev_have_no_outliers(spark):
    constant_cohort = [{"data_year": 1, "life_expectancy": 70.1}] * 49
    nan_cohort = [
        {"data_year": 2, "life_expectancy": value} for value in [nan, 7.0, *[70.0] * 9]
    ]
    assert outliers.cohort_outliers(
        create_typed_df(spark, constant_cohort + nan_cohort)
    ).isEmpty()


@pytest.mark.parametrize("large", [False, True])
def test_order_statistics_skip_non_finite_values(spark, large, request):
    if large:
        request.getfixturevalue("as_if_large")
    values = [nan, inf, -inf, None, 1.0, 900.0, *[70.0] * 50]
    df = create_typed_df(
        spark, [{"life_expectancy": value, "death_rate": nan} for value in values]
    )
    assert_rows_equal(
        quantiles.quartiles(df, ["area_id"]),
        [(1, "life_expectancy", 52, 70.0, 70.0, 70.0, 1, 1)],
    )
    assert_rows_equal(
        quantiles.robust_outliers(df, ["area_id"]),
        [(1, "life_expectancy", 52, 70.0, 0.0, 0, 0)],
    )


def run_reference_clipping(pdf: pd.DataFrame) -> tuple[list[tuple], pd.DataFrame]:
    history = []
    while not history or history[-1][-1]:
        values = pdf[list(MEASURE_COLUMNS)].astype(float)
        is_outlier = ((values - values.mean()).abs() > 3 * values.std()).any(axis=1)
        stats = values.agg(["mean", "std"]).to_numpy().T.ravel()
        history.append((len(history) + 1, len(pdf), *stats, is_outlier.sum()))
        pdf = pdf[~is_outlier]
    return history, pdf


def test_clipping_matches_reference(spark, data):
    history, expected_remaining = run_reference_clipping(
        run_sql_to_pandas("clean_records", data)
    )
    assert len(history) > 2
    assert_rows_equal(iterative_sigma_clipping(spark, data), history)
    remaining_df = sigma_clip(cleaned_records(spark, data)).remaining
    assert_rows_equal(
        remaining_df.select("record_id"), zip(expected_remaining.record_id)
    )


def test_clipping_iterates_until_convergence(spark):
    exponential_outliers = [
        {"life_expectancy": 100.0 * 8.0**exponent} for exponent in range(25)
    ]
    df = create_typed_df(spark, exponential_outliers + INLIER_ROWS)
    history, _ = run_reference_clipping(df.toPandas())
    assert len(history) == 26
    assert_rows_equal(sigma_clip(df).history, history)


def test_measure_is_clipped_after_its_nan_row_is_removed(spark):
    extra_rows = [{"life_expectancy": nan, "death_rate": 1e6}, {"life_expectancy": 7.0}]
    history = sigma_clip(create_typed_df(spark, extra_rows + INLIER_ROWS)).history
    assert_rows_equal(
        history.select("round_no", "removed_count"), [(1, 1), (2, 1), (3, 0)]
    )


def test_clipping_empty_input_runs_one_iteration(spark):
    assert_rows_equal(
        sigma_clip(create_typed_df(spark, [])).history,
        [(1, 0, None, None, None, None, 0)],
    )
