"""Test year and area fixed effects against least squares on the full design matrix."""

from math import nan

import numpy as np
import pandas as pd

from tests.made_up import create_typed_df
from tests.support import assert_rows_equal, run_sql_to_pandas
from vitalpanel.operators.effects import area_year_effects
from vitalpanel.plans import trends

TOLERANCE = 1e-5


def solve_least_squares(pdf: pd.DataFrame) -> tuple[list[tuple], list[tuple]]:
    pdf = pdf.dropna(subset=["area_id", "data_year"]).astype({"life_expectancy": float})
    year_dummies, area_dummies = (
        pd.get_dummies(pdf[key], dtype=float) for key in ("data_year", "area_id")
    )
    y = pdf.life_expectancy
    demeaned_dummies = area_dummies - area_dummies.groupby(pdf.data_year).transform(
        "mean"
    )
    # With areas weighted by row count, the minimum-norm solution has zero-mean effects.
    sqrt_counts = np.sqrt(area_dummies.sum())
    effects = (
        np.linalg.lstsq(demeaned_dummies / sqrt_counts, y, rcond=1e-9)[0] / sqrt_counts
    )
    by_year = pdf.assign(adjusted=y - area_dummies @ effects).groupby("data_year")
    yearly_stats = (
        by_year.area_id.nunique(),
        by_year.life_expectancy.mean(),
        by_year.adjusted.mean(),
    )
    return (
        list(zip(year_dummies.columns, by_year.size(), *yearly_stats, strict=True)),
        list(
            zip(
                area_dummies.columns,
                area_dummies.sum().astype(int),
                effects,
                strict=True,
            )
        ),
    )


def assert_matches_least_squares(spark, rows):
    df = create_typed_df(spark, rows)
    expected_years, expected_areas = solve_least_squares(df.toPandas())
    result = area_year_effects(df)
    assert_rows_equal(result.years, expected_years, TOLERANCE)
    assert_rows_equal(result.areas, expected_areas, TOLERANCE * 70)


def make_record(area_id, year, life_expectancy):
    return {
        "area_id": area_id,
        "data_year": year,
        "life_expectancy": float(life_expectancy),
    }


def test_matches_least_squares_on_full_dataset(spark, data):
    expected_years, _ = solve_least_squares(run_sql_to_pandas("clean_records", data))
    assert_rows_equal(trends.area_year_effects(spark, data), expected_years, TOLERANCE)


def test_connected_components_are_centred_independently(spark):
    component_a = [
        make_record(1, 1, 50),
        make_record(1, 2, 54),
        make_record(2, 2, 60),
        make_record(2, 2, 61),
        make_record(2, 3, 70),
    ]
    component_b = [make_record(3, 7, 80), make_record(3, 8, 81), make_record(4, 8, 60)]
    assert_matches_least_squares(
        spark, [*component_a, *component_b, make_record(5, 9, 33)]
    )


def test_matches_least_squares_on_sparsely_connected_years(spark):
    chain = [
        make_record(n, n + step, 50 + 3 * step + n % 4)
        for n in range(15)
        for step in (0, 1)
    ]
    assert_matches_least_squares(
        spark,
        chain + [make_record(100, 0, 40)] * 300 + [make_record(101, 15, 90)] * 300,
    )


def test_nan_propagates_only_within_its_connected_component(spark):
    nan_component = [
        make_record(1, 1, nan),
        make_record(1, 2, 54),
        make_record(2, 2, 60),
        make_record(2, 3, 70),
    ]
    result = area_year_effects(
        create_typed_df(
            spark, [*nan_component, make_record(3, 7, 80), make_record(3, 8, 82)]
        )
    )
    expected_means = [(1, nan), (2, nan), (3, nan), (7, 80.0), (8, 82.0)]
    assert_rows_equal(result.years.select("data_year", "adjusted_mean"), expected_means)
    assert_rows_equal(
        result.areas.select("area_id", "effect"), [(1, nan), (2, nan), (3, 0.0)]
    )
