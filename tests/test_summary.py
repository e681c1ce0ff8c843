"""Edge case tests for descriptive statistics and chart data."""

from decimal import Decimal
from math import inf, nan

import numpy as np
import pytest

from tests.made_up import create_typed_df
from tests.support import assert_rows_equal
from vitalpanel.operators import charts, descriptive, trends
from vitalpanel.operators.summary import Summary


def create_life_expectancy_df(spark, values, **overrides):
    """Create a DataFrame with one row per life expectancy value, each in a distinct year."""
    rows = [
        {"data_year": 1900 + index, "life_expectancy": value, **overrides}
        for index, value in enumerate(values)
    ]
    return create_typed_df(spark, rows)


@pytest.mark.parametrize("keys", [(), ("data_year",)], ids=["direct", "combined"])
@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], (0, None, None, None, None)),
        ([None, None], (0, None, None, None, None)),
        ([70.0, None], (1, 70.0, None, 70.0, 70.0)),
        ([1.0, 2.0, 6.0, None], (3, 3.0, 7**0.5, 1.0, 6.0)),
        ([1.0, nan], (2, nan, nan, 1.0, nan)),
        ([1.0, inf], (2, inf, nan, 1.0, inf)),
        ([inf, inf], (2, inf, nan, inf, inf)),
        ([-inf, inf], (2, nan, nan, -inf, inf)),
    ],
)
def test_describe(spark, keys, values, expected):
    summary = Summary.of(
        create_life_expectancy_df(spark, values), keys, ["life_expectancy"]
    )
    assert_rows_equal(descriptive.describe(summary), [("life_expectancy", *expected)])


def test_merging_groups_preserves_precision_for_large_values(spark):
    values = 1.6e7 + np.random.default_rng(1).integers(3, size=500)
    years = np.random.default_rng(2).zipf(1.5, size=500) % 50
    rows = [
        {"data_year": y, "life_expectancy": v}
        for y, v in zip(years, values, strict=True)
    ]
    [overall] = Summary.of(create_typed_df(spark, rows)).by().collect()
    assert overall.stddev_life_expectancy == pytest.approx(values.std(ddof=1), rel=1e-7)


def test_constant_values_have_exactly_zero_variance(spark):
    df = create_typed_df(
        spark, [{"data_year": n % 7, "life_expectancy": 70.1} for n in range(331)]
    )
    for keys in ((), ("data_year",)):
        assert Summary.of(df, keys).by().first().stddev_life_expectancy == 0
    variance_df = descriptive.variance_explained(df)
    assert {tuple(row[-3:]) for row in variance_df.collect()} == {(0, 0, None)}


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        (70.25, "70.3"),
        (-70.25, "-70.3"),
        (99.94, "99.9"),
        (99.96, None),
        (nan, None),
        (inf, None),
    ],
)
def test_reported_means_have_one_decimal_or_are_null(spark, value, expected):
    [stats] = descriptive.category_stats(
        Summary.of(create_life_expectancy_df(spark, [value])), ["race"]
    ).collect()
    assert stats.mean_life_expectancy == (expected and Decimal(expected))
    assert stats.stddev_life_expectancy is None


def test_null_category_has_zero_count(spark):
    df = create_typed_df(
        spark, [{"race": "Ash", "sex": None}, {"race": None, "sex": None}]
    )
    expected = [
        ("race", "Ash", 1, 100.0, 1),
        ("race", None, 0, 0.0, 2),
        ("sex", None, 0, None, 1),
    ]
    assert_rows_equal(descriptive.category_shares(Summary.of(df)), expected)


def test_variance_explained_includes_all_null_factor(spark):
    variance_df = descriptive.variance_explained(
        create_life_expectancy_df(spark, [60.0, 80.0], area_id=None)
    )
    assert_rows_equal(
        variance_df.filter("measure = 'life_expectancy'").drop("measure"),
        [
            ("area_id", 0, 0, None, None, None),
            ("data_year", 2, 2, 200.0, 0.0, 1.0),
            ("race", 2, 1, 0.0, 200.0, 0.0),
            ("sex", 2, 1, 0.0, 200.0, 0.0),
        ],
    )


def test_bar_table_returns_null_for_missing_pair(spark):
    rows = [
        {"life_expectancy": 80.0},
        {"sex": "Male"},
        {"race": "Birch", "sex": "Male"},
    ]
    summary = Summary.of(create_typed_df(spark, rows), measures=["life_expectancy"])
    bar_df = charts.bar_table(summary, ["Female", "Male"])
    assert bar_df.columns == ["measure", "race", "Female", "Male"]
    assert_rows_equal(
        bar_df.drop("measure"), [("Ash", 80.0, 70.0), ("Birch", None, 70.0)]
    )


def test_histogram_bins_extreme_values_and_skips_non_finite(spark):
    df = create_life_expectancy_df(
        spark, [-1e-30, -50.0, -0.0, 49.9, 50.0, 50 * 2.0**100, nan, inf, None]
    )
    bins_df = charts.histogram(df, {"life_expectancy": 50.0}).select(
        "bin_start", "value_count"
    )
    assert_rows_equal(
        bins_df, [(-50.0, 2), (0.0, 2), (50.0, 1), (50 * 2.0**100, 1)], tolerance=0
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([70.0], (None, None, None)),
        ([70.5] * 7, (0.0, None, 70.5)),
        ([70.0, 71.0, 72.0], (1.0, 1.0, 82.0)),
        ([70.0, nan], (nan, nan, nan)),
    ],
)
def test_area_trend_lines(spark, values, expected):
    trends_df = trends.area_trends(create_life_expectancy_df(spark, values))
    assert_rows_equal(trends_df.select("slope", "r2", "projection"), [expected])
