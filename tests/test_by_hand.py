"""Test queries on a small synthetic dataset against hand-computed expected values."""

from math import sqrt

import numpy as np
import pytest

from tests.made_up import START, create_typed_df, write_data_dir
from tests.support import assert_rows_equal
from vitalpanel.operators import repairs, trends
from vitalpanel.plans.catalog import all_queries
from vitalpanel.regression.diagnostics import error_by_group
from vitalpanel.regression.features import RAW_FEATURES, prepare_features
from vitalpanel.regression.linear import LinearModel
from vitalpanel.regression.predictor import Predictor
from vitalpanel.sources.tables import read_records

# Columns: record ID, area ID, year, race, sex, life expectancy, death rate.
RECORDS = [
    (1, 1, "2000", "Ash", "Female", "80", "600"),
    (2, 1, "2000", "Ash", "Male", "70", "1000"),
    (3, 1, "2000.0", "Ash", "Male", "72", "800"),
    (4, 2, "2000", "Ash", "Female", "60", "1400"),
    (5, 2, "2000", "Ash", "Male", "62", "1200"),
    (6, 2, "2000", "Birch", "Male", "52", None),
    (7, 1, "2001", "Ash", "Male", "74", "1500"),
    (8, 1, "2005", "Ash", "Male", "78", "600"),
    (9, 2, "2003", "ash ", "Male", "n/a", "900"),
    (10, 2, "2004", "Birch", "Female", None, "1000"),
]
POPULATIONS = [
    (1, 100),
    (2, 300),
    (2, 300),
    (3, 100),
    (4, 0),
    (6, 500),
    (7, 1000),
    (8, 2000),
]
REQUESTS = [
    (1, START, "2001", "Ash", "Male", "650"),
    (1, START, "2001", "Ash", "Male", "650"),
    (2, START, "2030", "Fir", "Male", "610"),
]
# Maps each query name to a filter condition and the expected rows after filtering.
EXPECTED = {
    "yearly_change": (
        "race = 'Ash' AND sex = 'Male'",
        [
            ("Ash", "Male", 2000, 68.0, None, 68.0, 1),
            ("Ash", "Male", 2001, 74.0, 6.0, 71.0, 2),
            ("Ash", "Male", 2005, 78.0, None, 76.0, 2),
        ],
    ),
    "sex_gap_by_year": ("true", [(2000, "Ash", 2, 3.5, -2.0, 9.0, 1)]),
    "race_gap_by_year": (
        "data_year = 2000 AND sex = 'Male'",
        [
            (2000, "Male", "Ash", 3, 4.0, 1.0, 1),
            (2000, "Male", "Birch", 1, -12.0, None, 2),
        ],
    ),
    "lowest_areas_by_year": (
        "data_year = 2000",
        [(2000, 1, 2, 3, 58.0, 1300.0), (2000, 2, 1, 3, 74.0, 800.0)],
    ),
    "series_gaps": ("true", [(1, 2002, 2004, 3)]),
    "conflicting_records": ("true", [(1, 2000, "Ash", "Male", 2, 2, 2, 3, 70.0, 72.0)]),
    "label_variants": (
        "dimension = 'race'",
        [
            ("race", "Ash", 7, "Ash", 2, 8),
            ("race", "ash ", 1, "Ash", 2, 8),
            ("race", "Birch", 2, "Birch", 1, 2),
        ],
    ),
    "column_quality_profile": (
        "true",
        [
            ("data_year", 10, 0, 0, 0, 6, 6),
            ("race", 10, 0, 0, 1, 3, 5),
            ("sex", 10, 0, 0, 0, 2, 6),
            ("life_expectancy", 10, 1, 1, 0, 9, 3),
            ("death_rate", 10, 1, 0, 0, 7, 4),
        ],
    ),
    "stats_cube": (
        "grain = 'year_sex' AND data_year = 2000",
        [
            (
                "year_sex",
                2000,
                None,
                "Female",
                2,
                2,
                70.0,
                sqrt(200),
                1000.0,
                sqrt(320_000),
            ),
            ("year_sex", 2000, None, "Male", 4, 3, 64.0, sqrt(248 / 3), 1000.0, 200.0),
        ],
    ),
    # Area means are 74 and 58, so the mean absolute difference over all four ordered pairs is 8.
    "area_inequality": ("data_year = 2000", [(2000, 2, 66.0, sqrt(128), 8 / (2 * 66))]),
    "request_drift": (
        "true",
        [
            ("year", 8, 2, 50.0, 50.0),
            ("death_rate", 8, 2, 75.0, 0.0),
            ("sex", 8, 2, 25.0, 0.0),
            ("race", 8, 2, 50.0, 50.0),
        ],
    ),
    "weighted_yearly_means": ("data_year = 2000", [(2000, 6, 4, 1000, 62.2, 880.0)]),
    # The weighted male death rate for area 1 in 2000 is (300 * 1000 + 100 * 800) / 400 = 950.
    "excess_mortality": (
        "sex = 'Male'",
        [
            (2000, "Ash", "Male", 1, 0, None, None, None, None),
            (2001, "Ash", "Male", 1, 1, 1000, 15.0, 9.5, 1500 / 950),
            (2005, "Ash", "Male", 1, 1, 2000, 12.0, 24.5, 600 / 1225),
        ],
    ),
}
YEARS = range(1870, 1930)


def write_records_dir(path, records: list[tuple], **tables: list[tuple]) -> str:
    return write_data_dir(
        path, mortality_records=[(*x, START, START) for x in records], **tables
    )


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("by-hand")
    return write_records_dir(
        path, RECORDS, record_populations=POPULATIONS, scoring_requests=REQUESTS
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(request, result_of, example, name):
    condition, expected_rows = EXPECTED[name]
    assert_rows_equal(result_of(request, example).filter(condition), expected_rows)


def test_harmonised_records(spark, tmp_path):
    label_variants = [
        ("Ash", "Male"),
        ("Ash", "male"),
        (" ASH", "male"),
        ("Fir", "M"),
        (None, None),
    ]
    records = [
        (n, 1, "2000", *labels, "70", None) for n, labels in enumerate(label_variants)
    ]
    result_df = all_queries()["harmonised_records"](
        spark, write_records_dir(tmp_path, records)
    )
    assert_rows_equal(
        result_df.select("race", "sex"), [("Ash", "male")] * 3 + label_variants[3:]
    )


def test_feature_correlations(spark, tmp_path):
    values = [("1", "3", "4"), ("2", "1", "8"), ("3", "2", "12")]
    records = [
        (n, 1, year, "Ash", "Male", *measures)
        for n, (year, *measures) in enumerate(values)
    ]
    result_df = all_queries()["feature_correlations"](
        spark, write_records_dir(tmp_path, records)
    )
    raw_corr_df = result_df.filter(
        "feature_set = 'raw' AND correlation IS NOT NULL"
    ).drop("feature_set")
    pairs = [
        ("year", "death_rate", 1.0),
        ("year", "label", -0.5),
        ("death_rate", "label", -0.5),
    ]
    assert_rows_equal(
        raw_corr_df, [(a, b, 3, correlation) for a, b, correlation in pairs]
    )


def test_group_errors_and_imputation_with_fixed_weights(spark, example):
    records_df = read_records(spark, example)
    features = prepare_features(records_df)
    # Intercept of 80 years, -1 per 100 deaths, +2 for Female (code 1) and -5 for Birch (code 1).
    model = LinearModel(RAW_FEATURES, np.array([0, -0.01, 2, -5, 80]))
    expected_female = ("Ash", "Female", 2, 70.0, 72.0, sqrt((4**2 + 8**2) / 2), 6.0)
    expected_male = ("Ash", "Male", 5, 71.2, 69.8, sqrt((6**2 + 9**2 + 4**2) / 5), 3.8)
    assert_rows_equal(
        error_by_group(model, features.usable), [expected_female, expected_male]
    )
    imputed_df = Predictor(features.vocabulary, model, 0.0).impute(records_df)
    assert_rows_equal(imputed_df, [(9, "unreadable", None), (10, "missing", 67.0)])


def test_detects_decimal_shift_in_year_with_nine_values(spark):
    df = create_typed_df(spark, [{"life_expectancy": 7.0}] + [{}] * 8)
    assert_rows_equal(
        repairs.decimal_slips(df), [(0, "life_expectancy", 2000, 7.0, 70.0, 9, 1, 70.0)]
    )


def create_area_series_df(spark, **series_by_area: dict[int, float]):
    return create_typed_df(
        spark,
        [
            {"area_id": area_id, "data_year": year, "life_expectancy": life_expectancy}
            for area_id, series in enumerate(series_by_area.values())
            for year, life_expectancy in series.items()
        ],
    )


def test_trend_breaks_reports_only_true_breakpoints(spark):
    df = create_area_series_df(
        spark,
        broken={
            year: 30 + (year - 1870) / 2 if year < 1890 else 45.0 for year in YEARS
        },
        short={year: 50.0 + year % 2 for year in range(1850, 1859)},
        flat=dict.fromkeys(YEARS, 61.3),
        straight={year: 40 + 0.17 * (year - 1870) for year in YEARS},
    )
    no_break_rows = [
        (area_id, year_count, 0, *[None] * 4)
        for area_id, year_count in [(1, 9), (2, 60), (3, 60)]
    ]
    assert_rows_equal(
        trends.trend_breaks(df), [(0, 60, 0, 1890, 0.5, 0.0, 1.0), *no_break_rows]
    )


def test_trend_breaks_includes_mistyped_years_unless_range_is_given(spark):
    df = create_area_series_df(
        spark, typos={195: 1.0, **dict.fromkeys(YEARS, 61.3), 19600: 1.0, 1930: np.nan}
    )
    assert_rows_equal(
        trends.trend_breaks(df).select("year_count", "ignored_count"), [(62, 1)]
    )
    assert_rows_equal(
        trends.trend_breaks(df, years=range(1800, 2100)), [(0, 60, 3, *[None] * 4)]
    )
