"""Test queries on empty tables and non-finite values. Only model-dependent queries may raise."""

import pytest

from tests.made_up import START, generate_edge_case_tables, write_data_dir
from vitalpanel.plans import models
from vitalpanel.plans.catalog import all_queries
from vitalpanel.regression.linear import NoTrainingRows

QUERIES = all_queries()
MODEL_DEPENDENT_QUERIES = {
    *(name for name, query in QUERIES.items() if query.__module__ == models.__name__),
    "stream_scoring",
    "stream_model_error",
} - {"linreg_backtest"}
EMPTY_INPUT_ROW_COUNTS = {
    "analysis_report_job": 26,
    "column_moments": 1,
    "column_quality_profile": 5,
    "describe_measures": 2,
    "describe_outliers": 2,
    "feature_correlations": 20,
    "iterative_sigma_clipping": 1,
    "row_counts": 1,
    "split_counts": 1,
    "variance_explained": 8,
    "yearly_extremes": 1,
}
NAN_PROPAGATING_QUERIES = [
    "area_inequality",
    "area_trends",
    "area_year_effects",
    "conflicting_records",
    "describe_measures",
    "iterative_sigma_clipping",
    "race_gap_by_year",
    "race_sex_stats",
    "refresh_group_means",
    "sampled_yearly_means",
    "sex_gap_by_year",
    "stats_cube",
    "stream_yearly_stats",
    "variance_explained",
    "yearly_change",
    "yearly_extremes",
]
NAN_IGNORING_QUERIES = [
    "approx_group_quantiles",
    "area_robust_outliers",
    "cohort_outliers",
    "decimal_slips",
    "feature_vectors",
    "high_mortality_rates",
    "linreg_fit",
    "measure_histogram",
    "request_drift",
    "stream_linreg_refit",
    "trend_breaks",
    "yearly_quartiles",
]


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def wild_data(tmp_path_factory):
    extreme_records = [
        (5000 + i, 999, "2000", "Ash", "Male", text, text, START, START)
        for i, text in enumerate(
            ["NaN", "Infinity", "-Infinity", "3e38", "-3e38", "1e-45"]
        )
    ]
    extreme_records.append(
        (6000, 999, "2000", "Ash", "Female", "70", "900", START, START)
    )
    records = generate_edge_case_tables()["mortality_records"] + extreme_records
    return write_data_dir(tmp_path_factory.mktemp("wild"), mortality_records=records)


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(request, result_of, empty_data, name):
    if name in MODEL_DEPENDENT_QUERIES:
        with pytest.raises(NoTrainingRows):
            result_of(request, empty_data)
    else:
        assert result_of(request, empty_data).count() == EMPTY_INPUT_ROW_COUNTS.get(
            name, 0
        )


@pytest.mark.parametrize("name", NAN_PROPAGATING_QUERIES + NAN_IGNORING_QUERIES)
def test_query_on_non_finite_values(request, result_of, wild_data, name):
    rows = result_of(request, wild_data).collect()
    assert rows
    assert any(value != value for row in rows for value in row) == (
        name in NAN_PROPAGATING_QUERIES
    )
