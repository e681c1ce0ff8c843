"""Compare each query's result with its reference SQL, where one exists."""

import pytest

from tests.support import assert_matches_sql
from vitalpanel.plans.catalog import all_queries, has_sql, get_reference_sql

QUERIES = {name: query for name, query in all_queries().items() if has_sql(name)}
SIZE_DEPENDENT_QUERIES = [
    "area_inequality",
    "area_robust_outliers",
    "bar_matrix",
    "category_stats",
    "cohort_outliers",
    "conflicting_records",
    "decimal_slips",
    "excess_mortality",
    "feature_vectors",
    "harmonised_records",
    "measure_histogram",
    "outlier_shares",
    "race_gap_by_year",
    "score_with_saved_model",
    "sigma_outliers",
    "stream_model_error",
    "stream_scoring",
    "yearly_quartiles",
]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_data(request, result_of, medium_data, name):
    assert_matches_sql(
        result_of(request, medium_data), get_reference_sql(name), medium_data
    )


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_cases(request, result_of, odd_data, name):
    assert_matches_sql(result_of(request, odd_data), get_reference_sql(name), odd_data)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_with_large_table_plans(spark, odd_data, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_data), get_reference_sql(name), odd_data
    )
