"""Check that Spark's physical plans have the structure needed to scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from vitalpanel.plans.catalog import all_queries
from vitalpanel.plans.inputs import restore_inbox
from vitalpanel.sources.csv_files import read_inbox

# Scanned columns and shuffle count for queries that run as a single physical plan.
EXPECTED_PLAN_SHAPES = {
    "row_counts": ("life_expectancy", 1),
    "describe_measures": ("life_expectancy death_rate", 1),
    "yearly_extremes": ("data_year life_expectancy death_rate", 2),
    "stats_cube": ("data_year race sex life_expectancy death_rate", 2),
    "series_gaps": ("area_id data_year life_expectancy", 2),
    "area_trends": ("area_id data_year life_expectancy", 2),
    "yearly_change": ("data_year race sex life_expectancy", 2),
    "sex_gap_by_year": ("area_id data_year race sex life_expectancy", 2),
    "approx_distinct_areas": ("area_id data_year race life_expectancy", 2),
    "variance_explained": ("area_id data_year race sex life_expectancy death_rate", 2),
    "conflicting_records": (
        "record_id area_id data_year race sex life_expectancy death_rate",
        1,
    ),
    "train_test_split": ("record_id data_year race sex life_expectancy death_rate", 0),
}


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(query: str | DataFrame) -> str:
        df = (
            all_queries()[query](spark, small_data) if isinstance(query, str) else query
        )
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", EXPECTED_PLAN_SHAPES)
def test_single_column_pruned_scan_and_expected_shuffles(plan_of, name):
    columns, shuffle_count = EXPECTED_PLAN_SHAPES[name]
    plan = plan_of(name)
    [schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == columns.split()
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffle_count


def test_excess_mortality_shuffles_and_sorts_weighted_records_once(plan_of):
    plan_tree = plan_of("excess_mortality").partition("\n\n")[0]
    operators = re.findall(
        r"\b(Exchange|Sort|Window|HashAggregate|\w+Join)\b", plan_tree
    )
    assert re.search(
        r"HashAggregate (Window )+Sort Exchange \w+Join", " ".join(operators)
    )


def test_filters_are_pushed_down_to_scan(plan_of):
    [pushed_filters] = re.findall(r"PushedFilters: (.*)", plan_of("sex_gap_by_year"))
    assert "IsNotNull(life_expectancy)" in pushed_filters
    assert "In(sex, [Female,Male])" in pushed_filters


@pytest.mark.parametrize("name", ["lowest_areas_by_year", "sampled_yearly_means"])
def test_per_year_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "bar_matrix",
        "cohort_outliers",
        "describe_outliers",
        "label_variants",
        "linreg_predict",
    ],
)
def test_no_cartesian_products_or_python_udfs(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Python|InArrow", plan_of(name))


def test_file_id_filter_prunes_partitions(spark, odd_data):
    df = read_inbox(spark, restore_inbox(spark, odd_data))
    filtered_df = df.filter("file_id IN (2, 77)")
    assert filtered_df.rdd.getNumPartitions() == 1 < df.rdd.getNumPartitions()
