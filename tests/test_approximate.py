"""Check that sketch- and sample-based estimates stay within their stated error bounds."""

import numpy as np
import pytest

from tests.support import assert_rows_equal, connect_duckdb, run_sql_to_pandas
from vitalpanel.operators.approximate import (
    approx_distinct_areas,
    approx_quantiles,
    sample_years,
)
from vitalpanel.plans import summaries
from vitalpanel.plans.catalog import get_reference_sql
from vitalpanel.plans.inputs import cleaned_records


def test_quantiles_are_input_values_within_rank_error(spark, data):
    with connect_duckdb(data) as connection:
        values = connection.sql(get_reference_sql("measure_values")).filter(
            "isfinite(value)"
        )
        groups = values.aggregate("race, sex, measure, list(value)").fetchall()
    expected = {group[:3]: np.array(group[3]) for group in groups}
    actual = summaries.approx_group_quantiles(spark, data).collect()
    assert {row[:4] for row in actual} == {
        (*key, p) for key in expected for p in (1, 5, 50, 95, 99)
    }
    for row in actual:
        values = expected[row[:3]]
        rank = row.percentile_no / 100 * len(values)
        rank_error = 0.001 * len(values) + 1
        assert row.value_count == len(values)
        assert row.estimate in values
        assert (values < row.estimate).sum() <= rank + rank_error
        assert (values <= row.estimate).sum() >= rank - rank_error


def test_quantiles_for_group_much_larger_than_sketch(spark):
    range_df = spark.range(2_000_000, numPartitions=20)
    df = range_df.selectExpr("'Ash' AS race", "float(id) AS value")
    for row in approx_quantiles(df, ["race"], ["value"]).collect():
        assert row.estimate == pytest.approx(20_000 * row.percentile_no, abs=2000)


def test_distinct_areas_at_every_grain(spark, data):
    with connect_duckdb(data) as connection:
        groups = connection.sql(
            f"""SELECT ['year_race', 'year', 'race', 'all'][grouping(data_year, race) + 1],
                       data_year, race, count(*), count(DISTINCT area_id)
                FROM ({get_reference_sql("clean_records")}) GROUP BY CUBE (data_year, race)"""
        ).fetchall()
    expected = {group[:4]: group[4] for group in groups}
    actual = {
        row[:4]: row[4]
        for row in summaries.approx_distinct_areas(spark, data).collect()
    }
    assert actual == pytest.approx(expected, rel=0.03)


def test_distinct_areas_when_cardinality_far_exceeds_sketch_size(spark):
    df = spark.range(1_000_000).selectExpr(
        "id div 2 AS area_id", "int(id % 4) AS data_year"
    )
    for row in approx_distinct_areas(df, ["data_year"]).collect():
        expected = {"all": 500_000, "year": 250_000}[row.grain]
        assert row.area_estimate == pytest.approx(expected, rel=0.03)


def test_sampled_means_match_sample_statistics(spark, medium_data):
    values_by_year = (
        run_sql_to_pandas("clean_records", medium_data)
        .groupby("data_year")
        .life_expectancy
    )
    sample_pdf = sample_years(cleaned_records(spark, medium_data)).rows.toPandas()
    assert sample_pdf.record_id.is_unique
    expected, within_bounds = [], []
    for year, population in values_by_year:
        sample = sample_pdf.life_expectancy[sample_pdf.data_year == year].astype(float)
        count = min(200, len(population))
        std_error = (
            sample.std() * np.sqrt(1 / count - 1 / len(population))
            if count > 1
            else None
        )
        expected.append((year, len(population), count, sample.mean(), std_error))
        abs_error = abs(sample.mean() - population.astype(float).mean())
        within_bounds.append(abs_error <= 3.5 * (std_error or 0) + 1e-9)
    assert_rows_equal(summaries.sampled_yearly_means(spark, medium_data), expected)
    assert np.mean(within_bounds) >= 0.95


def test_sample_depends_on_seed_but_not_partitioning(spark, odd_data):
    records_df = cleaned_records(spark, odd_data)

    def get_sampled_ids(df, seed):
        return {
            row.record_id for row in sample_years(df, size=5, seed=seed).rows.collect()
        }

    assert (
        get_sampled_ids(records_df, 1)
        == get_sampled_ids(records_df.repartition(7), 1)
        != get_sampled_ids(records_df, 2)
    )
