"""Queries for descriptive statistics and chart data."""

from pyspark.sql import DataFrame, SparkSession

from vitalpanel.columns import CATEGORY_COLUMNS, COHORT_COLUMNS, MEASURE_COLUMNS
from vitalpanel.functions.statistics import to_decimal
from vitalpanel.functions.syntax import double, aliased_exprs
from vitalpanel.jobs.analysis import read_report_metrics, run_analysis
from vitalpanel.operators import approximate, charts, descriptive, quantiles
from vitalpanel.operators.descriptive import (
    MEANS,
    STDDEVS,
    cast_to_decimals,
    cast_to_floats,
)
from vitalpanel.operators.ordering import with_rank
from vitalpanel.operators.outliers import SIGMAS
from vitalpanel.plans.inputs import cleaned_records, record_summary, temporary_inbox
from vitalpanel.sources.scratch import new_scratch_path, checkpoint_with_size


def analysis_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis pipeline on the input CSV files and return one row per reported metric."""
    with temporary_inbox(spark, data_dir) as inbox_dir:
        return read_report_metrics(
            run_analysis(spark, inbox_dir, new_scratch_path(spark, "analysis"))
        )


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and lower two-sigma threshold of each measure."""
    threshold_exprs = aliased_exprs(
        low_threshold=f"mean_value - {double(SIGMAS)} * stddev_value"
    )
    return descriptive.describe(record_summary(spark, data_dir)).select(
        "*", *threshold_exprs
    )


def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the means and standard deviations needed by the outlier rule."""
    return record_summary(spark, data_dir).by().select(*MEANS, *STDDEVS)


def yearly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly mean death rate and life expectancy, ranked by year."""
    means_df = descriptive.yearly_means(record_summary(spark, data_dir, "data_year"))
    return with_rank(checkpoint_with_size(means_df), "sort_position", ["data_year"])


def yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum yearly mean of each measure."""
    return descriptive.yearly_extremes(record_summary(spark, data_dir, "data_year"))


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means and stddevs by race and by sex, to one decimal place, ranked by category."""
    stats_df = descriptive.category_stats(
        record_summary(spark, data_dir, *CATEGORY_COLUMNS)
    )
    return with_rank(
        checkpoint_with_size(stats_df),
        "sort_position",
        ["category"],
        within=["dimension"],
    )


def race_sex_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means and stddevs for each observed (race, sex) pair, ranked by pair."""
    stats_df = descriptive.pair_stats(
        record_summary(spark, data_dir, *CATEGORY_COLUMNS)
    )
    return with_rank(checkpoint_with_size(stats_df), "sort_position", CATEGORY_COLUMNS)


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's mean by race and by sex, to one decimal place."""
    stats_df = record_summary(spark, data_dir, *CATEGORY_COLUMNS).by_each(
        *CATEGORY_COLUMNS
    )
    return stats_df.selectExpr("dimension", "category", *cast_to_decimals(*MEANS))


def group_mean_two_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's mean per observed (race, sex) pair."""
    stats_df = record_summary(spark, data_dir, *CATEGORY_COLUMNS).by(*CATEGORY_COLUMNS)
    return stats_df.selectExpr(*CATEGORY_COLUMNS, *cast_to_floats(*MEANS))


def group_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's stddev by race and by sex, to one decimal place."""
    stats_df = record_summary(spark, data_dir, *CATEGORY_COLUMNS).by_each(
        *CATEGORY_COLUMNS
    )
    return stats_df.selectExpr("dimension", "category", *cast_to_decimals(*STDDEVS))


def group_stddev_two_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's stddev per observed (race, sex) pair, to one decimal place."""
    stats_df = record_summary(spark, data_dir, *CATEGORY_COLUMNS).by(*CATEGORY_COLUMNS)
    return stats_df.selectExpr(*CATEGORY_COLUMNS, *cast_to_decimals(*STDDEVS))


def round_to_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each record's measures to the decimal types used in reports; overflows become null."""
    digits = {
        measure: descriptive.REPORTED_DIGITS[f"mean_{measure}"]
        for measure in MEASURE_COLUMNS
    }
    decimal_exprs = {
        measure: to_decimal(measure, digits[measure]) for measure in MEASURE_COLUMNS
    }
    return cleaned_records(spark, data_dir).select(
        "record_id", *aliased_exprs(**decimal_exprs)
    )


def narrow_to_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's means as doubles and downcast them to 32-bit floats for storage."""
    stats_df = record_summary(spark, data_dir, "area_id").by("area_id")
    return stats_df.selectExpr("area_id", *cast_to_floats(*MEANS))


def stats_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, means and standard deviations over a cube of year, race and sex."""
    return descriptive.stats_cube(record_summary(spark, data_dir, *COHORT_COLUMNS))


def variance_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each measure's variance explained by year, race, sex and area."""
    return descriptive.variance_explained(cleaned_records(spark, data_dir))


def line_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build line chart data for the yearly means of each measure."""
    return charts.line_series(record_summary(spark, data_dir, "data_year"))


def bar_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bar chart data for each measure's means, with race as category and sex as series."""
    return charts.bar_matrix(record_summary(spark, data_dir, *CATEGORY_COLUMNS))


def measure_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histogram data for both measures."""
    return charts.histogram(cleaned_records(spark, data_dir))


def yearly_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build box plot data: each year's exact quartiles and count of values outside the fences."""
    quartiles_df = quantiles.quartiles(cleaned_records(spark, data_dir), ["data_year"])
    return quartiles_df.select("measure", *quartiles_df.drop("measure").columns)


def approx_group_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail percentiles of both measures by race and sex."""
    return approximate.approx_quantiles(cleaned_records(spark, data_dir))


def approx_distinct_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct area count by year, by race, by (year, race) and overall."""
    return approximate.approx_distinct_areas(cleaned_records(spark, data_dir))


def sampled_yearly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly mean life expectancy and its standard error by sampling 200 records per year.

    The ``sample`` study also stores the sampled records.
    """
    return approximate.sample_years(cleaned_records(spark, data_dir)).means
