"""Queries for detecting outliers and breaking them down by demographic group."""

from pyspark.sql import DataFrame, SparkSession

from vitalpanel.columns import CATEGORY_COLUMNS
from vitalpanel.operators import charts, descriptive, outliers, quantiles
from vitalpanel.operators.clipping import sigma_clip
from vitalpanel.operators.ordering import with_rank
from vitalpanel.operators.summary import Summary
from vitalpanel.plans.inputs import cleaned_records
from vitalpanel.sources.scratch import checkpoint_with_size


def sigma_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a measure more than two sigma below its mean, ranked by year."""
    outliers_df = checkpoint_with_size(_low_outliers(spark, data_dir).drop("area_id"))
    return with_rank(
        outliers_df, "sort_position", ["data_year", "record_id"], dtype="bigint"
    )


def sort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the outliers by race, sex and record ID, with null categories first."""
    sort_keys = [*CATEGORY_COLUMNS, "record_id"]
    outliers_df = checkpoint_with_size(
        _low_outliers(spark, data_dir).select(*sort_keys)
    )
    return with_rank(outliers_df, "sort_position", sort_keys, dtype="bigint")


def describe_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min and max of each measure among the outliers."""
    return descriptive.describe(Summary.of(_low_outliers(spark, data_dir), ()))


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outliers by race and by sex."""
    counts_df = descriptive.category_counts(_outlier_summary(spark, data_dir))
    return counts_df.withColumnRenamed("row_count", "outlier_count")


def outlier_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier counts and percentages by race and by sex, in descending order."""
    shares_df = descriptive.category_shares(_outlier_summary(spark, data_dir))
    return shares_df.withColumnRenamed("row_count", "outlier_count")


def percent_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of all outliers by race and by sex."""
    return outlier_shares(spark, data_dir).select("dimension", "category", "percent")


def sort_by_count_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank races and sexes by descending outlier count, breaking ties by category."""
    return outlier_shares(spark, data_dir).drop("percent")


def pie_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pie chart data for the outliers by race and by sex."""
    return charts.pie_slices(
        descriptive.category_shares(_outlier_summary(spark, data_dir))
    )


def high_mortality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of low life expectancy or high death rate for each race and sex."""
    return outliers.high_mortality_rates(cleaned_records(spark, data_dir))


def cohort_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values more than two sigma from the mean of their (year, race, sex) cohort."""
    return outliers.cohort_outliers(cleaned_records(spark, data_dir))


def area_robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each area's outliers using its median and median absolute deviation (MAD)."""
    return quantiles.robust_outliers(cleaned_records(spark, data_dir), ["area_id"])


def iterative_sigma_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three-sigma clipping to convergence and return each iteration's means and stddevs.

    The ``clipping`` study also stores the retained records.
    """
    return sigma_clip(cleaned_records(spark, data_dir)).history


def _low_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.sigma_outliers(cleaned_records(spark, data_dir))


def _outlier_summary(spark: SparkSession, data_dir: str) -> Summary:
    return Summary.of(_low_outliers(spark, data_dir), CATEGORY_COLUMNS)
