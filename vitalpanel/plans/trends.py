"""Queries for trends over time and disparities by sex, race and area."""

from pyspark.sql import DataFrame, SparkSession

from vitalpanel.operators import effects, population, trends
from vitalpanel.plans.inputs import cleaned_records, weighted_records


def yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trends by race and sex, with year-over-year change and a five-year moving average."""
    return trends.yearly_change(cleaned_records(spark, data_dir))


def sex_gap_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the within-area life expectancy gap (female minus male) by year and race."""
    return trends.sex_gap(cleaned_records(spark, data_dir))


def race_gap_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each race with the overall population for the same year and sex."""
    return trends.race_gap(cleaned_records(spark, data_dir))


def lowest_areas_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten areas with the lowest mean life expectancy in each year."""
    return trends.lowest_areas(cleaned_records(spark, data_dir))


def area_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's linear trend and ten-year projection to identify stagnating areas."""
    return trends.area_trends(cleaned_records(spark, data_dir))


def area_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly life expectancy trend, controlling for which areas reported each year.

    The ``effects`` study also stores the area effects.
    """
    return effects.area_year_effects(cleaned_records(spark, data_dir)).years


def trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each area's strongest trend change point, if any, with the slopes before and after."""
    return trends.trend_breaks(cleaned_records(spark, data_dir))


def area_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track area convergence via the yearly dispersion and Gini coefficient of life expectancy."""
    return trends.area_inequality(cleaned_records(spark, data_dir))


def weighted_yearly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population-weighted yearly means, so that small areas are not overrepresented."""
    return population.weighted_means(weighted_records(spark, data_dir))


def excess_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute excess mortality by year and group, relative to each area's previous five years."""
    return population.excess_mortality(weighted_records(spark, data_dir))
