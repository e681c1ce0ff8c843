"""End-to-end exploratory analysis of a directory of CSV files.

The files are parsed once. The typed rows are then used to find outliers and to build a summary
by year, race and sex, from which the statistics and charts are derived.
"""

from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from vitalpanel.columns import CATEGORY_COLUMNS, COHORT_COLUMNS, MEASURE_COLUMNS
from vitalpanel.concurrency import run_concurrently
from vitalpanel.operators import charts, descriptive
from vitalpanel.operators.cleaning import first_rows, parse, preview
from vitalpanel.operators.outliers import SigmaRule
from vitalpanel.operators.reshape import drop_nulls
from vitalpanel.operators.summary import Summary
from vitalpanel.sources.csv_files import read_csv
from vitalpanel.sources.scratch import checkpoint_and_coalesce, staged
from vitalpanel.sources.store import Store, Tables

TREND_PREVIEW_ROWS = 30


class Metric(NamedTuple):
    """A statistic in a report section, with SQL expressions for its measure name and value."""

    statistic: str
    measure: str
    value: str


def _build_measure_metrics(**prefixes: str) -> list[Metric]:
    return [
        Metric(statistic, f"'{measure}'", f"{prefix}_{measure}")
        for statistic, prefix in prefixes.items()
        for measure in MEASURE_COLUMNS
    ]


_DESCRIBE_METRICS = [
    Metric("count", "measure", "value_count"),
    *(
        Metric(name, "measure", f"{name}_value")
        for name in ("mean", "stddev", "min", "max")
    ),
]
_MEAN_STDDEV_METRICS = _build_measure_metrics(mean="mean", stddev="stddev")
_FREQUENCY_METRICS = [
    Metric("count", "NULL", "row_count"),
    Metric("percent", "NULL", "percent"),
]
SECTION_METRICS = {
    "counts": [
        Metric("read", "NULL", "rows_read"),
        Metric("kept", "NULL", "rows_kept"),
    ],
    "describe": _DESCRIBE_METRICS,
    "year": _build_measure_metrics(mean="mean"),
    "year_extremes": _build_measure_metrics(min="min_mean", max="max_mean"),
    "race": _MEAN_STDDEV_METRICS,
    "sex": _MEAN_STDDEV_METRICS,
    "race_sex": _MEAN_STDDEV_METRICS,
    "outliers": _DESCRIBE_METRICS,
    "outlier_race": _FREQUENCY_METRICS,
    "outlier_sex": _FREQUENCY_METRICS,
}


def run_analysis(
    spark: SparkSession, csv_path: str, output_dir: str, **csv_options: object
) -> Store:
    """Analyse the CSV files and write all tables from :func:`build_analysis_tables` in one commit."""
    report = Store(spark, output_dir)
    with staged(parse(read_csv(spark, csv_path, **csv_options)), "typed-rows") as typed:
        report.append(**build_analysis_tables(typed))
    return report


def build_analysis_tables(typed: DataFrame) -> Tables:
    """Build the sorted preview, section, outlier and chart tables, keyed by name."""
    valid_df = drop_nulls(typed, "life_expectancy")
    summary, counts = _compute_summary_and_counts(typed)
    table_builders = [
        partial(_build_overview_tables, typed, valid_df, summary, counts),
        partial(_build_trend_tables, summary),
        partial(_build_category_tables, summary),
        partial(_build_bar_chart_tables, summary),
        partial(_build_outlier_tables, valid_df, summary),
    ]
    return reduce(or_, run_concurrently(typed.sparkSession, table_builders))


def read_report_metrics(report: Store) -> DataFrame:
    """Read the latest report's sections into one long-format table with a row per metric value."""
    section_dfs = [
        _unpivot(section, report.read_latest(section)) for section in SECTION_METRICS
    ]
    metrics_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), section_dfs
    )
    return metrics_df.select(
        "section", *COHORT_COLUMNS, "measure", "statistic", "figure"
    )


def _compute_summary_and_counts(typed: DataFrame) -> tuple[Summary, DataFrame]:
    """Compute the summary of valid rows and the total and valid row counts in a single pass."""
    flagged_df = typed.selectExpr("*", "life_expectancy IS NOT NULL AS is_kept")
    group_stats_df = (
        Summary.of(flagged_df, [*COHORT_COLUMNS, "is_kept"]).checkpointed().cells
    )
    counts = group_stats_df.selectExpr(
        "nvl(sum(row_count), 0) AS rows_read",
        "nvl(sum(count_life_expectancy), 0) AS rows_kept",
    )
    return (
        Summary(
            group_stats_df.filter("is_kept").drop("is_kept"),
            COHORT_COLUMNS,
            MEASURE_COLUMNS,
        ),
        counts,
    )


def _build_overview_tables(
    typed: DataFrame, kept: DataFrame, summary: Summary, counts: DataFrame
) -> Tables:
    return {
        "preview_read": preview(typed),
        "preview_kept": preview(kept),
        "counts": counts,
        "describe": descriptive.describe(summary),
    }


def _build_trend_tables(summary: Summary) -> Tables:
    means_df = descriptive.yearly_means(summary)
    return {
        "preview_year": first_rows(means_df, ["data_year"], TREND_PREVIEW_ROWS),
        "year": means_df.orderBy("data_year"),
        "year_extremes": descriptive.yearly_extremes(summary),
        "line_charts": charts.line_series(summary).orderBy("series", "point_no"),
    }


def _build_category_tables(summary: Summary) -> Tables:
    stats_df = descriptive.category_stats(summary)
    return {
        "race": _select_dimension(stats_df, "race").orderBy("race"),
        "sex": _select_dimension(stats_df, "sex").orderBy("sex"),
        "race_sex": descriptive.pair_stats(summary).orderBy(*CATEGORY_COLUMNS),
    }


def _build_bar_chart_tables(summary: Summary) -> Tables:
    return {
        "bar_charts": charts.bar_matrix(summary).orderBy(
            "measure", "category_no", "series_no"
        )
    }


def _build_outlier_tables(kept: DataFrame, summary: Summary) -> Tables:
    outliers_df = checkpoint_and_coalesce(SigmaRule.learn(summary).outliers(kept))
    outlier_summary = Summary.of(outliers_df, CATEGORY_COLUMNS)
    shares_df = descriptive.category_shares(outlier_summary)
    return {
        "outliers": descriptive.describe(outlier_summary),
        # Sort on all columns so that outliers from a skewed year can spread across partitions.
        "outlier_rows": outliers_df.orderBy(*COHORT_COLUMNS, *MEASURE_COLUMNS),
        "outlier_race": _select_dimension(shares_df, "race").orderBy("sort_position"),
        "outlier_sex": _select_dimension(shares_df, "sex").orderBy("sort_position"),
        "pie_charts": charts.pie_slices(shares_df).orderBy("dimension", "slice_no"),
    }


def _select_dimension(df: DataFrame, dimension: str) -> DataFrame:
    categories_df = df.filter(f"dimension = '{dimension}'").drop("dimension")
    return categories_df.withColumnRenamed("category", dimension)


def _unpivot(section: str, df: DataFrame) -> DataFrame:
    metric_exprs = [
        f"'{metric.statistic}', string({metric.measure}), double({metric.value})"
        for metric in SECTION_METRICS[section]
    ]
    return df.selectExpr(
        f"'{section}' AS section",
        *(key for key in COHORT_COLUMNS if key in df.columns),
        f"stack({len(metric_exprs)}, {', '.join(metric_exprs)}) AS (statistic, measure, figure)",
    )
