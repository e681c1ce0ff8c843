"""Descriptive statistics for the whole table and by year, race and sex."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalpanel.columns import CATEGORY_COLUMNS, COHORT_COLUMNS, MEASURE_COLUMNS
from vitalpanel.functions.statistics import (
    grain_name,
    percent,
    sum_squared_deviations,
    to_decimal,
    to_float,
    weighted_sum_squared_deviations,
)
from vitalpanel.functions.syntax import aliased_exprs
from vitalpanel.operators.lookup import with_totals
from vitalpanel.operators.ordering import with_rank
from vitalpanel.operators.reshape import unpivot
from vitalpanel.operators.summary import Summary
from vitalpanel.sources.scratch import checkpoint_with_size

# Precision of the statistics reported to one decimal place. Values that overflow become null.
REPORTED_DIGITS = {
    "mean_life_expectancy": 3,
    "mean_death_rate": 5,
    "stddev_life_expectancy": 3,
    "stddev_death_rate": 4,
}
MEANS = tuple(f"mean_{measure}" for measure in MEASURE_COLUMNS)
STDDEVS = tuple(f"stddev_{measure}" for measure in MEASURE_COLUMNS)
TREND_MEANS = ("mean_death_rate", "mean_life_expectancy")


def cast_to_decimals(*columns: str) -> list[str]:
    """Build select expressions that cast means and standard deviations to one decimal place."""
    return [
        f"{to_decimal(column, REPORTED_DIGITS[column])} AS {column}"
        for column in columns
    ]


def cast_to_floats(*columns: str) -> list[str]:
    """Build select expressions that cast statistics to 32-bit floats, matching the measures."""
    return [f"{to_float(column)} AS {column}" for column in columns]


def describe(summary: Summary, *keys: str) -> DataFrame:
    """Return count, mean, standard deviation, min and max per measure, optionally by ``keys``."""
    return unpivot(
        summary.by(*keys),
        "measure",
        summary.measures,
        keys,
        value_count="count_{0}",
        mean_value="mean_{0}",
        stddev_value="stddev_{0}",
        min_value="min_{0}",
        max_value="max_{0}",
    )


def yearly_means(summary: Summary) -> DataFrame:
    """Return both measures' means for each observed year. Rows with a null year form one group."""
    return summary.by("data_year").selectExpr(
        "data_year", *cast_to_floats(*TREND_MEANS)
    )


def yearly_extremes(summary: Summary) -> DataFrame:
    """Return one row with the minimum and maximum yearly mean of each measure."""
    return yearly_means(summary).selectExpr(
        *(
            f"{agg}({mean}) AS {agg}_{mean}"
            for mean in TREND_MEANS
            for agg in ("min", "max")
        )
    )


def category_stats(
    summary: Summary, dimensions: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Return means and standard deviations per dimension and category, to one decimal place."""
    stat_exprs = cast_to_decimals(*MEANS, *STDDEVS)
    return summary.by_each(*dimensions).selectExpr("dimension", "category", *stat_exprs)


def pair_stats(summary: Summary, keys: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Return float means and one-decimal standard deviations for each observed category pair."""
    return summary.by(*keys).selectExpr(
        *keys, *cast_to_floats(*MEANS), *cast_to_decimals(*STDDEVS)
    )


def stats_cube(summary: Summary) -> DataFrame:
    """Return counts, means and standard deviations for every combination of the summary's keys.

    ``grain`` lists each row's grouping keys, which distinguishes a total from a null key.
    """
    return summary.cube(*aliased_exprs(grain=grain_name(summary.keys))).selectExpr(
        "grain",
        *summary.keys,
        "row_count",
        "count_death_rate AS death_rate_count",
        *(
            f"{stat}_{measure}"
            for measure in MEASURE_COLUMNS
            for stat in ("mean", "stddev")
        ),
    )


def category_counts(
    summary: Summary, dimensions: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Count rows per category. A null category, if present, is reported with a count of 0."""
    return summary.by_each(*dimensions).selectExpr(
        "dimension", "category", "if(category IS NULL, 0, row_count) AS row_count"
    )


def category_shares(
    summary: Summary, dimensions: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Return each category's count and percentage of its dimension, ranked by descending count."""
    counts = checkpoint_with_size(category_counts(summary, dimensions))
    order_by = [F.desc("row_count"), "category"]
    ranked_df = with_rank(counts, "sort_position", order_by, within=["dimension"])
    return with_totals(ranked_df, "dimension", total="sum(row_count)").selectExpr(
        "dimension",
        "category",
        "row_count",
        f"{to_float(percent('row_count', 'total'))} AS percent",
        "sort_position",
    )


def variance_explained(
    df: DataFrame,
    factors: Sequence[str] = (*COHORT_COLUMNS, "area_id"),
    measures: Sequence[str] = MEASURE_COLUMNS,
) -> DataFrame:
    """Compute a one-way ANOVA of each measure by each factor in a single pass.

    Only rows where both the measure and the factor are non-null are included. ``explained_share``
    (eta squared) is the between-group sum of squares divided by the total sum of squares.
    """
    when_clauses = " ".join(
        f"WHEN grouping({factor}) = 0 THEN '{factor}'" for factor in factors
    )
    aggs = {"factor": f"CASE {when_clauses} END"}
    for measure in measures:
        aggs |= {
            f"count_{measure}": f"count({measure})",
            f"mean_{measure}": f"avg({measure})",
            f"squares_{measure}": sum_squared_deviations(measure),
        }
    group_stats_df = (
        df.groupingSets([[factor] for factor in factors], *factors)
        .agg(*aliased_exprs(**aggs))
        .filter(" OR ".join(f"{factor} IS NOT NULL" for factor in factors))
    )
    # Add an empty group per factor so that all-null factors still appear in the output.
    empty_groups_df = unpivot(
        df.sparkSession.range(1, numPartitions=1), "factor", factors, []
    )
    measure_stats_df = unpivot(
        group_stats_df.unionByName(empty_groups_df, allowMissingColumns=True),
        "measure",
        measures,
        ["factor"],
        size="nvl(count_{0}, 0)",
        mean="mean_{0}",
        squares="squares_{0}",
    )
    return (
        measure_stats_df.groupBy("measure", "factor")
        .agg(
            *aliased_exprs(
                value_count="sum(size)",
                group_count="count_if(size > 0)",
                between_ss=weighted_sum_squared_deviations("mean", "size"),
                within_ss="sum(squares)",
            )
        )
        .selectExpr(
            "*", "try_divide(between_ss, between_ss + within_ss) AS explained_share"
        )
    )
