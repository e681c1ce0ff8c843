"""Exact quantiles per group, and quantile-based outlier detection.

Groups are split by size. A small group is sorted as one array, which takes a single shuffle. A
large one is reduced to the counts of its distinct values, and those are ranked across many tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from vitalpanel.columns import MEASURE_COLUMNS
from vitalpanel.functions.parsing import is_finite
from vitalpanel.functions.syntax import double, aliased_exprs
from vitalpanel.operators.lookup import join_lookup
from vitalpanel.operators.ordering import with_running_total
from vitalpanel.operators.reshape import unpivot, drop_nulls
from vitalpanel.sources.scratch import checkpointed, checkpoint_with_size

SMALL_GROUP_ROWS = 100_000
# When large groups exist, a separate pass is not worthwhile for this many small groups or fewer.
FEW_GROUPS = 1_000
IQR_MULTIPLIER = 1.5
ROBUST_SIGMAS = 3.0
# Scales the median absolute deviation to the standard deviation for normally distributed data.
MAD_TO_SIGMA = 1.4826


@dataclass(frozen=True)
class OrderStatisticsSpec:
    """The statistics to compute for each group, as SQL expressions over ``value``.

    ``quantiles`` maps an expression to ``{column name: probability}``; quantiles are interpolated
    linearly. ``counts`` maps column names to predicates. Each may reference earlier quantiles.
    """

    quantiles: Mapping[str, Mapping[str, float]]
    counts: Mapping[str, str]


def quartiles(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Compute box plot statistics: exact quartiles and counts of values outside the IQR fences."""
    margin = f"{double(IQR_MULTIPLIER)} * (q3 - q1)"
    spec = OrderStatisticsSpec(
        quantiles={"value": {"q1": 0.25, "median": 0.5, "q3": 0.75}},
        counts={
            "below_count": f"value < q1 - {margin}",
            "above_count": f"value > q3 + {margin}",
        },
    )
    return order_statistics(rows, keys, measures, spec)


def robust_outliers(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Compute each group's median, median absolute deviation (MAD) and outlier counts.

    Unlike the mean and standard deviation, the median and MAD are robust to outliers.
    """
    max_deviation = f"{double(ROBUST_SIGMAS * MAD_TO_SIGMA)} * mad"
    spec = OrderStatisticsSpec(
        quantiles={
            "value": {"median_value": 0.5},
            "abs(value - median_value)": {"mad": 0.5},
        },
        counts={
            "low_count": f"mad > 0 AND median_value - value > {max_deviation}",
            "high_count": f"mad > 0 AND value - median_value > {max_deviation}",
        },
    )
    return order_statistics(rows, keys, measures, spec)


def order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    spec: OrderStatisticsSpec,
) -> DataFrame:
    """Compute ``spec`` over finite values, returning one row per non-null key and measure."""
    finite_exprs = {
        measure: f"double(if({is_finite(measure)}, {measure}, NULL))"
        for measure in measures
    }
    rows = drop_nulls(rows, *keys).select(*keys, *aliased_exprs(**finite_exprs))
    sizes = checkpointed(rows.groupBy(*keys).agg(*aliased_exprs(row_count="count(*)")))
    is_large = f"row_count > {SMALL_GROUP_ROWS}"
    size_stats = sizes.selectExpr(f"any({is_large})", f"count_if(NOT {is_large})")
    [(has_large_groups, small_group_count)] = size_stats.collect()
    if not has_large_groups:
        return _statistics_from_arrays(rows, keys, measures, spec)
    if small_group_count <= FEW_GROUPS:
        return _statistics_from_counts(rows, keys, measures, spec)
    joined = join_lookup(
        rows, checkpoint_with_size(sizes.filter(is_large)), keys, "row_count"
    )
    small_group_stats = _statistics_from_arrays(
        joined.filter("row_count IS NULL"), keys, measures, spec
    )
    large_group_stats = _statistics_from_counts(
        joined.filter("row_count IS NOT NULL"), keys, measures, spec
    )
    return small_group_stats.unionByName(large_group_stats)


def _statistics_from_arrays(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    spec: OrderStatisticsSpec,
) -> DataFrame:
    arrays = rows.groupBy(*keys).agg(
        *aliased_exprs(**{name: f"collect_list({name})" for name in measures})
    )
    groups = unpivot(
        arrays,
        "measure",
        measures,
        keys,
        value_count="bigint(size({0}))",
        members="{0}",
    ).filter("value_count > 0")
    for expr, probabilities in spec.quantiles.items():
        # No element is null, but nvl marks them non-nullable so Spark can sort without boxing.
        sort_expr = (
            f"sort_array(transform(members, value -> nvl({expr}, 0))) AS ordered"
        )
        quantile_exprs = _interpolate_quantiles("ordered[int({})]", probabilities)
        groups = (
            groups.selectExpr("*", sort_expr)
            .select("*", *quantile_exprs)
            .drop("ordered")
        )
    count_exprs = {
        name: f"bigint(size(filter(members, value -> {condition})))"
        for name, condition in spec.counts.items()
    }
    return groups.select("*", *aliased_exprs(**count_exprs)).drop("members")


def _statistics_from_counts(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    spec: OrderStatisticsSpec,
) -> DataFrame:
    group_keys = [*keys, "measure"]
    value_counts = checkpoint_with_size(
        drop_nulls(unpivot(rows, "measure", measures, keys, value="{0}"), "value")
        .groupBy(*group_keys, "value")
        .agg(*aliased_exprs(copies="count(*)"))
    )

    def join_stats(group_stats: DataFrame) -> DataFrame:
        return join_lookup(
            value_counts.frame,
            checkpoint_with_size(group_stats),
            group_keys,
            "value_count",
        )

    stats = value_counts.frame.groupBy(*group_keys).agg(
        *aliased_exprs(value_count="sum(copies)")
    )
    for expr, probabilities in spec.quantiles.items():
        items = value_counts.widened(
            join_stats(stats).select("*", *aliased_exprs(item=expr))
        )
        ranked = with_running_total(
            items, "reached", "copies", ["item"], within=group_keys
        )
        # The item at index p is the smallest one whose cumulative count exceeds p.
        quantile_exprs = _interpolate_quantiles(
            "min(if(reached > {}, item, NULL))", probabilities
        )
        stats = ranked.groupBy(*stats.columns).agg(*quantile_exprs)
    count_exprs = {
        name: f"sum(if({condition}, copies, 0))"
        for name, condition in spec.counts.items()
    }
    return (
        join_stats(stats).groupBy(*stats.columns).agg(*aliased_exprs(**count_exprs))
        if count_exprs
        else stats
    )


def _interpolate_quantiles(
    template: str, probabilities: Mapping[str, float]
) -> list[Column]:
    """Build quantile columns from a SQL template for the item at a zero-based sorted index."""
    quantile_exprs = {}
    for name, probability in probabilities.items():
        position = f"({double(probability)} * (value_count - 1))"
        lower = template.format(f"floor({position})")
        upper = template.format(f"ceil({position})")
        quantile_exprs[name] = f"{lower} + ({upper} - {lower}) * ({position} % 1)"
    return aliased_exprs(**quantile_exprs)
