"""Sigma clipping: remove outliers and recompute the limits until no outliers remain."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import inf, isnan

from pyspark.sql import DataFrame, Row

from vitalpanel.columns import MEASURE_COLUMNS
from vitalpanel.functions.statistics import (
    sample_stddev,
    weighted_mean,
    weighted_sum_squared_deviations,
)
from vitalpanel.functions.syntax import double, aliased_exprs
from vitalpanel.sources.scratch import cached, checkpointed
from vitalpanel.sources.tables import create_small_table

CLIPPING_SIGMAS = 3.0

Limits = dict[str, tuple[float, float]]


@dataclass(frozen=True)
class Clipping:
    """Statistics at the start of each iteration (``history``) and retained rows (``remaining``)."""

    history: DataFrame
    remaining: DataFrame


def sigma_clip(
    df: DataFrame,
    measures: Sequence[str] = MEASURE_COLUMNS,
    sigmas: float = CLIPPING_SIGMAS,
) -> Clipping:
    """Iteratively remove rows with any measure over ``sigmas`` standard deviations from its mean.

    The input is scanned once to count each combination of values; iterations run on those counts.
    Removed rows are never restored, so the accumulated filters reduce to one interval per measure
    and the query plan does not grow with each iteration.
    """
    value_counts_df = checkpointed(
        df.groupBy(*measures).agg(*aliased_exprs(copies="count(*)"))
    )
    aggs = aliased_exprs(
        row_count="nvl(sum(copies), 0)", **_weighted_statistics(measures)
    )
    iteration_stats: list[Row] = []
    limits, new_limits = None, {}
    with cached(value_counts_df):
        while new_limits != limits:
            limits = new_limits
            iteration_stats += (
                value_counts_df.filter(_within_limits(limits)).select(*aggs).collect()
            )
            new_limits = _tighten_limits(limits, iteration_stats[-1], measures, sigmas)

    stat_cols = [
        f"{stat}_{measure}" for measure in measures for stat in ("mean", "stddev")
    ]
    removed_counts = [
        before.row_count - after.row_count
        for before, after in pairwise(iteration_stats)
    ] + [0]
    history = [
        (
            index + 1,
            stats.row_count,
            *(stats[col] for col in stat_cols),
            removed_counts[index],
        )
        for index, stats in enumerate(iteration_stats)
    ]
    stats_ddl = ", ".join(f"{col} double" for col in stat_cols)
    schema = f"round_no int, row_count bigint, {stats_ddl}, removed_count bigint"
    return Clipping(
        create_small_table(df.sparkSession, history, schema),
        df.filter(_within_limits(limits)),
    )


def _weighted_statistics(measures: Sequence[str]) -> dict[str, str]:
    aggs = {}
    for measure in measures:
        value = f"double({measure})"
        count = f"sum(if({value} IS NULL, 0, copies))"
        aggs |= {
            f"mean_{measure}": weighted_mean(value, "copies"),
            f"stddev_{measure}": sample_stddev(
                weighted_sum_squared_deviations(value, "copies"), count
            ),
            f"min_{measure}": f"min({value})",
            f"max_{measure}": f"max({value})",
        }
    return aggs


def _tighten_limits(
    limits: Limits, stats: Row, measures: Sequence[str], sigmas: float
) -> Limits:
    """Return the next iteration's limits. A measure's limits change only if that removes a row."""
    new_limits = dict(limits)
    for measure in measures:
        mean = stats[f"mean_{measure}"]
        stddev = stats[f"stddev_{measure}"]
        if not stddev or isnan(stddev):
            continue
        low = mean - sigmas * stddev
        high = mean + sigmas * stddev
        if stats[f"min_{measure}"] < low or stats[f"max_{measure}"] > high:
            old_low, old_high = limits.get(measure, (-inf, inf))
            new_limits[measure] = (max(low, old_low), min(high, old_high))
    return new_limits


def _within_limits(limits: Limits) -> str:
    predicates = [
        f"({measure} IS NULL OR {measure} BETWEEN {double(low)} AND {double(high)})"
        for measure, (low, high) in limits.items()
    ]
    return " AND ".join(predicates) or "true"
