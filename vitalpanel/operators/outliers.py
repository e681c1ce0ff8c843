"""Outlier detection based on the number of standard deviations from the mean."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import isnan
from typing import Literal, Self

from pyspark.sql import DataFrame

from vitalpanel.columns import CATEGORY_COLUMNS, COHORT_COLUMNS, MEASURE_COLUMNS
from vitalpanel.functions.statistics import percent
from vitalpanel.functions.syntax import double, aliased_exprs
from vitalpanel.operators.lookup import join_lookup
from vitalpanel.operators.reshape import unpivot, drop_nulls
from vitalpanel.operators.summary import Summary
from vitalpanel.sources.scratch import checkpointed, checkpoint_with_size

Tail = Literal["low", "high"]

SIGMAS = 2.0
LOW_TAILS: Mapping[str, Tail] = {"life_expectancy": "low", "death_rate": "low"}
ADVERSE_TAILS: Mapping[str, Tail] = {"life_expectancy": "low", "death_rate": "high"}


@dataclass(frozen=True)
class Threshold:
    """A one-sided outlier threshold for a measure. ``limit`` is ``None`` if undefined."""

    measure: str
    tail: Tail
    limit: float | None

    @property
    def is_crossed(self) -> str:
        """SQL predicate for a value strictly beyond the limit; false if either is null or NaN."""
        if self.limit is None or isnan(self.limit):
            return "false"
        comparison = (
            f"{self.measure} {'<' if self.tail == 'low' else '>'} {double(self.limit)}"
        )
        return f"({comparison} AND {self.measure} IS NOT NULL AND NOT isnan({self.measure}))"


@dataclass(frozen=True)
class SigmaRule:
    """Global outlier thresholds. Once fitted they are constants, so they also apply to streams."""

    thresholds: tuple[Threshold, ...]

    @classmethod
    def learn(
        cls,
        summary: Summary,
        tails: Mapping[str, Tail] = LOW_TAILS,
        sigmas: float = SIGMAS,
    ) -> Self:
        """Fit a threshold ``sigmas`` standard deviations from each measure's mean."""
        [global_stats] = summary.by().collect()
        thresholds = []
        for measure, tail in tails.items():
            mean = global_stats[f"mean_{measure}"]
            stddev = global_stats[f"stddev_{measure}"]
            signed_sigmas = {"low": -sigmas, "high": sigmas}[tail]
            limit = None if stddev is None else mean + signed_sigmas * stddev
            thresholds.append(Threshold(measure, tail, limit))
        return cls(tuple(thresholds))

    def flag(self, rows: DataFrame) -> DataFrame:
        """Add a boolean flag column per threshold, e.g. ``low_life_expectancy``."""
        flags = {f"{t.tail}_{t.measure}": t.is_crossed for t in self.thresholds}
        return rows.select("*", *aliased_exprs(**flags))

    def outliers(self, rows: DataFrame) -> DataFrame:
        """Return the rows that cross at least one threshold, with their flag columns."""
        return self.flag(
            rows.filter(" OR ".join(t.is_crossed for t in self.thresholds))
        )


def sigma_outliers(
    rows: DataFrame, tails: Mapping[str, Tail] = LOW_TAILS, sigmas: float = SIGMAS
) -> DataFrame:
    """Return the rows where any measure is an outlier in its given tail (low by default)."""
    return SigmaRule.learn(Summary.of(rows, (), list(tails)), tails, sigmas).outliers(
        rows
    )


def high_mortality_rates(
    rows: DataFrame, keys: Sequence[str] = CATEGORY_COLUMNS, sigmas: float = SIGMAS
) -> DataFrame:
    """Count the rows in each group flagged for a low life expectancy or a high death rate.

    ``flagged_percent`` is relative to the group's row count, ``share_percent`` to all flagged rows.
    """
    rule = SigmaRule.learn(Summary.of(rows, ()), ADVERSE_TAILS, sigmas)
    count_exprs = aliased_exprs(
        row_count="count(*)",
        low_life_count="count_if(low_life_expectancy)",
        high_rate_count="count_if(high_death_rate)",
        flagged_count="count_if(low_life_expectancy OR high_death_rate)",
    )
    group_counts = checkpointed(rule.flag(rows).groupBy(*keys).agg(*count_exprs))
    [[total_flagged]] = group_counts.selectExpr("nvl(sum(flagged_count), 0)").collect()
    return group_counts.select(
        "*",
        *aliased_exprs(
            flagged_percent=percent("flagged_count", "row_count"),
            share_percent=percent("flagged_count", double(total_flagged)),
        ),
    )


def cohort_outliers(
    rows: DataFrame,
    keys: Sequence[str] = COHORT_COLUMNS,
    measures: Sequence[str] = MEASURE_COLUMNS,
    sigmas: float = SIGMAS,
) -> DataFrame:
    """Return one row per record and measure whose absolute cohort z-score exceeds ``sigmas``.

    Comparing within a year keeps the long-term trend from making all early rows look like outliers.
    """
    rows = drop_nulls(rows, *keys)
    stat_exprs = {}
    for measure in measures:
        has_variance = f"min_{measure} < max_{measure} AND NOT isnan(stddev_{measure})"
        stat_exprs[f"mean_{measure}"] = f"mean_{measure}"
        stat_exprs[f"stddev_{measure}"] = f"if({has_variance}, stddev_{measure}, NULL)"
    cohorts = Summary.of(rows, keys, measures).by(*keys).filter("row_count > 1")
    lookup = checkpoint_with_size(
        cohorts.select(*keys, "row_count", *aliased_exprs(**stat_exprs))
    )
    score_templates = {
        "measure_value": "{0}",
        "cohort_mean": "mean_{0}",
        "cohort_stddev": "stddev_{0}",
        "z_score": "try_divide({0} - mean_{0}, stddev_{0})",
    }
    joined = join_lookup(rows, lookup, keys, "row_count")
    return (
        unpivot(joined, "measure", measures, ["record_id", *keys], **score_templates)
        .filter(f"abs(z_score) > {double(sigmas)}")
        .select("record_id", "measure", *keys, *score_templates)
    )
