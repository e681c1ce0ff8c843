"""Model diagnostics: feature collinearity, input drift and per-group error."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from vitalpanel.columns import CATEGORY_COLUMNS
from vitalpanel.functions.statistics import percent
from vitalpanel.functions.syntax import aliased_exprs
from vitalpanel.operators.lookup import with_totals
from vitalpanel.operators.reshape import unpivot
from vitalpanel.regression.features import (
    NORMALISED_FEATURES,
    RAW_FEATURES,
    TERMS,
    parse_inputs,
)
from vitalpanel.regression.linear import LinearModel
from vitalpanel.regression.moments import Moments, collect_moments
from vitalpanel.sources.scratch import checkpointed
from vitalpanel.sources.tables import create_small_table

FEATURE_SETS = {"raw": RAW_FEATURES, "normalised": NORMALISED_FEATURES}
DRIFT_BUCKETS = {
    "year": "year_value - year_value % 10",
    "death_rate": "death_rate - death_rate % 100",
    "sex": "sex",
    "race": "race",
}
CORRELATION_SCHEMA = "feature_set string, variable_a string, variable_b string, row_count bigint, correlation double"


def feature_correlations(df: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the features and label in a single pass.

    Both raw and normalised features are reported, to show the collinearity that row normalisation
    introduces between year and death rate. Correlations with a constant column are null.
    """
    stack_args = ", ".join(
        f"'{name}', {', '.join(f'double({feature})' for feature in features)}"
        for name, features in FEATURE_SETS.items()
    )
    stacked_df = df.selectExpr(
        f"stack({len(FEATURE_SETS)}, {stack_args}) AS (feature_set, {', '.join(TERMS)})",
        "label",
    )
    moments = collect_moments(stacked_df, TERMS, "feature_set")
    rows = [
        (name, variable_a, variable_b, *_count_and_correlation(moments.get(name), i, j))
        for name in FEATURE_SETS
        for (i, variable_a), (j, variable_b) in combinations(
            enumerate([*TERMS, "label"]), 2
        )
    ]
    return create_small_table(df.sparkSession, rows, CORRELATION_SCHEMA)


def error_by_group(
    model: LinearModel, df: DataFrame, group_keys: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Compute per-group error metrics. A gap between mean label and mean prediction shows bias."""
    metric_exprs = aliased_exprs(
        row_count="count(*)",
        mean_label="avg(label)",
        mean_prediction="avg(prediction)",
        rmse="sqrt(avg(residual * residual))",
        mae="avg(abs(residual))",
    )
    return model.residuals(df).groupBy(*group_keys).agg(*metric_exprs)


def input_drift(reference_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Measure each input's distribution drift between unparsed reference data and new data.

    Years are bucketed by decade and death rates in steps of 100; nulls get their own bucket.
    ``shift_percent`` is the total variation distance: the percentage of new rows that would have
    to change bucket to match the reference distribution. ``unseen_percent`` is the percentage of
    new rows in buckets absent from the reference data.
    """
    bucketed_dfs = [
        parse_inputs(df).select(*aliased_exprs(**DRIFT_BUCKETS, is_new=is_new))
        for df, is_new in ((reference_df, "false"), (new_df, "true"))
    ]
    counts_df = (
        bucketed_dfs[0].union(bucketed_dfs[1]).groupBy(*DRIFT_BUCKETS, "is_new").count()
    )
    input_columns = list(DRIFT_BUCKETS)
    histogram_df = checkpointed(
        unpivot(
            counts_df, "input", input_columns, ["is_new", "count"], level="string({0})"
        )
        .groupBy("input", "level")
        .agg(
            *aliased_exprs(
                known="sum(if(is_new, 0, count))", new="sum(if(is_new, count, 0))"
            )
        )
    )
    percent_diff_expr = (
        f"{percent('new', 'new_count')} - {percent('known', 'known_count')}"
    )
    return (
        with_totals(
            histogram_df, "input", known_count="sum(known)", new_count="sum(new)"
        )
        .groupBy("input", "known_count", "new_count")
        .agg(
            *aliased_exprs(
                shift_percent=f"sum(abs({percent_diff_expr})) / 2",
                unseen_percent=percent("sum(if(known = 0, new, 0))", "new_count"),
            )
        )
    )


def _count_and_correlation(
    moments: Moments | None, i: int, j: int
) -> tuple[int, float | None]:
    if moments is None:
        return 0, None
    scale = moments.spread[i] * moments.spread[j]
    correlation = (
        min(max(moments.covariance[i, j] / scale, -1.0), 1.0) if scale else None
    )
    return int(moments.count), correlation
