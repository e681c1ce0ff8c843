"""Build the data tables for line charts, bar charts, pie charts and histograms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from vitalpanel.functions.parsing import is_finite
from vitalpanel.functions.statistics import percent, to_float
from vitalpanel.functions.syntax import double, aliased_exprs
from vitalpanel.operators.lookup import join_lookup, with_totals
from vitalpanel.operators.ordering import with_rank, with_running_total
from vitalpanel.operators.reshape import unpivot, drop_nulls
from vitalpanel.operators.summary import Summary
from vitalpanel.sources.scratch import checkpoint_and_coalesce, checkpoint_with_size

BIN_WIDTHS = {"life_expectancy": 1.0, "death_rate": 50.0}
CELLS_PER_TASK = 1_000_000


def line_series(summary: Summary, period_col: str = "data_year") -> DataFrame:
    """Return one time series of means per measure, with points numbered chronologically."""
    mean_cols = [f"mean_{measure}" for measure in summary.measures]
    points = checkpoint_with_size(
        drop_nulls(summary.by(period_col), period_col).select(period_col, *mean_cols)
    )
    id_cols = [period_col, "point_no"]
    return unpivot(
        with_rank(points, "point_no", [period_col]),
        "series",
        summary.measures,
        id_cols,
        mean_value=to_float("mean_{0}"),
    ).select("series", *id_cols, "mean_value")


def bar_matrix(
    summary: Summary, category_col: str = "race", series_col: str = "sex"
) -> DataFrame:
    """Return each measure's mean for every (category, series) pair, or null for unobserved pairs.

    ``category_no`` and ``series_no`` give each cell's position, sorted by label.
    """
    keys = [category_col, series_col]
    mean_cols = [f"mean_{measure}" for measure in summary.measures]
    bars_df = checkpoint_and_coalesce(
        drop_nulls(summary.by(*keys), *keys).select(*keys, *mean_cols)
    )
    grid_df = _build_grid(bars_df, category_col, series_col).join(bars_df, keys, "left")
    id_cols = [*keys, "category_no", "series_no"]
    return unpivot(
        grid_df, "measure", summary.measures, id_cols, mean_value=to_float("mean_{0}")
    ).select("measure", *id_cols, "mean_value")


def bar_table(
    summary: Summary,
    labels: Sequence[str],
    category_col: str = "race",
    series_col: str = "sex",
) -> DataFrame:
    """Pivot the means into a crosstab with one column per series in ``labels``."""
    keys = [category_col, series_col]
    bars_df = drop_nulls(summary.by(*keys), *keys)
    means_df = unpivot(
        bars_df, "measure", summary.measures, keys, mean=to_float("mean_{0}")
    )
    return (
        means_df.groupBy("measure", category_col)
        .pivot(series_col, list(labels))
        .max("mean")
    )


def pie_slices(shares_df: DataFrame) -> DataFrame:
    """Convert ``category_shares`` output to labelled slices per dimension, ranked largest first."""
    return drop_nulls(shares_df, "category").selectExpr(
        "dimension", "category AS label", "percent", "sort_position AS slice_no"
    )


def histogram(df: DataFrame, bin_widths: Mapping[str, float] = BIN_WIDTHS) -> DataFrame:
    """Bin each measure's finite values and return the count and percentages per bin.

    Empty bins are omitted, and the tails are not truncated.
    """
    bin_exprs = {
        measure: _bin_start(measure, width) for measure, width in bin_widths.items()
    }
    bins = checkpoint_with_size(
        unpivot(
            df.select(*aliased_exprs(**bin_exprs)),
            "measure",
            list(bin_widths),
            [],
            bin_start="{0}",
        )
        .filter(is_finite("bin_start"))
        .groupBy("measure", "bin_start")
        .agg(*aliased_exprs(value_count="count(*)"))
    )
    cumulative_df = with_running_total(
        bins, "so_far", "value_count", ["bin_start"], within=["measure"]
    )
    return with_totals(cumulative_df, "measure", total="sum(value_count)").selectExpr(
        "measure",
        "bin_start",
        "value_count",
        f"{percent('value_count', 'total')} AS percent",
        f"{percent('so_far', 'total')} AS cumulative_percent",
    )


def _build_grid(bars_df: DataFrame, category_col: str, series_col: str) -> DataFrame:
    """Build the numbered cross product of categories and series. Cost scales with output size."""
    categories = checkpoint_with_size(bars_df.select(category_col).distinct())
    labels = checkpoint_with_size(
        bars_df.groupBy(series_col).agg(*aliased_exprs(bar_count="count(*)"))
    )
    grid_df = (
        with_rank(categories, "category_no", [category_col])
        .repartition(
            1 + categories.row_count * labels.row_count // CELLS_PER_TASK, category_col
        )
        .selectExpr("*", f"explode(sequence(1, {labels.row_count})) AS series_no")
    )
    ranked_labels = labels.widened(with_rank(labels, "series_no", [series_col]))
    return join_lookup(grid_df, ranked_labels, ["series_no"], "bar_count")


def _bin_start(value: str, width: float) -> str:
    # floor() returns a 64-bit integer, which overflows on extreme values; the remainder is exact.
    remainder = f"double({value}) % {double(width)}"
    return f"{value} - {remainder} - if({remainder} < 0, {double(width)}, 0)"
