"""Trends over time, and gaps between sexes, races and areas.

Each operator first aggregates the rows to means, so a window holds at most one row per year.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalpanel.columns import CATEGORY_COLUMNS, COHORT_COLUMNS
from vitalpanel.functions.parsing import is_finite
from vitalpanel.functions.syntax import aliased_exprs
from vitalpanel.operators.ordering import with_rank
from vitalpanel.operators.reshape import drop_nulls
from vitalpanel.operators.summary import Summary
from vitalpanel.sources.scratch import checkpoint_with_size

# Machine epsilon for 32-bit floats: smaller deviations are rounding error, not a change of trend.
FLOAT_EPSILON = 2.0**-23


def yearly_change(
    df: DataFrame, keys: Sequence[str] = CATEGORY_COLUMNS, window_years: int = 5
) -> DataFrame:
    """Compute each group's yearly mean life expectancy, year-over-year change and moving average.

    Both windows range over calendar years. Missing years are skipped, not filled.
    """
    means = (
        drop_nulls(df, "data_year")
        .groupBy(*keys, "data_year")
        .agg(*aliased_exprs(mean_life_expectancy="avg(life_expectancy)"))
    )
    window = Window.partitionBy(*keys).orderBy("calendar_year")
    prior_year_window = window.rangeBetween(-1, -1)
    moving_window = window.rangeBetween(1 - window_years, 0)
    mean = F.col("mean_life_expectancy")
    # Cast to bigint because the frame bounds for a mistyped year could overflow 32 bits.
    return means.select("*", *aliased_exprs(calendar_year="bigint(data_year)")).select(
        *means.columns,
        (mean - F.max(mean).over(prior_year_window)).alias("change_from_prior"),
        F.avg(mean).over(moving_window).alias("moving_mean"),
        F.count("*").over(moving_window).cast("int").alias("years_used"),
    )


def sex_gap(df: DataFrame) -> DataFrame:
    """Summarise the within-area life expectancy gap (female minus male) by year and race.

    Each area that reports both sexes contributes one gap, regardless of its row count.
    """
    female_mean, male_mean = (
        f"avg(if(sex = '{sex}', life_expectancy, NULL))" for sex in ("Female", "Male")
    )
    gaps = (
        drop_nulls(df, "area_id", "data_year", "race")
        .filter("sex IN ('Female', 'Male')")
        .groupBy("area_id", "data_year", "race")
        .agg(*aliased_exprs(gap=f"{female_mean} - {male_mean}"))
    )
    return (
        drop_nulls(gaps, "gap")
        .groupBy("data_year", "race")
        .agg(
            *aliased_exprs(
                area_count="count(*)",
                mean_gap="avg(gap)",
                min_gap="min(gap)",
                max_gap="max(gap)",
                male_ahead_count="count_if(gap < 0)",
            )
        )
    )


def race_gap(df: DataFrame) -> DataFrame:
    """Compare each race to its year and sex overall: life expectancy gap, death rate ratio, rank."""
    peer_keys = ["data_year", "sex"]
    summary = Summary.of(drop_nulls(df, *COHORT_COLUMNS))
    race_stats = checkpoint_with_size(summary.by(*COHORT_COLUMNS))
    baselines = (
        Summary(race_stats.frame, summary.keys, summary.measures)
        .by(*peer_keys)
        .selectExpr(
            *peer_keys,
            "mean_life_expectancy AS peer_life",
            "mean_death_rate AS peer_rate",
        )
    )
    return (
        with_rank(
            race_stats, "life_rank", [F.desc("mean_life_expectancy")], within=peer_keys
        )
        .join(baselines, peer_keys)
        .selectExpr(
            *peer_keys,
            "race",
            "row_count",
            "mean_life_expectancy - peer_life AS life_gap",
            "try_divide(mean_death_rate, peer_rate) AS rate_ratio",
            "life_rank",
        )
    )


def lowest_areas(df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` areas with the lowest mean life expectancy in each year.

    Spark applies the limit within each task before shuffling by year.
    """
    keys = ["data_year", "area_id"]
    means = Summary.of(drop_nulls(df, *keys), keys).by(*keys)
    rank_window = "PARTITION BY data_year ORDER BY mean_life_expectancy, area_id"
    return means.selectExpr(
        "data_year",
        f"row_number() OVER ({rank_window}) AS area_rank",
        "area_id",
        "row_count",
        "mean_life_expectancy",
        "mean_death_rate",
    ).filter(f"area_rank <= {limit}")


def area_trends(df: DataFrame, horizon: int = 10) -> DataFrame:
    """Fit a least squares line to each area's yearly means and project ``horizon`` years ahead."""
    yearly_means = _area_yearly_means(df)
    is_constant = "max(life) - min(life) = 0"
    fits = yearly_means.groupBy("area_id").agg(
        *aliased_exprs(
            year_count="int(count(*))",
            first_year="min(data_year)",
            last_year="max(data_year)",
            slope=f"if(count(*) > 1 AND {is_constant}, 0, regr_slope(life, data_year))",
            r2=f"if({is_constant}, NULL, regr_r2(life, data_year))",
            centre_year="avg(data_year)",
            centre_life="avg(life)",
        )
    )
    projection = f"centre_life + slope * (last_year - centre_year + {horizon})"
    return fits.select("*", *aliased_exprs(projection=projection)).drop(
        "centre_year", "centre_life"
    )


def trend_breaks(
    df: DataFrame, min_points: int = 5, years: range | None = None
) -> DataFrame:
    """Find the breakpoint and slopes of the best two-segment linear fit to each area's yearly means.

    ``break_year`` is the first year of the second segment, and ``error_removed`` is the fractional
    reduction in squared error relative to a single line. These and the slopes are null if a series
    is too short to give each segment ``min_points`` years, or if a single line already fits it.

    Implausible years are included unless ``years`` restricts the range. ``year_count`` is the number
    of years fitted; ``ignored_count`` is the number out of range or without a finite mean.
    """
    is_fitted = is_finite("life")
    if years is not None:
        is_fitted += f" AND data_year >= {years.start} AND data_year < {years.stop}"
    yearly_means = _area_yearly_means(df).select(
        "*", *aliased_exprs(is_fitted=is_fitted)
    )
    by_area = "PARTITION BY area_id"
    before_window = f"({by_area} ORDER BY data_year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    after_window = f"({by_area} ORDER BY data_year DESC ROWS UNBOUNDED PRECEDING)"

    def regr(statistic: str, window: str) -> str:
        return f"regr_{statistic}(if(is_fitted, life, NULL), data_year) OVER {window}"

    def sum_squared_errors(window: str) -> str:
        return (
            f"{regr('syy', window)} - {regr('slope', window)} * {regr('sxy', window)}"
        )

    candidates = yearly_means.select(
        "*",
        *aliased_exprs(
            slope_before=regr("slope", before_window),
            slope_after=regr("slope", after_window),
            fewest_points=f"least({regr('count', before_window)}, {regr('count', after_window)})",
            error_of_two=f"{sum_squared_errors(before_window)} + {sum_squared_errors(after_window)}",
            error_of_one=sum_squared_errors(f"({by_area})"),
            rounding_error=f"sum(if(is_fitted, pow(life * {FLOAT_EPSILON}, 2), 0)) OVER ({by_area})",
        ),
    )
    is_valid_break = (
        f"is_fitted AND fewest_points >= {min_points} AND error_of_one > rounding_error"
    )
    break_struct = (
        "struct(error_of_two, data_year AS break_year, slope_before, slope_after,"
        " least(1 - error_of_two / error_of_one, 1) AS error_removed)"
    )
    agg_exprs = aliased_exprs(
        year_count="int(count_if(is_fitted))",
        ignored_count="int(count_if(NOT is_fitted))",
        best=f"min(if({is_valid_break}, {break_struct}, NULL))",
    )
    best_breaks = candidates.groupBy("area_id").agg(*agg_exprs)
    return best_breaks.select("*", "best.*").drop("best", "error_of_two")


def area_inequality(df: DataFrame) -> DataFrame:
    """Measure yearly inequality in mean life expectancy across areas, weighting areas equally.

    ``gini`` is half the mean absolute difference between two areas, relative to the mean. It is
    computed from ranks to avoid pairwise comparisons.
    """
    yearly_means = checkpoint_with_size(_area_yearly_means(df))
    ranked = with_rank(
        yearly_means, "place", ["life", "area_id"], within=["data_year"], dtype="double"
    )
    return ranked.groupBy("data_year").agg(
        *aliased_exprs(
            area_count="count(*)",
            mean_of_areas="avg(life)",
            stddev_of_areas="stddev_samp(life)",
            gini="try_divide(2 * covar_pop(place, life), sum(life))",
        )
    )


def _area_yearly_means(df: DataFrame) -> DataFrame:
    valid_df = drop_nulls(df, "area_id", "data_year")
    return valid_df.groupBy("area_id", "data_year").agg(
        *aliased_exprs(life="avg(life_expectancy)")
    )
