"""Two-way fixed effects model that adjusts the yearly trend for which areas reported each year.

Each value is modelled as a year level plus an area effect, fitted by least squares. Given the
levels, an area's effect is its mean residual. That leaves one equation per year, solved by the
conjugate gradient method. Each iteration is a Spark job over the areas that shuffles only one sum
per year and task; the driver holds only a few numbers per year.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from vitalpanel.functions.syntax import aliased_exprs
from vitalpanel.operators.reshape import drop_nulls
from vitalpanel.sources.scratch import cached, checkpointed
from vitalpanel.sources.tables import create_small_table

RELATIVE_ERROR = 1e-4
SUMMATION_TOLERANCE = 1e-13
YEAR_SCHEMA = "data_year int, row_count bigint, area_count bigint, raw_mean double"

YearOperator = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class AreaYearEffects:
    """Raw and adjusted means per year (``years``) and the fitted effect per area (``areas``)."""

    years: DataFrame
    areas: DataFrame


def area_year_effects(
    df: DataFrame, measure: str = "life_expectancy"
) -> AreaYearEffects:
    """Fit year levels and area effects.

    Within each connected component of areas and years, the row-weighted mean effect is zero.
    A non-finite value makes its component's estimates NaN without affecting other components.
    """
    spark = df.sparkSession
    area_year_df = checkpointed(
        drop_nulls(df, "area_id", "data_year", measure)
        .groupBy("area_id", "data_year")
        .agg(*aliased_exprs(size="count(*)", total=f"sum({measure})"))
    )
    year_aggs = aliased_exprs(
        row_count="sum(size)", area_count="count(*)", raw_mean="sum(total) / sum(size)"
    )
    year_stats = area_year_df.groupBy("data_year").agg(*year_aggs).collect()
    year_indices = [(row.data_year, index) for index, row in enumerate(year_stats)]
    areas_df = checkpointed(
        area_year_df.join(
            create_small_table(spark, year_indices, "data_year int, slot int"),
            "data_year",
        )
        .groupBy("area_id")
        .agg(
            *aliased_exprs(
                row_count="sum(size)",
                raw_mean="sum(total) / sum(size)",
                cells="collect_list(struct(slot, size, total))",
            )
        )
    )
    row_counts = np.array([row.row_count for row in year_stats], dtype=float)
    raw_means = np.array([row.raw_mean for row in year_stats], dtype=float)
    with cached(areas_df):
        levels = _fit_year_levels(areas_df, row_counts, raw_means)
    adjusted_rows = [
        (*row, level) for row, level in zip(year_stats, levels, strict=True)
    ]
    return AreaYearEffects(
        create_small_table(
            spark, adjusted_rows, f"{YEAR_SCHEMA}, adjusted_mean double"
        ),
        areas_df.selectExpr(
            "area_id", "row_count", f"raw_mean - {_mean_level(levels)} AS effect"
        ),
    )


def _fit_year_levels(
    areas_df: DataFrame, row_counts: np.ndarray, raw_means: np.ndarray
) -> np.ndarray:
    def matvec(levels: np.ndarray) -> np.ndarray:
        """Demean the year levels within each area, then sum them over each year's rows."""
        demeaned_expr = f"size * ({_array_literal(levels)}[slot] - of_area)"
        return _sum_by_year(
            areas_df, _mean_level(levels), demeaned_expr, len(row_counts)
        )

    rhs = _sum_by_year(areas_df, "raw_mean", "total - size * of_area", len(row_counts))
    is_invalid = _find_connected_years(~np.isfinite(raw_means), matvec)
    rhs, initial_levels = (
        np.where(is_invalid, 0.0, values) for values in (rhs, raw_means)
    )
    return np.where(
        is_invalid,
        np.nan,
        _conjugate_gradients(matvec, rhs, row_counts, initial_levels),
    )


def _array_literal(levels: np.ndarray) -> str:
    # Catalyst constant-folds this expression, so every iteration reuses the same generated code.
    return f"from_json('{json.dumps(levels.tolist())}', 'array<double>')"


def _mean_level(levels: np.ndarray) -> str:
    weighted_level = f"cell.size * {_array_literal(levels)}[cell.slot]"
    return (
        f"aggregate(cells, 0D, (so_far, cell) -> so_far + {weighted_level}) / row_count"
    )


def _sum_by_year(
    areas_df: DataFrame, area_expr: str, cell_expr: str, year_count: int
) -> np.ndarray:
    """Sum ``cell_expr`` by year. It can reference the per-area ``area_expr`` as ``of_area``."""
    cells_df = areas_df.select("cells", *aliased_exprs(of_area=area_expr)).selectExpr(
        "of_area", "inline(cells)"
    )
    sums = np.zeros(year_count)
    for index, total in (
        cells_df.groupBy("slot")
        .agg(*aliased_exprs(total=f"sum({cell_expr})"))
        .collect()
    ):
        sums[index] = total
    return sums


def _find_connected_years(year_mask: np.ndarray, matvec: YearOperator) -> np.ndarray:
    """Expand the mask to all years connected through areas, propagating NaN one hop per matvec."""
    visited = np.zeros_like(year_mask)
    while (year_mask != visited).any():
        visited = year_mask
        year_mask = np.isnan(matvec(np.where(year_mask, np.nan, 0.0)))
    return visited


def _conjugate_gradients(
    matvec: YearOperator,
    rhs: np.ndarray,
    row_counts: np.ndarray,
    initial_levels: np.ndarray,
) -> np.ndarray:
    """Solve ``matvec(levels) = rhs``, preconditioned by the yearly row counts.

    Each iteration preserves the row-weighted sum of levels in a connected component. Starting from
    the raw means therefore gives the unique solution whose area effects average zero per component.
    """
    if not len(initial_levels):
        return initial_levels
    # Even if the years form a chain linked by single rows, the error in any level is bounded by
    # the L1 norm of the residual times the number of years.
    scale = row_counts @ np.abs(initial_levels)
    tolerance = scale * max(
        RELATIVE_ERROR / (row_counts.sum() * len(row_counts)), SUMMATION_TOLERANCE
    )
    levels = initial_levels
    residual = rhs - matvec(levels)
    direction = residual / row_counts
    for _ in range(100 + 20 * len(row_counts)):
        if np.abs(residual).sum() <= tolerance:
            return levels
        weighted_norm_sq = residual @ (residual / row_counts)
        matvec_direction = matvec(direction)
        step_size = weighted_norm_sq / (direction @ matvec_direction)
        levels = levels + step_size * direction
        residual = residual - step_size * matvec_direction
        direction = (
            residual / row_counts
            + residual @ (residual / row_counts) / weighted_norm_sq * direction
        )
    raise ArithmeticError("The year levels did not converge.")
