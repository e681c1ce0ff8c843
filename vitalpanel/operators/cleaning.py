"""Parse raw strings into typed columns. Malformed values become null and never fail a job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalpanel.columns import MEASURE_COLUMNS
from vitalpanel.functions.parsing import parse_number, parse_integer
from vitalpanel.functions.syntax import prevent_filter_pushdown, aliased_exprs
from vitalpanel.operators.reshape import drop_nulls
from vitalpanel.sources.tables import create_small_table

PREVIEW_ROWS = 20

# The reason a raw row is dropped during cleaning; null for valid rows.
DROP_REASON = (
    "CASE WHEN life_expectancy IS NULL THEN 'missing'"
    f" WHEN {parse_number('life_expectancy')} IS NULL THEN 'unreadable' END"
)


def cast_measures(
    rows: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS, dtype: str = "float"
) -> DataFrame:
    """Cast the measure columns to ``float`` or ``double``, without range validation."""
    return rows.withColumns(
        {measure: F.expr(parse_number(measure, dtype)) for measure in measures}
    )


def cast_year(rows: DataFrame, column: str = "data_year") -> DataFrame:
    """Cast the year column to an integer, so '1950', ' 1950 ' and '1950.5' all become 1950."""
    return rows.withColumn(column, F.expr(parse_integer(column)))


def parse(rows: DataFrame) -> DataFrame:
    """Cast the year and both measures, preserving all rows and all other columns."""
    return cast_year(cast_measures(rows))


def clean(rows: DataFrame) -> DataFrame:
    """Return typed rows with a non-null life expectancy, the input to every analysis.

    Nulls in other columns, NaNs, duplicate rows and category spellings are preserved.
    """
    parsed_df = drop_nulls(rows, "life_expectancy").withColumn(
        "life_expectancy",
        F.expr(prevent_filter_pushdown(parse_number("life_expectancy"))),
    )
    return cast_year(
        cast_measures(drop_nulls(parsed_df, "life_expectancy"), ["death_rate"])
    )


def get_dropped_rows(rows: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`clean` drops, with a ``reason`` column."""
    flagged_df = rows.withColumn("reason", F.expr(prevent_filter_pushdown(DROP_REASON)))
    return drop_nulls(flagged_df, "reason")


def row_counts(parsed_df: DataFrame, measure: str = "life_expectancy") -> DataFrame:
    """Count typed rows before and after dropping those with a null measure, in one pass."""
    return parsed_df.agg(
        *aliased_exprs(rows_read="count(*)", rows_kept=f"count({measure})")
    )


def preview(rows: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return a few arbitrary rows to store with a report. Columns must be numeric or string.

    Rows are collected eagerly from as few partitions as needed; writing a ``limit`` would open
    every partition.
    """
    return create_small_table(rows.sparkSession, rows.take(num_rows), rows.schema)


def first_rows(
    rows: DataFrame, order_by: Sequence[str], num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``num_rows`` rows by ``order_by``, without a full sort."""
    return rows.orderBy(*order_by).limit(num_rows)
