"""Data quality checks: unparseable values, spelling variants, duplicates and missing years."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalpanel.columns import (
    CATEGORY_COLUMNS,
    COHORT_COLUMNS,
    MEASURE_COLUMNS,
    SOURCE_COLUMNS,
)
from vitalpanel.functions.parsing import normalize_nfc, parse_number, parse_integer
from vitalpanel.functions.syntax import aliased_exprs
from vitalpanel.operators.reshape import unpivot, drop_nulls
from vitalpanel.operators.skew import in_large_group
from vitalpanel.sources.scratch import checkpointed


def column_profile(raw_df: DataFrame) -> DataFrame:
    """Profile each source column for null, unparseable and space-padded values before casting.

    Rows are grouped by value first, so each distinct string is parsed and measured only once.
    """
    parse_exprs = {
        "data_year": parse_integer("text"),
        **dict.fromkeys(MEASURE_COLUMNS, parse_number("text")),
    }
    cases = " ".join(
        f"WHEN '{column}' THEN {expr} IS NULL" for column, expr in parse_exprs.items()
    )

    def count_rows_where(condition: str) -> str:
        return f"sum(if({condition}, copies, 0))"

    value_counts = (
        unpivot(raw_df, "column_name", SOURCE_COLUMNS, [], text="{0}")
        .groupBy("column_name", "text")
        .agg(*aliased_exprs(copies="count(*)"))
    )
    # Add a zero-count row per column so that an empty table still produces a profile.
    one_row = raw_df.sparkSession.range(1, numPartitions=1)
    zero_counts = unpivot(one_row, "column_name", SOURCE_COLUMNS, [], copies="0L")
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *aliased_exprs(
                row_count="sum(copies)",
                null_count=count_rows_where("text IS NULL"),
                unreadable_count=count_rows_where(
                    f"text IS NOT NULL AND CASE column_name {cases} END"
                ),
                padded_count=count_rows_where(
                    "startswith(text, ' ') OR endswith(text, ' ')"
                ),
                distinct_count="count(text)",
                max_length="max(length(text))",
            )
        )
    )


def label_counts(
    df: DataFrame, dimensions: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Return the ``row_count`` of each exact, non-null ``category`` in each ``dimension``."""
    combinations = df.groupBy(*dimensions).agg(*aliased_exprs(row_count="count(*)"))
    labels = unpivot(
        combinations, "dimension", dimensions, ["row_count"], category="{0}"
    )
    return (
        drop_nulls(labels, "category")
        .groupBy("dimension", "category")
        .agg(*aliased_exprs(row_count="sum(row_count)"))
    )


def label_variants(
    df: DataFrame, dimensions: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Map each spelling of a category to its most frequent variant.

    Variants differ only in leading or trailing spaces, case or Unicode composition. Ties go to the
    first variant in code point order.
    """
    normalized = normalize_nfc("lower(trim(category))")
    spellings = checkpointed(
        label_counts(df, dimensions).select("*", *aliased_exprs(folded=normalized))
    )
    variant_groups = spellings.groupBy("dimension", "folded").agg(
        *aliased_exprs(
            preferred="min(struct(-row_count, category)).category",
            variant_count="count(*)",
            variant_rows="sum(row_count)",
        )
    )
    return spellings.join(variant_groups, ["dimension", "folded"]).selectExpr(
        "dimension",
        "category AS spelling",
        "row_count",
        "preferred",
        "variant_count",
        "variant_rows",
    )


def conflicting_records(
    df: DataFrame, keys: Sequence[str] = ("area_id", *COHORT_COLUMNS)
) -> DataFrame:
    """Find keys with more than one record. A ``version_count`` of 1 means exact duplicates.

    The first column of ``keys`` is treated as the area. Eagerly counts each area's rows, because
    small and large areas use different query plans.
    """
    in_large_area = in_large_group(df, keys[0])
    small_area_conflicts = _conflicts_by_sorting(df.filter(~in_large_area), keys)
    return small_area_conflicts.unionByName(
        _conflicts_by_grouping(df.filter(in_large_area), keys)
    )


def _conflicts_by_sorting(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find conflicts in small areas using window functions.

    Most keys have one row, so grouping would shuffle them all twice. Here one shuffle and one sort
    order each key's rows by version, and the last row holds the aggregates.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(MEASURE_COLUMNS)}"
    over_partition = (
        f"OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    duplicates = (
        drop_nulls(df, *keys)
        .repartition(keys[0])
        .withColumn("row_count", F.expr(f"count(*) {over_partition}"))
        .filter("row_count > 1")
    )
    window_exprs = aliased_exprs(
        version_count=f"bigint(dense_rank() OVER ({window}))",
        first_record_id=f"min(record_id) {over_partition}",
        last_record_id=f"max(record_id) {over_partition}",
        # Adding zero normalises -0.0 to 0.0, matching groupBy.
        min_life_expectancy=f"min(life_expectancy) {over_partition} + float(0)",
        max_life_expectancy=f"max(life_expectancy) {over_partition} + float(0)",
        is_last=f"row_number() OVER ({window}) = row_count",
    )
    return (
        duplicates.select(*keys, "row_count", *window_exprs)
        .filter("is_last")
        .drop("is_last")
    )


def _conflicts_by_grouping(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find conflicts in large areas. Partial aggregation keeps hot keys from overloading a task."""
    versions = (
        drop_nulls(df, *keys)
        .groupBy(*keys, *MEASURE_COLUMNS)
        .agg(
            *aliased_exprs(
                copies="count(*)", first_id="min(record_id)", last_id="max(record_id)"
            )
        )
    )
    return (
        versions.groupBy(*keys)
        .agg(
            *aliased_exprs(
                row_count="sum(copies)",
                version_count="count(*)",
                first_record_id="min(first_id)",
                last_record_id="max(last_id)",
                min_life_expectancy="min(life_expectancy)",
                max_life_expectancy="max(life_expectancy)",
            )
        )
        .filter("row_count > 1")
    )


def series_gaps(df: DataFrame, series_key: str = "area_id") -> DataFrame:
    """Find the ranges of missing years between observed years in each series."""
    years = (
        drop_nulls(df, series_key, "data_year")
        .select(series_key, "data_year")
        .distinct()
    )
    previous_year = (
        f"bigint(lag(data_year) OVER (PARTITION BY {series_key} ORDER BY data_year))"
    )
    return (
        years.select("*", *aliased_exprs(previous=previous_year))
        .filter("data_year - previous > 1")
        .select(
            series_key,
            *aliased_exprs(
                gap_start="int(previous + 1)",
                gap_end="data_year - 1",
                missing_years="data_year - previous - 1",
            ),
        )
    )
