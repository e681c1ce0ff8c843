"""Population-weighted statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalpanel.columns import CATEGORY_COLUMNS, COHORT_COLUMNS, MEASURE_COLUMNS
from vitalpanel.functions.parsing import is_finite
from vitalpanel.functions.syntax import aliased_exprs
from vitalpanel.operators.reshape import drop_nulls
from vitalpanel.operators.skew import in_large_group, repartition_with_salt, is_skewed

PEOPLE_PER_RATE = 100_000
BASELINE_YEARS = 5

# Each cell's contribution to the totals for its year, race and sex.
CELL_METRICS = {
    "cell_count": "1",
    "matched_count": "if(expected_rate IS NULL, 0, 1)",
    "matched_population": "if(expected_rate IS NULL, NULL, weight)",
    "observed": "if(expected_rate IS NULL, NULL, weight * death_rate)",
    "expected": "weight * expected_rate",
}


def with_weight(df: DataFrame, populations: DataFrame) -> DataFrame:
    """Add each record's population as ``weight``, or null if it has no positive population.

    Populations are deduplicated before the shuffle, so both join sides have one row per record.
    """
    grouped = populations.filter("population > 0").groupBy("record_id")
    return df.join(
        grouped.agg(*aliased_exprs(weight="bigint(max(population))")),
        "record_id",
        "left",
    )


def weighted_means(
    weighted: DataFrame, keys: Sequence[str] = ("data_year",)
) -> DataFrame:
    """Compute each group's weighted means, row counts and total population."""
    agg_exprs = aliased_exprs(
        row_count="count(*)",
        weighted_count="count(weight)",
        weight_sum="coalesce(sum(weight), 0)",
        **{f"mean_{measure}": _weighted_mean(measure) for measure in MEASURE_COLUMNS},
    )
    return weighted.groupBy(*keys).agg(*agg_exprs)


def excess_mortality(
    weighted: DataFrame, baseline_years: int = BASELINE_YEARS
) -> DataFrame:
    """Compare observed and expected deaths by year, race and sex, using per-area baselines.

    A *cell* is one area, year, race and sex. Its expected rate is the unweighted mean of its rates
    in the preceding ``baseline_years``, and it is *matched* if it has any. Only matched cells count
    towards deaths, so changes in area coverage do not appear as excess mortality. Resubmitted
    records are deduplicated.

    Most cells have one report, so successive aggregations would each shuffle nearly all rows.
    Instead each small area is processed in one task, while large areas are salted and merged later.
    Eagerly counts the rows to identify the large areas.
    """
    in_large_area = in_large_group(weighted, "area_id")
    salted_cells = _aggregate_salted_cells(
        repartition_with_salt(
            _prepare_reports(weighted, in_large_area), "area_id", in_large_area
        )
    )

    # Small areas: compute baselines now and aggregate the totals under a null area_id.
    # Large areas: keep area_id and merge the salted partial aggregates into complete cells.
    small_area_aggs = {name: f"sum({expr})" for name, expr in CELL_METRICS.items()}
    large_area_aggs = {
        "weight": "sum(weight)",
        "death_rate": _weighted_mean("death_rate"),
    }
    merged = (
        _with_expected_rate(salted_cells, ["piece", "area_id"], baseline_years)
        .withColumn("area_id", F.when(in_large_area, F.col("area_id")))
        .groupBy("area_id", *COHORT_COLUMNS)
        .agg(*aliased_exprs(**small_area_aggs, **large_area_aggs))
    )

    # Compute baselines for the large-area cells, then add those cells to the small-area totals.
    total_exprs = {
        name: f"sum(if(area_id IS NULL, {name}, {expr}))"
        for name, expr in CELL_METRICS.items()
    }
    death_exprs = aliased_exprs(
        observed_deaths=f"observed / {PEOPLE_PER_RATE}",
        expected_deaths=f"expected / {PEOPLE_PER_RATE}",
    )
    ratio = aliased_exprs(
        death_ratio="if(expected_deaths > 0, observed_deaths / expected_deaths, NULL)"
    )
    return (
        _with_expected_rate(merged, ["area_id"], baseline_years)
        .withColumn(
            "data_year", F.col("data_year").cast(weighted.schema["data_year"].dataType)
        )
        .groupBy(*COHORT_COLUMNS)
        .agg(*aliased_exprs(**total_exprs))
        .select(
            *COHORT_COLUMNS,
            "cell_count",
            "matched_count",
            "matched_population",
            *death_exprs,
        )
        .select("*", *ratio)
    )


def _prepare_reports(weighted: DataFrame, in_large_area: Column) -> DataFrame:
    cell_keys = ["area_id", *COHORT_COLUMNS]
    reports = (
        drop_nulls(weighted, *cell_keys, "weight")
        .filter(is_finite("death_rate"))
        .select(*cell_keys, *MEASURE_COLUMNS, "weight")
    )
    # Duplicate reports get the same salt, so deduplicate first if they would skew a partition.
    if is_skewed(weighted.filter(in_large_area), *cell_keys, *MEASURE_COLUMNS):
        reports = reports.distinct()
    # A range frame over 32-bit years could overflow. Casting up front lets the windows share a sort.
    return reports.withColumn("data_year", F.expr("bigint(data_year)"))


def _aggregate_salted_cells(reports: DataFrame) -> DataFrame:
    """Deduplicate reports, then compute total weight and weighted death rate per cell and salt.

    Windows need one sort for this, where ``distinct`` and ``groupBy`` would hold four hash tables.
    """
    keys = ["piece", "area_id", *CATEGORY_COLUMNS, "data_year"]
    window = (
        f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(MEASURE_COLUMNS)}, weight"
    )
    over_partition = (
        f"OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    is_duplicate = aliased_exprs(
        is_copy=f"row_number() OVER ({window}) > rank() OVER ({window})"
    )
    window_exprs = aliased_exprs(
        is_first=f"row_number() OVER ({window}) = 1",
        death_rate=f"sum(weight * double(death_rate)) {over_partition} / sum(weight) {over_partition}",
        weight=f"sum(weight) {over_partition}",
    )
    deduplicated = reports.select("*", *is_duplicate).filter("NOT is_copy")
    return deduplicated.select(*keys, *window_exprs).filter("is_first").drop("is_first")


def _with_expected_rate(
    cells: DataFrame, partition_keys: Sequence[str], years: int
) -> DataFrame:
    window = (
        f"PARTITION BY {', '.join([*partition_keys, *CATEGORY_COLUMNS])} ORDER BY data_year"
        f" RANGE BETWEEN {years} PRECEDING AND 1 PRECEDING"
    )
    return cells.select(
        "*", *aliased_exprs(expected_rate=f"avg(death_rate) OVER ({window})")
    )


def _weighted_mean(measure: str) -> str:
    return f"sum(weight * double({measure})) / sum(weight) FILTER (WHERE {measure} IS NOT NULL)"
