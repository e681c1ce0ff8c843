"""Approximate statistics with known error: quantile and distinct-count sketches, and sampling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from vitalpanel.columns import CATEGORY_COLUMNS, MEASURE_COLUMNS, SEED
from vitalpanel.functions.parsing import is_finite
from vitalpanel.functions.statistics import grain_name
from vitalpanel.functions.syntax import double, aliased_exprs
from vitalpanel.operators.lookup import join_lookup
from vitalpanel.operators.reshape import unpivot, drop_nulls
from vitalpanel.sources.scratch import checkpoint_with_size

PERCENTILES = (1, 5, 50, 95, 99)
# At this size, a KLL sketch has a rank error below 0.04% with 99% confidence.
KLL_SIZE = 8_192
# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%.
HLL_BITS = 14
MERGE_SHARDS = 256


@dataclass(frozen=True)
class YearlySample:
    """The sampled ``rows`` and the estimated yearly ``means`` with their standard errors."""

    rows: DataFrame
    means: DataFrame


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str] = CATEGORY_COLUMNS,
    measures: Sequence[str] = MEASURE_COLUMNS,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of each group's finite values, with a rank error well under 0.1%.

    Each task sketches its own partition. The sketches are merged in two stages because a frequent
    group receives one from every task.
    """
    sketch_aggs = {
        measure: f"kll_sketch_agg_float(if({is_finite(measure)}, {measure}, NULL), {KLL_SIZE})"
        for measure in measures
    }
    merge_aggs = {
        measure: f"kll_merge_agg_float({measure}, {KLL_SIZE})" for measure in measures
    }
    sketches_df = (
        df.selectExpr(
            *keys, *measures, f"spark_partition_id() % {MERGE_SHARDS} AS shard"
        )
        .groupBy(*keys, "shard")
        .agg(*aliased_exprs(**sketch_aggs))
        .groupBy(*keys)
        .agg(*aliased_exprs(**merge_aggs))
    )
    percentiles_sql = ", ".join(map(str, percentiles))
    probabilities_sql = ", ".join(
        double(percentile / 100) for percentile in percentiles
    )
    estimates_expr = (
        f"kll_sketch_get_quantile_float(sketch, array({probabilities_sql}))"
    )
    return (
        unpivot(
            sketches_df,
            "measure",
            measures,
            keys,
            sketch="{0}",
            size="kll_sketch_get_n_float({0})",
        )
        .filter("size > 0")
        .selectExpr(
            *keys,
            "measure",
            "size",
            f"inline(arrays_zip(array({percentiles_sql}), {estimates_expr})) AS (percentile_no, estimate)",
        )
        .selectExpr(
            *keys, "measure", "percentile_no", "size AS value_count", "estimate"
        )
    )


def approx_distinct_areas(
    df: DataFrame, keys: Sequence[str] = ("data_year", "race")
) -> DataFrame:
    """Estimate the distinct area count per group for every combination of the keys.

    Only the finest grain is sketched from the input; coarser grains union those sketches.
    """
    sketches_df = df.groupBy(*keys).agg(
        *aliased_exprs(
            row_count="count(*)", areas=f"hll_sketch_agg(area_id, {HLL_BITS})"
        )
    )
    aggs = aliased_exprs(
        grain=grain_name(keys),
        row_count="sum(row_count)",
        area_estimate="hll_sketch_estimate(hll_union_agg(areas))",
    )
    return (
        sketches_df.cube(*keys)
        .agg(*aggs)
        .select("grain", *keys, "row_count", "area_estimate")
    )


def sample_years(df: DataFrame, size: int = 200, seed: int = SEED) -> YearlySample:
    """Sample ``size`` records per year without replacement, or all records if a year has fewer.

    The sample is deterministic: it takes the records with the smallest seeded ID hashes. A
    prefilter on the hash limits the shuffle to about ``2 * size + 200`` records per year. The
    probability that it leaves too few records is below 1e-40.
    """
    df = drop_nulls(df, "data_year")
    year_counts = checkpoint_with_size(
        df.groupBy("data_year").agg(*aliased_exprs(row_count="count(*)"))
    )
    uniform_expr = (
        f"shiftrightunsigned(xxhash64({seed}L, record_id), 11) / {double(2**53)}"
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY data_year ORDER BY draw, record_id)"
    )
    sample_df = (
        join_lookup(df, year_counts, ["data_year"], "row_count")
        .select("*", *aliased_exprs(draw=uniform_expr))
        .filter(f"draw * row_count < {2 * size + 200}")
        .select("*", *aliased_exprs(turn=row_number_expr))
        .filter(f"turn <= {size}")
    )
    means_df = sample_df.groupBy("data_year", "row_count").agg(
        *aliased_exprs(
            sample_count="count(*)",
            mean_estimate="avg(life_expectancy)",
            standard_error="stddev_samp(life_expectancy) * sqrt(1 / count(*) - 1 / row_count)",
        )
    )
    return YearlySample(sample_df.select(*df.columns), means_df)
