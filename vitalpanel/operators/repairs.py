"""Repairs for data quality issues: spelling variants and misplaced decimal points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalpanel.columns import CATEGORY_COLUMNS, MEASURE_COLUMNS
from vitalpanel.functions.parsing import is_finite
from vitalpanel.functions.syntax import double, aliased_exprs
from vitalpanel.operators.lookup import join_lookup, join_category_lookup
from vitalpanel.operators.quantiles import OrderStatisticsSpec, order_statistics
from vitalpanel.operators.reshape import unpivot
from vitalpanel.sources.scratch import checkpoint_with_size

PLAUSIBLE_FACTOR = 1.5


def standardise_labels(
    df: DataFrame, variants: DataFrame, dimensions: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Apply the preferred spellings from ``label_variants``, leaving unmatched labels unchanged."""
    spellings = checkpoint_with_size(variants.withColumnRenamed("spelling", "category"))
    standardised = df
    for column in dimensions:
        joined = join_category_lookup(
            standardised, spellings, column, _preferred="preferred"
        )
        standardised = joined.withColumn(
            column, F.coalesce("_preferred", column)
        ).select(*df.columns)
    return standardised


def decimal_slips(
    df: DataFrame,
    keys: Sequence[str] = ("data_year",),
    measures: Sequence[str] = MEASURE_COLUMNS,
) -> DataFrame:
    """Find values that would be close to their group's median if the decimal point were shifted.

    ``shift`` is the number of places to move it: 1 or 2 to the right, -1 or -2 to the left.
    ``peer_count`` is the median's sample size, which indicates how reliable it is.
    """
    medians = order_statistics(
        df, keys, measures, OrderStatisticsSpec({"value": {"peer_median": 0.5}}, {})
    )
    values = unpivot(df, "measure", measures, ["record_id", *keys], measure_value="{0}")
    candidates = join_lookup(
        values, checkpoint_with_size(medians), [*keys, "measure"], "value_count"
    ).filter(f"peer_median > 0 AND measure_value > 0 AND {is_finite('measure_value')}")
    return (
        candidates.select(
            "*", *aliased_exprs(places="log10(peer_median / measure_value)")
        )
        .filter("abs(rint(places)) IN (1, 2)")
        .filter(f"abs(places - rint(places)) < log10({double(PLAUSIBLE_FACTOR)})")
        .selectExpr(
            "record_id",
            "measure",
            *keys,
            "measure_value",
            "peer_median",
            "value_count AS peer_count",
            "int(rint(places)) AS shift",
            "measure_value * pow(10, rint(places)) AS mended_value",
        )
    )
