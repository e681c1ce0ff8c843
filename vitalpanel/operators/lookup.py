"""Join per-group aggregates back to the rows of each group."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalpanel.functions.syntax import aliased_exprs
from vitalpanel.sources.scratch import SizedTable, row_bytes_expr, checkpoint_with_size

BROADCAST_SETTING = "spark.vitalpanel.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20


def join_lookup(
    rows: DataFrame, lookup: SizedTable, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Left join to a lookup table with one row per key and the key's frequency in ``count_col``.

    A small enough lookup is broadcast. For a larger one, the hot keys from
    :func:`select_hot_entries` are broadcast, and the input is scanned again to shuffle only the
    remaining keys. This avoids sending a large group to a single task. Skewed keys that are missing
    from the lookup are left to Spark's skew join handling.
    """
    keys, max_bytes = list(keys), _broadcast_limit(rows)
    if lookup.total_bytes <= max_bytes:
        return rows.join(F.broadcast(lookup.frame), keys, "left")

    joined_df = rows.join(
        F.broadcast(select_hot_entries(lookup.frame, count_col, max_bytes)),
        keys,
        "left",
    )
    is_cold_key = " AND ".join(
        [f"{count_col} IS NULL", *(f"{key} IS NOT NULL" for key in keys)]
    )
    cold_df = (
        joined_df.filter(is_cold_key)
        .select(*rows.columns)
        .join(lookup.frame.hint("merge"), keys, "left")
    )
    return joined_df.filter(f"NOT ({is_cold_key})").unionByName(cold_df)


def select_hot_entries(
    lookup_df: DataFrame, count_col: str, budget_bytes: int
) -> DataFrame:
    """Select the lookup entries that match the most rows per byte, up to ``budget_bytes``.

    Entries are bucketed on a log scale by frequency and row width. Only the totals of these few
    buckets are collected, and the result is a simple filter on the buckets that fit.
    """
    bucket_key = F.struct(
        *aliased_exprs(
            size=f"int(4 * log2(greatest({count_col}, 1)))",
            width=f"4 * int(log2({row_bytes_expr(lookup_df)}))",
        )
    )
    totals = (
        lookup_df.groupBy(bucket_key)
        .agg(F.expr(f"sum({row_bytes_expr(lookup_df)})"))
        .collect()
    )
    selected_buckets = []
    for bucket, total_bytes in sorted(
        totals, key=lambda row: (row[0].width - row[0].size, row[0])
    ):
        if total_bytes <= budget_bytes:
            budget_bytes -= total_bytes
            selected_buckets.append(f"{bucket.size}/{bucket.width}")
    return lookup_df.filter(
        F.concat_ws("/", bucket_key["size"], bucket_key["width"]).isin(selected_buckets)
    )


def broadcast_if_small(table: SizedTable) -> DataFrame:
    """Hint a broadcast join if the table's measured size allows, otherwise a sort-merge join."""
    can_broadcast = table.total_bytes <= _broadcast_limit(table.frame)
    return table.frame.hint("broadcast" if can_broadcast else "merge")


def join_category_lookup(
    rows: DataFrame, categories: SizedTable, column: str, **value_exprs: str
) -> DataFrame:
    """Add ``value_exprs`` from the lookup entry matching ``column``, or nulls if none matches.

    ``categories`` has one row per ``dimension`` and ``category``, with its ``row_count``.
    """
    dimension_df = categories.frame.filter(f"dimension = '{column}'")
    lookup_df = dimension_df.select(
        *aliased_exprs(**{column: "category"}, **value_exprs, _frequency="row_count")
    )
    # If the full table can be broadcast, so can any subset; if not, this dimension may still fit.
    can_broadcast_all = categories.total_bytes <= _broadcast_limit(rows)
    lookup = (
        replace(categories, frame=lookup_df)
        if can_broadcast_all
        else checkpoint_with_size(lookup_df)
    )
    return join_lookup(rows, lookup, [column], "_frequency").drop("_frequency")


def with_totals(df: DataFrame, label_col: str, **aggs: str) -> DataFrame:
    """Add aggregates grouped by ``label_col`` to each row, without using a window.

    ``label_col`` must come from ``unpivot``: its low cardinality bounds the broadcast size.
    """
    return df.join(
        F.broadcast(df.groupBy(label_col).agg(*aliased_exprs(**aggs))), label_col
    )


def _broadcast_limit(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
