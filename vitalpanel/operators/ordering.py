"""Ranks and running totals over groups of any size.

A window function processes each group in a single task. To avoid that, large tables are range
partitioned by the sort order. Each partition is computed independently and then offset by the
totals of the preceding partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vitalpanel.functions.syntax import aliased_exprs
from vitalpanel.sources.scratch import SizedTable, checkpointed

ONE_RANGE_ROWS = 50_000
PARTITION_ID_EXPR = "spark_partition_id() AS _range"

SortOrder = Sequence[str | Column]


def with_rank(
    table: SizedTable,
    name: str,
    order_by: SortOrder,
    within: Sequence[str] = (),
    dtype: str = "int",
) -> DataFrame:
    """Add each row's 1-based rank within its group. Rows that tie on ``order_by`` share a rank."""
    ranked_df = _with_cumulative_sum(table, name, order_by, within, "1", F.rank().over)
    return ranked_df.withColumn(name, F.expr(f"cast({name} AS {dtype})"))


def with_running_total(
    table: SizedTable,
    name: str,
    count: str,
    order_by: SortOrder,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group running total of column ``count``, including the current row and its ties."""
    return _with_cumulative_sum(table, name, order_by, within, count, F.sum(count).over)


def _with_cumulative_sum(
    table: SizedTable,
    name: str,
    order_by: SortOrder,
    within: Sequence[str],
    weight: str,
    window_fn: Callable[[WindowSpec], Column],
) -> DataFrame:
    local_window = Window.partitionBy("_range", *within).orderBy(*order_by)
    if table.row_count <= ONE_RANGE_ROWS:
        single_partition_df = table.frame.coalesce(1).selectExpr("*", PARTITION_ID_EXPR)
        return single_partition_df.withColumn(name, window_fn(local_window)).drop(
            "_range"
        )

    # Range boundaries are sampled; checkpoint so that both reads below see the same partitioning.
    partitioned_df = table.frame.repartitionByRange(*within, *order_by)
    checkpointed_df = checkpointed(partitioned_df.selectExpr("*", PARTITION_ID_EXPR))
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    join_key = F.struct("_range", *within).alias("_stretch")
    # Only a partition's first group can start in an earlier one: at most one offset per partition.
    offsets_df = (
        checkpointed_df.groupBy("_range", *within)
        .agg(*aliased_exprs(_weight=f"sum({weight})"))
        .select(join_key, F.sum("_weight").over(preceding_window).alias("_offset"))
        .filter("_offset IS NOT NULL")
    )
    return (
        checkpointed_df.select("*", join_key, window_fn(local_window).alias("_counted"))
        .join(F.broadcast(offsets_df), "_stretch", "left")
        .selectExpr(*table.frame.columns, f"nvl(_offset, 0) + _counted AS {name}")
    )
