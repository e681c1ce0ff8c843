"""Fit one elastic net per group, for any number of groups of any size.

Spark aggregates each group to its moments, then a vectorised Arrow UDF solves them in batches.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalpanel.functions.syntax import double, aliased_exprs
from vitalpanel.operators.reshape import drop_nulls
from vitalpanel.regression.elastic_net import DEFAULT_NET, ElasticNet
from vitalpanel.regression.features import NORMALISED_FEATURES
from vitalpanel.regression.linear import WEIGHT_COLUMNS, NoTrainingRows
from vitalpanel.regression.moments import (
    Moments,
    moments_expr,
    pooled_moments_expr,
    rmse_expr,
)
from vitalpanel.regression.split import Split
from vitalpanel.sources.scratch import checkpointed

MIN_GROUP_ROWS = 30


@dataclass(frozen=True)
class GroupModels:
    """Per-group ``coefficients`` (with intercept) and ``errors``; null if no model was fitted."""

    coefficients: DataFrame
    errors: DataFrame


def with_weights(
    groups_df: DataFrame,
    moments_col: str,
    net: ElasticNet = DEFAULT_NET,
    min_rows: int = MIN_GROUP_ROWS,
) -> DataFrame:
    """Add ``weights`` fitted from ``moments_col``; null for groups smaller than ``min_rows``."""

    @F.arrow_udf("array<double>")
    def solve_batch(packed: pa.Array) -> pa.Array:
        not_null = packed.is_valid().to_numpy(zero_copy_only=False)
        if not not_null.any():
            return pa.nulls(len(packed), pa.list_(pa.float64()))
        weights = net.solve(
            Moments.unpack(packed.flatten().to_numpy().reshape(not_null.sum(), -1))
        )
        offsets = np.append(0, not_null.cumsum() * weights.shape[1]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, weights.ravel(), mask=pa.array(~not_null)
        )

    eligible_moments = F.expr(
        f"if({moments_col}[0] >= {min_rows}, {moments_col}, NULL)"
    )
    return groups_df.withColumn("weights", solve_batch(eligible_moments))


def fit_per_group(
    split: Split,
    group_col: str = "area_id",
    net: ElasticNet = DEFAULT_NET,
    min_rows: int = MIN_GROUP_ROWS,
) -> GroupModels:
    """Fit one model per group and compare each with a global model.

    The input is scanned once: the global model is fitted from the pooled group moments.
    """
    features = NORMALISED_FEATURES
    pivot_exprs = {
        name: f"max(if(split = '{name}', moments, NULL))" for name in ("train", "test")
    }
    groups_df = checkpointed(
        split.rows.groupBy(group_col, "split")
        .agg(*aliased_exprs(moments=moments_expr(features)))
        .groupBy(group_col)
        .agg(*aliased_exprs(**pivot_exprs))
    )
    [[pooled_moments]] = groups_df.selectExpr(
        pooled_moments_expr("train", len(features))
    ).collect()
    if not pooled_moments[0]:
        raise NoTrainingRows
    global_weights = ", ".join(map(double, net.solve(Moments.unpack(pooled_moments))))
    fitted_df = with_weights(drop_nulls(groups_df, group_col), "train", net, min_rows)
    weight_exprs = aliased_exprs(
        **{column: f"weights[{index}]" for index, column in enumerate(WEIGHT_COLUMNS)}
    )
    metric_exprs = aliased_exprs(
        train_count="nvl(bigint(train[0]), 0)",
        test_count="nvl(bigint(test[0]), 0)",
        train_rmse=rmse_expr("train", "weights", len(features)),
        test_rmse=rmse_expr("test", "weights", len(features)),
        overall_test_rmse=rmse_expr("test", f"array({global_weights})", len(features)),
    )
    return GroupModels(
        fitted_df.select(group_col, *weight_exprs),
        fitted_df.select(group_col, *metric_exprs),
    )
