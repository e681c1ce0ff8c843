"""Streaming jobs for model scoring, monitoring and retraining."""

from pyspark.sql import DataFrame

from vitalpanel.functions.parsing import is_finite, to_utc_date
from vitalpanel.functions.syntax import double, aliased_exprs
from vitalpanel.regression.elastic_net import DEFAULT_NET, ElasticNet
from vitalpanel.regression.features import (
    HAS_FINITE_NUMBERS,
    NUMERIC_FEATURES,
    labelled_rows,
    parse_inputs,
)
from vitalpanel.regression.grouped import with_weights
from vitalpanel.regression.moments import moments_expr, rmse_expr
from vitalpanel.regression.predictor import IS_SCORED, Predictor
from vitalpanel.streaming.job import (
    FEW_STATE_PARTITIONS,
    StreamJob,
    build_append_job,
    build_upsert_job,
)
from vitalpanel.streaming.redelivery import deduplicate_messages


def answer_requests(
    requests: DataFrame, folder: str, predictor: Predictor
) -> StreamJob:
    """Build a job that scores deduplicated requests and appends them to ``predictions``.

    Requests that cannot be scored go to ``quarantine`` with their status.
    """
    output_cols = [
        "request_id",
        f"{to_utc_date('requested_at')} AS request_day",
        "prediction",
    ]
    return build_append_job(
        predictor.score(deduplicate_messages(requests, "request_id")),
        folder,
        predictions=lambda df: df.filter(IS_SCORED).selectExpr(*output_cols),
        quarantine=lambda df: df.filter(f"NOT {IS_SCORED}").drop("prediction"),
    )


def daily_error(revisions: DataFrame, folder: str, predictor: Predictor) -> StreamJob:
    """Build a job that tracks a fixed model's error on revised records per UTC day.

    ``rmse_ratio`` is the daily RMSE over the training RMSE; a rising ratio indicates data drift.
    """
    valid_df = revisions.filter("withdrawn IS NOT TRUE AND revised_at IS NOT NULL")
    scored_df = predictor.score(
        labelled_rows(valid_df).filter(is_finite("label"))
    ).filter(IS_SCORED)
    eval_df = scored_df.selectExpr(
        "revision_id",
        f"{to_utc_date('revised_at')} AS revision_day",
        "label",
        "prediction",
    )
    rmse = "sqrt(avg(pow(label - prediction, 2)))"
    metrics = aliased_exprs(
        row_count="count(*)",
        mean_label="avg(label)",
        mean_prediction="avg(prediction)",
        rmse=rmse,
        rmse_ratio=f"try_divide({rmse}, {double(predictor.train_rmse)})",
    )
    daily_df = (
        deduplicate_messages(eval_df, "revision_id")
        .groupBy("revision_day")
        .agg(*metrics)
    )
    return build_upsert_job(daily_df, folder, ["revision_day"])


def refit_per_group(
    records: DataFrame, folder: str, key: str = "sex", net: ElasticNet = DEFAULT_NET
) -> StreamJob:
    """Build a job that incrementally refits an elastic net on year and death rate per group.

    The state holds each group's moments (ten values), so the model always matches a fit on all of
    the group's records without rereading any.
    """
    valid_df = parse_inputs(labelled_rows(records)).filter(
        f"{HAS_FINITE_NUMBERS} AND {key} IS NOT NULL"
    )
    moments_df = valid_df.groupBy(key).agg(
        *aliased_exprs(moments=moments_expr(NUMERIC_FEATURES))
    )
    models_df = with_weights(moments_df, "moments", net).select(
        key,
        *aliased_exprs(
            row_count="bigint(moments[0])",
            coef_year="weights[0]",
            coef_death_rate="weights[1]",
            intercept="weights[2]",
            rmse=rmse_expr("moments", "weights", len(NUMERIC_FEATURES)),
        ),
    )
    return build_upsert_job(models_df, folder, [key], FEW_STATE_PARTITIONS)
