"""Queries that replay stored tables through the streaming jobs and return the final output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vitalpanel.columns import MEASURE_COLUMNS
from vitalpanel.operators.outliers import SigmaRule
from vitalpanel.plans.inputs import record_summary, train_and_save_model
from vitalpanel.regression.predictor import Predictor
from vitalpanel.sources.tables import (
    read_csv_lines,
    read_records,
    read_requests,
    read_revisions,
)
from vitalpanel.streaming import intake, models, revisions
from vitalpanel.streaming.replay import replay_files, replay_table


def stream_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming CSV file exactly once and return the cleaned rows."""
    return replay_files(read_csv_lines(spark, data_dir), intake.load_rows).read()


def stream_yearly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count, mean, stddev, min and max per year and measure."""
    records_df = read_records(spark, data_dir).select("data_year", *MEASURE_COLUMNS)
    return replay_table(records_df, intake.yearly_stats).read()


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw, cleaned and late-arriving rows per reporting day."""
    records_df = read_records(spark, data_dir).select(
        "life_expectancy", "reported_at", "received_at"
    )
    return replay_table(records_df, intake.daily_intake).read()


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revisions with values below the two-sigma thresholds of the loaded records."""
    job = partial(
        revisions.outlier_alerts, rule=SigmaRule.learn(record_summary(spark, data_dir))
    )
    return replay_table(read_revisions(spark, data_dir), job).read()


def stream_apply_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each revised record, handling out-of-order revisions."""
    return replay_table(
        read_revisions(spark, data_dir), revisions.latest_versions
    ).read()


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request once on arrival, using a saved model."""
    predictor = Predictor.load(spark, train_and_save_model(spark, data_dir))
    job = partial(models.answer_requests, predictor=predictor)
    return replay_table(read_requests(spark, data_dir), job).read()


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's daily error on revised values with its training error."""
    job = partial(
        models.daily_error, predictor=Predictor.train(read_records(spark, data_dir))
    )
    return replay_table(read_revisions(spark, data_dir), job).read()


def stream_linreg_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit an elastic net per sex as records arrive."""
    records_df = read_records(spark, data_dir).select(
        "data_year", "sex", *MEASURE_COLUMNS
    )
    return replay_table(records_df, models.refit_per_group).read()
