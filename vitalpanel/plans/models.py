"""Queries for training, evaluating and applying life expectancy models."""

from pyspark.sql import DataFrame, SparkSession

from vitalpanel.jobs.promotion import promote_best_model
from vitalpanel.jobs.regression import run_regression
from vitalpanel.jobs.scoring import read_latest_responses, score_requests
from vitalpanel.plans.inputs import (
    train_and_save_model,
    split_records,
    temporary_inbox,
    usable_records,
)
from vitalpanel.regression import selection
from vitalpanel.regression.bootstrap import bootstrap_intervals
from vitalpanel.regression.diagnostics import error_by_group
from vitalpanel.regression.elastic_net import DEFAULT_NET
from vitalpanel.regression.features import RAW_FEATURES, prepare_features
from vitalpanel.regression.grouped import fit_per_group
from vitalpanel.regression.iterative import fit_iteratively
from vitalpanel.regression.linear import fit_linear, summarise_split, training_moments
from vitalpanel.regression.nonlinear import fit_forest
from vitalpanel.regression.one_hot import fit_one_hot
from vitalpanel.regression.predictor import Predictor
from vitalpanel.regression.robust import fit_huber
from vitalpanel.regression.split import Split
from vitalpanel.sources.scratch import new_scratch_path
from vitalpanel.sources.tables import read_records, read_requests


def regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the regression pipeline on the input CSV files and return each usable row's result."""
    with temporary_inbox(spark, data_dir) as inbox_dir:
        report = run_regression(spark, inbox_dir, new_scratch_path(spark, "regression"))
    return report.read_latest("predictions")


def linreg_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and intercept of the converged elastic net on normalised features."""
    return fit_linear(split_records(spark, data_dir).train).terms(spark)


def linreg_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objective history of a fit limited to 20 iterations."""
    moments = training_moments(split_records(spark, data_dir).train)
    return fit_iteratively(moments).history(spark)


def linreg_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction and residual for each training record."""
    train_df = split_records(spark, data_dir).train
    return (
        fit_linear(train_df)
        .residuals(train_df)
        .select("record_id", "label", "prediction", "residual")
    )


def linreg_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elastic net's RMSE, MSE and R2 on the training and test sets."""
    holdout = summarise_split(split_records(spark, data_dir))
    return holdout.metrics(spark, holdout.fit())


def linreg_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw features, label and prediction for each test record."""
    split = split_records(spark, data_dir)
    predictions_df = fit_linear(split.train).predict(split.test)
    return predictions_df.select("record_id", *RAW_FEATURES, "label", "prediction")


def linreg_error_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elastic net's test error and bias by race and sex."""
    split = split_records(spark, data_dir)
    return error_by_group(fit_linear(split.train), split.test)


def linreg_raw_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the elastic net on raw features, so that coefficients are in the original units."""
    split = split_records(spark, data_dir)
    fit_df = selection.penalty_path(split, RAW_FEATURES, [DEFAULT_NET.penalty])
    return fit_df.drop("penalty", "nonzero_count")


def linreg_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the elastic net with one-hot encoded sex and race instead of category codes."""
    features = prepare_features(read_records(spark, data_dir))
    return fit_one_hot(Split.by_key(features.usable).train, features.vocabulary)


def linreg_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularisation path: active features and error as the penalty decreases."""
    return selection.penalty_path(split_records(spark, data_dir))


def linreg_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-fold cross-validation error per (penalty, L1 ratio) pair, flagging the best.

    The ``tuning`` study also stores the best model, refitted on the full training set.
    """
    return selection.cross_validate(split_records(spark, data_dir)).scores


def linreg_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest on each decade from 1950 onwards, training on all earlier years."""
    return selection.backtest(usable_records(spark, data_dir))


def linreg_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net per area and compare its errors with the global model's.

    The ``area_models`` study also stores each area's coefficients and intercept.
    """
    return fit_per_group(split_records(spark, data_dir)).errors


def linreg_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap intervals for the elastic net's coefficients and intercept."""
    return bootstrap_intervals(split_records(spark, data_dir).train)


def robust_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Huber model, which is robust to label outliers, and report it with its test error."""
    split = split_records(spark, data_dir)
    return fit_huber(split.train).report(split)


def nonlinear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree ensemble and elastic net predictions for each test record."""
    split = split_records(spark, data_dir)
    linear_predictions_df = fit_linear(split.train).predict(
        split.test, "linear_prediction"
    )
    predictions_df = fit_forest(split.train).predict(linear_predictions_df)
    return predictions_df.select(
        "record_id", "label", "linear_prediction", "prediction"
    )


def impute_life_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed life expectancy and drop reason for each record removed by cleaning."""
    records_df = read_records(spark, data_dir)
    return Predictor.train(records_df).impute(records_df)


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the model, score the requests and return each request's response."""
    requests_df = read_requests(spark, data_dir)
    model_dir = train_and_save_model(spark, data_dir)
    return read_latest_responses(
        score_requests(requests_df, model_dir, new_scratch_path(spark, "answers"))
    )


def model_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with the input CSV files and return each model's errors and serving status."""
    records_df = read_records(spark, data_dir)
    model_dir = train_and_save_model(spark, data_dir)
    with temporary_inbox(spark, data_dir) as inbox_dir:
        report = promote_best_model(
            records_df, inbox_dir, model_dir, new_scratch_path(spark, "promotion")
        )
    return report.read("scores")
