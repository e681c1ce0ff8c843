"""End-to-end regression on a directory of CSV files: features, split, fit, diagnostics, predictions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vitalpanel.columns import CATEGORY_COLUMNS, MEASURE_COLUMNS, SEED
from vitalpanel.functions.syntax import aliased_exprs
from vitalpanel.operators.cleaning import cast_measures, preview
from vitalpanel.operators.reshape import drop_nulls
from vitalpanel.regression.elastic_net import DEFAULT_NET, ElasticNet
from vitalpanel.regression.features import (
    NORMALISED_FEATURES,
    RAW_FEATURES,
    prepare_features,
    with_vectors,
)
from vitalpanel.regression.iterative import (
    MAX_ITERATIONS,
    fit_iteratively,
    fit_with_spark_ml,
)
from vitalpanel.regression.linear import summarise_split
from vitalpanel.regression.split import TRAIN_SHARE, Split
from vitalpanel.sources.csv_files import read_csv
from vitalpanel.sources.scratch import staged
from vitalpanel.sources.store import Store, Tables


@dataclass(frozen=True)
class RegressionSettings:
    """Split and training settings. ``spark_ml`` fits with Spark ML's optimiser instead of from moments."""

    net: ElasticNet = DEFAULT_NET
    max_iterations: int = MAX_ITERATIONS
    train_share: float = TRAIN_SHARE
    seed: int = SEED
    spark_ml: bool = False
    features: tuple[str, ...] = NORMALISED_FEATURES


DEFAULT_SETTINGS = RegressionSettings()


def run_regression(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    settings: RegressionSettings = DEFAULT_SETTINGS,
    **csv_options: object,
) -> Store:
    """Fit a model on CSV files and write all tables from :func:`build_regression_tables` in one commit."""
    # CSV rows have no key, so assign the train/test split randomly on read and persist it by staging.
    raw_df = read_csv(spark, csv_path, **csv_options)
    split_df = Split.at_random(raw_df, settings.train_share, settings.seed).rows
    typed_df = cast_measures(split_df, ["data_year", *MEASURE_COLUMNS])
    report = Store(spark, output_dir)
    with staged(drop_nulls(typed_df, "life_expectancy"), "labelled-rows") as cleaned_df:
        report.append(**build_regression_tables(cleaned_df, settings))
    return report


def build_regression_tables(
    cleaned_df: DataFrame, settings: RegressionSettings = DEFAULT_SETTINGS
) -> Tables:
    """Fit a model on cleaned rows with a ``split`` column and return the report tables, keyed by name.

    ``predictions`` contains every usable row with its split; only training rows have a residual.
    """
    spark = cleaned_df.sparkSession
    features = prepare_features(cleaned_df)
    split = Split(features.usable)
    holdout = summarise_split(split, settings.features)
    fit_kwargs = {"net": settings.net, "max_iterations": settings.max_iterations}
    if settings.spark_ml:
        fit = fit_with_spark_ml(split.train, settings.features, **fit_kwargs)
    else:
        fit = fit_iteratively(holdout.train, settings.features, **fit_kwargs)

    train_count, test_count = (
        int(moments.count) if moments else 0
        for moments in (holdout.train, holdout.test)
    )
    run_stats_exprs = aliased_exprs(
        cleaned_count="count(*)",
        set_aside_count=f"count(*) - {train_count + test_count}",
        train_count=f"{train_count}L",
        test_count=f"{test_count}L",
        iterations=str(fit.iterations),
    )
    encoded_df = features.usable.select(*CATEGORY_COLUMNS, *RAW_FEATURES, "label")
    return {
        "preview_features": with_vectors(preview(encoded_df)),
        "vocabulary": features.vocabulary.table,
        "set_aside": features.set_aside().select(
            "year_value", *CATEGORY_COLUMNS, "death_rate", "label"
        ),
        "run": cleaned_df.agg(*run_stats_exprs),
        "coefficients": fit.model.terms(spark),
        "history": fit.history(spark),
        "metrics": holdout.metrics(spark, fit.model),
        "predictions": fit.model.residuals(features.usable).select(
            *RAW_FEATURES,
            "label",
            "split",
            "prediction",
            *aliased_exprs(residual="if(split = 'train', residual, NULL)"),
        ),
    }
