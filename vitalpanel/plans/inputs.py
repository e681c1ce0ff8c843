"""Shared inputs for the built-in queries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from vitalpanel.columns import SOURCE_COLUMNS
from vitalpanel.operators.cleaning import clean
from vitalpanel.operators.population import with_weight
from vitalpanel.operators.summary import Summary
from vitalpanel.regression.features import prepare_features
from vitalpanel.regression.predictor import Predictor
from vitalpanel.regression.split import Split
from vitalpanel.sources.csv_files import restore_files
from vitalpanel.sources.scratch import new_scratch_path, temporary_folder
from vitalpanel.sources.tables import read_csv_lines, read_populations, read_records


def cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records with a non-null life expectancy."""
    return clean(
        read_records(spark, data_dir).select("record_id", "area_id", *SOURCE_COLUMNS)
    )


def weighted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records with population weights."""
    return with_weight(
        cleaned_records(spark, data_dir), read_populations(spark, data_dir)
    )


def record_summary(spark: SparkSession, data_dir: str, *group_keys: str) -> Summary:
    """Summarise the cleaned records by ``group_keys``."""
    return Summary.of(cleaned_records(spark, data_dir), group_keys)


def usable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records usable for training, with their label, category codes and features."""
    return prepare_features(read_records(spark, data_dir)).usable


def split_records(spark: SparkSession, data_dir: str) -> Split:
    """Split the usable records into training and test sets."""
    return Split.by_key(usable_records(spark, data_dir))


def restore_inbox(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived CSV files to a new scratch directory and return its path."""
    inbox_dir = new_scratch_path(spark, "inbox")
    restore_files(read_csv_lines(spark, data_dir), inbox_dir)
    return inbox_dir


@contextmanager
def temporary_inbox(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Like :func:`restore_inbox`, but clean up on exit. For jobs that materialise their output."""
    with temporary_folder(spark, "inbox") as inbox_dir:
        restore_files(read_csv_lines(spark, data_dir), inbox_dir)
        yield inbox_dir


def train_and_save_model(spark: SparkSession, data_dir: str) -> str:
    """Train a model, save it with its vocabulary to a new directory and return the path."""
    model_dir = new_scratch_path(spark, "model")
    Predictor.train(read_records(spark, data_dir)).save(model_dir)
    return model_dir
