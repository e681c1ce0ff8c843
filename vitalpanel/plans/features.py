"""Feature engineering queries that transform records into model inputs."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from vitalpanel.plans.inputs import cleaned_records, usable_records
from vitalpanel.regression import diagnostics
from vitalpanel.regression.features import (
    NORMALISED_FEATURES,
    RAW_FEATURES,
    labelled_rows,
    usable_rows,
    with_vectors,
)
from vitalpanel.regression.split import Split
from vitalpanel.regression.vocabulary import CategoryVocabulary
from vitalpanel.sources.tables import read_records, read_requests


def index_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sex and race categories, indexed by descending frequency."""
    return CategoryVocabulary.learn(cleaned_records(spark, data_dir)).table


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable record's sex and race with their category codes."""
    encoded_df = usable_records(spark, data_dir)
    return encoded_df.select("record_id", "sex", "race", "sex_code", "race_code")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable record's Spark ML feature vector, expanded into columns."""
    vectors_df = with_vectors(usable_records(spark, data_dir))
    return _vector_to_columns(vectors_df, "features", RAW_FEATURES)


def normalize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable record's unit-norm Spark ML feature vector, expanded into columns."""
    vectors_df = with_vectors(usable_records(spark, data_dir))
    return _vector_to_columns(vectors_df, "norm_features", NORMALISED_FEATURES)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable record's label with its raw and normalised features.

    The ``training_data`` study stores them as vectors, and separates and counts unusable records.
    """
    usable_df = usable_records(spark, data_dir)
    return usable_df.select("record_id", "label", *RAW_FEATURES, *NORMALISED_FEATURES)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the features and label, before and after normalisation."""
    return diagnostics.feature_correlations(usable_records(spark, data_dir))


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each request input against all records with a life expectancy."""
    records_df = read_records(spark, data_dir)
    requests_df = read_requests(spark, data_dir)
    return diagnostics.input_drift(labelled_rows(records_df), requests_df.distinct())


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable record's assignment in a deterministic 70/30 train/test split.

    The ``training_data`` study stores both sets as tables, along with their row counts.
    """
    return _unencoded_split(spark, data_dir).rows.select("record_id", "bucket", "split")


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usable records overall and in the training and test sets."""
    return _unencoded_split(spark, data_dir).counts()


def _unencoded_split(spark: SparkSession, data_dir: str) -> Split:
    return Split.by_key(usable_rows(read_records(spark, data_dir)))


def _vector_to_columns(
    rows: DataFrame, vector: str, names: tuple[str, ...]
) -> DataFrame:
    arrays_df = rows.select("record_id", vector_to_array(vector).alias("elements"))
    element_exprs = [f"elements[{index}] AS {name}" for index, name in enumerate(names)]
    return arrays_df.selectExpr("record_id", *element_exprs)
