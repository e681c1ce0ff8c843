"""Build the regression label and four features from raw string columns.

Features are scalar columns, so they stay within Spark's whole-stage codegen. :func:`with_vectors`
assembles them into vectors for Spark ML.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalpanel.functions.parsing import is_finite, parse_number
from vitalpanel.functions.syntax import prevent_filter_pushdown, aliased_exprs
from vitalpanel.operators.reshape import drop_nulls
from vitalpanel.regression.vocabulary import CategoryVocabulary

TERMS = ("year", "death_rate", "sex_code", "race_code")
NUMERIC_FEATURES = ("year_value", "death_rate")
RAW_FEATURES = (*NUMERIC_FEATURES, "sex_code", "race_code")
NORMALISED_FEATURES = tuple(f"norm_{term}" for term in TERMS)
FEATURE_SETS = {"normalised": NORMALISED_FEATURES, "raw": RAW_FEATURES}

HAS_FINITE_NUMBERS = " AND ".join(map(is_finite, ("label", "year_value", "death_rate")))
IS_USABLE = f"{HAS_FINITE_NUMBERS} AND sex IS NOT NULL AND race IS NOT NULL"


@dataclass(frozen=True)
class Features:
    """All labelled rows (``parsed``) and the valid subset with feature columns (``usable``)."""

    vocabulary: CategoryVocabulary
    parsed: DataFrame
    usable: DataFrame

    def vectors(self) -> DataFrame:
        """Return the usable rows with raw and normalised features as Spark ML vectors."""
        return with_vectors(self.usable)

    def set_aside(self) -> DataFrame:
        """Return the labelled rows that fail validation."""
        return self.parsed.filter(f"({IS_USABLE}) IS NOT TRUE")

    def counts(self) -> DataFrame:
        """Return a single row with the counts of labelled, usable and rejected rows."""
        count_exprs = aliased_exprs(
            cleaned_count="count(*)",
            usable_count=f"count_if({IS_USABLE})",
            set_aside_count=f"count(*) - count_if({IS_USABLE})",
        )
        return self.parsed.agg(*count_exprs)


def prepare_features(df: DataFrame) -> Features:
    """Parse, encode and normalise a DataFrame that has the five source columns.

    The vocabulary is fitted on all labelled rows, before any train/test split. A row is usable if
    its label, year and death rate are finite and its sex and race are not null.
    """
    labelled_df = labelled_rows(df)
    vocabulary = CategoryVocabulary.learn(labelled_df)
    parsed_df = parse_inputs(labelled_df)
    return Features(
        vocabulary, parsed_df, normalise(vocabulary.encode(parsed_df.filter(IS_USABLE)))
    )


def usable_rows(df: DataFrame) -> DataFrame:
    """Return the usable rows, parsed but not encoded, for callers that need no vocabulary."""
    return parse_inputs(labelled_rows(df)).filter(IS_USABLE)


def unusable_rows(df: DataFrame) -> DataFrame:
    """Return the rows that fail validation, including unlabelled ones, with their raw values."""
    parsed_df = parse_inputs(df.selectExpr("*", "struct(*) AS _given"))
    with_label_df = _with_parsed_number(parsed_df, "label", "life_expectancy")
    return with_label_df.filter(f"({IS_USABLE}) IS NOT TRUE").select("_given.*")


def labelled_rows(df: DataFrame) -> DataFrame:
    """Parse life expectancy into ``label`` and drop rows where it is null or non-numeric."""
    return drop_nulls(
        _with_parsed_number(df, "label", "life_expectancy"), "life_expectancy", "label"
    )


def parse_inputs(df: DataFrame) -> DataFrame:
    """Add ``year_value``, preserving fractional years, and parse ``death_rate`` in place."""
    return _with_parsed_number(
        _with_parsed_number(df, "year_value", "data_year"), "death_rate", "death_rate"
    )


def normalise(
    df: DataFrame,
    features: Sequence[str] = RAW_FEATURES,
    output_cols: Sequence[str] = NORMALISED_FEATURES,
) -> DataFrame:
    """Add the features scaled to unit L2 norm per row. All-zero rows stay zero."""
    sum_of_squares = " + ".join(
        f"double({feature}) * {feature}" for feature in features
    )
    scaled_exprs = {
        name: f"{feature} / if(_length = 0, 1, _length)"
        for name, feature in zip(output_cols, features, strict=True)
    }
    with_norm_df = df.selectExpr("*", f"sqrt({sum_of_squares}) AS _length")
    return with_norm_df.select("*", *aliased_exprs(**scaled_exprs)).drop("_length")


def with_vectors(
    df: DataFrame, features: Sequence[str] = RAW_FEATURES, p: float = 2.0
) -> DataFrame:
    """Add the Spark ML vector columns ``features`` and ``norm_features`` (unit ``p``-norm).

    A null or NaN feature fails the job.
    """
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(df)
    return Normalizer(p=p, inputCol="features", outputCol="norm_features").transform(
        assembled_df
    )


def as_vector(expressions: Iterable[str]) -> Column:
    """Build a dense Spark ML vector column from SQL expressions."""
    return array_to_vector(F.expr(f"array({', '.join(expressions)})"))


def _with_parsed_number(df: DataFrame, output_col: str, input_col: str) -> DataFrame:
    return df.withColumn(
        output_col, F.expr(prevent_filter_pushdown(parse_number(input_col)))
    )
