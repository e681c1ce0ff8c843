"""Test categorical encoding, feature vectors and train/test splits."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from tests.support import assert_rows_equal
from vitalpanel.operators.cleaning import clean
from vitalpanel.regression.features import (
    NORMALISED_FEATURES,
    normalise,
    prepare_features,
    with_vectors,
)
from vitalpanel.regression.split import Split
from vitalpanel.regression.vocabulary import CategoryVocabulary
from vitalpanel.sources.tables import read_records, create_small_table

FEATURE_SCHEMA = "year_value float, death_rate float, sex_code double, race_code double"


def create_race_df(spark, *races):
    return create_small_table(spark, zip(races), "race string")


def test_category_codes_are_ordered_by_frequency_then_code_point(spark):
    df = create_race_df(spark, "b", "\U0001f600", "\uff5e", "", "c", "c", None)
    codes = CategoryVocabulary.learn(df, ["race"]).table.orderBy("code").collect()
    assert [row.category for row in codes] == ["c", "", "b", "\uff5e", "\U0001f600"]
    assert [row.code for row in codes] == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("unknown", ["z", None])
def test_unknown_category_encodes_as_null_or_raises_in_strict_mode(spark, unknown):
    vocabulary = CategoryVocabulary.learn(create_race_df(spark, "a"), ["race"])
    assert_rows_equal(
        vocabulary.encode(create_race_df(spark, "a", unknown)),
        [("a", 0.0), (unknown, None)],
    )
    with pytest.raises(SparkRuntimeException, match="Unknown race"):
        vocabulary.encode(create_race_df(spark, unknown), strict=True).collect()


@pytest.mark.parametrize(
    ("raw", "expected"),
    [
        ((3.0, -4.0, 0.0, 0.0), (0.6, -0.8, 0.0, 0.0)),
        ((0.0, 0.0, 0.0, 0.0), (0.0, 0.0, 0.0, 0.0)),
        ((3e38, 0.0, 0.0, 0.0), (1.0, 0.0, 0.0, 0.0)),
        ((0.0, 1e-45, 0.0, 0.0), (0.0, 1.0, 0.0, 0.0)),
    ],
)
def test_columns_and_vectors_are_normalised_consistently(spark, raw, expected):
    [row] = with_vectors(
        normalise(create_small_table(spark, [raw], FEATURE_SCHEMA))
    ).collect()
    assert tuple(row[name] for name in NORMALISED_FEATURES) == expected
    assert tuple(row.norm_features.toArray()) == expected
    assert tuple(row.features.toArray()) == row[:4]


def test_vector_assembly_raises_on_null_feature(spark):
    with pytest.raises(Py4JJavaError, match="null"):
        with_vectors(
            create_small_table(spark, [(1.0, None, 0.0, 0.0)], FEATURE_SCHEMA)
        ).collect()


def test_every_cleaned_row_is_usable_or_excluded(spark, odd_data):
    records_df = read_records(spark, odd_data)
    features = prepare_features(records_df)
    combined_ids_df = features.usable.select("record_id").union(
        features.set_aside().select("record_id")
    )
    assert not features.set_aside().isEmpty()
    assert_rows_equal(combined_ids_df, clean(records_df).select("record_id").collect())


def test_split_by_key_is_independent_of_order_and_other_rows(spark):
    ids_df = spark.range(4000).toDF("record_id")
    full_split = Split.by_key(ids_df)
    subset_split = Split.by_key(ids_df.filter("record_id >= 3000").repartition(5))
    assert_rows_equal(
        subset_split.rows, full_split.rows.filter("record_id >= 3000").collect()
    )
    assert_rows_equal(
        full_split.train.union(full_split.test), full_split.rows.collect()
    )
    assert Split.by_key(ids_df, seed=1).rows.exceptAll(full_split.rows).count() > 3900


@pytest.mark.parametrize("make_split", [Split.by_key, Split.at_random])
def test_split_sizes_match_train_fraction(spark, make_split):
    split = make_split(spark.range(20_000).toDF("record_id"), train_share=0.25)
    [counts] = split.counts().collect()
    assert counts.train_count + counts.test_count == counts.row_count == 20_000
    assert counts.train_count == pytest.approx(5000, abs=250)
