"""Bundle a model with its vocabulary for saving, loading and scoring new data."""

from dataclasses import dataclass
from math import inf
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from vitalpanel.functions.parsing import is_finite
from vitalpanel.functions.syntax import aliased_exprs
from vitalpanel.operators.cleaning import get_dropped_rows
from vitalpanel.regression.elastic_net import DEFAULT_NET, ElasticNet
from vitalpanel.regression.features import (
    NORMALISED_FEATURES,
    normalise,
    parse_inputs,
    prepare_features,
)
from vitalpanel.regression.linear import LinearModel, training_moments
from vitalpanel.regression.split import Split
from vitalpanel.regression.vocabulary import CategoryVocabulary
from vitalpanel.sources.scratch import measure_table
from vitalpanel.sources.store import Store
from vitalpanel.sources.tables import create_small_table

IS_SCORED = "status = 'scored'"
STATUS = f"""
    CASE
        WHEN {is_finite("year_value")} IS NOT TRUE THEN 'bad_year'
        WHEN {is_finite("death_rate")} IS NOT TRUE THEN 'bad_death_rate'
        WHEN sex_code IS NULL THEN 'unknown_sex'
        WHEN race_code IS NULL THEN 'unknown_race'
        ELSE 'scored'
    END"""
MODEL_SCHEMA = (
    "features array<string>, weights array<double>, train_rmse double, test_rmse double"
)


@dataclass(frozen=True)
class Predictor:
    """Predicts life expectancy from raw year, death rate, sex and race string columns."""

    vocabulary: CategoryVocabulary
    model: LinearModel
    train_rmse: float
    test_rmse: float | None = None

    @classmethod
    def train(cls, df: DataFrame, net: ElasticNet = DEFAULT_NET) -> Self:
        """Fit the vocabulary on all labelled records and the model on the training split."""
        features = prepare_features(df)
        moments = training_moments(Split.by_key(features.usable).train)
        model = LinearModel(NORMALISED_FEATURES, net.solve(moments))
        return cls(features.vocabulary, model, float(moments.rmse(model.weights)))

    @classmethod
    def load(cls, spark: SparkSession, path: str, version: float = inf) -> Self:
        """Load a saved version (the latest by default), reproducing its predictions exactly."""
        store = Store(spark, path)
        version = store.last_number(up_to=version)
        [model_row] = store.read("model", version, version).collect()
        vocabulary = CategoryVocabulary(
            measure_table(store.read("vocabulary", version, version))
        )
        model = LinearModel(model_row.features, np.array(model_row.weights))
        return cls(
            vocabulary, model, model_row.train_rmse, model_row.asDict().get("test_rmse")
        )

    def save(self, path: str, version: int | None = None) -> None:
        """Atomically commit the model and vocabulary to ``path``, by default as the next version.

        Existing versions are never overwritten.
        """
        store = Store(self.vocabulary.table.sparkSession, path)
        model_fields = list(self.model.features), self.model.weights.tolist()
        model_df = create_small_table(
            store.spark,
            [(*model_fields, self.train_rmse, self.test_rmse)],
            MODEL_SCHEMA,
        )
        target_version = store.last_number() + 1 if version is None else version
        store.commit(target_version, model=model_df, vocabulary=self.vocabulary.table)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``status``, category codes and ``prediction`` to a raw batch or streaming DataFrame.

        Invalid rows never fail the job: they get a null prediction and their first error as status.
        """
        parsed_df = parse_inputs(df.selectExpr("*", "death_rate AS _given_rate"))
        validated_df = normalise(self.vocabulary.encode(parsed_df)).select(
            "*", *aliased_exprs(status=STATUS)
        )
        prediction_exprs = aliased_exprs(
            prediction=f"if({IS_SCORED}, {self.model.formula}, NULL)"
        )
        scored_df = validated_df.select("*", *prediction_exprs)
        restored_df = scored_df.drop("death_rate").withColumnRenamed(
            "_given_rate", "death_rate"
        )
        return restored_df.select(
            *df.columns, "status", "sex_code", "race_code", "prediction"
        )

    def impute(self, df: DataFrame) -> DataFrame:
        """Impute life expectancy for records dropped by cleaning; null where inputs are invalid."""
        scored_df = self.score(get_dropped_rows(df))
        return scored_df.selectExpr(
            "record_id", "reason", "prediction AS imputed_life_expectancy"
        )
