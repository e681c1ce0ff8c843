"""Retrain with new CSV files and promote the best model to serving."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalpanel.columns import SOURCE_COLUMNS
from vitalpanel.operators.reshape import drop_nulls
from vitalpanel.regression.elastic_net import DEFAULT_NET, ElasticNet
from vitalpanel.regression.features import (
    FEATURE_SETS,
    normalise,
    prepare_features,
    unusable_rows,
    usable_rows,
)
from vitalpanel.regression.linear import Holdout, summarise_split
from vitalpanel.regression.predictor import Predictor
from vitalpanel.regression.split import Split
from vitalpanel.sources.csv_files import read_csv
from vitalpanel.sources.store import Store
from vitalpanel.sources.tables import create_small_table

CURRENT = "current"
SCORE_SCHEMA = "model string, train_count bigint, train_rmse double, test_rmse double, is_serving boolean"
DECISION_SCHEMA = "current_version bigint, winner string, set_aside_count bigint"


def promote_best_model(
    records_df: DataFrame,
    csv_path: str,
    model_dir: str,
    output_dir: str,
    elastic_net: ElasticNet = DEFAULT_NET,
) -> Store:
    """Evaluate two candidates against the current model on the holdout set and promote the best.

    The candidates are fitted on the training records plus all CSV rows, one on normalised and one
    on raw features, and saved to ``<output_dir>/normalised`` and ``<output_dir>/raw``. If the best
    outperforms the current model, it becomes the latest version in ``model_dir``. Earlier versions
    are retained.

    The returned store contains ``scores``, ``decision`` and the excluded rows in ``set_aside``.
    The decision is committed before the model is updated, so a rerun with the same ``output_dir``
    only completes the promotion, and scoring always sees a complete model.
    """
    spark = records_df.sparkSession
    report = Store(spark, f"{output_dir}/report")
    if not report.has_commit(0):
        _evaluate_candidates(
            records_df,
            read_csv(spark, csv_path),
            model_dir,
            output_dir,
            elastic_net,
            report,
        )
    [decision] = report.read("decision").collect()
    if decision.winner != CURRENT:
        best_predictor = Predictor.load(spark, f"{output_dir}/{decision.winner}")
        best_predictor.save(model_dir, decision.current_version + 1)
    return report


def _evaluate_candidates(
    records_df: DataFrame,
    incoming_df: DataFrame,
    model_dir: str,
    output_dir: str,
    elastic_net: ElasticNet,
    report: Store,
) -> None:
    spark = records_df.sparkSession
    version = Store(spark, model_dir).last_number()
    current_predictor = Predictor.load(spark, model_dir, version)
    current_holdout = _build_holdout(current_predictor, records_df)
    scores = {
        CURRENT: (
            int(current_holdout.train.count),
            *current_holdout.errors(current_predictor.model),
        )
    }

    existing_df = records_df.select("record_id", *SOURCE_COLUMNS)
    combined_df = existing_df.unionByName(incoming_df, allowMissingColumns=True)
    features = prepare_features(combined_df)
    # Assign all incoming rows to the training set so that every model is evaluated on the same records.
    split_column = F.expr("if(record_id IS NULL, 'train', split)")
    split = Split(Split.by_key(features.usable).rows.withColumn("split", split_column))
    all_features_holdout = summarise_split(
        split,
        [column for feature_set in FEATURE_SETS.values() for column in feature_set],
    )
    for name, columns in FEATURE_SETS.items():
        holdout = all_features_holdout.only(columns)
        model = holdout.fit(elastic_net)
        scores[name] = (int(holdout.train.count), *holdout.errors(model))
        Predictor(features.vocabulary, model, *holdout.errors(model)).save(
            f"{output_dir}/{name}"
        )

    best_name = min(scores, key=lambda name: scores[name][-1] or 0.0)
    score_rows = [
        (name, *metrics, name == best_name) for name, metrics in scores.items()
    ]
    excluded_df = unusable_rows(combined_df)
    with report.attempt(0) as txn:
        txn.write(
            scores=create_small_table(spark, score_rows, SCORE_SCHEMA),
            set_aside=excluded_df,
        )
        decision = (
            version,
            best_name,
            txn.read("set_aside", excluded_df.schema).count(),
        )
        txn.write(decision=create_small_table(spark, [decision], DECISION_SCHEMA))


def _build_holdout(predictor: Predictor, records_df: DataFrame) -> Holdout:
    """Build a holdout from the records a saved model can score, encoded with its own vocabulary."""
    encoded_df = predictor.vocabulary.encode(usable_rows(records_df))
    scorable_df = normalise(drop_nulls(encoded_df, "sex_code", "race_code"))
    return summarise_split(Split.by_key(scorable_df), predictor.model.features)
