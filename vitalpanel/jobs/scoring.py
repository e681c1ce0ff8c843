"""Batch-score a table of requests with a saved model."""

from pyspark.sql import DataFrame

from vitalpanel.regression.predictor import IS_SCORED, Predictor
from vitalpanel.sources.store import Store

RESPONSE_COLUMNS = ("request_id", "status", "sex_code", "race_code", "prediction")
OUTPUT_TABLES = ("predictions", "quarantine")


def score_requests(requests: DataFrame, model_path: str, output_path: str) -> Store:
    """Write ``predictions`` and a ``quarantine`` table of rejected requests in a single commit.

    Requests are deduplicated before scoring. Both tables are written in one pass and retain the
    raw request text; in the quarantine table, ``status`` holds the rejection reason.
    """
    spark = requests.sparkSession
    scored = Predictor.load(spark, model_path).score(requests.distinct())
    store = Store(spark, output_path, dict.fromkeys(OUTPUT_TABLES, scored.schema))
    with store.attempt(store.last_number() + 1) as transaction:
        transaction.divide(
            scored.selectExpr("*", f"{IS_SCORED} AS is_scored"),
            "is_scored",
            *OUTPUT_TABLES,
        )
    return store


def read_latest_responses(store: Store) -> DataFrame:
    """Return the prediction or rejection for each request in the latest run."""
    predictions, rejections = map(store.read_latest, OUTPUT_TABLES)
    return predictions.unionByName(rejections).select(*RESPONSE_COLUMNS)
