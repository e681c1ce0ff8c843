"""Streaming jobs that process record revisions."""

from pyspark.sql import DataFrame

from vitalpanel.columns import MEASURE_COLUMNS
from vitalpanel.operators.cleaning import cast_measures
from vitalpanel.operators.outliers import SigmaRule
from vitalpanel.operators.reshape import drop_nulls
from vitalpanel.operators.revisions import CONTENT_COLUMNS, latest_revisions
from vitalpanel.streaming.job import StreamJob, build_append_job, build_upsert_job
from vitalpanel.streaming.redelivery import deduplicate_messages


def latest_versions(revisions: DataFrame, folder: str) -> StreamJob:
    """Build a job that upserts each revised record's latest revision and distinct revision count.

    A withdrawn record keeps its row as a tombstone, so that an older revision cannot restore it.
    """
    unique_revisions = deduplicate_messages(
        drop_nulls(revisions, "record_id"), "revision_id"
    )
    versions = latest_revisions(unique_revisions, revision_count="count(*)").selectExpr(
        "record_id",
        "revision_id",
        "revision_count",
        "withdrawn IS TRUE AS is_withdrawn",
        *CONTENT_COLUMNS
    )
    return build_upsert_job(versions, folder, ["record_id"])


def outlier_alerts(revisions: DataFrame, folder: str, rule: SigmaRule) -> StreamJob:
    """Build a job that appends one alert per revision whose measures cross the rule's fixed thresholds."""
    measures = revisions.filter("withdrawn IS NOT TRUE").select(
        "revision_id", "record_id", *MEASURE_COLUMNS
    )
    outliers = rule.outliers(drop_nulls(cast_measures(measures), "life_expectancy"))
    return build_append_job(
        deduplicate_messages(outliers, "revision_id"), folder, alerts=lambda df: df
    )
