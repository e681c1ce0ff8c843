"""Merge rules for revisions that update, insert and withdraw records.

The latest revision of each record takes precedence. A null timestamp sorts earliest, and ties go to
the larger ``revision_id``, so the result is independent of arrival order.
"""

from pyspark.sql import DataFrame

from vitalpanel.columns import SOURCE_COLUMNS
from vitalpanel.functions.syntax import aliased_exprs
from vitalpanel.operators.reshape import drop_nulls

CONTENT_COLUMNS = ("area_id", *SOURCE_COLUMNS)
PRECEDENCE_COLUMNS = ("revised_at", "revision_id")
RECORD_COLUMNS = ("record_id", *CONTENT_COLUMNS, "revision_id")


def with_null_revision_id(records: DataFrame) -> DataFrame:
    """Conform loaded records to the revised record schema, with a null ``revision_id``."""
    return records.selectExpr(
        "record_id", *CONTENT_COLUMNS, "bigint(NULL) AS revision_id"
    )


def latest_revisions(revisions: DataFrame, **aggregates: str) -> DataFrame:
    """Return each record's latest revision, including withdrawals, plus any extra aggregates.

    Uses an aggregate rather than a window, so heavily revised records are reduced before the shuffle.
    """
    latest_expr = f"max(struct({', '.join([*PRECEDENCE_COLUMNS, 'withdrawn', *CONTENT_COLUMNS])}))"
    return (
        drop_nulls(revisions, "record_id")
        .groupBy("record_id")
        .agg(*aliased_exprs(winner=latest_expr, **aggregates))
        .select("record_id", "winner.*", *aggregates)
    )


def filter_newer_revisions(latest: DataFrame, applied: DataFrame) -> DataFrame:
    """Keep the revisions that are newer than every revision already applied to their record."""
    precedence = f"struct({', '.join(PRECEDENCE_COLUMNS)})"
    last_applied = applied.groupBy("record_id").agg(
        *aliased_exprs(known=f"max({precedence})")
    )
    return (
        latest.join(last_applied, "record_id", "left")
        .filter(f"known IS NULL OR known < {precedence}")
        .drop("known")
    )


def get_active_records(latest: DataFrame) -> DataFrame:
    """Return the records to upsert from the latest revisions, excluding withdrawals."""
    return latest.filter("withdrawn IS NOT TRUE").select(*RECORD_COLUMNS)
