"""Streaming ingestion jobs for new files and records."""

from pyspark.sql import DataFrame

from vitalpanel.functions.parsing import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    floor_divide,
    parse_number,
    to_utc_date,
)
from vitalpanel.functions.syntax import aliased_exprs
from vitalpanel.operators.cleaning import clean
from vitalpanel.operators.descriptive import describe
from vitalpanel.operators.summary import Summary
from vitalpanel.streaming.job import (
    FEW_STATE_PARTITIONS,
    StreamJob,
    build_append_job,
    build_upsert_job,
)


def load_rows(text_rows: DataFrame, folder: str) -> StreamJob:
    """Build a job that cleans a stream, such as an inbox, and appends it to table ``loaded``."""
    return build_append_job(text_rows, folder, loaded=clean)


def yearly_stats(records: DataFrame, folder: str) -> StreamJob:
    """Build a job that upserts the yearly count, mean, stddev, min and max of both measures."""
    yearly_df = describe(Summary.of(clean(records), ["data_year"]), "data_year")
    return build_upsert_job(
        yearly_df, folder, ["data_year", "measure"], FEW_STATE_PARTITIONS
    )


def daily_intake(records: DataFrame, folder: str) -> StreamJob:
    """Build a job that counts total, post-cleaning, late and early rows per UTC report date.

    A row is late if it took over a day to arrive, and early if it arrived before it was reported.
    """
    delay = "unix_micros(received_at) - unix_micros(reported_at)"
    daily_df = records.groupBy(
        *aliased_exprs(report_day=to_utc_date("reported_at"))
    ).agg(
        *aliased_exprs(
            row_count="count(*)",
            kept_count=f"count({parse_number('life_expectancy')})",
            late_count=f"count_if({delay} > {MICROS_PER_DAY})",
            early_count=f"count_if({delay} < 0)",
            max_delay_seconds=floor_divide(f"max({delay})", MICROS_PER_SECOND),
        )
    )
    return build_upsert_job(daily_df, folder, ["report_day"], FEW_STATE_PARTITIONS)
