"""Queries for ingestion, cleaning, data quality checks and merging revisions."""

from pyspark.sql import DataFrame, SparkSession

from vitalpanel.columns import MEASURE_COLUMNS
from vitalpanel.functions.parsing import parse_number
from vitalpanel.functions.syntax import aliased_exprs
from vitalpanel.jobs.group_means import GroupMeans
from vitalpanel.jobs.loading import ingest_new_files
from vitalpanel.jobs.revising import RecordTable
from vitalpanel.operators import cleaning, quality, repairs
from vitalpanel.operators.reshape import drop_nulls
from vitalpanel.plans.inputs import cleaned_records, restore_inbox, temporary_inbox
from vitalpanel.sources.csv_files import read_csv, read_inbox
from vitalpanel.sources.scratch import new_scratch_path
from vitalpanel.sources.tables import read_records, read_revisions


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every data row of the input CSV files as five string columns plus its source file."""
    return read_inbox(spark, restore_inbox(spark, data_dir))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input CSV files, resolving columns by header and applying their short names."""
    return read_csv(spark, restore_inbox(spark, data_dir), by_header=True)


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast both measures of every record to numbers; unparseable values become null."""
    return cleaning.cast_measures(read_records(spark, data_dir)).select(
        "record_id", *MEASURE_COLUMNS
    )


def cast_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's year as an integer grouping key and as a fractional feature."""
    years_df = read_records(spark, data_dir).select("record_id", "data_year")
    return cleaning.cast_year(
        years_df.select("*", *aliased_exprs(year_value=parse_number("data_year")))
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each record's typed year and measures, pruning all other columns from the scan."""
    parsed_df = cleaning.parse(read_records(spark, data_dir))
    return parsed_df.select("record_id", "data_year", "death_rate", "life_expectancy")


def drop_null_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures of records with a non-null life expectancy; null death rates are kept."""
    return drop_nulls(cast_measures(spark, data_dir), "life_expectancy")


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records with a non-null life expectancy, used by every analysis."""
    return cleaned_records(spark, data_dir)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records before and after cleaning."""
    return cleaning.row_counts(cleaning.parse(read_records(spark, data_dir)))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 cleaned records in load order."""
    return cleaning.first_rows(cleaned_records(spark, data_dir), ["record_id"])


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column for missing, unparseable and padded values."""
    return quality.column_profile(read_records(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each race and sex spelling variant to the most frequent spelling of its category."""
    return quality.label_variants(read_records(spark, data_dir))


def harmonised_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise race and sex in the cleaned records to their most frequent spellings."""
    return repairs.standardise_labels(
        cleaned_records(spark, data_dir), label_variants(spark, data_dir)
    )


def decimal_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values off their yearly median by a factor of 10 or 100 and suggest corrections."""
    return repairs.decimal_slips(cleaned_records(spark, data_dir))


def conflicting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (area, year, race, sex) keys, which are overweighted in aggregates."""
    return quality.conflicting_records(cleaned_records(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing years in each area's time series."""
    return quality.series_gaps(cleaned_records(spark, data_dir))


def csv_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the input files into a table and a quarantine, and return the counts per file."""
    with temporary_inbox(spark, data_dir) as inbox_dir:
        return ingest_new_files(spark, inbox_dir, new_scratch_path(spark, "load")).read(
            "ledger"
        )


def merge_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all revisions into a stored table and return the current version of each record."""
    record_table = RecordTable(
        read_records(spark, data_dir), new_scratch_path(spark, "records")
    )
    record_table.apply(read_revisions(spark, data_dir))
    return record_table.read()


def refresh_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise means by year, race and sex, and compare them before and after revisions."""
    record_table = RecordTable(
        read_records(spark, data_dir), new_scratch_path(spark, "records")
    )
    group_means = GroupMeans(record_table, new_scratch_path(spark, "group-means"))
    baseline = group_means.refresh()
    record_table.apply(read_revisions(spark, data_dir))
    return group_means.compare(baseline, group_means.refresh())
