"""Readers for the five Parquet input tables. Explicit schemas avoid the cost of inference."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitalpanel.columns import SOURCE_COLUMNS

TEXT_SCHEMA = ", ".join(f"{column} string" for column in SOURCE_COLUMNS)
RECORD_SCHEMA = f"record_id bigint, area_id bigint, {TEXT_SCHEMA}, reported_at timestamp, received_at timestamp"
REVISION_SCHEMA = (
    "revision_id bigint, record_id bigint, revised_at timestamp, withdrawn boolean, "
    f"area_id bigint, {TEXT_SCHEMA}"
)
REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp, "
    "data_year string, race string, sex string, death_rate string"
)
CSV_LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"
POPULATION_SCHEMA = "record_id bigint, population int"

TABLE_SCHEMAS = {
    "mortality_records": RECORD_SCHEMA,
    "mortality_revisions": REVISION_SCHEMA,
    "scoring_requests": REQUEST_SCHEMA,
    "mortality_csv_lines": CSV_LINE_SCHEMA,
    "record_populations": POPULATION_SCHEMA,
}

# By default, streams skip files a week older than the newest. Raise the limit to keep late files.
STREAM_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all ingested records, with the five source columns as raw strings."""
    return _read(spark, data_dir, "mortality_records")


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read record corrections and withdrawals; may contain duplicates."""
    return _read(spark, data_dir, "mortality_revisions")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read life expectancy scoring requests; may contain duplicates."""
    return _read(spark, data_dir, "scoring_requests")


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered CSV files, one row per line."""
    return _read(spark, data_dir, "mortality_csv_lines")


def read_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read population counts by record; may contain duplicates."""
    return _read(spark, data_dir, "record_populations")


def stream_parquet(
    spark: SparkSession, folder: str, schema: str | StructType, **options: object
) -> DataFrame:
    """Stream Parquet files from a directory. Use ``maxBytesPerTrigger`` to limit batch size."""
    return (
        spark.readStream.options(**{**STREAM_OPTIONS, **options})
        .schema(schema)
        .parquet(folder)
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model terms, preserving their order."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows, strict=True)) or [()] * len(struct)
    # Unlike a list, an Arrow table is embedded in the query plan and needs no Python worker.
    arrow_table = pa.table(list(map(pa.array, columns)), struct.names)
    return spark.createDataFrame(arrow_table, struct).coalesce(1)


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )
