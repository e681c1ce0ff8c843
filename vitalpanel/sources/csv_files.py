"""Read delivered CSV files and restore them from the line-level archive.

Files are comma-delimited, with a header and double-quoted fields where needed. Parsing is
permissive: blank lines are skipped, short lines are padded with nulls, extra fields are dropped
and empty fields become null. Values are not trimmed or cast.

An *inbox* is a landing directory with one ``file_id=<number>`` partition per delivery. A delivery
must be complete when it appears there, so upload it to a staging location and then move it in.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalpanel.columns import SOURCE_COLUMNS, SOURCE_HEADERS
from vitalpanel.functions.syntax import aliased_exprs
from vitalpanel.operators.lookup import join_lookup
from vitalpanel.sources.scratch import (
    checkpointed,
    checkpoint_with_size,
    checkpoint_with_totals,
)
from vitalpanel.sources.tables import STREAM_OPTIONS

CSV_OPTIONS = {
    "header": True,
    "sep": ",",
    "quote": '"',
    "recursiveFileLookup": True,
    # A line with more fields fails the job; malformed input can exceed Spark's default of 20,480.
    "maxColumns": 250_000,
}
HEADER_SCHEMA = ", ".join(f"`{header}` string" for header in SOURCE_HEADERS)
DELIVERY_PARTITION_PREFIX = "/file_id="
# Spark's reader treats a line as blank if it contains only spaces and control characters.
IS_NOT_BLANK = r"ascii(line_text) > 32 OR line_text RLIKE r'[^\x00-\x20]'"
MIN_LINES_PER_CHUNK = 10_000
LINES_PER_WRITER = 8_000_000
CHUNKS_PER_WRITER = 4


def read_csv(
    spark: SparkSession, path: str, by_header: bool = False, **options: object
) -> DataFrame:
    """Read the five source columns from a CSV file or directory as strings with short names.

    Reads the first five fields by default. With ``by_header``, columns are matched by name, so
    files may differ in column order and have extra columns; a missing header raises an error.
    ``options`` are passed to Spark's CSV reader, for example ``sep=";"``.
    """
    options = {**CSV_OPTIONS, **options}
    if not by_header:
        df = spark.read.options(**options).csv(path, schema=HEADER_SCHEMA)
        return df.withColumnsRenamed(SOURCE_HEADERS)
    positions = checkpoint_with_size(_read_column_positions(spark, path, options))
    position_cols = ", ".join(SOURCE_COLUMNS)
    field_count, invalid_file = positions.frame.selectExpr(
        f"max(greatest({position_cols}))",
        f"min(if(least({position_cols}) = 0, file, NULL))",
    ).first()
    if invalid_file:
        raise ValueError(
            f"{invalid_file} lacks one of the headers {', '.join(SOURCE_HEADERS)}."
        )
    raw_df = spark.read.options(**options).csv(
        path, schema=_build_positional_schema(field_count)
    )
    df = raw_df.selectExpr("_metadata.file_path AS file", "array(*) AS fields")
    projection = {
        column: f"element_at(fields, int({column}))" for column in SOURCE_COLUMNS
    }
    return join_lookup(df, positions, ["file"], "file_size").select(
        *aliased_exprs(**projection)
    )


def read_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """Read ``file_id`` and the five string columns. Filters on ``file_id`` prune files."""
    return _with_file_id(
        spark.read.options(**CSV_OPTIONS).csv(inbox, schema=HEADER_SCHEMA)
    )


def stream_inbox(spark: SparkSession, inbox: str, **options: object) -> DataFrame:
    """Stream new files with the same columns as :func:`read_inbox`; the inbox may start empty."""
    reader = spark.readStream.options(**{**CSV_OPTIONS, **STREAM_OPTIONS, **options})
    return _with_file_id(reader.csv(inbox, schema=HEADER_SCHEMA))


def list_deliveries(spark: SparkSession, inbox: str) -> DataFrame:
    """List the ``file_id`` of every non-empty delivery without opening any files."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(inbox)
    )
    error_expr = (
        "raise_error(concat(path, ' does not lie in a folder named file_id=<number>.'))"
    )
    file_id = f"if(contains(path, '{DELIVERY_PARTITION_PREFIX}'), {_file_id_expr('path')}, {error_expr})"
    return files_df.select(*aliased_exprs(file_id=file_id)).distinct()


def restore_files(
    lines: DataFrame, inbox: str, shortest_piece: int = MIN_LINES_PER_CHUNK
) -> None:
    """Write archived lines (``file_id``, ``line_no``, ``line_text``) to a new inbox.

    Small files are restored exactly. Large files are hash-partitioned into chunks to spread the
    work across all cores. Each chunk includes the header and is a standalone CSV file.
    Any extra columns in ``lines`` become partition directories above ``file_id``.
    """
    file_stats = aliased_exprs(
        length="count(*)", header_no=f"min(if({IS_NOT_BLANK}, line_no, NULL))"
    )
    files_df, [line_count] = checkpoint_with_totals(
        lines.groupBy("file_id").agg(*file_stats), "length"
    )
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    writer_count = max(parallelism, line_count // LINES_PER_WRITER)
    lines_per_chunk = max(
        line_count // (CHUNKS_PER_WRITER * writer_count), shortest_piece
    )
    chunk_counts_df = files_df.select(
        "*", *aliased_exprs(piece_count=f"ceil(length / {lines_per_chunk})")
    )
    # There can only be a few large files per writer, which bounds the broadcast size.
    large_files_df = F.broadcast(chunk_counts_df.filter("piece_count > 1"))
    chunk_ids_expr = """
        CASE
            WHEN piece_count IS NULL THEN array(0)
            WHEN line_no = header_no THEN sequence(0, piece_count - 1)
            ELSE array(pmod(xxhash64(line_no), piece_count))
        END"""
    partition_cols = [
        *lines.drop("file_id", "line_no", "line_text").columns,
        "file_id",
        "piece",
    ]
    (
        lines.join(large_files_df, "file_id", "left")
        .selectExpr(*lines.columns, f"explode({chunk_ids_expr}) AS piece")
        .repartition(writer_count, *partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .drop("line_no")
        .write.partitionBy(*partition_cols)
        .text(inbox)
    )


def _read_column_positions(
    spark: SparkSession, path: str, options: dict[str, object]
) -> DataFrame:
    """Return each source column's 1-based position in each file's header, or 0 if missing."""
    raw_line_options = {**options, "header": False, "sep": "\uffff", "quote": ""}
    headers_df = checkpointed(
        spark.read.options(**raw_line_options)
        .csv(path, schema="line string")
        .filter("_metadata.file_block_start = 0")
        .selectExpr("_metadata", "line", "monotonically_increasing_id() AS place")
        .groupBy(
            *aliased_exprs(file="_metadata.file_path", file_size="_metadata.file_size")
        )
        .agg(*aliased_exprs(header="min_by(line, place)"))
    )
    [field_count] = headers_df.agg(
        F.max(F.size(F.split("header", re.escape(options["sep"]))))
    ).first()
    fields = F.from_csv("header", _build_positional_schema(field_count), options).alias(
        "fields"
    )
    header_names = "transform(array(fields.*), name -> lower(name))"
    positions = {
        column: f"array_position({header_names}, '{header.lower()}')"
        for header, column in SOURCE_HEADERS.items()
    }
    return headers_df.select("*", fields).select(
        "file", "file_size", *aliased_exprs(**positions)
    )


def _build_positional_schema(field_count: int | None) -> str:
    return ", ".join(f"field_{i} string" for i in range(field_count or 1))


def _with_file_id(df: DataFrame) -> DataFrame:
    file_id = aliased_exprs(file_id=_file_id_expr("_metadata.file_path"))
    return df.select(*file_id, "*").withColumnsRenamed(SOURCE_HEADERS)


def _file_id_expr(path: str) -> str:
    return f"bigint(substring_index(substring_index({path}, '{DELIVERY_PARTITION_PREFIX}', -1), '/', 1))"
