"""Helpers for applying vectorised Python functions to DataFrames through Arrow."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import pairwise
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vitalpanel.llm.columns import column, sanitize_text
from vitalpanel.sources.folders import resolve_hadoop_path
from vitalpanel.sources.scratch import new_scratch_path

PACKAGE = __name__.partition(".")[0]
SLICE_BYTES = 2**20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def map_text_column(
    df: DataFrame,
    text_col: str,
    func: Callable[[pa.Array], Iterable],
    schema: pa.Schema,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of a text column and append the resulting columns.

    Existing columns with the same names are replaced. Only the text column is sent to Python, and
    no shuffle is required.
    """

    def apply(texts: pa.Array) -> pa.Array:
        batches = [
            to_record_batch(func(texts[rows]), schema)
            for rows in slice_by_bytes(texts, slice_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    ship_package(df.sparkSession)
    result_struct = F.arrow_udf(apply, from_arrow_schema(schema))(
        sanitize_text(text_col)
    )
    output_names = {name.lower() for name in schema.names}
    passthrough_cols = [
        column(name) for name in df.columns if name.lower() not in output_names
    ]
    # Wrap the UDF in a generator (inline) so a downstream filter cannot make Spark run it twice.
    return df.select(*passthrough_cols, F.inline(F.array(result_struct)))


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Iterable]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each record batch. It must yield its output as lists of columns."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        for batch in batches:
            yield from func(batch)

    return map_partitions(df, apply, schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to an iterator over the non-empty record batches of each partition."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield to_record_batch(columns, schema)

    ship_package(df.sparkSession)
    return df.mapInArrow(apply, from_arrow_schema(schema))


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], Iterable],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each group to compute output columns. The caller must bound group sizes."""

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([to_record_batch(func(group), schema)])

    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(apply, from_arrow_schema(schema))


def to_record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    """Convert lists, NumPy arrays or Arrow arrays to a record batch with the given schema."""
    typed_columns = zip(columns, schema.types, strict=True)
    return pa.record_batch(
        [_to_arrow_array(values, dtype) for values, dtype in typed_columns],
        schema=schema,
    )


def rows_to_columns(rows: Iterable[tuple], schema: pa.Schema) -> list:
    """Transpose rows into columns. Empty input returns one empty column per schema field."""
    return list(zip(*rows, strict=True)) or [()] * len(schema)


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield contiguous row slices of roughly ``slice_bytes`` bytes each.

    Texts are never split, so a long text can push a slice over the target size.
    """
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // slice_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package via shared storage so executors need not install it."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_source_files(files(PACKAGE), PACKAGE):
                archive.writestr(name, source)
        fs, path = resolve_hadoop_path(spark, f"{new_scratch_path(spark, PACKAGE)}.zip")
        stream = fs.create(path, False)
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()
        sc.addPyFile(fs.makeQualified(path).toUri().toString())
        _shipped_contexts.add(sc)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def _to_arrow_array(values: Iterable, dtype: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )
