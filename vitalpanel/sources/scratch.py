"""Materialise intermediate results in shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalpanel.sources.folders import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BYTES_PER_FIELD = 16
ONE_TASK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class SizedTable:
    """A materialised DataFrame with size statistics for choosing an execution strategy."""

    frame: DataFrame
    row_count: int
    total_bytes: int

    def widened(self, frame: DataFrame) -> Self:
        """Estimate the size of the same rows with added numeric columns, without running a job."""
        extra_bytes = BYTES_PER_FIELD * (len(frame.columns) - len(self.frame.columns))
        return type(self)(
            frame, self.row_count, self.total_bytes + extra_bytes * self.row_count
        )


def scratch_root(spark: SparkSession) -> str:
    """The shared folder that the session names in ``spark.checkpoint.dir``.

    A session on one machine that names none gets a temporary folder until Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or checkpoint_dir
        or _local_root(sc.master)
    )
    if checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from :func:`new_scratch_path` and delete it on exit."""
    temp_dir = new_scratch_path(spark, purpose)
    try:
        yield temp_dir
    finally:
        fs, path = resolve_hadoop_path(spark, temp_dir)
        fs.delete(path, True)


def checkpointed(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and truncate its lineage; intended for reused aggregates."""
    scratch_root(table.sparkSession)
    return table.checkpoint()


def checkpoint_with_totals(
    table: DataFrame, *exprs: str
) -> tuple[DataFrame, list[int]]:
    """Checkpoint a DataFrame and sum the given integer expressions in the same job."""
    observed_df = table.observe("totals", *_sum_exprs(exprs))
    checkpointed_df = checkpointed(observed_df)
    # Read metrics from the executed plan. An `Observation` would leave the caller's session unable
    # to serialise Spark ML's binary classifiers for the executors.
    totals = observed_df._jdf.queryExecution().observedMetrics().apply("totals")
    return checkpointed_df, [totals.getLong(i) for i in range(len(exprs))]


def checkpoint_with_size(table: DataFrame) -> SizedTable:
    """Checkpoint a DataFrame of scalar columns and collect size statistics in the same job."""
    checkpointed_df, size_stats = checkpoint_with_totals(
        table, "1", row_bytes_expr(table)
    )
    return SizedTable(checkpointed_df, *size_stats)


def checkpoint_and_coalesce(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of scalar columns and coalesce it to one partition if it is small.

    A single partition can be grouped and sorted without a shuffle or a sampling job.
    """
    sized = checkpoint_with_size(table)
    return (
        sized.frame.coalesce(1) if sized.total_bytes <= ONE_TASK_BYTES else sized.frame
    )


def measure_table(frame: DataFrame) -> SizedTable:
    """Collect size statistics for an already materialised DataFrame of scalar columns."""
    return SizedTable(
        frame, *frame.agg(*_sum_exprs(["1", row_bytes_expr(frame)])).first()
    )


def row_bytes_expr(table: DataFrame) -> str:
    """Build a SQL expression that estimates the in-memory size of a row of scalar columns."""
    variable_width_cols = [
        name for name, dtype in table.dtypes if dtype in ("string", "binary")
    ]
    length_exprs = [f"nvl(octet_length(`{name}`), 0)" for name in variable_width_cols]
    return " + ".join([f"{BYTES_PER_FIELD * len(table.columns)}L", *length_exprs])


@contextmanager
def staged(table: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Stage a large DataFrame as temporary Parquet, enabling column pruning and filter pushdown."""
    spark = table.sparkSession
    with temporary_folder(spark, purpose) as staging_dir:
        table.write.parquet(staging_dir)
        yield spark.read.schema(table.schema).parquet(staging_dir)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the block, keeping its lineage to recompute lost partitions."""
    table.persist()
    try:
        # Populate the cache eagerly, or concurrent readers would each compute the DataFrame.
        table.count()
        yield table
    finally:
        table.unpersist()


def _sum_exprs(exprs: Sequence[str]) -> list[Column]:
    return [F.expr(f"coalesce(sum({expr}), 0)") for expr in exprs]


def _local_root(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    root = tempfile.mkdtemp(prefix="vitalpanel-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root
