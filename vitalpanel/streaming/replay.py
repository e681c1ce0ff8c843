"""Run a streaming job over stored data, for a backfill or to test it before it goes live.

All rows reach the job unchanged, in several batches (the `wave` partitions). The job is stopped
after each batch and resumed from its checkpoint for the next, as a scheduler would run it.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession

from vitalpanel.columns import SEED
from vitalpanel.sources.csv_files import restore_files, stream_inbox
from vitalpanel.sources.folders import (
    folder_bytes,
    make_folder,
    matching_paths,
    move_folder,
)
from vitalpanel.sources.scratch import new_scratch_path, temporary_folder
from vitalpanel.sources.tables import stream_parquet
from vitalpanel.streaming.job import StreamJob

REPLAY_BATCHES = 3
# Input size per state partition: the minimum that justifies its overhead, and the maximum it should hold.
MIN_PARTITION_BYTES = 2**19
MAX_PARTITION_BYTES = 2**30

JobFactory = Callable[[DataFrame, str], StreamJob]


def replay_table(
    df: DataFrame, job_factory: JobFactory, waves: int = REPLAY_BATCHES
) -> StreamJob:
    """Replay a table through a job in random order to simulate late data and duplicates across batches."""
    spark = df.sparkSession
    batched_df = df.selectExpr("*", f"int(rand({SEED}) * {waves}) AS wave")
    write_batches = batched_df.write.partitionBy("wave").parquet
    return _replay(
        spark, write_batches, partial(stream_parquet, schema=df.schema), job_factory
    )


def replay_files(
    lines: DataFrame, job_factory: JobFactory, waves: int = REPLAY_BATCHES
) -> StreamJob:
    """Replay archived CSV files through a job without splitting any file across batches."""
    batched_df = lines.selectExpr("*", f"pmod(hash(file_id), {waves}) AS wave")
    return _replay(
        lines.sparkSession,
        partial(restore_files, batched_df),
        stream_inbox,
        job_factory,
    )


def _replay(
    spark: SparkSession,
    write_batches: Callable[[str], None],
    read_stream: Callable[[SparkSession, str], DataFrame],
    job_factory: JobFactory,
) -> StreamJob:
    with temporary_folder(spark, "replay") as folder:
        staging_path = f"{folder}/waiting"
        inbox_path = f"{folder}/inbox"
        write_batches(staging_path)
        make_folder(spark, inbox_path)
        job = job_factory(
            read_stream(spark, inbox_path), new_scratch_path(spark, "stream")
        )
        job = _size_state_partitions(job, folder_bytes(spark, staging_path))
        for batch_path in matching_paths(spark, f"{staging_path}/wave=*"):
            move_folder(spark, batch_path, f"{inbox_path}/{basename(batch_path)}")
            job.catch_up()
    return job


def _size_state_partitions(job: StreamJob, input_bytes: int) -> StreamJob:
    cores = job.stream.sparkSession.sparkContext.defaultParallelism
    target_parallelism = min(cores, 1 + input_bytes // MIN_PARTITION_BYTES)
    partitions = max(target_parallelism, input_bytes // MAX_PARTITION_BYTES)
    return replace(
        job, state_partitions=min(partitions, job.state_partitions or partitions)
    )
