"""Streaming jobs with idempotent table sinks.

Spark may replay the last micro-batch after a restart. Each batch is committed under its batch ID,
and each ID is committed only once, so a replay leaves the output unchanged.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitalpanel.sources.keyed_table import KeyedTable
from vitalpanel.sources.scratch import cached
from vitalpanel.sources.store import Store

# Sufficient for state keyed by year, day or category, regardless of input volume.
FEW_STATE_PARTITIONS = 16
# State keyed by ID outgrows the heap, so default to RocksDB. Session settings take precedence.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

Selection = Callable[[DataFrame], DataFrame]
BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start. ``read`` returns the output committed so far.

    Spark fixes the number of state partitions on the first run and cannot change it later. It is
    ``state_partitions`` or, if that is ``None``, the session's number of shuffle partitions.
    """

    stream: DataFrame
    folder: str
    output_mode: str
    write: BatchWriter
    read: Callable[..., DataFrame]
    state_partitions: int | None = None

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger at the given interval."""
        return self._launch(processingTime=interval)

    def catch_up(self) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self._launch(availableNow=True).awaitTermination()

    def _launch(self, **trigger: object) -> StreamingQuery:
        stream = _with_isolated_session(self.stream)
        conf = stream.sparkSession.conf
        for key, value in ROCKSDB_STATE_SETTINGS.items():
            conf.set(key, conf.get(key, value))
        if self.state_partitions:
            conf.set("spark.sql.shuffle.partitions", self.state_partitions)
        writer = stream.writeStream.foreachBatch(self.write).outputMode(
            self.output_mode
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )


def build_append_job(
    stream: DataFrame, folder: str, **transforms: Selection
) -> StreamJob:
    """Build an append job with one transform per named table; ``read`` defaults to the first."""
    spark = stream.sparkSession
    schemas = {name: transform(stream).schema for name, transform in transforms.items()}
    store = Store(spark, f"{folder}/tables", schemas)
    main_table, *other_tables = transforms

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) if other_tables else nullcontext():
            store.commit(
                batch_id,
                **{name: transform(batch_df) for name, transform in transforms.items()},
            )

    def read_table(table: str = main_table) -> DataFrame:
        return store.read(table)

    return StreamJob(
        stream, folder, "append", _make_idempotent(store, write_batch), read_table
    )


def build_upsert_job(
    stream: DataFrame,
    folder: str,
    keys: Sequence[str],
    state_partitions: int | None = None,
) -> StreamJob:
    """Build a job that upserts the groups of a streaming aggregate updated by each micro-batch."""
    spark = stream.sparkSession
    table = KeyedTable(spark, f"{folder}/tables", stream.schema, keys)
    write_batch = _make_idempotent(table.store, table.upsert)
    return StreamJob(
        stream, folder, "update", write_batch, table.read, state_partitions
    )


def _make_idempotent(store: Store, write_batch: BatchWriter) -> BatchWriter:
    def write_once(batch_df: DataFrame, batch_id: int) -> None:
        if store.has_commit(batch_id):
            # Already committed, but Spark only advances its state if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    return write_once


def _with_isolated_session(stream: DataFrame) -> DataFrame:
    """Rebind a stream to a cloned session so that config changes do not affect other queries."""
    spark = stream.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    dataset_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    jdf = dataset_cls.ofRows(cloned_session, stream._jdf.logicalPlan())
    return DataFrame(jdf, SparkSession(spark.sparkContext, cloned_session))
