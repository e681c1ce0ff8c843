"""Idempotent Parquet writes that can be retried without losing or duplicating rows."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from math import inf
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalpanel.concurrency import run_concurrently
from vitalpanel.sources.folders import make_marker, matching_paths
from vitalpanel.sources.tables import create_small_table

COMMIT_MARKER = "_COMMITTED"
TABLE_PARTITION_PREFIX = "table="

Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class CommitAttempt:
    """An in-progress commit whose tables are visible only to the writer."""

    spark: SparkSession
    folder: str

    def write(self, **tables: DataFrame) -> None:
        """Write the tables concurrently."""
        writes = [
            partial(tables[name].write.parquet, f"{self.folder}/{name}")
            for name in tables
        ]
        run_concurrently(self.spark, writes)

    def divide(
        self, rows: DataFrame, flag_col: str, true_table: str, false_table: str
    ) -> None:
        """Route rows to two tables in a single pass, based on a boolean column that is dropped.

        A table that receives no rows is written as an empty table with the same schema.
        """
        routed_df = rows.withColumn(
            "table", F.when(F.col(flag_col), true_table).otherwise(false_table)
        )
        routed_df.drop(flag_col).write.partitionBy("table").mode("append").parquet(
            self.folder
        )
        empty_df = create_small_table(self.spark, [], rows.drop(flag_col).schema)
        for name in (true_table, false_table):
            empty_df.write.mode("ignore").parquet(
                f"{self.folder}/{TABLE_PARTITION_PREFIX}{name}"
            )

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read a table written by :meth:`write`."""
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}")


@dataclass(frozen=True)
class Store:
    """A directory of numbered commits, each containing one or more tables.

    Tables are stored at ``<folder>/<commit number>/<attempt>/<table name>``. All tables in a commit
    become visible atomically when the attempt's marker file is written. Each attempt has its own
    directory, so nothing is overwritten or deleted and incomplete attempts are never read. A store
    supports one writer at a time and any number of readers.

    A table whose schema is given in ``schemas`` reads as empty until it is first written.
    """

    spark: SparkSession
    folder: str
    schemas: dict[str, StructType] = field(default_factory=dict)

    def commit(self, commit_no: int, /, **tables: DataFrame) -> None:
        """Write the tables as commit ``commit_no``; a no-op if that commit already exists."""
        if self.has_commit(commit_no):
            return
        with self.attempt(commit_no) as attempt:
            attempt.write(**tables)
        self.schemas.update({name: df.schema for name, df in tables.items()})

    @contextmanager
    def attempt(self, commit_no: int) -> Iterator[CommitAttempt]:
        """Open a multi-step commit that is finalised only if the block exits without an error."""
        attempt = CommitAttempt(
            self.spark, f"{self.folder}/{commit_no:010d}/{uuid.uuid4().hex}"
        )
        yield attempt
        make_marker(self.spark, f"{attempt.folder}/{COMMIT_MARKER}")

    def append(self, **tables: DataFrame) -> None:
        """Write the tables as the next commit."""
        self.commit(self.last_number() + 1, **tables)

    def has_commit(self, commit_no: int) -> bool:
        """Return whether the given commit has completed."""
        return bool(
            matching_paths(
                self.spark, f"{self.folder}/{commit_no:010d}/*/{COMMIT_MARKER}"
            )
        )

    def tables_of(self, commit_no: int) -> dict[str, str]:
        """Map table names to paths for a completed commit, without listing other commits."""
        [marker] = matching_paths(
            self.spark, f"{self.folder}/{commit_no:010d}/*/{COMMIT_MARKER}"
        )
        paths = matching_paths(self.spark, f"{dirname(marker)}/[a-z]*")
        return {
            basename(path).removeprefix(TABLE_PARTITION_PREFIX): path for path in paths
        }

    def last_number(self, table: str = COMMIT_MARKER, up_to: float = inf) -> int:
        """Return the latest commit number, optionally for a specific table, or -1 if none."""
        return max(
            (commit_no for commit_no in self._parts(table) if commit_no <= up_to),
            default=-1,
        )

    def read(self, table: str, first: int = 0, last: float = inf) -> DataFrame:
        """Read the rows added to a table by commits ``first`` through ``last``, inclusive."""
        paths = self._parts(table)
        return self._open(
            table,
            [paths[commit_no] for commit_no in paths if first <= commit_no <= last],
        )

    def read_latest(self, table: str) -> DataFrame:
        """Read a table from the latest commit that contains it."""
        return self._open(table, list(self._parts(table).values())[-1:])

    def _parts(self, table: str) -> dict[int, str]:
        """Return the table's path in each completed commit, keyed by ascending commit number."""
        names = f"{COMMIT_MARKER},{table},{TABLE_PARTITION_PREFIX}{table}"
        paths = matching_paths(self.spark, f"{self.folder}/*/*/{{{names}}}")
        committed_dirs = {
            dirname(path) for path in paths if basename(path) == COMMIT_MARKER
        }
        return {
            int(basename(dirname(dirname(path)))): path
            for path in paths
            if basename(path).removeprefix(TABLE_PARTITION_PREFIX) == table
            and dirname(path) in committed_dirs
        }

    def _open(self, table: str, paths: list[str]) -> DataFrame:
        schema = self.schemas.get(table)
        if paths:
            return self.spark.read.load(paths, "parquet", schema)
        if schema:
            return create_small_table(self.spark, [], schema)
        raise FileNotFoundError(
            f"No table '{table}' has been committed in {self.folder}."
        )
