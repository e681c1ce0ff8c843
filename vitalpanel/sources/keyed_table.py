"""A persisted table with one row per key, updated by upserts."""

from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitalpanel.sources.folders import folder_bytes
from vitalpanel.sources.scratch import staged
from vitalpanel.sources.store import Store
from vitalpanel.sources.tables import create_small_table

UPSERTS_PER_FOLD = 20
# Rewrite the full snapshot only once the changes reach this fraction of its size.
MAX_CHANGED_FRACTION = 0.5
COMPACTED_CHANGES_PREFIX = "changes_since_"


class _SnapshotLayout(NamedTuple):
    """The latest snapshot's commit number (-1 if none), its path and the paths of later changes."""

    snapshot_no: int
    snapshot: list[str]
    changes: list[str]


class KeyedTable:
    """A merge-on-read table: upserts write only changed rows, and reads apply them to a snapshot.

    Changes are compacted every ``UPSERTS_PER_FOLD`` upserts, which bounds the number of commits a
    reader has to list and merge. A new snapshot is written only once the changes are large enough,
    so maintenance cost scales with the volume of changes rather than the number of batches.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, keys: Sequence[str]
    ):
        self.store = Store(spark, folder)
        self._schema = StructType(list(schema)).add("commit_no", "long")
        self._keys = keys

    def upsert(self, rows: DataFrame, commit_no: int) -> None:
        """Insert or update ``rows``, which must contain at most one row per key.

        Commit numbers must be consecutive from 0. Replaying a commit is a no-op.
        """
        changes = rows.selectExpr("*", f"{commit_no}L AS commit_no")
        if (commit_no + 1) % UPSERTS_PER_FOLD:
            self.store.commit(commit_no, changes=changes)
            return
        layout = self._layers()
        compacted_df = self._newest(changes.unionByName(self._open(layout.changes)))
        if self._bytes(layout.changes) >= MAX_CHANGED_FRACTION * self._bytes(
            layout.snapshot
        ):
            with staged(compacted_df, "changes") as staged_df:
                self.store.commit(commit_no, snapshot=self._overlay(layout, staged_df))
        else:
            self.store.commit(
                commit_no,
                **{f"{COMPACTED_CHANGES_PREFIX}{layout.snapshot_no}": compacted_df},
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        layout = self._layers()
        return self._overlay(layout, self._newest(self._open(layout.changes))).drop(
            "commit_no"
        )

    def _layers(self) -> _SnapshotLayout:
        """Resolve the layout by scanning commits backwards, stopping at the last compaction."""
        snapshot_no, change_paths = -1, []
        for commit_no in reversed(range(self._commit_count())):
            [(name, folder)] = self.store.tables_of(commit_no).items()
            if name == "snapshot":
                return _SnapshotLayout(commit_no, [folder], change_paths)
            change_paths.append(folder)
            if name.startswith(COMPACTED_CHANGES_PREFIX):
                snapshot_no = int(name.removeprefix(COMPACTED_CHANGES_PREFIX))
                return _SnapshotLayout(
                    snapshot_no,
                    [*self.store.tables_of(snapshot_no).values()],
                    change_paths,
                )
        return _SnapshotLayout(snapshot_no, [], change_paths)

    def _commit_count(self) -> int:
        upper_bound = 1
        while self.store.has_commit(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, key=lambda n: not self.store.has_commit(n)
        )

    def _overlay(self, layout: _SnapshotLayout, changes: DataFrame) -> DataFrame:
        if not layout.snapshot:
            return changes
        snapshot_df = self._open(layout.snapshot)
        join_condition = [
            snapshot_df[key].eqNullSafe(changes[key]) for key in self._keys
        ]
        return snapshot_df.join(changes, join_condition, "left_anti").unionByName(
            changes
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        window_spec = f"PARTITION BY {', '.join(self._keys)} ORDER BY commit_no DESC"
        ranked_df = versions.selectExpr(
            "*", f"row_number() OVER ({window_spec}) AS _age"
        )
        return ranked_df.filter("_age = 1").drop("_age")

    def _open(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_small_table(self.store.spark, [], self._schema)
        return self.store.spark.read.load(paths, "parquet", self._schema)

    def _bytes(self, paths: list[str]) -> int:
        return sum(folder_bytes(self.store.spark, path) for path in paths)
