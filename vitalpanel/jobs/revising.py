"""Incrementally upsert revisions into the records table."""

from math import inf

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from vitalpanel.operators.lookup import broadcast_if_small
from vitalpanel.operators.revisions import (
    latest_revisions,
    filter_newer_revisions,
    get_active_records,
    with_null_revision_id,
)
from vitalpanel.sources.scratch import measure_table
from vitalpanel.sources.store import Store
from vitalpanel.sources.tables import REVISION_SCHEMA


class RecordTable:
    """Versioned table of the ``loaded`` records and their applied revisions, stored in ``folder``.

    Batches are merged on write: a single pass writes both the new snapshot and the replaced rows.
    Reads are therefore plain scans, and change feed consumers only need the changed rows. A no-op
    batch writes no snapshot. For many small batches, see
    :func:`vitalpanel.streaming.revisions.latest_versions`.

    Applied revisions are retained indefinitely, so a late-arriving older revision can neither
    overwrite a newer one nor restore a withdrawn record.
    """

    def __init__(self, loaded: DataFrame, folder: str):
        self.spark = loaded.sparkSession
        self._loaded = with_null_revision_id(loaded)
        schemas = dict.fromkeys(
            ["applied", "set_aside"], StructType.fromDDL(REVISION_SCHEMA)
        )
        schemas |= dict.fromkeys(["records", "replaced"], self._loaded.schema)
        self._store = Store(self.spark, folder, schemas)

    def version(self) -> int:
        """Return the current version, which increases with each batch; -1 is the initial load."""
        return self._store.last_number()

    def apply(self, revisions: DataFrame) -> None:
        """Atomically upsert a batch of revisions. Idempotent and independent of order and batching."""
        null_key_revisions = revisions.filter("record_id IS NULL").distinct()
        with self._store.attempt(self.version() + 1) as transaction:
            transaction.write(
                applied=filter_newer_revisions(
                    latest_revisions(revisions), self._store.read("applied")
                ),
                set_aside=null_key_revisions.join(
                    self.set_aside(), "revision_id", "left_anti"
                ),
            )
            applied = transaction.read("applied", self._store.schemas["applied"])
            revised_keys = measure_table(
                applied.selectExpr("record_id", "true AS is_replaced")
            )
            if revised_keys.row_count:
                flagged = self.read().join(
                    broadcast_if_small(revised_keys), "record_id", "left"
                )
                merged = flagged.unionByName(
                    get_active_records(applied), allowMissingColumns=True
                )
                transaction.divide(merged, "is_replaced", "replaced", "records")

    def read(self, version: float = inf) -> DataFrame:
        """Read the snapshot at ``version`` (default: latest) as strings, with ``revision_id``."""
        snapshot_version = self._store.last_number("records", version)
        return (
            self._store.read("records", snapshot_version, snapshot_version)
            if snapshot_version >= 0
            else self._loaded
        )

    def changes(self, after: int, version: float = inf) -> tuple[DataFrame, DataFrame]:
        """Return the rows removed and the rows inserted between two versions.

        A row inserted and then removed within the range appears in both.
        """
        applied = self._store.read("applied", after + 1, version)
        return self._store.read("replaced", after + 1, version), get_active_records(
            applied
        )

    def set_aside(self) -> DataFrame:
        """Return the deduplicated revisions quarantined for having a null ``record_id``."""
        return self._store.read("set_aside")
