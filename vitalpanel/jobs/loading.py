"""Ingest CSV files into a typed table, quarantining invalid rows and recording per-file counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitalpanel.columns import COHORT_COLUMNS
from vitalpanel.functions.syntax import aliased_exprs
from vitalpanel.operators.cleaning import clean, get_dropped_rows
from vitalpanel.sources.csv_files import list_deliveries, read_inbox
from vitalpanel.sources.store import Store
from vitalpanel.sources.tables import TEXT_SCHEMA, create_small_table

FILES_PER_COMMIT = 10_000

IS_INCOMPLETE = " OR ".join(
    f"{column} IS NULL" for column in (*COHORT_COLUMNS, "death_rate")
)
LEDGER_AGGREGATIONS = {
    "rows_read": "count(*)",
    "rows_loaded": "count_if(reason IS NULL)",
    "rows_missing": "count_if(reason = 'missing')",
    "rows_unreadable": "count_if(reason = 'unreadable')",
    "loaded_incomplete": f"count_if(reason IS NULL AND ({IS_INCOMPLETE}))",
}
TABLE_SCHEMAS = {
    "loaded": "data_year int, race string, sex string, life_expectancy float, death_rate float",
    "quarantine": f"{TEXT_SCHEMA}, reason string",
    "ledger": ", ".join(f"{count} bigint" for count in LEDGER_AGGREGATIONS),
}


def ingest_new_files(
    spark: SparkSession,
    inbox_dir: str,
    output_dir: str,
    files_per_commit: int = FILES_PER_COMMIT,
) -> Store:
    """Ingest unprocessed inbox files into the store's three tables.

    ``loaded`` holds the typed rows, ``quarantine`` the raw text and rejection reason of rows without
    a life expectancy, and ``ledger`` one row of counts per file. Each file is committed to all three
    atomically, and the ledger tracks processed files, so a rerun neither loses nor duplicates rows.
    """
    schemas = {
        table: StructType.fromDDL(f"file_id bigint, {columns_ddl}")
        for table, columns_ddl in TABLE_SCHEMAS.items()
    }
    store = Store(spark, output_dir, schemas)
    inbox_df = read_inbox(spark, inbox_dir)
    files_df = list_deliveries(spark, inbox_dir)
    while True:
        pending_df = files_df.join(store.read("ledger"), "file_id", "left_anti")
        file_ids = [
            row.file_id for row in pending_df.orderBy("file_id").take(files_per_commit)
        ]
        if file_ids:
            _load_files(store, inbox_df, file_ids)
        if len(file_ids) < files_per_commit:
            return store


def _load_files(store: Store, inbox_df: DataFrame, file_ids: list[int]) -> None:
    files_df = create_small_table(store.spark, zip(file_ids), "file_id bigint")
    batch_df = inbox_df.filter(f"file_id IN ({', '.join(map(str, file_ids))})")
    with store.attempt(store.last_number() + 1) as txn:
        txn.write(loaded=clean(batch_df), quarantine=get_dropped_rows(batch_df))
        # Count from the written output so that the ledger always matches the tables.
        loaded_df, quarantine_df = (
            txn.read(table, store.schemas[table]) for table in ("loaded", "quarantine")
        )
        written_df = loaded_df.unionByName(
            quarantine_df["file_id", "reason"], allowMissingColumns=True
        )
        counts_df = written_df.groupBy("file_id").agg(
            *aliased_exprs(**LEDGER_AGGREGATIONS)
        )
        txn.write(
            ledger=files_df.join(counts_df, "file_id", "left").fillna(
                0, list(LEDGER_AGGREGATIONS)
            )
        )
