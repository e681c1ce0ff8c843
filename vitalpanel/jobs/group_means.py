"""Incrementally update the means by year, race and sex as records are revised."""

from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalpanel.columns import COHORT_COLUMNS, MEASURE_COLUMNS
from vitalpanel.functions.parsing import is_finite
from vitalpanel.functions.syntax import aliased_exprs
from vitalpanel.jobs.revising import RecordTable
from vitalpanel.operators.cleaning import clean
from vitalpanel.sources.store import Store

MAGNITUDE_COLUMNS = tuple(f"magnitude_{measure}" for measure in MEASURE_COLUMNS)
ADDITIVE_COLUMNS = ("row_count", *(f"units_{measure}" for measure in MEASURE_COLUMNS))


class GroupMeans:
    """A materialised aggregate of a :class:`RecordTable`, updated from removed and added rows.

    A NaN or a huge erroneous value would permanently corrupt a plain running sum, even after a
    revision corrects it. Each group therefore keeps a separate sum per order-of-magnitude bucket,
    with extra buckets for NaN and the infinities. A bucket is dropped once it has no rows.
    """

    def __init__(self, records: RecordTable, store_dir: str):
        self._records = records
        self._store = Store(records.spark, store_dir)

    def refresh(self) -> int:
        """Idempotently update the sums to the record table's latest version and return that version.

        Only the first refresh reads the records; later ones read the changes and the stored sums.
        """
        version = self._records.version()
        last_commit = self._store.last_number()
        # Commit n maps to version n - 1, so a failure between writes to the two stores loses no data.
        if last_commit < 0:
            contributions_df = _entries(self._records.read(version), +1)
        else:
            last_version = last_commit - 1
            removed_df, added_df = self._records.changes(last_version, version)
            deltas_df = _entries(removed_df, -1).unionByName(_entries(added_df, +1))
            contributions_df = self._sums(last_version).unionByName(deltas_df)
        sum_exprs = aliased_exprs(
            **{column: f"sum({column})" for column in ADDITIVE_COLUMNS}
        )
        sums_df = (
            contributions_df.groupBy(*COHORT_COLUMNS, *MAGNITUDE_COLUMNS)
            .agg(*sum_exprs)
            .filter("row_count > 0")
        )
        self._store.commit(version + 1, sums=sums_df)
        return version

    def read(self, version: float = inf) -> DataFrame:
        """Return each group's row count and means as of the last refresh at or before ``version``."""
        mean_exprs = {
            f"mean_{measure}": _mean_expr(measure) for measure in MEASURE_COLUMNS
        }
        return (
            self._sums(version)
            .groupBy(*COHORT_COLUMNS)
            .agg(*aliased_exprs(row_count="sum(row_count)", **mean_exprs))
        )

    def compare(self, old_version: int, new_version: int) -> DataFrame:
        """Compare group counts and means between two refreshes, including added and removed groups."""
        versions = {"old": old_version, "new": new_version}
        old_df, new_df = (
            self._sums(versions[side]).withColumn("side", F.lit(side))
            for side in versions
        )
        count_exprs = {
            f"{side}_count": f"sum(if(side = '{side}', row_count, 0))"
            for side in versions
        }
        mean_exprs = {
            f"{side}_mean_{measure}": _mean_expr(measure, f"side = '{side}'")
            for measure in MEASURE_COLUMNS
            for side in versions
        }
        return (
            old_df.unionByName(new_df)
            .groupBy(*COHORT_COLUMNS)
            .agg(*aliased_exprs(**count_exprs, **mean_exprs))
        )

    def _sums(self, version: float) -> DataFrame:
        commit_number = self._store.last_number("sums", version + 1)
        return self._store.read("sums", commit_number, commit_number)


def _entries(records: DataFrame, sign: int) -> DataFrame:
    """Return each record's signed contribution to the sums, expressed as units times a magnitude."""
    contribution_exprs = {"row_count": f"{sign}L"}
    for measure in MEASURE_COLUMNS:
        is_finite_nonzero = f"{is_finite(measure)} AND {measure} != 0"
        magnitude = f"pow(256, floor(log2(abs({measure})) / 8))"
        contribution_exprs[f"magnitude_{measure}"] = (
            f"if({is_finite_nonzero}, {magnitude}, {measure})"
        )
        contribution_exprs[f"units_{measure}"] = (
            f"{sign} * if({is_finite_nonzero}, {measure} / {magnitude}, 1)"
        )
    return clean(records).select(*COHORT_COLUMNS, *aliased_exprs(**contribution_exprs))


def _mean_expr(measure: str, condition: str = "true") -> str:
    filter_clause = f"FILTER (WHERE {condition} AND magnitude_{measure} IS NOT NULL)"
    return f"sum(magnitude_{measure} * units_{measure}) {filter_clause} / sum(row_count) {filter_clause}"
