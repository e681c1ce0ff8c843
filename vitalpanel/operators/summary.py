"""Per-group statistics that can be rolled up to coarser groups without rescanning the input."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame

from vitalpanel.columns import COHORT_COLUMNS, MEASURE_COLUMNS
from vitalpanel.functions.statistics import (
    sample_stddev,
    sum_squared_deviations,
    weighted_sum_squared_deviations,
)
from vitalpanel.functions.syntax import aliased_exprs
from vitalpanel.operators.reshape import unpivot
from vitalpanel.sources.scratch import checkpoint_and_coalesce


@dataclass(frozen=True)
class Summary:
    """The count, sum, sum of squared deviations, min and max of each measure per observed key.

    A single scan with partial aggregation serves every report on these keys or a subset of them.
    Null keys form their own groups; null values are ignored separately for each measure.
    """

    cells: DataFrame
    keys: tuple[str, ...]
    measures: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = COHORT_COLUMNS,
        measures: Sequence[str] = MEASURE_COLUMNS,
    ) -> Self:
        """Summarise a typed batch or streaming DataFrame."""
        agg_exprs = {"row_count": "count(*)"}
        for measure in measures:
            agg_exprs |= {
                f"count_{measure}": f"count({measure})",
                f"sum_{measure}": f"sum(double({measure}))",
                f"squares_{measure}": sum_squared_deviations(measure),
                f"min_{measure}": f"double(min({measure}))",
                f"max_{measure}": f"double(max({measure}))",
            }
        return cls(
            df.groupBy(*keys).agg(*aliased_exprs(**agg_exprs)),
            tuple(keys),
            tuple(measures),
        )

    def checkpointed(self) -> Self:
        """Return an eagerly checkpointed copy that several reports can reuse."""
        return replace(self, cells=checkpoint_and_coalesce(self.cells))

    def by(self, *keys: str) -> DataFrame:
        """Roll up to one row per combination of ``keys``, or a single row if none are given.

        The result has ``row_count`` and, for each measure, the columns ``count_``, ``mean_``,
        ``stddev_`` (sample, n - 1), ``min_`` and ``max_`` suffixed with the measure's name.
        """
        if set(keys) == set(self.keys):
            return self._finish(self.cells)
        return self._finish(self.cells.groupBy(*keys).agg(*self._combined()))

    def by_each(self, *keys: str) -> DataFrame:
        """Like :meth:`by` per key, with its name in ``dimension`` and its value in ``category``."""
        stat_columns = [
            column for column in self.cells.columns if column not in self.keys
        ]
        unpivoted = unpivot(self.cells, "dimension", keys, stat_columns, category="{0}")
        return self._finish(
            unpivoted.groupBy("dimension", "category").agg(*self._combined())
        )

    def cube(self, *labels: Column) -> DataFrame:
        """Like :meth:`by` for every subset of the keys; ``labels`` may use ``grouping()``."""
        return self._finish(self.cells.cube(*self.keys).agg(*labels, *self._combined()))

    def _combined(self) -> list[Column]:
        agg_exprs = {"row_count": "nvl(sum(row_count), 0)"}
        for measure in self.measures:
            count = f"count_{measure}"
            between_group_ss = weighted_sum_squared_deviations(
                f"try_divide(sum_{measure}, {count})", count
            )
            agg_exprs |= {
                count: f"nvl(sum({count}), 0)",
                f"sum_{measure}": f"sum(sum_{measure})",
                f"squares_{measure}": f"sum(squares_{measure}) + {between_group_ss}",
                f"min_{measure}": f"min(min_{measure})",
                f"max_{measure}": f"max(max_{measure})",
            }
        return aliased_exprs(**agg_exprs)

    def _finish(self, groups: DataFrame) -> DataFrame:
        stat_exprs = {}
        for measure in self.measures:
            stat_exprs[f"mean_{measure}"] = (
                f"try_divide(sum_{measure}, count_{measure})"
            )
            stat_exprs[f"stddev_{measure}"] = sample_stddev(
                f"squares_{measure}", f"count_{measure}"
            )
        return groups.select("*", *aliased_exprs(**stat_exprs))
