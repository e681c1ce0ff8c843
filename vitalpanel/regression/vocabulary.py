"""Ordinal encoding of categorical columns by descending frequency."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalpanel.operators.lookup import join_category_lookup
from vitalpanel.operators.ordering import with_rank
from vitalpanel.operators.quality import label_counts
from vitalpanel.sources.scratch import SizedTable, checkpoint_with_size

CODED_COLUMNS = ("sex", "race")


@dataclass(frozen=True)
class CategoryVocabulary:
    """A lookup table of ``dimension``, ``category``, ``row_count`` and ``code``.

    Categories are free text, so cardinality grows with the data. The vocabulary therefore stays a
    DataFrame and is applied with a join, whereas a ``StringIndexer`` must fit in a single process.
    """

    entries: SizedTable
    dimensions: Sequence[str] = CODED_COLUMNS

    @classmethod
    def learn(cls, df: DataFrame, dimensions: Sequence[str] = CODED_COLUMNS) -> Self:
        """Index each column's non-null values from 0, by descending count, then by code point."""
        counts = checkpoint_with_size(label_counts(df, dimensions))
        sort_order = [F.desc("row_count"), "category"]
        ranked_df = with_rank(
            counts, "place", sort_order, within=["dimension"], dtype="double"
        )
        codes_df = ranked_df.selectExpr(
            "dimension", "category", "row_count", "place - 1 AS code"
        )
        return cls(counts.widened(codes_df), dimensions)

    @property
    def table(self) -> DataFrame:
        """The vocabulary as a DataFrame, for inspection or persistence."""
        return self.entries.frame

    def encode(self, df: DataFrame, strict: bool = False) -> DataFrame:
        """Add a ``<column>_code`` column for each dimension.

        A null or unknown category gets a null code, or fails the job if ``strict`` is set.
        """
        for column in self.dimensions:
            code_col = f"{column}_code"
            df = join_category_lookup(df, self.entries, column, **{code_col: "code"})
            if strict:
                error_expr = (
                    f"raise_error(concat('Unknown {column}: ', nvl({column}, 'null')))"
                )
                df = df.withColumn(
                    code_col, F.expr(f"coalesce({code_col}, {error_expr})")
                )
        return df
