"""Seeded train/test splits."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from vitalpanel.columns import SEED
from vitalpanel.functions.syntax import double, aliased_exprs

TRAIN_SHARE = 0.7
BUCKETS = 10_000


@dataclass(frozen=True)
class Split:
    """A train/test split, stored as ``rows`` with a ``split`` column of 'train' or 'test'."""

    rows: DataFrame

    @classmethod
    def by_key(
        cls,
        df: DataFrame,
        key: str = "record_id",
        train_fraction: float = TRAIN_SHARE,
        seed: int = SEED,
    ) -> Self:
        """Split on a ``bucket`` column derived from the MD5 hash of the seed and key.

        Assignment depends only on the key, so it is deterministic across clusters and retries.
        """
        digest = f"md5(concat('{seed}:', {key}))"
        bucket = f"int(bigint(conv(substring({digest}, 1, 8), 16, 10)) % {BUCKETS})"
        split = f"if(bucket < {round(train_fraction * BUCKETS)}, 'train', 'test')"
        return cls(
            df.select("*", *aliased_exprs(bucket=bucket)).select(
                "*", *aliased_exprs(split=split)
            )
        )

    @classmethod
    def at_random(
        cls, df: DataFrame, train_fraction: float = TRAIN_SHARE, seed: int = SEED
    ) -> Self:
        """Randomly split rows that have no key; duplicate rows are assigned independently.

        Assignment depends on row order within partitions. Apply this directly after a scan and
        materialise the result so that all downstream steps see the same split.
        """
        split = f"if(rand({seed}) < {double(train_fraction)}, 'train', 'test')"
        return cls(df.select("*", *aliased_exprs(split=split)))

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return self.rows.filter("split = 'test'")

    def counts(self) -> DataFrame:
        """Return a single row with the total, training and test row counts."""
        count_exprs = aliased_exprs(
            row_count="count(*)",
            train_count="count_if(split = 'train')",
            test_count="count_if(split = 'test')",
        )
        return self.rows.agg(*count_exprs)
