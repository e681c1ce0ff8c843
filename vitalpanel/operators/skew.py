"""Detect data skew and salt hot keys to spread their rows across tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalpanel.operators.reshape import drop_nulls

ALWAYS_SMALL_ROWS = 10_000
LARGE_GROUPS_PER_PARTITION = 10


def in_large_group(rows: DataFrame, key: str) -> Column:
    """Return a predicate matching the most frequent non-null keys. Eagerly scans the data.

    At most ten keys per shuffle partition are collected, so every other group has at most a tenth
    of an average partition's rows, or else no more than ``ALWAYS_SMALL_ROWS``.
    """
    hot_keys = (
        drop_nulls(rows, key)
        .groupBy(key)
        .count()
        .filter(f"count > {ALWAYS_SMALL_ROWS}")
        .orderBy(F.desc("count"), key)
        .limit(LARGE_GROUPS_PER_PARTITION * _shuffle_partitions(rows))
    )
    return F.col(key).isin([value for value, _ in hot_keys.collect()])


def is_skewed(rows: DataFrame, *keys: str) -> bool:
    """Check whether shuffling by these keys would skew a partition. Eagerly scans the data.

    A partition is skewed if its row count exceeds both twice the average and ``ALWAYS_SMALL_ROWS``.
    """
    num_partitions = _shuffle_partitions(rows)
    partition_sizes = rows.groupBy(F.pmod(F.hash(*keys), num_partitions)).count()
    max_rows, total_rows = partition_sizes.agg(F.max("count"), F.sum("count")).first()
    return max_rows is not None and max_rows > max(
        ALWAYS_SMALL_ROWS, 2 * total_rows / num_partitions
    )


def repartition_with_salt(rows: DataFrame, key: str, is_large: Column) -> DataFrame:
    """Repartition by a new salt column, ``piece``: one value per small group, many per large group.

    Identical rows always get the same salt, and salts may collide across groups.
    """
    salt = F.when(is_large, F.hash(*rows.columns)).otherwise(F.hash(key))
    # Add the salt column after the shuffle, because hashes do not compress.
    return rows.repartition(salt).withColumn("piece", salt)


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
