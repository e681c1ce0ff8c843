"""Synthetic texts and DataFrames for tests, including edge cases typical of web crawls."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalpanel.sources.tables import create_small_table

# Output and intermediate column names used by the operators, plus some that need careful quoting.
CONFLICTING_COLUMNS = """score kept component_id count piece offset length n_tokens lang_pred pii_spans item_id
    other_id value start path host rule verdict features probability vector pivot rank _shard
    _identified_0 _redacted_0 _leaked_0 _vector_0 Sequence_Id a.b""".split()


def generate_words(
    rng: Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(n_words)]


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(generate_words(Random(seed), n_words, alphabet))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that may cause name collisions and repartition into three partitions."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    ).repartition(3)


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(
        create_small_table(spark, rows, "doc_id bigint, text string")
    )


def make_edge_case_rows(
    long_text_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts, null/extreme ids and a duplicate."""
    return [
        (-(2**63), None),
        (-2, ""),
        (-1, " \t\n"),
        (None, "a row without an id"),
        (2**63 - 1, generate_text(1, long_text_words)),
        *[(-7, "one row, delivered twice")] * 2,
    ]
