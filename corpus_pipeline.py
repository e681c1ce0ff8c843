"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages except the last preserve the input columns.
Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from vitalpanel.llm.decontamination import drop_contaminated, split_items
from vitalpanel.llm.language import LanguageModel, filter_identified_languages
from vitalpanel.llm.near_duplicates import drop_near_duplicates
from vitalpanel.llm.personal_data import SpanModel, redact_personal_data
from vitalpanel.llm.queries import packing_plan, read_table
from vitalpanel.sources.scratch import new_scratch_path
from vitalpanel.sources.store import Store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled rows and drop texts in unknown languages.

    Null texts and texts with no letters are dropped. A null label alone does not exclude a row.
    """
    return filter_identified_languages(docs, LanguageModel.fit(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingles, similarity 0.8), keeping each group's smallest id.

    Duplicate rows are reduced to one. Rows with a null id or no words are all kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item from ``sf_dir``; null texts are kept."""
    return drop_contaminated(docs, split_items(read_table(spark, sf_dir, "benchmark")))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``; rows without PII are unchanged."""
    length_col = "n_chars" if "n_chars" in docs.columns else None
    return redact_personal_data(docs, SpanModel.fit(docs), length_col=length_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row, treating null text as empty, and assign each chunk a sequence position."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's result.

    Each result is committed as Parquet to a :class:`Store` in ``output``, under the
    stage's name, and read back by the next stage. A rerun with the same output resumes after the
    last completed stage. ``output`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    store = Store(spark, output or new_scratch_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (name, stage) in enumerate(STAGES):
        if not store.has_commit(stage_index):
            store.commit(stage_index, **{name: stage(spark, docs, sf_dir)})
        docs = store.read(name)
    return docs
