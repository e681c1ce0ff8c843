"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs over a whole table."""

import os
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalpanel.llm import packing
from vitalpanel.llm.decontamination import find_leaks, split_items
from vitalpanel.llm.html_text import extract_main_text
from vitalpanel.llm.labelers import BASE_ENTITY_TYPES
from vitalpanel.llm.language import LanguageModel, identify_languages
from vitalpanel.llm.near_duplicates import find_near_duplicate_groups
from vitalpanel.llm.personal_data import SpanModel, find_personal_data
from vitalpanel.llm.token_counts import count_tokens
from vitalpanel.llm.vector_search import PivotIndex, quantise_vectors

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
QUERY_EVERY, NEIGHBOURS = 50, 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``documents``, ``pages``, ``embeddings`` or ``benchmark``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"


def get_reference_sql(query: Callable[..., DataFrame]) -> str:
    """Return the DuckDB SQL a query is tested against. Only queries expressible in SQL have one."""
    return (files(__package__) / "sql" / f"{query.__name__}.sql").read_text(
        encoding="utf-8"
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out of language identification training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans with a model trained without the held-out set."""
    docs = read_table(spark, data_dir, "documents")
    model = LanguageModel.fit(docs.filter(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "lang_spans"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's near-duplicate group, using word bigrams and a 0.8 Jaccard threshold."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item it contains, with the verified overlaps."""
    items = split_items(read_table(spark, data_dir, "benchmark"))
    return find_leaks(read_table(spark, data_dir, "documents"), items)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding a 1,024-token context."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizers))
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the :func:`packing_plan` for all documents."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizers)


def packing_plan(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Assign chunks to 2,048-token sequences, replacing their token ids with a checksum."""
    chunks = packing.tokenize_and_chunk(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizers)
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 50th embedding's top 5 neighbours by integer inner product, excluding itself."""
    vectors = quantise_vectors(read_table(spark, data_dir, "embeddings"))
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return PivotIndex.build(vectors).search(queries, NEIGHBOURS)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base spans."""

    def filter_spans(*entity_types: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*entity_types))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(parts, ",")

    docs = read_table(spark, data_dir, "documents")
    base_types = [entity_type.name for entity_type in BASE_ENTITY_TYPES]
    return find_personal_data(docs, SpanModel.fit(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(entity_type)).cast("long").alias(f"n_{entity_type}")
            for entity_type in base_types
        ),
        F.sha2(format_spans(filter_spans(*base_types)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )
