"""Detect training documents that contain benchmark items.

Items are stored in a BM25 index of word trigrams, ignoring case and punctuation. Long items are
indexed in segments. Each document is split into passages that overlap by one segment length, and
each passage is used as a query that retrieves all segments above a threshold with block-max WAND.
The question and answer of each retrieved item are then verified against the passage and its
surrounding context. The corpus is scanned but never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vitalpanel.functions.syntax import aliased_exprs
from vitalpanel.llm.arrays import lengths_to_offsets, ranges
from vitalpanel.llm.columns import (
    column,
    select_id_and_text,
    sanitize_text,
    get_temp_column_name,
)
from vitalpanel.llm.tasks import rows_to_columns, map_batches, slice_by_bytes
from vitalpanel.llm.wand import InvertedIndex
from vitalpanel.llm.words import HashSequences, hash_alphanumeric_tokens
from vitalpanel.operators.lookup import broadcast_if_small, join_lookup
from vitalpanel.sources.scratch import checkpointed, checkpoint_with_size
from vitalpanel.sources.tables import create_small_table

TERM_WORDS = 3
SEGMENT_TERMS = 64
BM25_K1, BM25_B = 1.2, 0.75
MIN_SCORE = 0.2
INDEX_WORDS = 1_000_000
# An item has leaked if nearly all of its words match, or if at least half of the item, its question
# or its answer matches and the overlap is too long to be coincidental.
NEARLY_ALL = 0.8
HALF = 0.5
BEYOND_CHANCE_WORDS = 13

# Patterns that locate the start of the answer in a single-text item, in descending confidence.
ANSWER_START_PATTERNS = [
    r"(?is)^(.*\S\s+)(?:answer|solution|a):",
    r"(?s)^(.*\?)",
    r"(?s)^(.*[.!\n])\s*\w",
]

ITEM_FIELDS = ("question", "answer")
WORD_HASHES_TYPE = pa.list_(pa.int64())
HASHED_ITEM_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "question": WORD_HASHES_TYPE,
        "answer": WORD_HASHES_TYPE,
        "terms": WORD_HASHES_TYPE,
    }
)
LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


def split_items(benchmark: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add ``question`` and ``answer`` columns by splitting each item's text.

    The answer starts at an "Answer:" marker, falling back to the text after the last question mark
    and then to the last sentence. A single-sentence item is a question with an empty answer.
    """
    text = sanitize_text(text_col)
    candidates = [
        F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
        for pattern in ANSWER_START_PATTERNS
    ]
    question = F.coalesce(*candidates, text)
    answer = F.substr(text, F.length(question) + 1)
    return benchmark.withColumns({"question": question, "answer": answer})


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    *,
    min_score: float = MIN_SCORE,
    index_words: int = INDEX_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and benchmark item that it contains.

    ``items`` has ``item_id``, ``question`` and ``answer``. The result has ``doc_id``, ``item_id``,
    the BM25 ``score`` normalised by the segment's self-score, and ``question_overlap`` and
    ``answer_overlap``: the fraction of each field's words that matched, or null if it has none.
    Passages are verified independently, and the metrics come from the match with the most words.

    Each broadcast index shard holds up to roughly ``index_words`` words; a larger benchmark takes
    several scans and gives the same result. Null texts are treated as empty, items under three
    words never match, and items are deduplicated. Duplicate documents each produce their own rows,
    ids may be null, and extra columns are ignored.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs, id_col, text_col)
    shards = map(spark.sparkContext.broadcast, _build_index_shards(items, index_words))
    scans = [
        map_batches(
            texts, partial(_scan_batch_for_leaks, shard, min_score), LEAK_SCHEMA
        )
        for shard in shards
    ]
    return reduce(
        DataFrame.union,
        scans,
        create_small_table(spark, [], from_arrow_schema(LEAK_SCHEMA)),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    *,
    text_col: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_leaks`, leaving the rest unchanged. No id is required."""
    text_hash = F.xxhash64(sanitize_text(text_col))
    keyed_docs = docs.select(text_hash.alias("doc_id"), column(text_col).alias("text"))
    leaked_col = get_temp_column_name(docs, "leaked")
    leaked_hashes = find_leaks(keyed_docs, items, min_score=min_score).select(
        F.col("doc_id").alias(leaked_col)
    )
    return docs.join(
        broadcast_if_small(checkpoint_with_size(leaked_hashes.distinct())),
        text_hash == column(leaked_col),
        "left_anti",
    )


def _has_leaked(match_counts: list[int], lengths: list[int]) -> bool:
    """Return whether the matched word counts of a question and answer meet the leak thresholds."""
    overlaps = [
        *zip(match_counts, lengths, strict=True),
        (sum(match_counts), sum(lengths)),
    ]
    return sum(match_counts) >= NEARLY_ALL * sum(lengths) or any(
        count >= max(HALF * length, BEYOND_CHANCE_WORDS) for count, length in overlaps
    )


@dataclass(frozen=True)
class _IndexShard:
    """A shard of benchmark items with their word hashes and an inverted index of their segments."""

    item_ids: list[int | None]
    questions: HashSequences
    answers: HashSequences
    item_of_entry: np.ndarray
    index: InvertedIndex

    @classmethod
    def of(cls, items: pa.Table) -> Self:
        def get_word_hashes(name: str) -> HashSequences:
            hash_lists = items[name].combine_chunks()
            lengths = pc.list_value_length(hash_lists).to_numpy()
            return HashSequences(
                hash_lists.flatten().to_numpy().view(np.uint64),
                lengths_to_offsets(lengths),
            )

        postings = items["postings"].combine_chunks()
        segments, terms, weights = (
            field.to_numpy() for field in postings.flatten().flatten()
        )
        item_indices = pc.list_parent_indices(postings).to_numpy()
        segment_keys, entries = np.unique(
            item_indices << 32 | segments, return_inverse=True
        )
        normalised_weights = weights / np.bincount(entries, weights)[entries]
        index = InvertedIndex.of(terms.view(np.uint64), entries, normalised_weights)
        item_ids = items["item_id"].to_pylist()
        return cls(
            item_ids,
            get_word_hashes("question"),
            get_word_hashes("answer"),
            segment_keys >> 32,
            index,
        )

    def retrieve(
        self, words: HashSequences, min_score: float
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (document index, word offset, item index, score) for hits reaching ``min_score``."""
        terms = words.shingles(TERM_WORDS)
        positions, posting_lists = self.index.locate(terms.values)
        passage_counts = np.maximum(-(-terms.lengths // SEGMENT_TERMS) - 1, 1)
        doc_indices = np.repeat(np.arange(len(passage_counts)), passage_counts)
        word_offsets = SEGMENT_TERMS * ranges(0 * passage_counts, passage_counts)
        starts = terms.bounds[doc_indices] + word_offsets
        stops = np.minimum(starts + 2 * SEGMENT_TERMS, terms.bounds[doc_indices + 1])
        low, high = np.searchsorted(positions, [starts, stops])
        # Vectorise WAND's upper-bound check across all passages, since most have no pivot.
        cumulative_max_scores = np.append(
            0, np.cumsum(self.index.list_maxima[posting_lists])
        )
        for passage in np.flatnonzero(
            cumulative_max_scores[high] - cumulative_max_scores[low] >= min_score - 1e-6
        ).tolist():
            query = set(posting_lists[low[passage] : high[passage]].tolist())
            for entry, score in self.index.search(query, min_score):
                yield doc_indices[passage], word_offsets[passage], self.item_of_entry[
                    entry
                ], score


def _scan_batch_for_leaks(
    shared: Broadcast, min_score: float, batch: pa.RecordBatch
) -> Iterator[list]:
    shard: _IndexShard = shared.value
    for row_slice in slice_by_bytes(batch["text"]):
        words, doc_ids = (
            hash_alphanumeric_tokens(batch["text"][row_slice]),
            batch["doc_id"][row_slice].to_pylist(),
        )
        best_matches: dict[tuple[int, int], tuple] = {}
        for doc_index, word_offset, item_index, score in shard.retrieve(
            words, min_score
        ):
            fields = shard.questions[item_index], shard.answers[item_index]
            lengths = [len(field) for field in fields]
            margin = sum(lengths)
            context = words[doc_index][
                max(word_offset - margin, 0) : word_offset + 2 * SEGMENT_TERMS + margin
            ].tolist()
            match_counts = [
                count_matched_words(field.tolist(), context) for field in fields
            ]
            if _has_leaked(match_counts, lengths):
                overlaps = [
                    n / length if length else None
                    for n, length in zip(match_counts, lengths, strict=True)
                ]
                metrics = sum(match_counts), min(score, 1.0), *overlaps
                best_matches[doc_index, item_index] = max(
                    metrics, best_matches.get((doc_index, item_index), metrics)
                )
        leaks = [
            (doc_ids[d], shard.item_ids[i], *metrics[1:])
            for (d, i), metrics in best_matches.items()
        ]
        yield rows_to_columns(leaks, LEAK_SCHEMA)


def count_matched_words(field_words: list[int], context: list[int]) -> int:
    """Count the words covered by trigrams found in ``context``; shorter fields must match in full."""
    ngram_size = min(TERM_WORDS, len(field_words))

    def iter_ngrams(words: list[int]) -> Iterator[tuple]:
        return zip(*(words[shift:] for shift in range(ngram_size)), strict=False)

    context_ngrams = set(iter_ngrams(context))
    starts = [
        start
        for start, ngram in enumerate(iter_ngrams(field_words))
        if ngram in context_ngrams
    ]
    return len({start + offset for start in starts for offset in range(ngram_size)})


def _build_index_shards(items: DataFrame, index_words: int) -> Iterator[_IndexShard]:
    """Yield index shards of bounded size, with BM25 weights computed over the whole benchmark."""
    texts = items.select(
        F.col("item_id").cast("long"),
        *(sanitize_text(field).alias(field) for field in ITEM_FIELDS),
    )
    hashed_items = checkpointed(
        map_batches(texts.distinct(), _hash_items, HASHED_ITEM_SCHEMA)
        .withColumn("words", F.size("question") + F.size("answer"))
        .where(F.col("words") >= TERM_WORDS)
        .withColumns(
            {
                "item": F.monotonically_increasing_id(),
                "segments": F.ceil(F.size("terms") / SEGMENT_TERMS),
            }
        )
    )
    n_words, n_terms, n_segments = hashed_items.selectExpr(
        "sum(words)", "sum(size(terms))", "sum(segments)"
    ).first()
    if not n_words:
        return
    term_frequencies = (
        hashed_items.selectExpr(
            "item", "segments", "size(terms) AS n", "posexplode(terms) AS (at, term)"
        )
        .groupBy(
            "item",
            "term",
            *aliased_exprs(segment="at * segments DIV n", length="n / segments"),
        )
        .agg(*aliased_exprs(tf="count(*)"))
    )
    doc_frequencies = checkpoint_with_size(
        term_frequencies.groupBy("term").agg(*aliased_exprs(df="count(*)"))
    )
    idf = f"ln(1 + ({n_segments} - df + 0.5D) / (df + 0.5D))"
    length_norm = (
        f"{BM25_K1}D * (1 - {BM25_B}D + {BM25_B}D * length / {n_terms / n_segments}D)"
    )
    weight = f"{idf} * tf * ({BM25_K1}D + 1) / (tf + {length_norm})"
    postings = (
        join_lookup(term_frequencies, doc_frequencies, ["term"], "df")
        .groupBy("item")
        .agg(
            *aliased_exprs(
                postings=f"sort_array(collect_list(struct(segment, term, {weight})))"
            )
        )
    )
    indexed_items = checkpointed(
        hashed_items.select("item", *HASHED_ITEM_SCHEMA.names[:3]).join(
            postings, "item"
        )
    )
    n_shards = ceil(n_words / index_words)
    for shard in range(n_shards):
        shard_items = indexed_items.where(
            f"pmod(xxhash64(item), {n_shards}) = {shard}"
        ).toArrow()
        if shard_items.num_rows:
            yield _IndexShard.of(shard_items)


def _hash_items(batch: pa.RecordBatch) -> Iterator[list]:
    question = batch["question"]
    answer = batch["answer"]
    full_text = pc.binary_join_element_wise(
        question, answer, pa.scalar(" ", question.type)
    )
    hashed_fields = (
        hash_alphanumeric_tokens(question),
        hash_alphanumeric_tokens(answer),
        hash_alphanumeric_tokens(full_text).shingles(TERM_WORDS),
    )
    yield [batch["item_id"], *(field.to_arrow() for field in hashed_fields)]
