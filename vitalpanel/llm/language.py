"""Span-level language identification for mixed-language text.

Each word's candidate languages are limited to those that use its script. Candidates are scored by
naive Bayes over character n-grams, and Viterbi decoding with a language-switch penalty converts
the scores into spans. A text's predicted language is the one that covers the most letters.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalpanel.llm.columns import column, sanitize_text, get_temp_column_name
from vitalpanel.llm.scripts import MAX_NGRAM_LENGTH, N_BUCKETS, N_SCRIPTS, WordSpans
from vitalpanel.llm.tasks import map_partitions, slice_by_bytes, map_text_column
from vitalpanel.llm.viterbi import decode_spans

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 10_000
MAX_LANGUAGES = 400
MIN_SCRIPT_SHARE = 0.01
BACKGROUND_SHARE = 0.02
SWITCH_PENALTY = 12.0
MIN_SCORE = 0.2
# Scores are integers in hundredths of a nat. Word scores are clipped so that no single word
# outweighs the switch penalty, unless its script excludes the language.
SCORE_UNITS_PER_NAT = 100
MIN_WORD_SCORE = -10 * SCORE_UNITS_PER_NAT
EXCLUDED_LANGUAGE_SCORE = -1000 * SCORE_UNITS_PER_NAT
SCORES_PER_SLICE = 4 * 2**20

SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
LABEL_SCHEMA = pa.schema(
    {"lang_pred": pa.string(), "score": pa.float64(), "lang_spans": pa.list_(SPAN_TYPE)}
)
FEATURE_COUNT_SCHEMA = pa.schema(
    {"language": pa.int32(), "feature": pa.int32(), "count": pa.int64()}
)


@dataclass(frozen=True)
class LanguageModel:
    """Score tables with one column per language, bounded by ``MAX_LANGUAGES`` at any data size."""

    languages: tuple[str, ...]
    priors: np.ndarray
    gram_scores: np.ndarray
    writes_script: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        text_col: str = "text",
        lang_col: str = "lang",
        docs_per_language: int = DOCS_PER_LANGUAGE,
    ) -> Self:
        """Fit a model on labelled rows, sampling up to about ``docs_per_language`` per language.

        Sampling is based on a hash of the text. Null texts contribute no features, and rows are not
        deduplicated. If no labelled text contains a letter, the model is empty.
        """
        labelled_df = docs.select(
            column(lang_col).cast("string").alias("lang"),
            sanitize_text(text_col).alias("text"),
        ).filter("lang IS NOT NULL")
        language_counts = (
            labelled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
        )
        if len(language_counts) > MAX_LANGUAGES:
            raise ValueError(f"{lang_col} names more than {MAX_LANGUAGES} languages.")
        languages = tuple(lang for lang, _ in language_counts)
        n_docs = np.array([count for _, count in language_counts], np.float64)
        counts = _collect_feature_counts(
            labelled_df, languages, docs_per_language / n_docs
        )

        ngram_counts = counts[:N_BUCKETS]
        script_counts = counts[N_BUCKETS:]
        ngram_counts[0] = 0
        ngram_probs = ngram_counts / np.maximum(ngram_counts.sum(axis=0), 1)
        # Use a shared background distribution so unseen n-grams do not favour the rarest language.
        background = (ngram_probs.sum(axis=1, keepdims=True) + 1 / N_BUCKETS) / (
            len(languages) + 1
        )
        ngram_scores = (
            np.log(ngram_probs / background + BACKGROUND_SHARE)
            * SCORE_UNITS_PER_NAT
            / MAX_NGRAM_LENGTH
        )
        return cls(
            languages,
            np.rint(np.log(n_docs / n_docs.sum()) * SCORE_UNITS_PER_NAT).astype(
                np.int32
            ),
            np.rint(ngram_scores).astype(np.int16),
            script_counts > MIN_SCRIPT_SHARE * script_counts.sum(axis=0),
        )

    @property
    def is_empty(self) -> bool:
        return not self.writes_script.any()

    def word_scores(self, words: WordSpans) -> np.ndarray:
        """Return each language's score relative to the best candidate, with one row per word."""
        window_scores = [np.zeros((0, len(self.languages)), np.int64)]
        for buckets, starts in words.gram_windows():
            position_scores = sum(
                self.gram_scores.take(bucket, axis=0) for bucket in buckets
            )
            window_scores.append(
                np.add.reduceat(position_scores, starts, dtype=np.int64)
            )
        scores = np.concatenate(window_scores).T.copy()
        is_candidate = self.writes_script.T[:, words.scripts]
        is_known_script = is_candidate.any(axis=0)
        best_scores = np.where(is_candidate, scores, scores.min(axis=0)).max(axis=0)
        relative_scores = np.where(
            is_candidate,
            np.maximum(scores - best_scores, MIN_WORD_SCORE),
            EXCLUDED_LANGUAGE_SCORE * is_known_script,
        )
        return relative_scores.T.astype(np.int32, order="C")

    def label(self, texts: pa.Array, switch_penalty: float = SWITCH_PENALTY) -> list:
        """Compute the output columns of :func:`identify_languages` for a batch of texts."""
        if self.is_empty:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [[]] * len(texts),
            ]
        words = WordSpans.of(texts)
        scores = self.word_scores(words)
        bounds = words.bounds
        has_letters = np.diff(bounds) > 0
        scores[bounds[:-1][has_letters]] += self.priors
        first_words, labels = decode_spans(
            scores, bounds, round(switch_penalty * SCORE_UNITS_PER_NAT)
        )
        text_indices = np.searchsorted(bounds, first_words, side="right") - 1

        span_logits = (
            np.add.reduceat(scores, first_words, dtype=np.int64) / SCORE_UNITS_PER_NAT
        )
        odds = np.exp(span_logits - span_logits.max(axis=1, keepdims=True))
        confidence = odds[np.arange(len(labels)), labels] / odds.sum(axis=1)
        word_lengths = words.stops - words.starts
        known_letters = word_lengths * self.writes_script.any(axis=1)[words.scripts]
        weighted_letters = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            weighted_letters,
            (text_indices, labels),
            np.add.reduceat(known_letters, first_words) * confidence,
        )
        total_letters = np.bincount(
            text_indices, np.add.reduceat(word_lengths, first_words), len(texts)
        )

        lang_codes = pa.array([*self.languages, UNDETERMINED])
        last_words = np.append(first_words, len(scores))[1:] - 1
        text_offsets = words.text_starts[text_indices]
        span_arrays = [
            words.starts[first_words] - text_offsets,
            words.stops[last_words] - text_offsets,
            lang_codes.take(labels),
        ]
        spans = pa.StructArray.from_arrays(span_arrays, fields=list(SPAN_TYPE))
        return [
            lang_codes.take(
                np.where(
                    has_letters, weighted_letters.argmax(axis=1), len(self.languages)
                )
            ),
            np.minimum(
                weighted_letters.max(axis=1) / np.maximum(total_letters, 1), 1.0
            ),
            pa.LargeListArray.from_arrays(np.searchsorted(first_words, bounds), spans),
        ]


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    switch_penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` columns, using only each row's full text.

    Spans have ``start``, ``end`` (code points, exclusive) and ``lang``; each language switch costs
    ``switch_penalty`` nats. The score is the fraction of letters in ``lang_pred`` spans, with each
    span weighted by its probability; letters in scripts unknown to the model score zero. Ties go
    to the language that sorts first. Null texts and texts without letters get ``und`` with score
    0, as do all texts if the model is empty. All rows are kept, including duplicates, and existing
    columns with the output names are replaced.
    """
    return _with_labels(
        docs, model, text_col, switch_penalty, LABEL_SCHEMA, lambda labels: labels
    )


def filter_identified_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    min_score: float = MIN_SCORE,
    switch_penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Return the rows identified as a known language with at least ``min_score``, unchanged.

    If the model is empty, only texts without letters are filtered out.
    """
    if model.is_empty:
        return docs.filter(sanitize_text(text_col).rlike(r"\p{L}"))
    flag_col = get_temp_column_name(docs, "identified")

    def flag_identified(labels: list) -> list:
        return [pc.and_(pc.not_equal(labels[0], UNDETERMINED), labels[1] >= min_score)]

    schema = pa.schema({flag_col: pa.bool_()})
    flagged_df = _with_labels(
        docs, model, text_col, switch_penalty, schema, flag_identified
    )
    return flagged_df.filter(column(flag_col)).drop(flag_col)


def _with_labels(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str,
    switch_penalty: float,
    schema: pa.Schema,
    postprocess: Callable[[list], list],
) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def label_batch(texts: pa.Array) -> list:
        return postprocess(broadcast_model.value.label(texts, switch_penalty))

    slice_bytes = SCORES_PER_SLICE // max(len(model.languages), 4)
    return map_text_column(docs, text_col, label_batch, schema, slice_bytes)


def _collect_feature_counts(
    labelled_df: DataFrame, languages: tuple, sample_rates: np.ndarray
) -> np.ndarray:
    """Collect per-language feature counts from a sample: n-gram bucket rows, then script rows."""
    counts = np.zeros((N_BUCKETS + N_SCRIPTS, len(languages)), np.float32)
    if not languages:
        return counts
    language_index = (F.array_position(F.lit(list(languages)), F.col("lang")) - 1).cast(
        "int"
    )
    hash_fraction = F.pmod(F.xxhash64("text"), F.lit(2**40)) / 2**40
    sample_df = labelled_df.filter(
        hash_fraction < F.lit(sample_rates.tolist())[language_index]
    )
    sample_df = sample_df.select(language_index.alias("language"), "text")
    totals = (
        map_partitions(sample_df, _count_features, FEATURE_COUNT_SCHEMA)
        .groupBy("feature", "language")
        .sum("count")
        .toArrow()
    )
    feature_indices, language_indices, values = (
        col.to_numpy() for col in totals.columns
    )
    counts[feature_indices, language_indices] = values
    return counts


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    counts = defaultdict(lambda: np.zeros(N_BUCKETS + N_SCRIPTS, np.int64))
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for rows in slice_by_bytes(texts):
                words = WordSpans.of(texts[rows])
                counts[language][N_BUCKETS:] += np.bincount(
                    words.scripts, minlength=N_SCRIPTS
                )
                for buckets, _ in words.gram_windows():
                    ngram_counts = np.bincount(
                        np.concatenate(buckets), minlength=N_BUCKETS
                    )
                    counts[language][:N_BUCKETS] += ngram_counts
    for language, totals in counts.items():
        feature_indices = np.flatnonzero(totals)
        yield [
            np.full(len(feature_indices), language),
            feature_indices,
            totals[feature_indices],
        ]
