"""Find and redact personal data by weak supervision (Ratner et al., "Data Programming", 2016).

No span is labelled by hand. Regex, gazetteer and context labelers vote on candidate spans across
the corpus. Expectation-maximisation estimates each labeler's reliability from their agreement,
which gives every candidate a probabilistic label. A logistic regression trained on those labels,
with shape and context words as extra features, decides which candidates are accepted. Valid
e-mail addresses, IP addresses, card numbers and international phone numbers are always accepted.
"""

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalpanel.functions.syntax import aliased_exprs
from vitalpanel.llm.columns import column, sanitize_text, get_temp_column_name
from vitalpanel.llm.labelers import (
    AGAINST,
    BASE_ENTITY_TYPES,
    FOR,
    ENTITY_TYPES,
    LABELERS,
    Candidate,
    find_candidates,
)
from vitalpanel.llm.tasks import (
    rows_to_columns,
    map_partitions,
    slice_by_bytes,
    map_text_column,
)
from vitalpanel.sources.scratch import checkpointed

# The prior probability that a candidate is personal data is 1/4.
PRIOR_LOG_ODDS = float(np.log(1 / 3))
# Each labeler starts with pseudo-counts of 90 correct votes out of 100.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.9, 100
EM_STEPS = 200
EXAMPLES_PER_PATTERN = 200
MAX_FEATURES = 20_000
REGULARIZATION_PENALTY = 1e-4

SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
PII_SPANS_SCHEMA = pa.schema({"pii_spans": pa.list_(SPAN_TYPE)})
# Each vote pattern's candidates are hashed into slots; each slot samples its lowest-hash candidate.
EXAMPLE_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "votes": pa.list_(pa.int32()),
        "slot": pa.int32(),
        "count": pa.int64(),
        "draw": pa.int64(),
        "features": pa.list_(pa.string()),
    }
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler reliabilities and the final classifier's feature weights."""

    reliabilities: dict[str, float]
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        text_col: str = "text",
        examples_per_pattern: int = EXAMPLES_PER_PATTERN,
    ) -> Self:
        """Estimate reliabilities from all candidates, and train the classifier on a sample.

        Only the vote pattern counts, a few thousand at most, are collected to the driver. The
        sample has up to ``examples_per_pattern`` distinct candidates per entity type and pattern,
        chosen by hash. Features not seen in the corpus keep their weights from the label model.
        """
        texts = docs.select(sanitize_text(text_col).alias("text"))
        pattern_stats = checkpointed(
            map_partitions(texts, partial(_tally, examples_per_pattern), EXAMPLE_SCHEMA)
        )
        patterns = sorted(pattern_stats.groupBy("votes").sum("count").collect())
        votes = np.array([row[0] for row in patterns]).reshape(-1, len(LABELERS))
        reliabilities = estimate_reliabilities(
            votes, np.array([row[1] for row in patterns])
        )
        labeler_weights = np.log(reliabilities / (1 - reliabilities)).tolist()

        weights = {
            f"kind={entity_type.name}": PRIOR_LOG_ODDS for entity_type in ENTITY_TYPES
        }
        for labeler, weight in zip(LABELERS, labeler_weights, strict=True):
            weights |= {
                f"{labeler.__name__}={vote}": vote * weight for vote in (FOR, AGAINST)
            }
        if patterns:
            weights |= _train_classifier(pattern_stats, labeler_weights)
        names = [labeler.__name__ for labeler in LABELERS]
        return cls(dict(zip(names, reliabilities.tolist(), strict=True)), weights)

    def spans(self, candidates: list[Candidate]) -> list[Span]:
        """Select all base spans, then greedily add non-overlapping accepted candidates by score."""
        selected = {span for span in candidates if span.kind in BASE_ENTITY_TYPES}
        scored = [
            (self._log_odds(span), span) for span in candidates if span not in selected
        ]
        if accepted := [(log_odds, span) for log_odds, span in scored if log_odds > 0]:
            is_covered = np.zeros(max(span.end for span in candidates), bool)
            for span in selected:
                is_covered[span.start : span.end] = True
            for _, span in sorted(accepted, key=lambda pair: -pair[0]):
                if not is_covered[span.start : span.end].any():
                    is_covered[span.start : span.end] = True
                    selected.add(span)
        return [
            Span(span.kind.name, span.start, span.end)
            for span in candidates
            if span in selected
        ]

    def _log_odds(self, span: Candidate) -> float:
        return sum(
            self.weights.get(feature, 0.0) for feature in _extract_features(span)
        )


def find_personal_data(
    docs: DataFrame, model: SpanModel, *, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``pii_spans``, an array of ``(kind, start, end)`` ordered by kind, then start.

    Offsets are in code points from the start of the text, with ``end`` exclusive. Base spans of
    different entity types may overlap. A null or empty text has no spans. All rows are preserved,
    including duplicates.
    """

    def detect_spans(texts: pa.Array) -> list:
        spans = {
            row: model.spans(candidates)
            for row, _, candidates in find_candidates(texts)
        }
        return [[spans.get(row, []) for row in range(len(texts))]]

    return map_text_column(docs, text_col, detect_spans, PII_SPANS_SCHEMA)


def redact_personal_data(
    docs: DataFrame,
    model: SpanModel,
    *,
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Replace each span with a placeholder such as ``[EMAIL]``, keeping the same rows and columns.

    Overlapping spans share one placeholder. Where a text changes, ``length_col`` is set to its new
    length. All other rows, including those with a null text, are unchanged.
    """

    def redact(texts: pa.Array) -> list:
        redacted_texts = [None] * len(texts)
        for row, text, candidates in find_candidates(texts):
            if spans := model.spans(candidates):
                redacted_texts[row] = redact_spans(text, spans)
        return [redacted_texts]

    redacted_col = get_temp_column_name(docs, "redacted")
    updates = {text_col: F.coalesce(redacted_col, column(text_col))}
    if length_col:
        updates[length_col] = F.coalesce(F.length(redacted_col), column(length_col))
    redacted_docs = map_text_column(
        docs, text_col, redact, pa.schema({redacted_col: pa.string()})
    )
    return redacted_docs.withColumns(updates).drop(redacted_col)


def redact_spans(text: str, spans: list[Span]) -> str:
    """Replace each run of overlapping spans in the text with a single placeholder."""
    parts, cursor = [], 0
    for entity_type, start, end in sorted(
        spans, key=lambda span: (span.start, -span.end)
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"[{entity_type.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    ``votes`` has one row of +1, -1 and 0 per pattern, and ``counts`` holds the pattern frequencies.
    Labelers are assumed to make independent errors and to be no worse than chance.
    """
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(EM_STEPS):
        log_odds = PRIOR_LOG_ODDS + votes @ np.log(reliabilities / (1 - reliabilities))
        expected_positives = counts / (1 + np.exp(-log_odds))
        correct_votes = expected_positives @ (votes == FOR) + (
            counts - expected_positives
        ) @ (votes == AGAINST)
        total_votes = counts @ np.abs(votes)
        estimates = (correct_votes + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            total_votes + PRIOR_VOTES
        )
        reliabilities = np.maximum(estimates, 0.5)
    return reliabilities


def _extract_features(span: Candidate) -> tuple[str, ...]:
    """Extract entity type, vote, shape and context features. Only the last two contain a space."""
    entity_type = span.kind.name
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "9", span.value))
    votes = zip(LABELERS, span.votes, strict=True)
    return (
        f"kind={entity_type}",
        f"{entity_type} shape={zlib.crc32(shape.encode())}",
        *(f"{labeler.__name__}={vote}" for labeler, vote in votes if vote),
        *(f"{entity_type} before={word}" for word in span.before[-2:]),
        *(f"{entity_type} after={word}" for word in span.after),
    )


def _tally(slots: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Aggregate a partition to one count and example per entity type, vote pattern and slot."""
    counts, examples = Counter(), {}
    for batch in batches:
        for rows in slice_by_bytes(batch["text"]):
            for span in (
                span
                for *_, candidates in find_candidates(batch["text"][rows])
                for span in candidates
            ):
                features = _extract_features(span)
                example = zlib.crc32("\n".join(features).encode()), features
                key = span.kind.name, span.votes, example[0] % slots
                counts[key] += 1
                examples[key] = min(example, examples.get(key, example))
    yield rows_to_columns(
        [(*key, counts[key], *examples[key]) for key in counts], EXAMPLE_SCHEMA
    )


def _train_classifier(
    pattern_stats: DataFrame, labeler_weights: list[float]
) -> dict[str, float]:
    """Train on soft labels by emitting each example as a weighted positive and a weighted negative.

    Each example is also included without its shape and context features. Otherwise those would take
    weight from the votes, and the classifier would underperform the labelers in unseen contexts.
    """
    vote_features = F.filter("features", lambda feature: ~feature.contains(" "))
    vote_log_odds = sum(
        F.col("votes")[i] * weight for i, weight in enumerate(labeler_weights)
    )
    sample = checkpointed(
        pattern_stats.groupBy("kind", "votes", "slot")
        .agg(*aliased_exprs(features="min(struct(draw, features)).features"))
        .select(
            "features",
            (1 / (1 + F.exp(-PRIOR_LOG_ODDS - vote_log_odds))).alias("chance"),
        )
        .withColumn("features", F.explode(F.array("features", vote_features)))
        .repartition(1)
        .sortWithinPartitions("features")
    )
    feature_counts = (
        sample.select(*aliased_exprs(feature="explode(features)"))
        .groupBy("feature")
        .count()
    )
    vocabulary = [
        row[0]
        for row in feature_counts.orderBy(F.desc("count"), "feature").take(MAX_FEATURES)
    ]
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "features", "vector")
    train_df = vectorizer.transform(sample).selectExpr(
        "vector AS features", "stack(2, 1D, chance, 0D, 1 - chance) AS (label, weight)"
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=REGULARIZATION_PENALTY,
        fitIntercept=False,
        standardization=False,
        maxIter=40,
    )
    return dict(
        zip(
            vocabulary,
            estimator.fit(train_df).coefficients.toArray().tolist(),
            strict=True,
        )
    )
