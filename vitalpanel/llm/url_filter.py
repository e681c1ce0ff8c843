"""Allow or block URLs using explicit rules, falling back to a classifier when no rule matches."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalpanel.llm.columns import sanitize_text, get_temp_column_name
from vitalpanel.llm.sampling import bounded_sample

ALLOW, BLOCK = "allow", "block"
URL_PARTS = "://([^/?#]*)([^?#]*)"
NGRAM_LENGTHS = (3, 4, 5)
N_BUCKETS = 2**16
TRAINING_ROWS = 100_000
BLOCK_THRESHOLD = 0.5


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, scoped to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression on the hashed character n-grams of host and path."""

    regression: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        *,
        max_rows: int = TRAINING_ROWS,
        reg_param: float = 1e-3,
    ) -> Self:
        """Train on ``url`` and ``is_blocked``, using at most ``max_rows`` rows sampled by hash.

        Duplicate and unlabelled rows are dropped. If the sample has no blocked URLs, the model
        blocks nothing.
        """
        training_df = labelled_df.filter("is_blocked IS NOT NULL").select(
            sanitize_text("url").alias("url"),
            F.col("is_blocked").cast("boolean").cast("double").alias("label"),
        )
        sample_df = bounded_sample(training_df, max_rows)
        if sample_df.filter("label = 1").isEmpty():
            return cls(None)
        estimator = LogisticRegression(
            family="binomial",
            regParam=reg_param,
            standardization=False,
            maxIter=40,
            tol=1e-4,
        )
        return cls(
            estimator.fit(_with_feature_vector(with_url_parts(sample_df), "features"))
        )

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``block_probability``, predicted from the ``host`` and ``path`` columns."""
        if self.regression is None:
            return urls.withColumn("block_probability", F.lit(0.0))
        features_col = get_temp_column_name(urls, "vector")
        probability_col = get_temp_column_name(urls, "chances")
        model = (
            self.regression.copy()
            .setFeaturesCol(features_col)
            .setProbabilityCol(probability_col)
        )
        model.setRawPredictionCol("").setPredictionCol("")
        scored_df = model.transform(_with_feature_vector(urls, features_col))
        probability = vector_to_array(F.col(probability_col))[1]
        return scored_df.withColumn("block_probability", probability).drop(
            features_col, probability_col
        )


def with_url_parts(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path``. Both are empty if the URL has no ``://``."""
    host, path = (
        F.regexp_extract(sanitize_text(url_col), URL_PARTS, group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": host, "path": path})


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    *,
    url_col: str = "url",
    block_threshold: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Add ``host``, ``path``, ``block_probability``, the matched ``rule`` if any, and ``verdict``.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches,
    the URL is blocked when its probability exceeds ``block_threshold``. Null or malformed URLs are
    classified with an empty host and path. All rows are preserved, including duplicates. Existing
    columns with the same names are replaced. No shuffle is required.
    """
    host, path = F.col("host"), F.col("path")
    rule_names, rule_verdicts = [], []
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_names.append(F.when(is_match, rule.name))
        rule_verdicts.append(F.when(is_match, rule.verdict))
    model_verdict = F.when(
        F.col("block_probability") > block_threshold, BLOCK
    ).otherwise(ALLOW)
    return model.score(with_url_parts(pages, url_col)).withColumns(
        {
            "rule": F.coalesce(*rule_names, F.lit(None).cast("string")),
            "verdict": F.coalesce(*rule_verdicts, model_verdict),
        }
    )


def _with_feature_vector(urls: DataFrame, output_col: str) -> DataFrame:
    ngrams_col = get_temp_column_name(urls, "grams")
    hasher = HashingTF(
        inputCol=ngrams_col, outputCol=output_col, numFeatures=N_BUCKETS, binary=True
    )
    # Host and path n-grams share weights; prefixed copies let the model learn host-specific ones.
    host_ngrams = F.transform(
        _extract_ngrams("host"), lambda ngram: F.concat(F.lit("host "), ngram)
    )
    ngrams_df = urls.withColumn(
        ngrams_col,
        F.concat(host_ngrams, _extract_ngrams("host"), _extract_ngrams("path")),
    )
    return hasher.transform(ngrams_df).drop(ngrams_col)


def _extract_ngrams(input_col: str) -> Column:
    """Extract overlapping n-grams with a lookahead, which is linear-time unlike substring calls."""
    padded_text = F.concat(F.lit("^"), F.lower(input_col), F.lit("$"))
    ngrams = [
        F.regexp_extract_all(padded_text, F.lit(f"(?s)(?=(.{{{n}}}))."))
        for n in NGRAM_LENGTHS
    ]
    return F.concat(*ngrams)
