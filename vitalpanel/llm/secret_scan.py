"""Detect credentials in text, using a random forest to filter out false positives.

A regex extracts every long token and assigned value as a candidate. Candidate features cover
length, character transitions, dictionary coverage, file path and surrounding keywords. The forest
is trained on labelled findings with Spark ML. Candidate extraction, feature computation and
scoring all use built-in SQL expressions, so a scan runs no Python on the executors.
"""

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalpanel.llm.columns import column, sanitize_text
from vitalpanel.llm.sampling import bounded_sample

ASSIGNMENT = r"""[=:](?!//)[ \t]{0,3}["'`]?"""
CANDIDATE = (
    rf"""{ASSIGNMENT}[^\s"'`,;=]{{8,}}={{0,2}}"""
    r"|(?<![\w+/-])[\w+/-][\w+/.-]{18,}[\w+/-]={0,2}"
)
CONTEXT_CHARS = 48
TRAINING_ROWS = 50_000
MIN_PROBABILITY = 0.5

# Common placeholder and identifier words. Values made of these are handwritten, not generated.
DICTIONARY = tuple(
    """access account admin api application auth build cache change client config connection
    context controller data default demo dummy env environ error example factory fake file get
    handler here http index insert item key list local main manager model name none null object
    pass password path placeholder private provider public redacted replace request response
    sample secret server service session settings string temp test this todo token type user util
    value view word xxx your""".split()
)
# Context keywords that indicate a credential or a likely false positive, respectively.
SECRET_KEYWORDS = "api.?key|auth|bearer|credential|key|pass(?:wd|word|phrase)|private|pwd|secret|token"
BENIGN_KEYWORDS = (
    r"checksum|commit|digest|etag|example|fingerprint|hash|integrity|md5|public|revision|sha\d*"
    r"(?![a-z])|(?<![a-z])(?:uu|gu)?id(?![a-z])|version"
)
# Key prefixes used by common services.
ISSUER_PREFIXES = (
    "^(?:AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|sk-|[rs]k_live_|xox[abp]-|eyJ)"
)
PATH_KINDS = {
    "sample_path": "test|example|sample|fixture|mock|docs?/|readme",
    "generated_path": r"\.lock|lock\.|\.sum$|vendor/|node_modules/|\.min\.",
    "settings_path": r"\.env|config|settings|secret|credential|\.ya?ml$|\.ini$|\.properties$",
}


class Node(NamedTuple):
    """A decision tree node that branches left when the feature value is at most ``limit``.

    A leaf points to itself and stores its prediction in ``value``.
    """

    feature: int
    limit: float
    left: int
    right: int
    value: float


@dataclass(frozen=True)
class SecretForest:
    """A random forest stored as plain data, which :meth:`score` compiles to one SQL expression."""

    roots: tuple[int, ...]
    nodes: tuple[Node, ...]
    depth: int
    dictionary: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        *,
        n_trees: int = 32,
        depth: int = 9,
        dictionary: Sequence[str] = DICTIONARY,
        max_rows: int = TRAINING_ROWS,
        seed: int = 42,
    ) -> Self:
        """Train on ``value``, ``before``, ``after`` and ``path``, with ``is_secret`` as the label.

        Uses at most ``max_rows`` distinct rows, sampled by hash. Rows missing a value or label are
        ignored. If no rows remain, there is no evidence to reject any candidate, so every
        candidate scores 1.
        """
        labelled_df = findings.filter("value != '' AND is_secret IS NOT NULL").select(
            *(
                sanitize_text(name).alias(name)
                for name in ("value", "before", "after", "path")
            ),
            F.col("is_secret").cast("boolean").cast("double").alias("label"),
        )
        sample_df = bounded_sample(labelled_df, max_rows)
        if sample_df.isEmpty():
            return cls((0,), (Node(0, 0.0, 0, 0, 1.0),), 1, tuple(dictionary))
        feature_vector = array_to_vector(F.array(*features(dictionary).values())).alias(
            "features"
        )
        # With 0/1 labels, variance gives the same splits as Gini impurity, and each leaf predicts
        # the fraction of positive labels.
        regressor = RandomForestRegressor(
            numTrees=n_trees,
            maxDepth=depth,
            featureSubsetStrategy="onethird",
            seed=seed,
        )
        nodes: list[Node] = []
        forest = regressor.fit(sample_df.select(feature_vector, "label"))
        tree_dumps = [tree.toDebugString.splitlines()[1:] for tree in forest.trees]
        roots = [_parse_tree(iter(lines), nodes) for lines in tree_dumps]
        return cls(tuple(roots), tuple(nodes), depth, tuple(dictionary))

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add the mean tree prediction as ``probability``, using the same inputs as training."""
        schema = "array<struct<feature:int, limit:double, left:int, right:int, value:double>>"
        nodes = F.from_json(
            F.lit(json.dumps([node._asdict() for node in self.nodes])), schema
        )

        def select_child(node_index: Column, _: Column) -> Column:
            goes_left = (
                F.col("_features")[nodes["feature"][node_index]]
                <= nodes["limit"][node_index]
            )
            return F.when(goes_left, nodes["left"][node_index]).otherwise(
                nodes["right"][node_index]
            )

        def add_prediction(acc: Column, root: Column) -> Column:
            levels = F.array_repeat(F.lit(0), self.depth)
            return acc + nodes["value"][F.aggregate(levels, root, select_child)]

        prediction_sum = F.aggregate(
            F.lit(list(self.roots)), F.lit(0.0), add_prediction
        )
        # Wrap the features in a generator (explode) so Spark does not recompute them at every node.
        feature_array = F.explode(F.array(F.array(*features(self.dictionary).values())))
        features_df = candidates.withColumn("_features", feature_array)
        return features_df.withColumn(
            "probability", prediction_sum / len(self.roots)
        ).drop("_features")


def features(dictionary: Sequence[str] = DICTIONARY) -> dict[str, Column]:
    """Build named feature expressions from ``value``, ``before``, ``after`` and ``path``."""
    value = sanitize_text("value")
    before, after, path = (
        F.lower(sanitize_text(name)) for name in ("before", "after", "path")
    )
    length = F.greatest(F.length(value), F.lit(1))
    words_longest_first = sorted(
        {word.lower() for word in dictionary}, key=lambda w: (-len(w), w)
    )
    unmatched_chars = F.regexp_replace(
        F.lower(value), "|".join(map(re.escape, words_longest_first)), ""
    )

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    feature_exprs = {
        "length": length,
        "class_transitions": match_rate(
            "[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"
        ),
        "digit_transitions": match_rate("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "digits": match_rate("[0-9]"),
        "capitals": match_rate("[A-Z]"),
        "separators": match_rate("[-_./]"),
        "variety": F.size(F.array_distinct(F.split(value, "")))
        / F.least(length, F.lit(32)),
        "issuer_prefix": value.rlike(ISSUER_PREFIXES),
        "dictionary_coverage": 1 - F.length(unmatched_chars) / length,
        **{name: path.rlike(pattern) for name, pattern in PATH_KINDS.items()},
        "assigned": before.rlike(f"{ASSIGNMENT}$"),
        "secret_word_next": before.rlike(rf"(?:{SECRET_KEYWORDS})\W*$"),
        "secret_word_near": before.rlike(SECRET_KEYWORDS),
        "harmless_word_next": before.rlike(rf"(?:{BENIGN_KEYWORDS})\W*$"),
        "harmless_word_near": before.rlike(BENIGN_KEYWORDS)
        | after.rlike(BENIGN_KEYWORDS),
    }
    return {name: feature.cast("double") for name, feature in feature_exprs.items()}


def find_candidates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """Extract candidate secrets with their offsets and surrounding context.

    Returns ``doc_id``, ``path``, ``start``, ``end``, ``value``, ``before`` and ``after``. Offsets
    are in code points and ``end`` is exclusive. Null and empty texts produce no candidates, null
    paths become empty strings, and null ids are preserved. Rows are deduplicated by id, path and
    text, and other columns are ignored. Only the candidates are shuffled, partitioned by document.
    """
    texts_df = docs.select(
        column(id_col).alias("doc_id"),
        (sanitize_text(path_col) if path_col else F.lit("")).alias("path"),
        sanitize_text(text_col).alias("text"),
    )
    matches = F.explode(F.array(F.regexp_extract_all("text", F.lit(CANDIDATE), 0)))
    gaps = F.explode(F.array(F.split("text", CANDIDATE)))

    def add_context(match: Column, index: Column) -> Column:
        gap = F.col("gaps")[index]
        return F.struct(
            index.alias("number"),
            match.alias("match"),
            (F.length(gap) + F.length(match)).alias("advance"),
            F.right(gap, F.lit(CONTEXT_CHARS)).alias("gap"),
            F.left(F.col("gaps")[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
        )

    doc_keys = ["doc_id", "path", "text_hash"]
    matches_df = (
        texts_df.withColumn("matches", matches)
        .filter("size(matches) > 0")
        .withColumn("text_hash", F.xxhash64("text"))
        .withColumn("gaps", gaps)
        .select(*doc_keys, F.inline(F.transform("matches", add_context)))
        .distinct()
    )
    doc_window = Window.partitionBy(*doc_keys).orderBy("number")
    end = F.sum("advance").over(doc_window)
    assignment_prefix = F.regexp_extract("match", f"^{ASSIGNMENT}", 0)
    value = F.substr("match", F.length(assignment_prefix) + 1)
    # The assignment target may itself be a candidate, in which case it is not part of the gap.
    previous_match = F.lag("match").over(doc_window)
    before = F.right(
        F.concat_ws("", previous_match, "gap", assignment_prefix), F.lit(CONTEXT_CHARS)
    )
    return matches_df.select(
        "doc_id",
        "path",
        (end - F.length(value)).alias("start"),
        end.alias("end"),
        value.alias("value"),
        before.alias("before"),
        "after",
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    *,
    min_probability: float = MIN_PROBABILITY,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """Return the candidates from :func:`find_candidates` that score at least ``min_probability``.

    The output has ``doc_id``, ``path``, ``start``, ``end``, ``probability`` and ``preview``. The
    preview shows only the first three characters, to avoid leaking secrets in reports.
    """
    candidates = find_candidates(
        docs, id_col=id_col, text_col=text_col, path_col=path_col
    )
    secrets = forest.score(candidates).filter(F.col("probability") >= min_probability)
    preview = F.concat(F.left("value", F.lit(3)), F.lit("...")).alias("preview")
    return secrets.select("doc_id", "path", "start", "end", "probability", preview)


def _parse_tree(lines: Iterator[str], nodes: list[Node]) -> int:
    """Parse a Spark ML tree's debug string, append its nodes, and return the root index."""
    node_index, line = len(nodes), next(lines).strip()
    if leaf_match := re.fullmatch(r"Predict: (\S+)", line):
        nodes.append(Node(0, 0.0, node_index, node_index, float(leaf_match[1])))
        return node_index
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    nodes.append(Node(int(feature), float(threshold), node_index, node_index, 0.0))
    left = _parse_tree(lines, nodes)
    next(lines)
    nodes[node_index] = nodes[node_index]._replace(
        left=left, right=_parse_tree(lines, nodes)
    )
    return node_index
