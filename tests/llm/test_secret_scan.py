"""Tests for secret scanning. All credentials are synthetic and come from a seeded generator."""

import re
from random import Random
from string import ascii_letters, digits

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from tests.llm.made_up import create_docs_df, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal
from vitalpanel.llm.secret_scan import (
    SecretForest,
    features,
    find_candidates,
    scan_secrets,
)
from vitalpanel.sources.tables import create_small_table

SCHEMA = "value string, before string, after string, path string, is_secret boolean"


def generate_findings(seed: int, count: int) -> list[tuple]:
    rng, rows = Random(seed), []
    for i in range(count):
        token = "".join(rng.choices(ascii_letters + digits, k=rng.randint(24, 40)))
        placeholder = "_".join(
            rng.sample(["your", "api", "key", "here", "example", "token"], 4)
        )
        value, prefix, path, is_secret = rng.choice(
            [
                (token, 'api_key = "', "app/settings.py", True),
                (token, "password: ", None, True),
                (token, 'api_key = "', "tests/fixtures.py", False),
                (token, "checksum: ", "app/settings.py", False),
                (placeholder, 'api_key = "', "app/settings.py", False),
                (generate_text(i, 6).replace(" ", "").ljust(20, "a"), "", None, False),
            ]
        )
        rows.append(
            (
                value,
                f"{generate_text(seed + i, 4)} {prefix}",
                '" and so on',
                path,
                is_secret,
            )
        )
    return rows


@pytest.fixture(scope="module")
def fitted(spark):
    """Return a fitted SecretForest and the Spark ML model it was extracted from."""
    models = []
    original_fit = RandomForestRegressor.fit
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            RandomForestRegressor,
            "fit",
            lambda *args: models.append(original_fit(*args)) or models[0],
        )
        forest = SecretForest.fit(
            create_small_table(spark, [*generate_findings(1, 500), (None,) * 5], SCHEMA)
        )
    return forest, models[0]


def test_classifies_held_out_findings(spark, fitted):
    held_out = generate_findings(9000, 300)
    rows = [
        (doc_id, before + value + after, path)
        for doc_id, (value, before, after, path, _) in enumerate(held_out)
    ]
    docs_df = create_small_table(spark, rows, "doc_id bigint, text string, file string")
    secrets_df = scan_secrets(docs_df, fitted[0], path_col="file")
    expected = [
        (doc_id, len(before), len(before + value), f"{value[:3]}...")
        for doc_id, (value, before, _, _, is_secret) in enumerate(held_out)
        if is_secret
    ]
    assert_rows_equal(secrets_df.select("doc_id", "start", "end", "preview"), expected)


def test_scoring_expression_matches_spark_ml_predictions(spark, fitted):
    forest, model = fitted
    values, *contexts = zip(*generate_findings(2, 200), strict=True)
    permuted_df = create_small_table(
        spark, zip(values[::-1], *contexts, strict=True), SCHEMA
    )
    features_df = permuted_df.withColumn(
        "features", array_to_vector(F.array(*features().values()))
    )
    expected = (
        model.transform(features_df).select("value", "before", "prediction").collect()
    )
    assert len({row.prediction for row in expected}) > 5
    assert_rows_equal(
        forest.score(permuted_df).select("value", "before", "probability"), expected
    )


def test_features_match_hand_computed_values(spark):
    row = ("YourKey_a1b22", 'the commit token = "', "", "docs/a.md", None)
    actual = create_small_table(spark, [row], SCHEMA).withColumns(features()).first()
    assert actual.length == 13
    assert actual.dictionary_coverage == pytest.approx(7 / 13)
    assert actual.digit_transitions == pytest.approx(3 / 13)
    assert actual.repeats == pytest.approx(1 / 13)
    assert (actual.sample_path, actual.settings_path) == (1, 0)
    assert (actual.secret_word_next, actual.harmless_word_next) == (1, 0)


def test_offsets_in_text_with_many_candidates(spark):
    values = [f"Zz{i:030d}" for i in range(3000)]
    text = "".join(
        f"{value} é😀 x=" if i % 2 else f"{value}\n" for i, value in enumerate(values)
    )
    candidates = sorted(
        find_candidates(create_docs_df(spark, [(1, text)] * 2)).collect()
    )
    assert (
        [text[row.start : row.end] for row in candidates]
        == [row.value for row in candidates]
        == values
    )


def test_handles_edge_case_rows_and_uses_no_python_udfs(spark, fitted, capsys):
    value, before, *_ = next(row for row in generate_findings(3, 20) if row[-1])
    docs_df = create_docs_df(
        spark, [*make_edge_case_rows(), (None, before + value), (8, "x" * 300_000)]
    )
    secrets_df = scan_secrets(docs_df, fitted[0])
    assert_rows_equal(
        secrets_df.select("doc_id", "path", "start"), [(None, "", len(before))]
    )
    secrets_df.explain()
    assert not re.search("Python|Arrow|UDF", capsys.readouterr().out)


def test_reports_all_candidates_when_training_set_is_empty(spark):
    forest = SecretForest.fit(create_small_table(spark, [], SCHEMA))
    assert (
        scan_secrets(create_docs_df(spark, [(1, "colour: turquoise")]), forest).count()
        == 1
    )
