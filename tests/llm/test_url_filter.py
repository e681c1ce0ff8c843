"""Tests for rule-based and model-based URL filtering. All URLs are synthetic."""

from random import Random

import pytest

from tests.llm.made_up import with_conflicting_columns, generate_words
from tests.support import assert_rows_equal
from vitalpanel.llm.url_filter import ALLOW, BLOCK, Rule, UrlModel, classify_urls
from vitalpanel.sources.tables import create_small_table

SCHEMA = "url string, is_blocked boolean"
RULES = [
    Rule(ALLOW, "test", "/"),
    Rule(BLOCK, "shop.test", "/cart"),
    Rule(ALLOW, "a.shop.test", "/ca"),
    Rule(BLOCK, "invalid"),
]


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    rng, rows = Random(seed), []
    for _ in range(count):
        is_blocked = rng.random() < 0.4
        topic = rng.choice(
            ["casino", "pills", "warez"] if is_blocked else ["garden", "news", ""]
        )
        name, page = generate_words(rng, 2)
        host_and_path = rng.choice(
            [f"{name}{topic}.example/{page}", f"{name}.example/{topic}-{page}"]
        )
        rows.append((f"https://{host_and_path}", is_blocked))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return UrlModel.fit(
        create_small_table(
            spark, [*generate_labelled_urls(1, 600), (None, False), ("x", None)], SCHEMA
        )
    )


def test_held_out_accuracy(spark, model):
    classified_df = classify_urls(
        create_small_table(spark, generate_labelled_urls(2, 500), SCHEMA), model
    )
    assert classified_df.filter("is_blocked != (verdict = 'block')").count() <= 5


def test_applies_rules_and_handles_edge_case_urls(spark, model):
    long_path = "/" + "é" * 200_000
    cases = [
        ("https://Casino.TEST/a?b/c#d", "casino.test", "/a", "test/", ALLOW),
        ("https://casino.test?q=/", "casino.test", "", None, BLOCK),
        ("https://casino.attest/", "casino.attest", "/", None, BLOCK),
        (
            "http://m.shop.test/cart/1",
            "m.shop.test",
            "/cart/1",
            "shop.test/cart",
            BLOCK,
        ),
        ("http://a.shop.test/cart", "a.shop.test", "/cart", "shop.test/cart", BLOCK),
        ("http://myshop.test/cart", "myshop.test", "/cart", "test/", ALLOW),
        ("http://shop.test/Cart", "shop.test", "/Cart", "test/", ALLOW),
        ("x?y://É.Invalid#://test/", "É.invalid", "", "invalid", BLOCK),
        ("ftp://me@news.test:21/a\nb", "me@news.test:21", "/a\nb", None, ALLOW),
        (f"https://test{long_path}", "test", long_path, "test/", ALLOW),
        *((url, "", "", None, ALLOW) for url in (None, None, "", "shop.test/cart")),
    ]
    pages_df = with_conflicting_columns(
        create_small_table(spark, [case[:1] for case in cases], "url string")
    )
    classified_df = classify_urls(pages_df, model, RULES)
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases
    )
    assert set(classified_df.columns) == {*pages_df.columns, "block_probability"}


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], ALLOW), ([False], ALLOW), ([True], BLOCK)]
)
def test_handles_single_class_or_empty_training_set(spark, labels, verdict):
    model = UrlModel.fit(
        create_small_table(
            spark, [("http://a.example/", label) for label in labels], SCHEMA
        )
    )
    pages_df = create_small_table(spark, [("http://b.example/",)], "url string")
    assert_rows_equal(classify_urls(pages_df, model).select("verdict"), [(verdict,)])
