"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import create_docs_df, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal
from vitalpanel.llm.labelers import find_candidates
from vitalpanel.llm.personal_data import (
    SpanModel,
    estimate_reliabilities,
    find_personal_data,
    redact_personal_data,
)
from vitalpanel.llm.queries import personal_data_spans

TEXT_FRAGMENTS = [
    *"@.-+ _()é😀0",
    "ab",
    "x.org",
    "255",
    "256",
    "1.2",
    "007",
    "4111 1111",
    "41111111",
    "+44",
]
REDACTION_CASES = {
    "Please call (212) 555-0147 today": "Please call [LOCAL_PHONE] today",
    "Dear Maria Miller, welcome": "Dear [NAME], welcome",
    "write to ann [at] example [dot] org now": "write to [SPELLED_EMAIL] now",
    "her SSN is 078-05-1120.": "her SSN is [NATIONAL_ID].",
    "bank account DE89 3704 0044 0532 0130 00 please": "bank account [IBAN] please",
    "he was born on 1984-02-29 in town": "he was born on [BIRTH_DATE] in town",
    "she lives at 12 Elm Street since May": "she lives at [ADDRESS] since May",
    "client 2001:db8::8a2e:370:7334 left": "client [IPV6] left",
    "amex card 3782 822463 10005 expired": "amex card [OTHER_CARD] expired",
    "mail a@example.org or +1 (555) 555-0100": "mail [EMAIL] or [PHONE]",
    "version 10.0.0.1 of 4111111111111111@example.org": "version [IP] of [EMAIL]",
}
NON_PII_TEXTS = [
    "order 1234567812345678 has shipped",
    "The Quick Brown Fox met Old Town",
    "released on 2020-01-31 at 12:30:45",
    "pages 12-34 and 1939-1945",
    "fill in 000-000-0000 here",
]


def find_expected_base_spans(text: str) -> list[tuple]:
    def get_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def luhn_checksum(value: str) -> int:
        indexed_digits = enumerate(reversed(get_digits(value)))
        return sum(2 * d - 9 * (d > 4) if i % 2 else d for i, d in indexed_digits) % 10

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda x: max(map(int, x.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda x: 16 <= len(get_digits(x)) <= 19 and not luhn_checksum(x),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda x: 8 <= len(get_digits(x)) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(i, 5)} {text}"
        for i in range(20)
        for text in [*REDACTION_CASES, *NON_PII_TEXTS]
    ]
    return SpanModel.fit(create_docs_df(spark, enumerate(texts)))


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=10, max_size=60).map("".join))
def test_base_spans_match_reference_regexes(text):
    candidates = [
        span for *_, spans in find_candidates(pa.array([text])) for span in spans
    ]
    assert SpanModel({}, {}).spans(candidates) == find_expected_base_spans(text)


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    expected = np.array([0.97, 0.85, 0.7, 0.6, 0.9])
    labels = np.where(rng.random((60_000, 1)) < 0.25, 1, -1)
    votes = labels * np.where(rng.random((60_000, 5)) < expected, 1, -1)
    votes *= rng.random(votes.shape) < 0.6
    estimates = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(estimates, expected, atol=0.015)


def test_redacts_only_personal_data(spark, model):
    expected = REDACTION_CASES | {text: text for text in NON_PII_TEXTS}
    expected["fax: 030 1234567, signed John Qux"] = "fax: [LOCAL_PHONE], signed [NAME]"
    docs_df = create_docs_df(spark, enumerate(expected)).selectExpr(
        "*", "text AS given", "-1L AS n_chars"
    )
    redacted_df = redact_personal_data(docs_df, model, length_col="n_chars")
    assert redacted_df.dtypes == docs_df.dtypes
    expected_rows = [
        (old, new, -1 if old == new else len(new)) for old, new in expected.items()
    ]
    assert_rows_equal(redacted_df.select("given", "text", "n_chars"), expected_rows)


def test_spans_match_reference_on_sample_corpus(spark, medium_data, documents):
    actual = personal_data_spans(spark, medium_data).collect()
    assert len(actual) == len(documents)
    for doc_id, *counts, digest, spans in actual:
        base_spans = [
            ":".join(map(str, span))
            for span in find_expected_base_spans(documents.text[doc_id])
        ]
        kinds = [span.partition(":")[0] for span in base_spans]
        assert counts == [
            kinds.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(",".join(base_spans).encode()).hexdigest()
        assert spans.startswith(",".join(base_spans)) and bool(spans) == bool(
            base_spans
        )


def test_handles_edge_case_rows_and_long_repetitive_text(spark, model):
    prefixes = [
        "a" * 300_000 + "@ [at]",
        "7" * 300_000 + ".1.1.1",
        "+1" + " 2" * 150_000,
        "Aa" * 9999,
    ]
    rows = [
        *make_edge_case_rows(),
        *((i, f"{prefix} 😀 b@example.org") for i, prefix in enumerate(prefixes)),
    ]
    for row in find_personal_data(create_docs_df(spark, rows), model).collect():
        rows.remove((row.doc_id, row.text))
        expected = (
            [("email", len(row.text) - 13, len(row.text))]
            if row.doc_id in range(4)
            else []
        )
        assert_rows_equal(row.pii_spans, expected)
    assert not rows
