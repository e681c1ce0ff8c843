"""Tests for the ``assert_rows_equal`` helper that the other tests rely on."""

from math import nan

import pytest

from tests.support import assert_rows_equal


def test_accepts_reordered_rows_rounding_error_and_matching_nans():
    assert_rows_equal([("b", float("nan")), ("a", 0.1 + 0.2)], [("a", 0.3), ("b", nan)])


@pytest.mark.parametrize(
    "rows",
    [
        [("a", 1.0), ("b", 2.0)],
        [("a", 1.0), ("b", 2.0), ("b", 2.0)],
        [("a", 1.0), ("a", 1.0), ("b", 2.000001)],
        [("a", 1.0), ("a", 1.0), ("b", None)],
        [("a", 1.0), ("a", 1.0), ("b", nan)],
        [("a", 1.0), ("a", 1.0), ("B", 2.0)],
    ],
)
def test_rejects_mismatched_rows(rows):
    with pytest.raises(AssertionError):
        assert_rows_equal(rows, [("a", 1.0), ("a", 1.0), ("b", 2.0)])
