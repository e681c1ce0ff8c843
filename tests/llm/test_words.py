"""Check vectorised word hashing against a pure Python reference."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from vitalpanel.llm.tasks import slice_by_bytes
from vitalpanel.llm.words import hash_alphanumeric_tokens, hash_whitespace_tokens

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "\0",
    "abcdefgh",
    " ",
    " ",
    "\n",
    "\x0b",
    "\u00a0",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join), max_size=6
)


@given(TEXTS, st.integers(1, 5))
def test_hashes_are_equal_iff_shingles_are_equal(texts, size):
    hashes = hash_whitespace_tokens(pa.array(["skipped", *texts])[1:]).shingles(size)
    pairs = set()
    for i, text in enumerate(texts):
        tokens = text.encode().lower().split()
        starts = range(max(len(tokens) - size + 1, bool(tokens)))
        shingles = [tuple(tokens[start : start + size]) for start in starts]
        pairs.update(zip(shingles, hashes[i].tolist(), strict=True))
        assert hashes.distinct()[i].tolist() == sorted(set(hashes[i].tolist()))
    assert (
        len(pairs) == len(dict(pairs)) == len({hash_value for _, hash_value in pairs})
    )


def test_alphanumeric_tokens_ignore_case_and_punctuation():
    hashes = hash_alphanumeric_tokens(
        pa.array(["“Été” — 42nd,ROW\u00a0猫犬", "été 42nd row 猫 犬"])
    )
    assert hashes.lengths.tolist() == [5, 5]
    assert hashes[0].tolist() == hashes[1].tolist()


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["", "abc", "x" * 50, "", "de", "f"])
    assert list(slice_by_bytes(texts, 4)) == [slice(0, 3), slice(3, 6)]
