"""Vectorized 64-bit hashing of tokens and token shingles for batches of texts."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitalpanel.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    to_bytes_and_offsets,
    mix64,
    ranges,
)

NON_ASCII_SEPARATORS = r"[^\x00-\x7f\pL\pN\pM]+"
UNSPACED_CHARACTER = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class HashSequences:
    """One hash sequence per text, stored as a flat array with offsets."""

    values: np.ndarray
    bounds: np.ndarray

    def __getitem__(self, text: int) -> np.ndarray:
        return self.values[self.bounds[text] : self.bounds[text + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def shingles(self, size: int) -> Self:
        """Hash each window of ``size`` tokens. A shorter, non-empty text yields one shingle."""
        lengths = self.lengths
        shingle_counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
        starts = ranges(self.bounds[:-1], shingle_counts)
        text_lengths = np.repeat(lengths, shingle_counts)
        hashes = self.values[starts]
        for step in range(1, size):
            extended = hashes * GOLDEN_GAMMA + self.values.take(
                starts + step, mode="clip"
            )
            hashes = np.where(step < text_lengths, extended, hashes)
        return type(self)(mix64(hashes), lengths_to_offsets(shingle_counts))

    def distinct(self) -> Self:
        """Return each text's hashes sorted and deduplicated."""
        values = self.values.copy()
        for start, stop in pairwise(self.bounds.tolist()):
            values[start:stop].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.bounds] = True
        return type(self)(
            values[is_first[:-1]], lengths_to_offsets(is_first[:-1])[self.bounds]
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow array with one list of signed 64-bit integers per text."""
        return pa.LargeListArray.from_arrays(self.bounds, self.values.view(np.int64))


def hash_whitespace_tokens(texts: pa.Array) -> HashSequences:
    """Lowercase A-Z, split on ASCII whitespace and hash each token, including its punctuation."""
    data, offsets = to_bytes_and_offsets(pc.ascii_lower(texts))
    return _hash_tokens(
        data, offsets, (data != ord(" ")) & ~_in_char_range(data, "\t", "\r")
    )


def hash_alphanumeric_tokens(texts: pa.Array) -> HashSequences:
    """Hash lowercased alphanumeric tokens. In unspaced scripts, each character is a token."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), NON_ASCII_SEPARATORS, " ")
    data, offsets = to_bytes_and_offsets(
        pc.replace_substring_regex(texts, UNSPACED_CHARACTER, r" \0 ")
    )
    in_token = (
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data > 0x7F)
    )
    return _hash_tokens(data, offsets, in_token)


def hashes_of(values: pa.Array) -> np.ndarray:
    """Return one hash per string or binary value. Values must be non-empty."""
    data, offsets = to_bytes_and_offsets(values)
    return _hash_tokens(data, offsets, np.ones(len(data), bool)).values


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _hash_tokens(
    data: np.ndarray, offsets: np.ndarray, in_token: np.ndarray
) -> HashSequences:
    continues_token = np.zeros(len(data) + 1, bool)
    continues_token[1:-1] = in_token[1:] & in_token[:-1]
    continues_token[offsets] = False
    starts = np.flatnonzero(in_token & ~continues_token[:-1])
    lengths = np.flatnonzero(in_token & ~continues_token[1:]) + 1 - starts

    # Hash tokens in 8-byte blocks, mixing in the remaining length to distinguish block positions.
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        blocks = uint64_windows[positions] & LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        return mix64(blocks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_blocks(starts, lengths)
    long_tokens = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_tokens] - 1) // 8
    token_idx = np.repeat(long_tokens, extra_blocks)
    block_offsets = 8 * ranges(np.ones_like(long_tokens), extra_blocks)
    np.add.at(
        hashes,
        token_idx,
        hash_blocks(
            starts[token_idx] + block_offsets, lengths[token_idx] - block_offsets
        ),
    )
    return HashSequences(hashes, np.searchsorted(starts, offsets))
