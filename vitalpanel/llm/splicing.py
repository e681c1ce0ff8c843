"""Tokenise very long texts in bounded memory using overlap resynchronisation.

The tokenizer needs on the order of a hundred bytes of memory per character, so long texts are
encoded in overlapping chunks. Tokens near a chunk's edges may be wrong, so two chunks are spliced
only at a *stable* boundary in their overlap, where:

* both chunks start a pre-token, and no merge crosses the start of a pre-token;
* both produce the same ids up to the same next pre-token, so the boundary is unaffected by
  truncation at the end of the left chunk or the start of the right chunk;
* the distance to both edges exceeds the longest special token, so no special token was split.

Pre-tokenisation is a stateless left-to-right scan, so from a stable boundary onwards the right
chunk's tokens match those of the full text. If an overlap has no stable boundary, it is widened
until one is found or the left chunk reaches the end of the text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
from tokenizers import Encoding

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256

Encode = Callable[[str], Encoding]


def encode_in_chunks(
    encode: Encode,
    text: str,
    chunk_chars: int,
    overlap_chars: int,
    max_special_token_chars: int,
) -> Iterator[list[int]]:
    """Yield the text's token ids, one list per chunk, keeping two chunks in memory at a time."""
    left = _Chunk.of(encode, text, 0, chunk_chars)
    emit_start = 0
    overlap = overlap_chars
    while left.stop < len(text):
        right = _Chunk.of(
            encode, text, max(left.stop - overlap, 0), left.stop + chunk_chars
        )
        if boundary := _find_stable_boundary(
            left, emit_start, right, max_special_token_chars
        ):
            yield left.ids[emit_start : boundary[0]]
            left = right
            emit_start = boundary[1]
            overlap = overlap_chars
        else:
            extra_chars = max(overlap, (left.stop - left.start) // 2)
            left = _Chunk.of(encode, text, left.start, left.stop + extra_chars)
            overlap += extra_chars
    yield left.ids[emit_start:]


@dataclass(frozen=True)
class _Chunk:
    start: int
    stop: int
    ids: list[int]
    # For each pre-token, its character offset in the full text and the index of its first token id.
    places: np.ndarray
    indices: np.ndarray

    @classmethod
    def of(cls, encode: Encode, text: str, start: int, stop: int) -> Self:
        encoding = encode(text[start:stop])
        indices = np.flatnonzero(
            np.diff(np.array(encoding.word_ids, np.int64), prepend=-1)
        )
        offsets = [
            encoding.token_to_chars(index)[0] + start for index in indices.tolist()
        ]
        return cls(
            start,
            min(stop, len(text)),
            encoding.ids,
            np.array(offsets, np.int64),
            indices,
        )

    def pre_tokens(self, start: int, stop: int) -> Iterator[tuple[tuple, int]]:
        """Yield ``((offset, next_offset, *ids), first_index)`` per pre-token in an offset range."""
        in_range = slice(*np.searchsorted(self.places, [start, stop]))
        boundaries = zip(
            self.places[in_range].tolist(), self.indices[in_range].tolist(), strict=True
        )
        for (offset, index), (next_offset, next_index) in pairwise(boundaries):
            yield (offset, next_offset, *self.ids[index:next_index]), index


def _find_stable_boundary(
    left: _Chunk, min_index: int, right: _Chunk, margin: int
) -> tuple[int, int] | None:
    """Find the first stable boundary at or after token ``min_index`` of the left chunk.

    Returns its token index in each chunk, or ``None`` if there is no such boundary.
    """
    overlap = right.start + margin + 1, left.stop - margin
    right_indices = dict(right.pre_tokens(*overlap))
    for pre_token, index in left.pre_tokens(*overlap):
        if (
            index >= min_index
            and pre_token[0] < pre_token[1]
            and pre_token in right_indices
        ):
            return index, right_indices[pre_token]
    return None
