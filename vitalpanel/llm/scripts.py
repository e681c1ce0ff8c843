"""Split text into words (runs of letters in one script) and hash their character n-grams."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitalpanel.llm.arrays import lengths_to_offsets

# The Unicode blocks of each script. Letters outside these ranges map to OTHER_SCRIPT.
SCRIPT_RANGES = {
    "latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFEFF)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "gurmukhi": [(0x0A00, 0x0A7F)],
    "gujarati": [(0x0A80, 0x0AFF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "telugu": [(0x0C00, 0x0C7F)],
    "kannada": [(0x0C80, 0x0CFF)],
    "malayalam": [(0x0D00, 0x0D7F)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "ethiopic": [(0x1200, 0x139F)],
    "kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NO_LETTER, OTHER_SCRIPT = 0, 1
N_SCRIPTS = len(SCRIPT_RANGES) + 2

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
N_BUCKETS = 2**BUCKET_BITS
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
WORDS_PER_WINDOW = 16_384


@dataclass(frozen=True)
class WordSpans:
    """The words in a batch of texts, as offsets into their concatenated lowercase code points."""

    letters: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    scripts: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        joined = "\n".join(["", *pc.utf8_lower(texts).to_pylist(), ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        scripts = _build_script_table().take(code_points)
        boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        is_word = scripts[boundaries[:-1]] != NO_LETTER
        starts = boundaries[:-1][is_word]
        stops = boundaries[1:][is_word]
        text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1) + 1
        return cls(
            code_points * (scripts != NO_LETTER),
            starts,
            stops,
            scripts[starts],
            text_starts,
        )

    @property
    def bounds(self) -> np.ndarray:
        """Word offsets per text: the words of text ``i`` are ``bounds[i]:bounds[i + 1]``."""
        return np.searchsorted(self.starts, self.text_starts)

    def gram_windows(self) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        """Yield the hash buckets per n-gram length and the word offsets for each window of words.

        An n-gram ends at every letter and just after each word, and extends back no further than
        the separator before the word. All other positions get bucket 0, meaning no n-gram.
        """
        for first_word in range(0, len(self.starts), WORDS_PER_WINDOW):
            starts = self.starts[first_word : first_word + WORDS_PER_WINDOW]
            stop = self.stops[first_word + len(starts) - 1]
            letters = np.append(self.letters[starts[0] : stop], np.uint32(0))
            follows_letter = np.roll(letters != 0, 1)
            has_ngram = follows_letter | (letters != 0)
            hashes, buckets = np.zeros_like(letters), []
            for length in range(1, MAX_NGRAM_LENGTH + 1):
                prefix_hashes = np.roll(hashes, 1) * follows_letter
                hashes = (
                    (prefix_hashes ^ (prefix_hashes >> 15)) + letters + (length << 24)
                ) * NGRAM_HASH_MULTIPLIER
                buckets.append((hashes >> (32 - BUCKET_BITS)) * has_ngram)
            yield buckets, starts - starts[0]


@cache
def _build_script_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, OTHER_SCRIPT, np.uint8)
    for script, blocks in enumerate(SCRIPT_RANGES.values(), OTHER_SCRIPT + 1):
        for first, last in blocks:
            table[first : last + 1] = script
    return table * np.strings.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))
