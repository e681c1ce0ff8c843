"""An inverted index searched by block-max WAND (Ding and Suel, 2011) with a fixed threshold."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import attrgetter
from typing import Self

import numpy as np

from vitalpanel.llm.arrays import lengths_to_offsets, ranges

BLOCK_POSTINGS = 32
FILTER_BITS = 22
EXHAUSTED = 2**62


@dataclass(frozen=True)
class InvertedIndex:
    """Posting lists of (entry, weight) by term, with the maximum weight per list and per block."""

    terms: np.ndarray
    list_bounds: np.ndarray
    list_maxima: np.ndarray
    entries: np.ndarray
    weights: np.ndarray
    first_blocks: np.ndarray
    block_maxima: np.ndarray
    may_have: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray) -> Self:
        """Build an index from one or more unique (term, entry) pairs. Terms are 64-bit hashes."""
        order = np.lexsort([entries, terms])
        unique_terms, lengths = np.unique(terms, return_counts=True)
        offsets = lengths_to_offsets(lengths)
        weights = weights[order]
        block_counts = -(-lengths // BLOCK_POSTINGS)
        block_starts = np.repeat(offsets[:-1], block_counts) + BLOCK_POSTINGS * ranges(
            0 * block_counts, block_counts
        )
        prefix_filter = np.zeros(2**FILTER_BITS, bool)
        prefix_filter[unique_terms >> (64 - FILTER_BITS)] = True
        return cls(
            terms=unique_terms,
            list_bounds=offsets,
            list_maxima=np.maximum.reduceat(weights, offsets[:-1]),
            entries=entries[order],
            weights=weights,
            first_blocks=lengths_to_offsets(block_counts),
            block_maxima=np.maximum.reduceat(weights, block_starts),
            may_have=prefix_filter,
        )

    def locate(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and posting list IDs of the terms found in the index."""
        positions = np.flatnonzero(self.may_have[terms >> (64 - FILTER_BITS)])
        list_ids = np.searchsorted(self.terms, terms[positions])
        is_indexed = self.terms.take(list_ids, mode="clip") == terms[positions]
        return positions[is_indexed], list_ids[is_indexed]

    def search(
        self, list_ids: Iterable[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield (entry, score) for every entry that scores at least ``threshold``.

        The score is the sum of the entry's weights in the given lists, which must be distinct.
        """
        cursors = [_Cursor(self, list_id) for list_id in list_ids]
        while True:
            cursors.sort(key=attrgetter("entry"))
            pivot = _find_pivot(cursors, threshold)
            if pivot == EXHAUSTED:
                return
            leading = [cursor for cursor in cursors if cursor.entry <= pivot]
            blocks = [cursor.block_of(pivot) for cursor in leading]
            if sum(block_max for block_max, _ in blocks) < threshold:
                # No entry can reach the threshold until a block ends or another list contributes.
                next_entries = [cursor.entry for cursor in cursors[len(leading) :][:1]]
                target = min([*next_entries, *(next_start for _, next_start in blocks)])
            elif cursors[0].entry < pivot:
                target = pivot
            else:
                if (score := sum(cursor.weight for cursor in leading)) >= threshold:
                    yield pivot, float(score)
                target = pivot + 1
            for cursor in leading:
                cursor.advance_to(target)


class _Cursor:
    def __init__(self, index: InvertedIndex, list_id: int) -> None:
        postings = slice(*index.list_bounds[list_id : list_id + 2])
        self._entries = index.entries[postings]
        self._weights = index.weights[postings]
        self._block_maxima = index.block_maxima[index.first_blocks[list_id] :]
        self._place = 0
        self.entry = int(self._entries[0])
        self.maximum = index.list_maxima[list_id]

    @property
    def weight(self) -> float:
        return self._weights[self._place]

    def advance_to(self, entry: int) -> None:
        self._place = position = bisect_left(self._entries, entry, self._place)
        self.entry = (
            int(self._entries[position]) if position < len(self._entries) else EXHAUSTED
        )

    def block_of(self, entry: int) -> tuple[float, int]:
        """Return the maximum weight of the block covering ``entry`` and the next block's start."""
        first_entries = self._entries[::BLOCK_POSTINGS]
        next_block = bisect_left(
            first_entries, entry + 1, self._place // BLOCK_POSTINGS
        )
        next_start = (
            int(first_entries[next_block])
            if next_block < len(first_entries)
            else EXHAUSTED
        )
        return self._block_maxima[next_block - 1], next_start


def _find_pivot(cursors: list[_Cursor], threshold: float) -> int:
    """Return the first entry whose score upper bound (summed list maxima) reaches the threshold."""
    upper_bound = 0.0
    for cursor in cursors:
        upper_bound += cursor.maximum
        if upper_bound >= threshold:
            return cursor.entry
    return EXHAUSTED
