"""A memoization cache for byte strings with batch lookups, using a third of a dict's memory."""

from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitalpanel.llm.arrays import to_binary_array, to_bytes_and_offsets
from vitalpanel.llm.words import hashes_of


class MemoCache:
    """Caches the result of ``compute`` per key, evicting all entries once over ``max_bytes``.

    Keys are looked up by hash and then compared bytewise, so collisions only affect performance.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], max_bytes: int) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def __call__(self, keys: pa.Array) -> pa.Array:
        """Return each key's value, computing cache misses. Keys must be distinct and non-empty."""
        if self.nbytes > self._max_bytes:
            self._forget()
        hashes = hashes_of(keys)
        order = np.argsort(hashes)
        hashes, keys = hashes[order], keys.take(order)
        positions = np.searchsorted(self._hashes, hashes)
        rows = self._rows.take(positions, mode="clip")

        misses = np.flatnonzero(pc.not_equal(self._keys.take(rows), keys))
        self._values.extend(self._compute(keys.take(misses)))
        rows[misses] = self._keys.extend(keys.take(misses))
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._rows = np.insert(self._rows, positions[misses], rows[misses])
        return self._values.take(rows[np.argsort(order)])

    @property
    def nbytes(self) -> int:
        return sum(
            buffer.nbytes
            for buffer in (self._keys, self._values, self._hashes, self._rows)
        )

    def _forget(self) -> None:
        # Row 0 is an empty sentinel key, so every lookup resolves to a valid row.
        self._keys, self._values = _ByteStringBuffer(), _ByteStringBuffer()
        self._hashes, self._rows = np.zeros(1, np.uint64), np.zeros(1, np.int32)


class _ByteStringBuffer:
    """A contiguous buffer of byte strings that grows in place. Row 0 is an empty string."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._bounds = array("q", [0, 0])

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._bounds) * self._bounds.itemsize

    def take(self, rows: np.ndarray) -> pa.Array:
        return to_binary_array(np.asarray(self._data), np.asarray(self._bounds)).take(
            rows
        )

    def extend(self, values: pa.Array) -> np.ndarray:
        """Append the values and return their row indices."""
        (data, offsets), first_row = to_bytes_and_offsets(values), len(self._bounds) - 1
        self._bounds.frombytes((offsets[1:] + len(self._data)).tobytes())
        self._data.extend(data)
        return first_row + np.arange(len(values))
