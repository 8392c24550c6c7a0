"""Words of whole Arrow text columns as arrays of 64-bit hashes.

Words are runs of bytes other than space and the ASCII controls 9 to 13, with
A-Z read as a-z.  All words of a column are found and hashed together with a
handful of array operations; no Python object is made for a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[ord("A") : ord("Z") + 1] += 32
SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True
_BYTE = np.random.default_rng(20_240_229).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values, so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(length: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for exponents below ``length``."""
    if len(_powers[0]) < length:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(length + length // 4, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, null read as empty, and where each text begins and ends."""
    column = column.fill_null("").cast(pa.large_string())
    edges = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if edges[-1] > edges[0] else np.zeros(0, np.uint8)
    return data[edges[0] : edges[-1]] if len(data) else data, edges - edges[0]


class Words:
    """``hashes`` of all words of a column; those of row i are ``edges[i]`` to ``edges[i + 1]``.

    ``starts`` and ``ends`` give each word's place in ``data``, the lower-cased
    bytes; text i has the bytes ``texts[i]`` to ``texts[i + 1]``.  ``between``
    marks the bytes that separate words.
    """

    def __init__(self, column: pa.Array, between: np.ndarray = SPACES):
        raw, rows = column_bytes(column)
        self.data = data = _SMALL[raw]
        self.texts = rows
        inside = ~between[data]
        begins, stops = np.ones(len(data) + 1, bool), np.ones(len(data) + 1, bool)
        np.logical_not(inside, out=begins[1:])
        begins[rows] = True
        stops[:-1] = ~inside
        stops[rows] = True
        self.starts = np.flatnonzero(begins[:-1] & inside)
        self.ends = np.flatnonzero(stops[1:] & inside) + 1
        self.edges = np.searchsorted(self.starts, rows)
        forward, self._back = _power(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * forward[: len(data)], out=self._sums[1:])
        self.hashes = self.parts(self.starts, self.ends)

    def parts(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte runs from ``starts`` to ``ends``; equal runs have equal hashes."""
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])


def sums(values: np.ndarray, edges: np.ndarray, add: np.ufunc = np.add) -> np.ndarray:
    """``add.reduce`` of each run of rows between neighbouring edges; 0 for empty runs."""
    found = np.zeros((len(edges) - 1, *values.shape[1:]), values.dtype)
    filled = edges[1:] > edges[:-1]
    if filled.any():
        found[filled] = add.reduceat(values, edges[:-1][filled])
    return found
