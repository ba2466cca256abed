"""Hashes of words and substrings of many texts at once, with numpy on the bytes of Arrow columns.

Hashes are the same on every machine and in every run. Two different strings agree by chance in about one
of 2**64 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
SLICE_BYTES = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values with every bit depending on all bits of the input."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


#: A random-looking value for each byte.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
#: The same with A-Z valued as a-z.
CASELESS_VALUES = BYTE_VALUES.copy()
CASELESS_VALUES[65:91] = BYTE_VALUES[97:123]

#: Bytes that are not white space; and bytes of letters, digits and non-ASCII characters.
NOT_SPACE = np.array([b not in b" \t\n\r\x0b\x0c" for b in range(256)])
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def row(base: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return row(_BASE), row(pow(_BASE, -1, 1 << 64))


class SubstringHash:
    """Hashes of any substrings of a byte array, each from two prefix sums."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        self._up, self._down = _powers(1 << max(20, int(len(data)).bit_length()))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * self._up[:len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        raw = (self._sums[end] - self._sums[start]) * self._down[start]
        return mixed(raw + (end - start).astype(np.uint64) * np.uint64(0xE7037ED1A0B428DB))


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts of a string column as (first row, bytes, offsets), about ``max_bytes`` at a time.

    NULL counts as empty; a longer text comes alone.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        end = min(end, len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z as a-z, and the number of words before each text and after the last."""
    inside = np.concatenate([[False], in_word[data], [False]])
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return SubstringHash(data, CASELESS_VALUES)(starts, ends), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, places: tuple[int, ...], salt: int = 0) -> np.ndarray:
    """For each start, the hash of the words at the given places behind it; the last start still fits."""
    n = max(0, len(words) - max(places))
    out = np.full(n, salt & _MASK, np.uint64)
    for place in places:
        out = (out + words[place:place + n]) * np.uint64(0x9FB21C651E98DF25)
        out ^= out >> np.uint64(29)
    return mixed(out)
