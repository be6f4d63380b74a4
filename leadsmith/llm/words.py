"""Words of many texts at once, as numpy arrays.

A word is a run of characters other than space and the ASCII controls tab
to carriage return.  All of these are single bytes in UTF-8, so words are
found on the bytes of a whole Arrow column without decoding a text.  Each
word gets a 64-bit hash that depends on its bytes alone; sequences of
words are hashed from their words' hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The word pattern for SQL and Java regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_RNG = np.random.default_rng(20240229)
_BYTE = _RNG.integers(1, 2**64, size=256, dtype=np.uint64)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def prefix_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of the bytes ``start[i]:end[i]`` of ``data`` for each i; ``lower`` takes A-Z as a-z."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_BYTE_LOWER if lower else _BYTE)[data] * _powers(_BASE, len(data)), out=total[1:])
    return mix((total[end] - total[start]) * _powers(_INVERSE, len(data) + 1)[start])


def text_column(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One array of non-null texts; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def slices(size: np.ndarray, limit: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes each, so that temporary arrays stay small.

    A text longer than the limit gets a range of its own.
    """
    total, begin = np.concatenate([[0], np.cumsum(size)]), 0
    while begin < len(size):
        end = max(begin + 1, int(np.searchsorted(total, total[begin] + limit, side="right")) - 1)
        yield begin, end
        begin = end


class Words:
    """The words of an array of texts.

    ``first[i]:first[i + 1]`` are the words of text ``i``; word ``j`` takes
    the bytes ``start[j]:end[j]`` of ``data`` and has the hash ``hash[j]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        low, high = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
        self.data = np.frombuffer(data, dtype=np.uint8)[low:high] if data and high > low else np.zeros(0, np.uint8)
        self.offsets = offsets - low
        inside = ~_SPACE[self.data]
        edge = np.zeros(len(inside) + 1, dtype=bool)
        edge[self.offsets] = True
        before = np.concatenate([[False], inside[:-1]])
        after = np.concatenate([inside[1:], [False]])
        self.start = np.flatnonzero(inside & (~before | edge[:-1])[:len(inside)])
        self.end = np.flatnonzero(inside & (~after | edge[1:])[:len(inside)]) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.hash = prefix_hashes(self.data, self.start, self.end, lower)

    def __len__(self) -> int:
        return len(self.first) - 1

    def sequences(self, length: int) -> np.ndarray:
        """Hash of the ``length`` words from each word on; wrong where a text ends sooner."""
        out = np.zeros(len(self.hash), dtype=np.uint64)
        for k in range(min(length, len(out))):
            out[:len(out) - k] = out[:len(out) - k] * _STEP + self.hash[k:]
        return mix(out)
