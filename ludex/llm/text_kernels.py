"""Array kernels over whole batches of UTF-8 text: word hashes, shingle sets and range hashes.

Inside a task a batch of texts is one byte buffer with offsets.  Hashing every
word with a handful of array operations is some fifty times cheaper than a
Python call per word, and the same code serves short and very long texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: Two sets of values, for hashes that are independent of each other.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, grown on demand and kept for the worker's life."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, CHUNK_BYTES + 1)
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if size <= 2 * CHUNK_BYTES:
            _powers[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


class RangeHasher:
    """Hashes of any byte ranges of one buffer, each in constant time, equal for equal bytes.

    Hashers of ``family`` 0 and 1 make names of up to 128 bits together.
    """

    def __init__(self, data: np.ndarray, family: int = 0):
        self._prefix = np.zeros(len(data) + 1, dtype=np.uint64)
        terms = _BYTE_VALUES[family][data]
        terms *= _power_table(_BASE, len(data))
        np.cumsum(terms, out=self._prefix[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = self._prefix[end] - self._prefix[start]
        h *= _power_table(_BASE_INVERSE, len(self._prefix))[start]
        return mix(h)


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``max_bytes``: first row, bytes, offsets.

    Null texts count as empty.  A row is never cut; a longer one forms its own run.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of each row's first word (one more entry than rows).

    Words are runs of bytes other than ASCII white space; A-Z count as a-z.
    """
    inside = ~_SEPARATOR[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (first | ~before))
    ends = np.flatnonzero(before & (first | ~after))
    return RangeHasher(_LOWER[data])(starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Each row's distinct hashed word shingles in ascending order.

    A row with fewer words than ``width`` has its whole word sequence as its
    only shingle; a row without words has none.
    """
    words, bounds = word_hashes(data, offsets)
    weights = _power_table(_BASE, width + 1)[1:]
    count = max(len(words) - width + 1, 0)
    shingles = np.zeros(count, dtype=np.uint64)
    for k in range(width):
        shingles += words[k : k + count] * weights[k]
    shingles = mix(shingles)
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if high - low >= width:
            yield np.unique(shingles[low : high - width + 1])
        elif high > low:
            short = words[low:high] * weights[: high - low]
            yield mix(np.array([short.sum(dtype=np.uint64) + np.uint64(high - low)], dtype=np.uint64))
        else:
            yield shingles[:0]
