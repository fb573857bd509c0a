"""Vectorised hashing of words and word shingles inside Arrow tasks.

Words are runs of bytes other than space and the control characters 9 to 13,
with A-Z lower-cased. A string column of an Arrow batch is one byte buffer with
row offsets, so a batch is hashed with a few array operations and no Python
string per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACES = np.random.default_rng(11).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_BYTE_CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]

_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        have[0] = 1
        _powers[base] = have = np.cumprod(have)
    return have[:n]


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of whole rows, about chunk_bytes at a time.

    Null texts count as empty. A row longer than chunk_bytes is a chunk of its own.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + chunk_bytes, side="right")) - 1)
        high = min(high, len(column))
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each row's words begin (one more than rows)."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = _IS_WORD[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    begins = word.copy()
    begins[1:] &= ~word[:-1] | edge[1:n]
    ends = word.copy()
    ends[:-1] &= ~word[1:] | edge[1:n]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODE[data] * powers(_BASE, n), out=total[1:])
    hashes = (total[end] - total[start]) * powers(_INVERSE, n + 1)[start]
    return mix(hashes + (end - start).astype(np.uint64)), np.searchsorted(start, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, sorted, end to end, and the rows' offsets in them.

    A row with fewer than size words has its whole word sequence as one
    shingle; a row without words has none.
    """
    words, first = word_hashes(data, offsets)
    windows = max(0, len(words) - size + 1)
    rolled = np.zeros(windows, dtype=np.uint64)
    for j in range(size):
        rolled += words[j : windows + j] * _PLACES[j]
    rolled = mix(rolled)
    sets = []
    for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
        if high - low >= size:
            row = np.sort(rolled[low : high - size + 1])
            sets.append(row[np.concatenate(([True], row[1:] != row[:-1]))])
        elif high > low:
            sets.append(mix(np.sum(words[low:high] * _PLACES[: high - low], keepdims=True) + np.uint64(high - low)))
        else:
            sets.append(words[:0])
    ends = np.cumsum([0] + [len(s) for s in sets])
    return (np.concatenate(sets) if sets else words[:0]), ends
