"""Words and word shingles of whole Arrow text batches, as 64-bit hashes.

A batch is handled as one run of UTF-8 bytes: words are found by a byte mask and
hashed by differences of a running polynomial sum, so no Python object is made
per word.  Equal words always have equal hashes; different ones collide about as
often as random 64-bit numbers do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: Everything but space and \\x09-\\x0D belongs to a word.
TEXT_WORDS = np.ones(256, dtype=bool)
TEXT_WORDS[[9, 10, 11, 12, 13, 32]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random odd number for each byte; A-Z have those of a-z."""
    values = np.random.default_rng(20240229).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_POWERS = [_powers(_BASE, BLOCK_BYTES), _powers(_BASE_INVERSE, BLOCK_BYTES)]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the n + 1 offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray,
               members: np.ndarray = TEXT_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the n + 1 word offsets of the rows."""
    inside = members[data]
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(offsets), dtype=np.int64)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    begins, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return begins, stops, np.searchsorted(begins, offsets)


def hash_words(data: np.ndarray, begins: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, A-Z taken as a-z; words must not overlap and come in order."""
    out = np.empty(len(begins), dtype=np.uint64)
    i = 0
    while i < len(begins):
        start = begins[i]
        j = max(i + 1, int(np.searchsorted(stops, start + BLOCK_BYTES, side="right")))
        out[i:j] = _hash_block(_VALUES[data[start:stops[j - 1]]], begins[i:j] - start, stops[i:j] - start)
        i = j
    return mix(out)


def _hash_block(values: np.ndarray, begins: np.ndarray, stops: np.ndarray) -> np.ndarray:
    n = len(values)
    up, down = _POWERS if n < BLOCK_BYTES else (_powers(_BASE, n + 1), _powers(_BASE_INVERSE, n + 1))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * up[:n], out=sums[1:])
    return (sums[stops] - sums[begins]) * down[begins]


def hash_runs(data: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of any runs of bytes, with A-Z and a-z apart."""
    return mix(_hash_block(_BYTE_VALUES[data], begins, begins + lengths))


def hash_shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each row, the hashes of its runs of ``size`` words; a shorter row is one run, an empty one none."""
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    n = max(0, len(words) - size + 1)
    runs = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        runs += words[k:k + n] * weights[k]
    runs = mix(runs)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if b - a >= size:
            yield runs[a:b - size + 1]
        elif b > a:
            yield mix((words[a:b] * weights[:b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield runs[:0]
