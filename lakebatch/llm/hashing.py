"""64-bit hashes of words and word shingles, computed for whole Arrow batches with numpy.

A word's hash is a polynomial over its bytes, read off a running sum, so a batch costs a few
array operations however many words it holds. Two different words or shingles share a hash with
probability about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS: list[np.ndarray] = [np.empty(0, np.uint64), np.empty(0, np.uint64)]

# Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 1 << 19


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the polynomial's base, and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < n:
        size = max(n, CHUNK_BYTES * 2)
        for i, factor in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps)
    return _POWERS


def text_chunks(column: pa.Array, fold_case: bool = True) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into (first row, end row, bytes, row offsets); A-Z in lower case if asked."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type)
    _, offset_buffer, data = column.buffers()
    rows = len(column)
    offsets = np.frombuffer(offset_buffer, np.int64 if wide else np.int32, rows + 1 + column.offset)[column.offset:].astype(np.int64)
    data = memoryview(data) if data is not None else memoryview(b"")
    start = 0
    while start < rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1)
        text = bytes(data[offsets[start]:offsets[end]])
        yield start, end, np.frombuffer(text.lower() if fold_case else text, np.uint8), offsets[start:end + 1] - offsets[start]
        start = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a chunk, and for each row the index of its first word.

    ``is_word`` tells for each of the 256 byte values whether it belongs to a word.
    """
    n = len(data)
    inside = is_word[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before, after = np.empty(n, bool), np.empty(n, bool)
    before[:1], after[-1:] = False, False
    before[1:], after[:-1] = inside[:-1], inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    power, inverse = _powers(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[:n], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words (fewer words give none)."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = words[:count] * _PLACE[0]
    for i in range(1, n):
        total = total + words[i:i + count] * _PLACE[i % 64]
    return mix(total + np.uint64(n))
