"""Vectorised tokenising and hashing of whole Arrow batches of texts.

The Python-backed operators of this package share these helpers. A batch's texts lie
back to back in one Arrow buffer, so word bounds and word hashes of all its texts come
from a few numpy passes, without a Python object per word.

Hashes are polynomial: the hash of any byte range follows from two prefix sums. They are
taken modulo 2**64, over a table of random byte values, and mixed at the end.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_POWERS: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of a batch: ``first[i]:first[i+1]`` are those of text ``i``."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for the worker's next batch."""
    have = _POWERS.get(int(base))
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1024), base, dtype=np.uint64)
        steps[0] = 1
        have = _POWERS[int(base)] = np.multiply.accumulate(steps)
    return have[:n]


def return_memory() -> None:
    """Give memory that allocators hold on to back to the system."""
    _POWERS.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def tidy(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``task`` for ``mapInArrow``, which gives its memory back to the system when it ends.

    Spark keeps Python workers for later tasks. What their allocators hold on to would
    otherwise add up over the stages of a job, next to the JVM's own memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(batches)
        finally:
            return_memory()
    return run


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of at most ``most`` bytes of text, or one row where that is longer."""
    lengths = byte_lengths(batch.column(column))
    first, size = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if size + n > most and i > first:
            yield batch.slice(first, i - first)
            first, size = i, 0
        size += n
    if first < batch.num_rows:
        yield batch.slice(first)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    offsets = text_bytes(texts)[1]
    return np.diff(offsets)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each begins; a null is empty."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]] if body is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def prefix_sums(data: np.ndarray, fold: bool = False) -> np.ndarray:
    """``P`` with ``(P[e] - P[s]) * BASE_INVERSE ** s`` the polynomial hash of bytes ``s:e``;
    ``fold`` gives A-Z the values of a-z."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold else _BYTE_VALUES)[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (sums[end] - sums[start]) * powers(BASE_INVERSE, len(sums))[start]


def words(texts: pa.Array, breaks: bytes = WHITE_SPACE, fold: bool = True) -> Words:
    """Maximal runs of bytes outside ``breaks`` in each text, with a 64-bit hash of each."""
    data, offsets = text_bytes(texts)
    table = np.ones(256, bool)
    table[list(breaks)] = False
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = table[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins = inside[1:-1] & ~inside[:-2]
    begins[edges] = inside[1:-1][edges]
    ends = inside[1:-1] & ~inside[2:]
    ends[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = mix(range_hashes(prefix_sums(data, fold), start, end))
    return Words(np.searchsorted(start, offsets), start, end, hashes)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive entries; none where there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = (out + hashes[i:i + n]) * BASE
    return mix(out)
