"""Golomb coding of sorted numbers: the gaps of n even numbers take little more than their entropy."""

from __future__ import annotations

import numpy as np


def encode(numbers: np.ndarray, bits: int) -> bytes:
    """Ascending unsigned 64-bit ``numbers``: of each gap the low ``bits`` as they are, the rest in unary."""
    gaps = np.diff(numbers, prepend=np.uint64(0))
    high = (gaps >> np.uint64(bits)).astype(np.int64)
    unary = np.zeros(int(high.sum()) + len(high), np.uint8)
    unary[np.cumsum(high + 1) - 1] = 1
    low = np.empty((len(gaps), bits), np.uint8)
    for i in range(bits):
        low[:, i] = (gaps >> np.uint64(i)) & np.uint64(1)
    return np.packbits(np.concatenate([low.ravel(), unary])).tobytes()


def decode(code: bytes, count: int, bits: int) -> np.ndarray:
    """The ``count`` numbers that ``encode`` was given."""
    stream = np.unpackbits(np.frombuffer(code, np.uint8))
    low = np.zeros(count, np.uint64)
    for i in range(bits):
        low |= stream[i:count * bits:bits].astype(np.uint64) << np.uint64(i)
    ends = np.flatnonzero(stream[count * bits:])[:count]
    high = np.diff(ends, prepend=-1) - 1
    return np.cumsum((high.astype(np.uint64) << np.uint64(bits)) + low, dtype=np.uint64)
