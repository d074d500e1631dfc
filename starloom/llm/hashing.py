"""Vectorised 64-bit hashes of parts of a text."""

from __future__ import annotations

from functools import cache

import numpy as np

BASE = 0x100000001B3
BYTE_VALUES = np.random.default_rng(5).integers(0, 2 ** 64, 256, dtype=np.uint64)


def mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ keys >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    return keys ^ keys >> np.uint64(29)


@cache
def powers(base: int, bits: int) -> np.ndarray:
    values = np.full(1 << bits, base, np.uint64)
    values[0] = 1
    return np.cumprod(values, dtype=np.uint64)


def span_hashes(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, wherever it stands; spans aren't empty."""
    bits = max(16, len(chars).bit_length())
    sums = np.cumsum(BYTE_VALUES[chars] * powers(BASE, bits)[:len(chars)], dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mixed((sums[ends - 1] - before) * powers(pow(BASE, -1, 2 ** 64), bits)[starts])
