"""Keys that near bit patterns share, from the binary Golay code of 23 bits.

Every 23-bit word lies within 3 bits of exactly one of the code's 4096
codewords. A word's keys are the numbers of all codewords within 4 bits: one,
or six for most words. Two words that differ in at most 2 bits have a word
between them that is a bit away from each at most, and the codeword next to
that word is within 4 bits of both. So they always share a key.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

GENERATOR = 0xAE3  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
CHECK_BITS = 11
BITS = 23
MOST_KEYS = 6


def remainders(words: np.ndarray) -> np.ndarray:
    """The words as polynomials over GF(2), modulo the generator: 0 for codewords alone."""
    words = words.astype(np.int64)
    for bit in range(BITS - 1, CHECK_BITS - 1, -1):
        words = np.where(words >> bit & 1, words ^ GENERATOR << bit - CHECK_BITS, words)
    return words


@cache
def error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """For each remainder, the patterns of at most 4 bits that lead to a codeword, and how many there are."""
    words = np.array([sum(1 << bit for bit in bits) for size in range(5) for bits in combinations(range(BITS), size)])
    found = remainders(words)
    order = np.argsort(found, kind="stable")
    counts = np.bincount(found)
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    patterns = np.zeros((len(counts), MOST_KEYS), np.int64)
    patterns[found[order], place] = words[order]
    return patterns, counts


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row for each word with up to six 12-bit codeword numbers, and how many of them count."""
    patterns, counts = error_patterns()
    found = remainders(words)
    return (words[:, None] ^ patterns[found]) >> CHECK_BITS, counts[found]
