"""A wavelet matrix over token ids: bit-planes with rank and select."""

from __future__ import annotations

import struct

import numpy as np

HEADER = struct.Struct("<4sIQ")
MAGIC = b"WVM1"
WORD_BITS = 64


class BitPlane:
    """Bits packed into 64-bit words, with the number of ones before each word."""

    def __init__(self, packed: np.ndarray, size: int):
        self.packed = packed
        self.size = size
        self.words = packed.view("<u8")
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = size - int(self.ones[-1])

    @classmethod
    def from_bits(cls, bits: np.ndarray) -> BitPlane:
        packed = np.packbits(bits, bitorder="little")
        return cls(np.concatenate([packed, np.zeros(-len(packed) % 8, np.uint8)]), len(bits))

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.packed, count=self.size, bitorder="little").view(bool)

    def get(self, i: int) -> int:
        return int(self.words[i // WORD_BITS]) >> (i % WORD_BITS) & 1

    def rank(self, bit: int, i: int) -> int:
        """How many of the first ``i`` bits equal ``bit``."""
        word, rest = divmod(i, WORD_BITS)
        ones = int(self.ones[word])
        if rest:
            ones += (int(self.words[word]) & ((1 << rest) - 1)).bit_count()
        return ones if bit else i - ones

    def select(self, bit: int, k: int) -> int:
        """The position of the ``k``-th bit (from 0) that equals ``bit``."""
        before = self.ones if bit else np.arange(len(self.ones)) * WORD_BITS - self.ones
        word = int(np.searchsorted(before, k, side="right")) - 1
        value = int(self.words[word]) if bit else ~int(self.words[word])
        for _ in range(k - int(before[word])):
            value &= value - 1
        return word * WORD_BITS + (value & -value).bit_length() - 1


class WaveletMatrix:
    """Token ids, one bit-plane for each bit of the largest id, highest first.

    Each plane is ordered by the bits above it: ids with a 0 there come first.
    Access, counting and search take one rank or select for each plane.
    """

    def __init__(self, planes: list[BitPlane], size: int):
        self.planes = planes
        self.size = size

    @classmethod
    def from_ids(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, size = [], len(ids)
        for level in reversed(range(int(ids.max(initial=0)).bit_length())):
            bits = (ids & ids.dtype.type(1 << level)) != 0
            planes.append(BitPlane.from_bits(bits))
            ids = np.concatenate([ids[~bits], ids[bits]])
        return cls(planes, size)

    def ids(self) -> np.ndarray:
        """All ids in their order."""
        values = np.zeros(self.size, np.uint32)
        for level, plane in enumerate(reversed(self.planes)):
            bits, below = plane.bits(), values
            values = np.empty(self.size, np.uint32)
            values[~bits] = below[:plane.zeros]
            values[bits] = below[plane.zeros:] | np.uint32(1 << level)
        return values

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        value = 0
        for plane in self.planes:
            bit = plane.get(i)
            value = value << 1 | bit
            i = plane.rank(bit, i) + bit * plane.zeros
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        if token >> len(self.planes):
            return 0, 0
        for level, plane in zip(reversed(range(len(self.planes))), self.planes):
            bit = token >> level & 1
            start, end = (plane.rank(bit, i) + bit * plane.zeros for i in (start, end))
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs from ``start`` up to ``end`` (exclusive)."""
        first, last = self._range(token, start, self.size if end is None else end)
        return last - first

    def locate(self, token: int, k: int) -> int:
        """The position of the ``k``-th occurrence (from 0) of ``token``; IndexError beyond the last."""
        first, last = self._range(token, 0, self.size)
        if not 0 <= k < last - first:
            raise IndexError(k)
        i = first + k
        for level, plane in enumerate(reversed(self.planes)):
            bit = token >> level & 1
            i = plane.select(bit, i - bit * plane.zeros)
        return i

    def to_bytes(self) -> bytes:
        return HEADER.pack(MAGIC, len(self.planes), self.size) + b"".join(p.packed.tobytes() for p in self.planes)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, levels, size = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix")
        planes = np.frombuffer(data, np.uint8, offset=HEADER.size).reshape(levels, -1) if levels else []
        return cls([BitPlane(plane, size) for plane in planes], size)
