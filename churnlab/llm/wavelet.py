"""Wavelet matrix: a sequence of integers as bit-planes that can be searched.

The first plane holds the highest bit of every value.  Values with a 0 there
move to the front, all others behind them, each in their old order, and the
next plane holds the next bit in that new order.  Counts of ones before every
block of 512 bits make rank and select on a plane cheap, and with them access
to one value, counting and finding occurrences need a step per plane.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 512


@dataclass
class WaveletMatrix:
    """``planes`` are packed bits (levels x bytes), ``ones`` the counts of
    ones before each block and at the end (levels x blocks + 1)."""

    size: int
    planes: np.ndarray
    ones: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray, levels: int) -> WaveletMatrix:
        width = -(-len(values) // BLOCK) * BLOCK // 8
        planes = np.zeros((levels, width), np.uint8)
        if len(values) and int(values.max()) >> levels:
            raise ValueError(f"{values.max()} does not fit into {levels} bits")
        current = values.astype(np.uint16 if levels <= 16 else np.uint32)
        for level in range(levels):
            bit = (current & current.dtype.type(1 << (levels - 1 - level))) != 0
            packed = np.packbits(bit)
            planes[level, : len(packed)] = packed
            current = np.concatenate([current.compress(~bit), current.compress(bit)])
        return cls(len(values), planes, cls._count(planes))

    @staticmethod
    def _count(planes: np.ndarray) -> np.ndarray:
        words = np.bitwise_count(planes.reshape(len(planes), -1, BLOCK // 8).view(np.uint64)).sum(axis=2, dtype=np.uint32)
        return np.concatenate([np.zeros((len(planes), 1), np.uint32), np.cumsum(words, axis=1, dtype=np.uint32)], axis=1)

    def to_bytes(self) -> tuple[bytes, bytes]:
        return self.planes.tobytes(), self.ones.tobytes()

    @classmethod
    def from_bytes(cls, size: int, levels: int, planes: bytes, ones: bytes) -> WaveletMatrix:
        return cls(
            size,
            np.frombuffer(planes, np.uint8).reshape(levels, -1),
            np.frombuffer(ones, np.uint32).reshape(levels, -1),
        )

    def _zeros(self, level: int) -> int:
        return self.size - int(self.ones[level, -1])

    def _bits(self, level: int, block: int) -> np.ndarray:
        return np.unpackbits(self.planes[level, block * BLOCK // 8 : (block + 1) * BLOCK // 8])

    def _rank(self, level: int, at: int) -> int:
        """Ones of a plane before position ``at``."""
        block, rest = divmod(at, BLOCK)
        return int(self.ones[level, block]) + (int(self._bits(level, block)[:rest].sum()) if rest else 0)

    def access(self, at: int) -> int:
        """The value at a position."""
        value = 0
        for level in range(len(self.planes)):
            bit = int(self._bits(level, at // BLOCK)[at % BLOCK])
            before = self._rank(level, at)
            at = self._zeros(level) + before if bit else at - before
            value = value * 2 + bit
        return value

    def _range(self, value: int, start: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` in a range are after the last plane."""
        for level in range(len(self.planes)):
            low, high = self._rank(level, start), self._rank(level, stop)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, stop = self._zeros(level) + low, self._zeros(level) + high
            else:
                start, stop = start - low, stop - high
        return start, stop

    def count(self, value: int, start: int = 0, stop: int | None = None) -> int:
        """Occurrences of ``value`` in [start, stop)."""
        if value >> len(self.planes):
            return 0
        low, high = self._range(value, start, self.size if stop is None else stop)
        return high - low

    def find(self, value: int, nth: int) -> int:
        """Position of the ``nth`` occurrence of ``value``, counted from 0;
        -1 when there are fewer."""
        low, high = self._range(value, 0, self.size)
        if nth >= high - low:
            return -1
        at = low + nth
        for level in reversed(range(len(self.planes))):
            bit = value >> (len(self.planes) - 1 - level) & 1
            rank = at - self._zeros(level) if bit else at
            counts = self.ones[level].astype(np.int64)
            if not bit:
                counts = np.arange(len(counts)) * BLOCK - counts
            block = int(np.searchsorted(counts, rank, side="right")) - 1
            inside = np.flatnonzero(self._bits(level, block) == bit)
            at = block * BLOCK + int(inside[rank - int(counts[block])])
        return at

    def values(self) -> np.ndarray:
        """All values: every plane puts the two halves back in their places."""
        levels = len(self.planes)
        current = np.zeros(self.size, np.uint16 if levels <= 16 else np.uint32)
        for level in reversed(range(levels)):
            bit = np.unpackbits(self.planes[level], count=self.size).astype(bool)
            zeros = self._zeros(level)
            before = np.empty_like(current)
            before[np.flatnonzero(~bit)] = current[:zeros]
            before[np.flatnonzero(bit)] = current[zeros:] | current.dtype.type(1 << (levels - 1 - level))
            current = before
        return current
