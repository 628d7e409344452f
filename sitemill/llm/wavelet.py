"""Wavelet matrix: a sequence of numbers as bit planes that answer queries.

Plane by plane, from the highest bit down, the sequence is split into the
values without the bit, then those with it, each in its old order. Counting
ones before a place is then enough to read a value, to count a value before a
place (rank) and to find its n-th occurrence (select). All methods take and
return arrays, so many questions cost one pass over the planes.
"""

from __future__ import annotations

import numpy as np

_LOW = np.uint64(63)
_ONE = np.uint64(1)


class WaveletMatrix:
    def __init__(self, planes: np.ndarray, length: int):
        """``planes``: one row of 64-bit words for each bit, highest first."""
        self.planes, self.length = planes, length
        ones = np.bitwise_count(planes).astype(np.int64)
        self._before = np.cumsum(ones, 1) - ones
        self.zeros = length - ones.sum(1)

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(values.max(initial=0)).bit_length())
        words = len(values) // 64 + 1
        planes = np.zeros((bits, words * 8), np.uint8)
        for row, bit in enumerate(reversed(range(bits))):
            one = (values >> bit & 1).astype(bool)
            packed = np.packbits(one, bitorder="little")
            planes[row, : len(packed)] = packed
            values = np.concatenate((values[~one], values[one]))
        return cls(planes.view(np.uint64), len(values))

    def _ones(self, row: int, place: np.ndarray) -> np.ndarray:
        """Ones before each place of a plane."""
        word = place >> 6
        mask = (_ONE << (place.astype(np.uint64) & _LOW)) - _ONE
        return self._before[row, word] + np.bitwise_count(self.planes[row, word] & mask)

    def access(self, place: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        value = np.zeros(len(place), np.int64)
        for row in range(len(self.planes)):
            one = (self.planes[row, place >> 6] >> (place.astype(np.uint64) & _LOW) & _ONE).astype(bool)
            ones = self._ones(row, place)
            place = np.where(one, self.zeros[row] + ones, place - ones)
            value = value << 1 | one
        return value

    def _walk(self, value: np.ndarray, place: np.ndarray) -> np.ndarray:
        for row, bit in enumerate(reversed(range(len(self.planes)))):
            ones = self._ones(row, place)
            place = np.where(value >> bit & 1, self.zeros[row] + ones, place - ones)
        return place

    def starts(self, value: np.ndarray) -> np.ndarray:
        """Where each value's occurrences start below the last plane."""
        return self._walk(value, np.zeros(len(value), np.int64))

    def rank(self, value: np.ndarray, place: np.ndarray, starts: np.ndarray | None = None) -> np.ndarray:
        """How often each value occurs before its place."""
        count = self._walk(value, place) - (self.starts(value) if starts is None else starts)
        return np.where(value >> len(self.planes) > 0, 0, count)

    def select(self, value: int, nth: np.ndarray) -> np.ndarray:
        """Places of the nth occurrences (from 0) of one value; they must exist."""
        place = self.starts(np.array([value]))[0] + nth
        for row in reversed(range(len(self.planes))):
            bits = np.unpackbits(self.planes[row].view(np.uint8), count=self.length, bitorder="little")
            if value >> (len(self.planes) - 1 - row) & 1:
                place = np.flatnonzero(bits)[place - self.zeros[row]]
            else:
                place = np.flatnonzero(bits == 0)[place]
        return place

    def values(self) -> np.ndarray:
        """The whole sequence, put together from the last plane up."""
        found = np.zeros(self.length, np.uint32)
        for bit, row in enumerate(reversed(range(len(self.planes)))):
            one = np.unpackbits(self.planes[row].view(np.uint8), count=self.length, bitorder="little").view(bool)
            merged = np.empty_like(found)
            merged[~one] = found[: self.zeros[row]]
            merged[one] = found[self.zeros[row] :] | np.uint32(1 << bit)
            found = merged
        return found
