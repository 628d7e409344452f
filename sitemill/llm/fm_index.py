"""FM-index over the words of a shard of documents.

The suffixes of all documents, sorted, put every phrase's occurrences side by
side. The word before each suffix (the Burrows-Wheeler transform), held in a
wavelet matrix, finds that range one word at a time from the phrase's end, and
a sample of suffix positions leads from a row of the range to its place.
"""

from __future__ import annotations

import io

import numpy as np

from .wavelet import WaveletMatrix

SAMPLE = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order. Each 0 ends a document, the last
    symbol is one, and zeros rank by position, so no two suffixes are equal."""
    n = len(symbols)
    bits = np.uint64(max(1, (n - 1).bit_length()))
    mask = (np.uint64(1) << bits) - np.uint64(1)
    position = np.arange(n)
    ends = symbols == 0
    key = np.where(ends, position, n + symbols)
    if 2 * int(bits) <= 62:
        packed = key << int(bits) | position  # sorting numbers is faster than argsort
        packed.sort()
        order, key = packed & int(mask), packed >> int(bits)
    else:
        order = np.argsort(key, kind="stable")
        key = key[order]
    rank = np.empty(n, np.int64)
    new = np.concatenate(([True], key[1:] != key[:-1]))
    slots = np.flatnonzero(new)
    rank[order] = slots[np.cumsum(new) - 1]
    tied = np.diff(np.append(slots, n)) > 1
    active = order[np.repeat(tied, np.diff(np.append(slots, n)))]
    step = 1
    while len(active):
        # Ranks are the first row of their group: a group keeps its rows.
        first, second = rank[active], rank[active + step]
        if 3 * int(bits) <= 64:
            packed = (first.astype(np.uint64) << bits | second.astype(np.uint64)) << bits | active.astype(np.uint64)
            packed.sort()
            active = (packed & mask).astype(np.int64)
            pair = packed >> bits
            first = (pair >> bits).astype(np.int64)
            new = np.concatenate(([True], pair[1:] != pair[:-1]))
        else:
            by = np.lexsort((second, first))
            active, first, second = active[by], first[by], second[by]
            new = np.concatenate(([True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])))
        index = np.arange(len(active))
        group = np.concatenate(([True], first[1:] != first[:-1]))
        row = first + index - np.maximum.accumulate(np.where(group, index, 0))
        order[row] = active
        cuts = np.flatnonzero(new)
        sizes = np.diff(np.append(cuts, len(active)))
        rank[active] = np.repeat(row[cuts], sizes)
        active = active[np.repeat(sizes > 1, sizes)]
        step *= 2
    return order


class FMIndex:
    """Searches documents for phrases; words are told apart by 64-bit hashes."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, starts: np.ndarray, before: WaveletMatrix, sampled: np.ndarray, places: np.ndarray):
        """``words``: sorted distinct hashes, the first having code 1;
        ``counts``: occurrences of each code; ``starts``: where each document
        starts, its end being one place ahead of the next."""
        self.words, self.counts, self.starts = words, counts, starts
        self.before, self.sampled, self.places = before, sampled, places
        self.first = np.concatenate(([0], np.cumsum(counts)))
        self._offsets = before.starts(np.arange(len(counts)))

    @classmethod
    def of(cls, hashes: np.ndarray, lengths: np.ndarray) -> FMIndex:
        """From the documents' word hashes, one after the other, and their
        numbers of words."""
        words, code = np.unique(hashes, return_inverse=True)
        symbols = np.insert(code + 1, np.cumsum(lengths), 0)
        starts = np.cumsum(lengths + 1) - lengths - 1
        order = suffix_array(symbols)
        # A walk back stops at a document's start at the latest.
        first = np.zeros(len(symbols), bool)
        first[starts] = True
        known = (order % SAMPLE == 0) | first[order]
        before = WaveletMatrix.of(symbols[order - 1].astype(np.uint32))
        return cls(words, np.bincount(symbols, minlength=len(words) + 1), starts, before, np.packbits(known, bitorder="little"), order[known])

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(
            out, words=self.words, counts=self.counts.astype(np.uint32), starts=self.starts, planes=self.before.planes,
            sampled=self.sampled, places=self.places.astype(np.uint32),
        )
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> FMIndex:
        with np.load(io.BytesIO(data)) as held:
            counts = held["counts"].astype(np.int64)
            matrix = WaveletMatrix(held["planes"], int(counts.sum()))
            return cls(held["words"], counts, held["starts"], matrix, held["sampled"], held["places"].astype(np.int64))

    def search(self, hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every phrase the rows [low, high) of the suffixes it begins.
        Phrases are given as documents are to ``of``, with a word at least."""
        low, high = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        if not len(self.words) or not len(lengths):
            return low, high
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        code = np.where(self.words[place] == hashes, place + 1, 0)
        ends = np.cumsum(lengths)
        # Most phrases hold a word that the shard lacks.
        live = np.flatnonzero(np.minimum.reduceat(code, ends - lengths) > 0)
        high[live] = self.before.length
        for step in range(1, int(lengths.max()) + 1):
            live = live[(lengths[live] >= step) & (low[live] < high[live])]
            word = code[ends[live] - step]
            offset = self._offsets[word]
            low[live] = self.first[word] + self.before.rank(word, low[live], offset)
            high[live] = self.first[word] + self.before.rank(word, high[live], offset)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of the suffixes in the given rows."""
        known = np.unpackbits(self.sampled, count=self.before.length, bitorder="little").view(bool)
        number = np.cumsum(known) - 1
        found, rows, steps = np.empty(len(rows), np.int64), rows.copy(), 0
        left = np.arange(len(rows))
        while len(left):
            there = known[rows[left]]
            done = left[there]
            found[done] = self.places[number[rows[done]]] + steps
            left = left[~there]
            word = self.before.access(rows[left])
            rows[left] = self.first[word] + self.before.rank(word, rows[left], self._offsets[word])
            steps += 1
        return found
